-- uses: approved_trades
FROM approved_trades
