"""Tests for append-only streams."""

from branchlens import SavedTable
from branchlens.sources import streams
from branchlens.streaming import stream_supervision_alerts
from tests.support import ts, to_multiset, append_source_file, stopped_before_publishing


def test_alerts_are_written_exactly_once_across_restart_and_compacted(
    spark, dealer, output, monkeypatch
):
    monkeypatch.setattr(streams, "_MOST_APPENDS", 2)
    client = dealer.client(dealer.branch())
    trades = [dealer.trade(client, gross_amount=20_000.0, trade_date=ts("2025-01-05"))]
    source_dir = dealer.write()
    for trade_date in (
        ts("2026-05-05"),
        ts("2026-05-06"),
        None,
        ts("2026-05-07"),
        ts("2026-05-08"),
    ):
        trades.append(
            dealer.trade(client, gross_amount=20_000.0, trade_date=trade_date)
        )
        append_source_file(source_dir, "trades", trades[-1:])

    with stopped_before_publishing("supervision_alerts", version=4):
        stream_supervision_alerts(spark, source_dir, output=output, files_per_batch=1)
    alerts_df = stream_supervision_alerts(
        spark, source_dir, output=output, files_per_batch=1
    )

    assert sorted(to_multiset(alerts_df, "trade_id", "rule_id").elements()) == [
        (trade["trade_id"], 105) for trade in trades
    ]
    table = SavedTable(spark, f"{output}/supervision_alerts")
    assert len(table.parts) == 3 and len(table.folders()) <= 4
