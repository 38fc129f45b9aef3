-- uses: clean_plans, clean_branches, clean_reps, clean_investors, clean_code_labels
WITH plan_loans AS (
    SELECT plan_id, plan_code, plan_setup, unnest(if(len(loans) > 0, loans, [NULL])) AS loan
    FROM clean_plans
    WHERE plan_status = 'A' AND plan_code IN ('18', '41') AND plan_setup >= TIMESTAMP '2026-01-01'
)
SELECT
    b.branch_code, b.branch_name, b.branch_status, b.manager_name AS branch_manager,
    b.dealer_code AS branch_dealer_code, r.dealer_code AS rep_dealer_code, r.rep_code,
    r.first_name AS rep_first_name, r.last_name AS rep_last_name, v.client_id, v.plan_id,
    i.first_name, i.last_name, i.ownership, i.birth_date, l.mnemonic AS plan_mnemonic, l.label AS plan_type,
    p.plan_setup, v.market_value, v.book_value, i.jurisdiction, v.balance_date,
    loan.loan_number, upper(rtrim(loan.loan_status, ' ')) AS loan_status,
    upper(rtrim(loan.lender_code, ' ')) AS lender_code, loan.contact,
    upper(rtrim(loan.collateral_code, ' ')) AS collateral_code, loan.requested_amount, loan.loan_amount,
    loan.loan_start, loan.loan_stop, loan.loan_created, loan.loan_updated
FROM plan_balances v
JOIN plan_loans p ON p.plan_id = v.plan_id
JOIN clean_branches b ON b.branch_id = v.branch_id
LEFT JOIN clean_reps r ON r.rep_id = v.rep_id
LEFT JOIN clean_investors i ON i.client_id = v.client_id
LEFT JOIN clean_code_labels l ON l.code_set = 'PLAN' AND l.code = p.plan_code
WHERE v.balance_date = (SELECT max(balance_date) FROM plan_balances)
