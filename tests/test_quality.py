"""Tests for the source data quality checks, using hand-computed expected results."""

from datetime import date

from branchlens.plans import quality
from tests.support import ts, to_row_set

IN_PERIOD = ts("2026-05-05")
BEFORE = ts("2025-12-31 23:59:59.999999")
AS_OF = ts("2026-10-01")


def test_hierarchy_audit_flags_only_sub_branches_with_invalid_parents(spark, dealer):
    for code, branch_type, status in (
        ("MAIN", "m ", "A"),
        ("CLOSED", "M", "I"),
        ("OFFICE", "O", "A"),
        ("UNTYPED", None, "A"),
    ):
        dealer.branch(
            code, branch_type=branch_type, branch_status=status, parent_code="NOWHERE"
        )
    parent_codes = [
        " main ",
        "CLOSED",
        None,
        "  ",
        " gone ",
        "OFFICE",
        "UNTYPED",
        "S0",
        "S8",
    ]
    for i, parent_code in enumerate(parent_codes):
        dealer.branch(
            f"s{i} ",
            branch_id=100 + i,
            branch_type="s",
            branch_status="i ",
            parent_code=parent_code,
        )
    for trade_id, trade_date in enumerate(
        [ts("2026-01-01"), IN_PERIOD, BEFORE, AS_OF, None]
    ):
        dealer.add("trades", trade_id=trade_id, branch_id=104, trade_date=trade_date)

    assert to_row_set(quality.branch_hierarchy_audit(spark, dealer.write())) == {
        (102, "S2", "I", None, "NO_PARENT", 0),
        (103, "S3", "I", None, "NO_PARENT", 0),
        (104, "S4", "I", "GONE", "UNKNOWN_PARENT", 2),
        (105, "S5", "I", "OFFICE", "PARENT_NOT_MAIN", 0),
        (106, "S6", "I", "UNTYPED", "PARENT_NOT_MAIN", 0),
        (107, "S7", "I", "S0", "PARENT_NOT_MAIN", 0),
        (108, "S8", "I", "S8", "PARENT_NOT_MAIN", 0),
    }


def test_duplicate_order_ids_are_counted_by_store_review_id_and_branch(spark, dealer):
    for order_id, review_id, archived, branch_code in [
        (1, 10, False, "A"),
        *[(2, 20, False, None)] * 2,
        (3, 30, False, "north "),
        (3, 30, True, "NORTH"),
        (4, 40, True, "A"),
        (4, 41, True, " A"),
        (4, 42, True, None),
        *[(None, 50, False, "A")] * 2,
    ]:
        dealer.order(
            order_id,
            review_id=review_id,
            archived=archived,
            branch_code=branch_code,
            order_entry_date=ts("1999-01-01"),
        )
    expected = {(2, 2, 0, 1, 0, True), (3, 1, 1, 1, 1, True), (4, 0, 3, 3, 2, False)}
    assert to_row_set(quality.order_key_audit(spark, dealer.write())) == expected


def test_order_conflicts_only_when_effective_version_is_outside_period(spark, dealer):
    for order_id, snapshot_id, archived, entry_date in [
        (1, 5, False, IN_PERIOD),
        (1, 9, False, IN_PERIOD),
        (1, 2, True, BEFORE),
        (2, 1, True, IN_PERIOD),
        (2, 2, True, None),
        (3, 9, False, AS_OF),
        (3, 1, True, IN_PERIOD),
        (4, 1, False, BEFORE),
    ]:
        dealer.order(
            order_id,
            snapshot_id=snapshot_id,
            archived=archived,
            order_entry_date=entry_date,
        )
    assert to_row_set(quality.order_version_conflicts(spark, dealer.write())) == {
        (1, "ARCHIVE", 2, BEFORE, "SNAPSHOT", 9, IN_PERIOD),
        (2, "ARCHIVE", 2, None, "ARCHIVE", 1, IN_PERIOD),
    }


def test_order_trade_reconciliation_reports_each_outcome(spark, dealer):
    for order_id, amount in {2: None, 3: None, 4: 5.0, 5: 0.304, 6: 0.31}.items():
        dealer.order(order_id, order_amount=amount, archived=True)
    dealer.order(5, order_amount=99.0, snapshot_id=9)
    legs = [
        (1, 7.0),
        (3, 7.0),
        (4, None),
        (5, 0.1),
        (5, 0.2),
        (5, None),
        (6, 0.3),
        (None, 7.0),
    ]
    for trade_id, (order_id, gross_amount) in enumerate(legs):
        dealer.add(
            "trades", trade_id=trade_id, order_id=order_id, gross_amount=gross_amount
        )
    assert to_row_set(quality.order_trade_reconciliation(spark, dealer.write())) == {
        (1, None, 1, 7, "NO_REVIEW"),
        (2, None, 0, None, "NO_TRADES"),
        (3, None, 1, 7, "NO_AMOUNT"),
        (4, 5, 1, None, "NO_AMOUNT"),
        (5, 0.304, 3, 0.3, "MATCHED"),
        (6, 0.31, 1, 0.3, "DIFFERENT"),
    }


def test_order_types_are_cross_tabulated_with_trade_mnemonics(spark, dealer):
    dealer.tables["code_labels"][0]["mnemonic"] = "pur "
    for order_id, order_type in {1: "buy", 2: "BUY ", 3: "  "}.items():
        dealer.order(order_id, order_type=order_type)
    legs = [(1, 2111), (1, 2111), (2, 2111), (2, 1234), (3, 7111), (99, 2111)]
    for trade_id, (order_id, trade_code) in enumerate(legs):
        dealer.add(
            "trades",
            trade_id=trade_id,
            order_id=order_id,
            trade_code=trade_code,
            trade_date=IN_PERIOD,
        )
    dealer.add("trades", trade_id=9, order_id=1, trade_code=2111, trade_date=AS_OF)
    expected = {
        ("BUY", "PUR", 3, 2, 0.75),
        ("BUY", "UNKNOWN", 1, 1, 0.25),
        ("UNKNOWN", "UNKNOWN", 1, 1, 1),
    }
    assert to_row_set(quality.order_type_agreement(spark, dealer.write())) == expected


def test_duplicate_trades_match_on_all_keys_and_only_order_id_may_be_null(
    spark, dealer
):
    base_trade = {
        "plan_id": 1,
        "variant_id": 1,
        "trade_code": 9001,
        "trade_date": BEFORE,
        "gross_amount": 5.0,
    }
    overrides = [
        {},
        {},
        {},
        {"order_id": 7},
        {"gross_amount": -5.0},
        {"plan_id": None},
        {"plan_id": None},
    ]
    for i, override in enumerate(overrides):
        dealer.add("trades", trade_id=10 - i, **base_trade | override)
    expected = {(trade_id, 8, 3, None, 1, BEFORE, 5) for trade_id in (9, 10)}
    assert to_row_set(quality.duplicate_trades(spark, dealer.write())) == expected


def test_approver_coverage_requires_valid_grant_at_same_branch(spark, dealer):
    main_branch = dealer.branch()
    covered_rep = dealer.rep()
    uncovered_rep = dealer.rep(rep_code="bare ")
    sub_branch = dealer.sub_branch(main_branch, "SUB", branch_status="I")
    dealer.tables["approver_grants"][-1]["rep_id"] = covered_rep["rep_id"]
    dealer.add("staff_users", user_id=900, branch_id=0)
    for user_id, is_primary in ((900, 1), (901, 1), (main_branch["branch_id"], 0)):
        dealer.add(
            "approver_grants",
            branch_id=sub_branch["branch_id"],
            user_id=user_id,
            is_primary=is_primary,
        )
    for branch, rep in (
        (sub_branch, covered_rep),
        (sub_branch, uncovered_rep),
        (main_branch, uncovered_rep),
    ):
        for trade_date in (ts("2026-02-02"), IN_PERIOD, AS_OF):
            dealer.trade(dealer.client(branch, rep), trade_date=trade_date)
    assert to_row_set(quality.approver_coverage_gaps(spark, dealer.write())) == {
        ("SUB", "BARE", 2, IN_PERIOD)
    }


def test_audit_trail_gaps_ignore_blanks_and_trailing_spaces_but_are_case_sensitive(
    spark, dealer
):
    changes = [("never logged", "a "), ("a", " "), (None, "b"), ("B", "c"), (" c", "d")]
    for event_id, (old_value, new_value) in [
        *enumerate(changes, start=1),
        (4, changes[3]),
    ]:
        dealer.change(
            {"client_id": 1},
            f"2020-01-0{event_id}",
            event_id=event_id,
            old_value=old_value,
            new_value=new_value,
        )
    dealer.change({"client_id": 1}, "2020-01-03", plan_id=7, old_value="another field")
    assert to_row_set(quality.audit_trail_gaps(spark, dealer.write())) == {
        (1, None, "KYC", "SALARY_CD", ts("2020-01-04"), 4, "B", "c", 3, "b"),
        (1, None, "KYC", "SALARY_CD", ts("2020-01-05"), 5, " c", "d", 4, "c"),
    }


def test_plan_value_rolls_forward_between_consecutive_non_null_balances(spark, dealer):
    december = date(2025, 12, 31)
    march = date(2026, 3, 31)
    june = date(2026, 6, 30)
    july = date(2026, 7, 31)
    balances = [
        (december, 100.0),
        (december, 90.0),
        (march, None),
        (june, 150.5),
        (june, 150.5),
        (july, 0.0),
    ]
    for plan_id, (balance_date, market_value) in [
        *((1, balance) for balance in balances),
        (2, balances[0]),
    ]:
        dealer.add(
            "plan_balances",
            plan_id=plan_id,
            balance_date=balance_date,
            market_value=market_value,
        )
    trades = [
        ("2025-12-31 23:59", 2111, 999.0),
        ("2026-01-01", 2111, 70.0),
        ("2026-03-31", 4910, -10.004),
        ("2026-04-01", 4611, 999.0),
        ("2026-04-01", 7315, None),
        ("2026-06-30 23:59", 7312, 20.0),
        ("2026-08-01", 7111, 999.0),
    ]
    for trade_id, (trade_date, trade_code, gross_amount) in enumerate(trades):
        dealer.add(
            "trades",
            trade_id=trade_id,
            plan_id=1,
            trade_date=ts(trade_date),
            trade_code=trade_code,
            gross_amount=gross_amount,
        )
    assert to_row_set(quality.plan_value_rollforward(spark, dealer.write())) == {
        (1, december, june, 100, 150.5, 5, 60, 20, 10.5),
        (1, june, july, 150.5, 0, 0, 0, 0, -150.5),
    }
