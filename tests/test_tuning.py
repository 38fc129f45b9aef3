"""Tests for the sampling diagnostic reports, using hand-calculated expected results."""

import pytest

from branchlens.catalog import JOBS
from branchlens.plans import tuning
from tests.support import DealerDataBuilder, ts, to_row_set, started

FIRM_WIDE_JOBS = """population_funnel rep_review_coverage rule_yield sample_gate_report sample_generation_diff
    threshold_what_if trade_sample_individual kyc_change_sample_individual""".split()


@pytest.fixture(scope="module")
def firm(spark, tmp_path_factory):
    """Run the firm-wide jobs and yield a function that returns a job's result rows.

    The data has one branch group, in which only the supervision sample passes its gate, at exactly the minimum count.
    Rep ANN has purchases 101 to 108 at the main branch, in increasing amounts, with the first in a high-risk fund.
    At the sub-branch, BOB has a large redemption (109), a high-risk purchase (110) and a purchase at half the
    threshold (111).
    """
    dealer = DealerDataBuilder(tmp_path_factory.mktemp("firm"))
    main = dealer.branch("MAIN")
    sub = dealer.sub_branch(main, "SUB")
    closed = dealer.branch("CLOSED", branch_status="I")
    ann, bob, cat, dan = (
        dealer.rep(rep_code=code, tax_id=f"OF {code}")
        for code in ("ANN", "BOB", "CAT", "DAN")
    )
    high_risk_fund = dealer.fund(risk_code=35)
    ann_client = dealer.client(main, ann)
    bob_client = dealer.client(sub, bob)
    for key in range(101, 109):
        dealer.trade(
            ann_client,
            fund=high_risk_fund if key == 101 else None,
            trade_id=key,
            gross_amount=20_000.0 + key,
        )
    dealer.trade(bob_client, trade_id=109, trade_code=7111, gross_amount=10_000.0)
    dealer.trade(
        bob_client,
        fund=high_risk_fund,
        trade_id=110,
        gross_amount=2500.0,
        wire_number=None,
    )
    dealer.trade(bob_client, trade_id=111, gross_amount=5000.0)
    dealer.trade(ann_client, trade_id=112, gross_amount=90_000.0, versions=())
    dealer.trade(ann_client, trade_id=113, net_amount=None)
    dealer.trade(
        dealer.client(main, cat, tax_id="of ann "), trade_id=114, net_amount=None
    )
    dealer.trade(ann_client, trade_id=115, branch_id=None)
    for key in range(116, 121):
        dealer.trade(dealer.client(closed, cat), trade_id=key, wire_number=None)
    for event_id, branch in enumerate([main] * 5 + [sub] * 5 + [closed] * 4, start=201):
        dealer.change(dealer.client(branch, dan), event_id=event_id)
    source = dealer.write()
    with started(
        lambda job_name: JOBS[job_name](spark, source).toArrow(), FIRM_WIDE_JOBS
    ) as futures:
        yield lambda job_name, *columns: to_row_set(
            futures[job_name].result(), *columns
        )


def test_funnel_counts_each_trade_at_first_failed_stage(firm):
    main_counts = {
        "ADVISOR_OWNED": 1,
        "NOT_REPORTABLE": 1,
        "NOT_APPROVED": 1,
        "NOT_SELECTED": 5,
        "SELECTED": 3,
    }
    other_rows = {
        (2, "NO_RULE", 1),
        (2, "SELECTED", 2),
        (3, "OUT_OF_SCOPE", 5),
        (None, "OUT_OF_SCOPE", 1),
    }
    assert (
        firm("population_funnel")
        == {(1, *stage_count) for stage_count in main_counts.items()} | other_rows
    )


def test_rule_yield_counts_match_even_when_higher_priority_rule_applies(firm):
    rule_yields = firm("rule_yield")
    assert len(rule_yields) == 17
    assert {row for row in rule_yields if any(row[2:])} == {
        (103, "SUPERVISION", 2, 2, 2),
        (105, "SUPERVISION", 8, 7, 2),
        (107, "SUPERVISION", 1, 1, 1),
        (201, "DIRECT", 1, 1, 0),
    }


def test_gate_report_lists_every_sample_type_for_each_non_empty_group(firm):
    assert firm("sample_gate_report") == {
        ("MAIN", "SUPERVISION", 10, 10, True, 2, 5, 1),
        ("MAIN", "DIRECT", 1, 5, False, 1, 0, 0),
        ("MAIN", "SENIOR", 0, 5, False, 0, 0, 0),
        ("MAIN", "NEW_ACCOUNT", 0, 5, False, 0, 0, 0),
    }


def test_lower_thresholds_fill_quota_and_higher_thresholds_fail_gate(firm):
    expected = {
        (50, "MAIN", 11, 6, 1, 0),
        (100, "MAIN", 10, 5, 0, 0),
        (200, "MAIN", 8, 0, 0, 5),
    }
    assert firm("threshold_what_if") == expected


def test_flags_rep_as_unreviewed_only_with_trades_and_no_report_entries(firm):
    assert {row[1:] for row in firm("rep_review_coverage")} == {
        ("ANN", 11, 3, 0, 0, False),
        ("BOB", 3, 2, 0, 0, False),
        ("CAT", 6, 0, 0, 0, True),
        ("DAN", 0, 0, 1, 0, False),
    }


def test_sample_generation_diff_reflects_scope_differences(firm):
    group_samples = [
        (101, "ANN", 1),
        (108, "ANN", 2),
        (107, "ANN", 3),
        (110, "BOB", 1),
        (109, "BOB", 2),
    ]
    assert firm("sample_generation_diff") == {
        ("DIRECT", 116, "CAT", 1, None, None, False),
        *(
            ("SUPERVISION", key, rep, None, rank, rank, False)
            for key, rep, rank in group_samples
        ),
    }


def test_individual_samples_apply_gate_and_quota_per_branch(firm):
    trades = firm(
        "trade_sample_individual",
        "group_code",
        "branch_code",
        "sample_type",
        "trade_id",
    )
    assert trades == {("CLOSED", "CLOSED", "DIRECT", 116)}
    changes = firm(
        "kyc_change_sample_individual",
        "group_code",
        "branch_code",
        "rep_code",
        "event_id",
    )
    assert changes == {("MAIN", "MAIN", "DAN", 205), ("SUB", "SUB", "DAN", 210)}


def test_new_account_uses_unfiltered_first_trade_without_fallback_to_later_trades(
    spark, dealer
):
    def add_plan_with_trades(client, *trades, setup_date="2026-01-01"):
        plan = dealer.plan(plan_setup=ts(setup_date))
        for trade in trades:
            dealer.trade(client, plan, **trade)

    north, south = dealer.branch(), dealer.branch()
    ann, bob = (
        dealer.client(north, dealer.rep(rep_code=code)) for code in ("ann ", "BOB")
    )
    ineligible = {
        "trade_code": 1,
        "net_amount": None,
        "variant_id": None,
        "trade_date": ts("2025-06-06"),
        "versions": (),
    }
    add_plan_with_trades(
        ann,
        {"trade_id": 101, "gross_amount": 9000.0},
        {"trade_id": 102, "gross_amount": 500.0} | ineligible,
    )
    add_plan_with_trades(
        ann,
        {"trade_id": 104, "gross_amount": 9000.0},
        {"trade_id": 103, "gross_amount": 500.0},
    )
    add_plan_with_trades(ann, {"trade_id": 105})
    add_plan_with_trades(bob, {"trade_id": 106, "gross_amount": None})
    add_plan_with_trades(bob, {"trade_id": 107, "gross_amount": -1.0})
    add_plan_with_trades(bob, {"trade_id": 108, "client_id": -1}, {"trade_id": 109})
    add_plan_with_trades(bob, {"trade_id": 110}, setup_date="2025-12-31")
    for key in range(111, 115):
        add_plan_with_trades(ann, {"trade_id": key, "branch_id": south["branch_id"]})
    result_df = tuning.new_account_first_trades(spark, dealer.write())
    assert to_row_set(result_df, "branch_id", "rep_code", "new_plans", "trade_id") == {
        (1, "ANN", 5, 102),
        (1, "BOB", 5, 107),
    }


def test_cash_trade_opens_new_plan_unless_earlier_trade_has_net_amount_and_fund_type(
    spark, dealer
):
    client = dealer.client(dealer.branch())
    cash = dealer.fund(fund_type="cma ")
    untyped = dealer.fund(fund_type=None)
    plan_a, plan_b, old_plan = (
        dealer.plan(plan_setup=ts(day))
        for day in ("2026-01-01", "2026-09-30", "2025-12-31")
    )
    trades = [
        (plan_a, untyped),
        (plan_a, cash),
        (plan_a, cash),
        (plan_b, None),
        (plan_b, cash),
        (old_plan, cash),
    ]
    dealer.trade(client, plan_a, cash, trade_id=100, net_amount=None)
    for key, (plan, fund) in enumerate(trades, start=101):
        dealer.trade(client, plan, fund, trade_id=key)
    result_df = tuning.new_plan_cash_trades(spark, dealer.write())
    assert to_row_set(result_df, "trade_id", "opens_plan") == {
        (102, True),
        (103, False),
        (105, False),
    }


def test_date_basis_comparison_counts_trades_added_and_dropped_at_period_boundaries(
    spark, dealer
):
    boundary_dates = [
        ("2025-12-31", "2026-01-01", "2026-01-02"),
        ("2026-09-30", "2026-10-01", "2026-09-30"),
    ]
    for key, date_strings in enumerate(boundary_dates):
        dates = dict(
            zip(
                ("trade_date", "settlement_date", "entry_date"),
                map(ts, date_strings),
                strict=True,
            )
        )
        dealer.add("trades", trade_id=key, branch_id=1, net_amount=1.0, **dates)
        dealer.add("trades", trade_id=10 + key, branch_id=2, **dates)
    dealer.add(
        "trades", trade_id=20, branch_id=1, net_amount=1.0, trade_date=ts("2026-05-05")
    )
    expected = {
        (1, "TRADE", 2, 0, 0),
        (1, "SETTLEMENT", 1, 1, 2),
        (1, "ENTRY", 2, 1, 1),
    }
    assert to_row_set(tuning.date_basis_comparison(spark, dealer.write())) == expected


def test_senior_cohorts_differ_before_seventieth_birthday_and_for_sentinel_birth_date(
    spark, dealer
):
    branch = dealer.branch()
    for key, birth_date in enumerate(
        ["1956-10-01", "1956-10-02", "1900-01-01", "1957-01-01", None], start=101
    ):
        client = dealer.client(
            branch, client_id=key, birth_date=birth_date and ts(birth_date)
        )
        dealer.trade(
            client, trade_date=ts("2026-05-05" if key == 102 else "2025-05-05")
        )
    for field in ("USER_SYSID", "SALARY_CD"):
        dealer.change({"client_id": 103}, event_id=1, field_name=field)
    assert to_row_set(tuning.senior_cohort_mismatch(spark, dealer.write())) == {
        (102, ts("1956-10-02"), 70, 69, "TRADES", 1, 0),
        (103, ts("1900-01-01"), 0, 126, "KYC", 0, 1),
    }
