"""Tests for the review planning metrics, using hand-computed expected results."""

from datetime import date

from branchlens.plans import oversight
from tests.support import ts, to_row_set


def test_activity_rollup_counts_distinct_clients_and_keeps_null_region_separate(
    spark, dealer
):
    east_branch = dealer.branch("E", dealer_code="d ", region_code="east")
    no_region_branch = dealer.branch("L", dealer_code="D")
    client = dealer.client(east_branch)
    dealer.trade(client, gross_amount=0.1, commission=1.0)
    dealer.trade(client, gross_amount=0.2, wire_number=None, client_id=None)
    dealer.trade(
        client,
        gross_amount=None,
        wire_number="",
        branch_id=no_region_branch["branch_id"],
    )
    dealer.trade(client, branch_id=-1)
    dealer.trade(client, trade_date=ts("2026-10-01"))
    east_totals = (2, 1, 1, 0.3, 1)
    no_region_totals = (1, 1, 0, 0, 0)
    grand_totals = (3, 1, 1, 0.3, 1)
    assert to_row_set(oversight.branch_activity_rollup(spark, dealer.write())) == {
        ("BRANCH", "D", "EAST", "E", *east_totals),
        ("REGION", "D", "EAST", None, *east_totals),
        ("BRANCH", "D", None, "L", *no_region_totals),
        ("REGION", "D", None, None, *no_region_totals),
        ("DEALER", "D", None, None, *grand_totals),
        ("FIRM", None, None, None, *grand_totals),
    }


def test_escalation_report_counts_effective_order_versions_year_to_date(spark, dealer):
    decisions = [
        (None, "ACCEPT", "REJECT"),
        (9, "accept ", "reject"),
        (9, "QUERY", "REJECT"),
    ]
    decisions += [(9, None, " "), (9, None, None)]
    for order_id, (user_id, tier1_action, tier2_action) in enumerate(
        decisions, start=1
    ):
        review_fields = {
            "tier2_user_id": user_id,
            "tier1_action": tier1_action,
            "tier2_action": tier2_action,
        }
        dealer.order(
            order_id,
            branch_code="n ",
            order_entry_date=ts(f"2026-0{order_id}-01"),
            **review_fields,
        )
    dealer.order(6, branch_code="N", tier2_user_id=9)
    dealer.order(6, branch_code="S", archived=True)
    dealer.order(7, branch_code="N", tier2_user_id=9, order_entry_date=ts("2025-12-31"))
    dealer.order(8, tier2_user_id=9)
    expected = {("N", 5, 4, 2, 1, 0.8, ts("2026-04-01")), ("S", 1, 0, 0, 0, 0, None)}
    assert to_row_set(oversight.escalation_report(spark, dealer.write())) == expected


def test_backlog_history_reports_daily_backlog_for_both_tiers(spark, dealer):
    def add_order(order_id, amount, entry_date, tier1_date, **tier2_fields):
        dates = {
            "order_entry_date": entry_date and ts(entry_date),
            "tier1_date": tier1_date and ts(tier1_date),
        }
        dealer.order(
            order_id, branch_code="n ", order_amount=amount, **dates, **tier2_fields
        )

    add_order(
        1,
        100.0,
        "2025-12-25 23:00",
        "2026-01-04 01:00",
        tier2_user_id=9,
        tier2_date=ts("2026-01-05"),
    )
    add_order(2, -0.25, "2026-01-03", "2026-01-05")
    add_order(3, None, "2026-01-08", None, tier2_user_id=9)
    add_order(4, 7.0, "2026-01-06 08:00", "2026-01-06 17:00")
    add_order(5, 7.0, "2026-01-07", "2026-01-02")
    add_order(6, 7.0, None, "2026-01-07")
    history_df = oversight.review_backlog_history(
        spark, dealer.write(), as_of=ts("2026-01-10 12:00")
    )
    expected = [
        (1, 1, 1, 100, 0, 7),
        (1, 2, 1, 100, 1, 8),
        (1, 3, 2, 99.75, 1, 9),
        (1, 4, 1, -0.25, 0, 1),
        (1, 8, 1, 0, 0, 0),
        (1, 9, 1, 0, 0, 1),
        (2, 4, 1, 100, 0, 0),
    ]
    assert to_row_set(history_df) == {
        ("N", tier, date(2026, 1, day), *metrics) for tier, day, *metrics in expected
    }
