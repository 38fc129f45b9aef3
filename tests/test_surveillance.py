"""Tests for surveillance window boundaries and the case queue, using hand-computed results."""

import pytest

from branchlens import SavedTable
from branchlens.plans import surveillance
from tests.support import DealerDataBuilder, ts, to_multiset


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    dealer = DealerDataBuilder(tmp_path_factory.mktemp("surveillance"))
    branch = dealer.branch()
    in_window_client, out_of_window_client, rebuy_client = (
        dealer.client(branch, client_id=key) for key in (101, 102, 103)
    )

    for client, first_trade_date in [
        (in_window_client, "2025-12-26"),
        (out_of_window_client, "2025-12-25 23:59"),
    ]:
        dealer.trade(client, trade_date=ts(first_trade_date), gross_amount=9999.99)
        dealer.trade(client, trade_date=ts("2026-01-01 23:00"), gross_amount=0.01)

    for client, changed_at in [
        (in_window_client, "2026-04-05"),
        (out_of_window_client, "2026-04-04 23:59"),
        (out_of_window_client, "2026-05-06"),
    ]:
        dealer.change(
            client, changed_at, table_name="CET_EFT", field_name="BANK_ACCOUNT"
        )
    for client in (in_window_client, out_of_window_client):
        for amount in (9999.0, 10_000.0):
            dealer.trade(
                client,
                trade_date=ts("2026-05-05 18:00"),
                trade_code=7111,
                gross_amount=amount,
            )

    for client_id, rebuy_date in [
        (103, "03-31"),
        (103, "03-01"),
        (103, "03-15"),
        (102, "03-31 00:01"),
        (None, "03-02"),
    ]:
        plan = dealer.plan()
        redemption_fields = {
            "trade_date": ts("2026-03-01"),
            "trade_code": 7111,
            "deferred_charge": 5.0,
        }
        dealer.trade(rebuy_client, plan, client_id=client_id, **redemption_fields)
        dealer.trade(
            rebuy_client, plan, client_id=client_id, trade_date=ts(f"2026-{rebuy_date}")
        )

    for plan_id, changed_at, setup_date in [
        (201, "04-21", "01-01"),
        (202, "04-20", "01-01"),
        (203, "05-01", "05-01"),
    ]:
        plan = dealer.plan(plan_id=plan_id, plan_setup=ts(f"2026-{setup_date}"))
        dealer.change(
            out_of_window_client,
            f"2026-{changed_at}",
            plan_id=plan_id,
            table_name="KYC_PLN",
        )
        dealer.trade(out_of_window_client, plan, dealer.fund(risk_code=35))
    return dealer.write()


def test_split_purchases_are_summed_over_seven_calendar_days(spark, source):
    assert to_multiset(surveillance.split_purchases(spark, source)) == {
        (101, ts("2026-01-01").date(), 2, 10_000): 1
    }


def test_bank_change_lookback_is_thirty_calendar_days(spark, source):
    findings_df = surveillance.bank_change_before_redemption(spark, source).select(
        "client_id", "gross_amount", "days_before"
    )
    assert to_multiset(findings_df) == {(101, 10_000, 30): 1}


def test_rebuy_window_is_zero_to_exactly_thirty_days_inclusive(spark, source):
    rebuys = to_multiset(
        surveillance.redeem_and_rebuy(spark, source).selectExpr(
            "day(rebuy_date)", "minute(rebuy_date)"
        )
    )
    assert sorted(rebuys.elements()) == [(1, 0), (2, 0), (15, 0), (31, 0)]


def test_profile_change_lookback_is_fourteen_days_and_excludes_plan_setup(
    spark, source
):
    findings_df = surveillance.profile_change_before_purchase(spark, source).select(
        "plan_id", "days_before"
    )
    assert to_multiset(findings_df) == {(201, 14): 1}


def test_case_queue_ranks_by_checks_before_findings_and_saves_null_client_findings(
    spark, source, output
):
    queue_df = surveillance.surveillance_case_queue(spark, source, output=output)
    assert sorted(
        to_multiset(
            queue_df.select(
                "queue_position", "client_id", "checks", "finding_count", "sampled"
            )
        )
    ) == [
        (1, 101, "bank_change_before_redemption,split_purchases", 2, False),
        (2, 103, "redeem_and_rebuy", 3, False),
    ]
    findings_df = SavedTable(spark, f"{output}/surveillance_findings").read()
    assert to_multiset(findings_df.select("client_id")) == {
        (101,): 2,
        (103,): 3,
        (None,): 1,
    }
