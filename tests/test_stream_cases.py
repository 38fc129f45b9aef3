"""Tests for streaming jobs on hand-computed cases with late and out-of-order rows."""

from datetime import date
from pathlib import Path

from branchlens import streaming
from branchlens.sources.scratch import stage
from tests.support import ts, append_source_file, to_row_set


def run_out_of_order_batches(spark, job, dealer, table):
    """Run a streaming job over two micro-batches: the second half of a table's rows, then the first half."""
    rows = dealer.tables[table]
    dealer.tables[table] = rows[len(rows) // 2 :]
    append_source_file(dealer.write(), table, rows[: len(rows) // 2])
    return job(spark, dealer.folder, files_per_batch=1)


def test_late_trade_updates_daily_totals(spark, dealer):
    trades = [
        ("2020-05-05", "2020-05-06", None, 0.1),
        ("2020-05-06", None, "", None),
        ("2020-05-05 08:00", "2020-05-05 23:59", "W", 0.2),
        (None, "2020-05-05", None, 9.0),
    ]
    for trade_id, (trade_date, entry_date, wire_number, amount) in enumerate(trades):
        dates = {
            "trade_date": trade_date and ts(trade_date),
            "entry_date": entry_date and ts(entry_date),
        }
        dealer.add(
            "trades",
            trade_id=trade_id,
            branch_id=1,
            wire_number=wire_number,
            gross_amount=amount,
            **dates,
        )
    totals_df = run_out_of_order_batches(
        spark, streaming.stream_branch_daily_totals, dealer, "trades"
    )
    assert to_row_set(totals_df) == {
        (1, date(2020, 5, 5), 2, 1, 1, 0.3),
        (1, date(2020, 5, 6), 1, 0, 0, 0),
    }


def test_direct_sample_is_emitted_once_branch_has_five_candidates(spark, dealer):
    north, south = dealer.branch(), dealer.branch()
    ann_client, bob_client = (
        dealer.client(north, dealer.rep(rep_code=code)) for code in ("ann ", "BOB")
    )
    trades = [
        (ann_client, 2111, None),
        (ann_client, 2211, -1.0),
        (bob_client, 4511, 5.0),
        (ann_client, 7111, 900.0),
        (bob_client, 2260, 5.0),
    ]
    for trade_id, (client, code, amount) in enumerate(trades, start=101):
        direct_fields = {
            "trade_code": code,
            "gross_amount": amount,
            "wire_number": None,
            "versions": (),
        }
        dealer.trade(client, trade_id=trade_id, **direct_fields)
        south_fields = {
            "trade_id": trade_id + 100,
            "branch_id": south["branch_id"],
            "net_amount": None if trade_id == 101 else 1.0,
        }
        dealer.trade(client, **direct_fields, **south_fields)
    sample_df = run_out_of_order_batches(
        spark, streaming.stream_direct_sample, dealer, "trades"
    )
    assert to_row_set(sample_df) == {
        (1, "ANN", 5, 102, 201, -1),
        (1, "BOB", 5, 103, 203, 5),
    }


def test_keeps_latest_eligible_change_per_cohort(spark, dealer):
    branch, rep = dealer.branch(), dealer.rep()
    for client_id, birth_date in enumerate(
        [ts("1900-01-01"), ts("1956-10-02"), None], start=101
    ):
        dealer.client(branch, rep, client_id=client_id, birth_date=birth_date)
    dealer.client(branch, client_id=104, rep_id=None)
    changes = [
        (9, 103, "06-06"),
        (8, 101, "02-02"),
        (7, 104, "01-01"),
        (6, 102, "06-06"),
        (5, 101, "03-03"),
    ]
    for event_id, changed_client_id, day in [
        *changes,
        (4, 101, "10-01"),
        (3, 999, "09-09"),
    ]:
        dealer.change(
            {"client_id": changed_client_id}, f"2026-{day}", event_id=event_id
        )
    dealer.change({"client_id": 102}, "2026-09-09", field_name="REVIEW_DATE")
    assert to_row_set(
        run_out_of_order_batches(
            spark, streaming.stream_kyc_latest_change, dealer, "audit_log"
        )
    ) == {
        (2, "SENIOR", 5, 101, ts("2026-03-03")),
        (2, "REGULAR", 9, 103, ts("2026-06-06")),
        (None, "REGULAR", 7, 104, ts("2026-01-01")),
    }


def test_alert_reports_first_matching_rule_and_requires_only_its_columns(spark, dealer):
    branch = dealer.branch()
    client = dealer.client(branch)
    watched_rep_client = dealer.client(branch, dealer.rep(trade_watch=1))
    leveraged_plan = dealer.plan(plan_code="41 ")
    high_risk_fund = dealer.fund(risk_code=45)
    medium_risk_fund = dealer.fund(risk_code=30)
    dealer.trade(
        watched_rep_client,
        leveraged_plan,
        trade_id=101,
        trade_code=None,
        gross_amount=None,
    )
    dealer.trade(client, leveraged_plan, trade_id=102, client_id=-1, trade_date=None)
    thresholds = [(high_risk_fund, 2211, 2500.0), (medium_risk_fund, 2111, 5000.0)]
    thresholds += [(None, code, 10_000.0) for code in (2111, 4910, 7315)]
    for rule_id, (fund, code, min_amount) in enumerate(thresholds, start=103):
        for trade_id, amount in (
            (rule_id, min_amount),
            (rule_id + 100, min_amount - 0.01),
            (rule_id + 200, -min_amount),
        ):
            dealer.trade(
                client,
                fund=fund,
                trade_id=trade_id,
                trade_code=code,
                gross_amount=amount,
                plan_id=None,
            )
    alerts_df = run_out_of_order_batches(
        spark, streaming.stream_supervision_alerts, dealer, "trades"
    )
    assert to_row_set(alerts_df, "trade_id", "rule_id") == {
        (rule_id, rule_id) for rule_id in range(101, 108)
    }


def test_micro_batches_clean_up_only_their_own_scratch_tables(
    spark, dealer, tmp_path, output
):
    staged_df = stage(spark.range(3), "earlier")
    scratch_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parents[1]
    paths_before = set(scratch_dir.iterdir())
    for snapshot_id in range(4):
        append_source_file(
            tmp_path, "order_reviews", [dealer.order(1, snapshot_id=snapshot_id)]
        )
    states_df = streaming.stream_order_state(
        spark, tmp_path, output=output, files_per_batch=1
    )
    assert to_row_set(states_df, "order_id", "snapshot_id") == {(1, 3)}
    assert set(scratch_dir.iterdir()) == paths_before and staged_df.count() == 3
