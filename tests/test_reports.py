"""Hand-computed tests for the flat sample, blotter, leverage listing, plan profile, client files and request batches."""

from dataclasses import replace
from datetime import date

from branchlens import SamplingPolicy, SavedTable
from branchlens.plans import reports
from branchlens.plans.reports import layouts
from branchlens.plans.stages import plan_kyc_profile
from branchlens.policies import Quota
from branchlens.statements import statement
from tests.support import assert_same_rows, ts, to_multiset, index_by, connect_duckdb


def test_flat_sample_ranks_redemptions_first_and_excludes_switch_code_2260(
    spark, dealer
):
    client = dealer.client(dealer.branch())
    trades = [
        (2499, 2111, 35),
        (2500, 2111, 35),
        (5000, 2111, 30),
        (20000, 2111, 10),
        (10000, 7111, 10),
    ]
    for amount, trade_code, risk_code in trades:
        dealer.trade(
            client,
            fund=dealer.fund(risk_code=risk_code),
            versions=(),
            gross_amount=amount,
            trade_code=trade_code,
        )
    dealer.trade(client, gross_amount=50_000.0, trade_code=4711)
    dealer.trade(client, gross_amount=2.0, trade_code=2260, wire_number=None)
    dealer.trade(
        client,
        gross_amount=1.0,
        trade_code=4511,
        wire_number=None,
        trade_date=ts("2025-10-01"),
    )
    flat_policy = SamplingPolicy.load("flat")
    no_threshold_policy = replace(
        flat_policy, quotas=dict.fromkeys(flat_policy.quotas, Quota(per_rep=9, gate=0))
    )

    sample_df = reports.trade_sample_flat(
        spark, dealer.write(), policy=no_threshold_policy
    )
    assert sorted(
        to_multiset(
            sample_df.select(
                "sample_type", "sample_sequence", "rule_id", "rule_rank", "gross_amount"
            )
        )
    ) == [
        ("DIRECT", 1, 203, 3, 1),
        ("SUPERVISION", 1, 103, 3, 10000),
        ("SUPERVISION", 2, 104, 4, 20000),
        ("SUPERVISION", 3, 105, 5, 5000),
        ("SUPERVISION", 4, 106, 6, 2500),
    ]


def test_blotter_distinguishes_null_values_from_missing_lookup_rows(spark, dealer):
    branch = dealer.branch()
    client = dealer.client(branch)
    client_with_nulls = dealer.client(
        branch, dealer.rep(first_name=None), birth_date=None
    )
    dealer.add("code_labels", code_set="ASSET", code="2", label=None)
    dealer.trade(
        client, trade_id=101, entry_user_id=branch["branch_id"], wire_number=""
    )
    unrated_fund = dealer.fund(asset_class=2, risk_code=99)
    dealer.trade(
        client_with_nulls,
        fund=unrated_fund,
        trade_id=102,
        entry_user_id=0,
        wire_number=None,
    )
    dealer.trade(
        client, fund=dealer.fund(asset_class=3), trade_id=103, entry_user_id=999
    )
    for fund_type in (None, "cma "):
        dealer.trade(client, fund=dealer.fund(fund_type=fund_type))
    dealer.trade(client, net_amount=None)
    dealer.trade(client, dealer.plan(plan_code="77"))

    blotter_df = reports.trade_blotter(spark, dealer.write())
    actual_df = blotter_df.select(
        "trade_id",
        "rep_name",
        "birth_date",
        "fund_category",
        "risk_code",
        "channel",
        "entry_user",
    )
    assert sorted(to_multiset(actual_df).elements()) == [
        (101, "Robin Vale", ts("1980-05-05"), "ASSET 1", 10, "W", "Manager 1"),
        (102, None, ts("1900-01-01"), "", None, "D", "Batch User"),
        (103, "Robin Vale", ts("1980-05-05"), None, 10, "W", None),
    ]


def test_leveraged_plans_have_one_row_per_loan_at_global_latest_balance_date(
    spark, dealer
):
    branch = dealer.branch()

    def add_plan(plan_id, balance_date=date(2026, 10, 31), **overrides):
        dealer.plan(
            **{"plan_id": plan_id, "plan_code": "18", "plan_setup": ts("2026-01-01")}
            | overrides
        )
        dealer.add(
            "plan_balances",
            plan_id=plan_id,
            balance_date=balance_date,
            branch_id=branch["branch_id"],
            rep_id=999,
        )

    add_plan(101, loans=[{"loan_number": "A"}, {"loan_number": "B"}])
    add_plan(102, plan_code="41 ", plan_setup=ts("2027-02-02"), loans=[])
    add_plan(103, balance_date=date(2026, 9, 30))
    add_plan(104, plan_setup=ts("2025-12-31 23:59:59"))
    add_plan(105, plan_status="C")
    add_plan(106, plan_code="1")
    actual_df = reports.leveraged_plans(spark, dealer.write()).select(
        "plan_id", "loan_number", "rep_code"
    )
    assert to_multiset(actual_df) == {
        (101, "A", None): 1,
        (101, "B", None): 1,
        (102, None, None): 1,
    }


def test_plan_profile_uses_latest_version_and_max_percent_for_duplicate_codes(
    spark, dealer
):
    versions = [
        (None, 9),
        (ts("2027-01-01"), 2),
        (ts("2027-01-01"), 4),
        (ts("2026-01-01"), 5),
    ]
    dealer.plan(
        plan_id=101,
        profile_versions=[
            {"profile_updated": updated_at, "horizon_code": code}
            for updated_at, code in versions
        ],
        risk_mix=[
            {"code": "80", "percent": 30},
            {"code": "80 ", "percent": 70},
            {"code": "10", "percent": None},
        ],
        goal_mix=[{"code": "g", "percent": 100}, None],
    )
    dealer.plan(plan_id=102, plan_code="77", risk_mix=[])
    columns = (
        "plan_id",
        "plan_type",
        "horizon",
        "risk_high",
        "risk_low",
        "goal_growth",
        "goal_income",
        "goal_medium",
    )
    assert sorted(
        to_multiset(plan_kyc_profile(spark, dealer.write()).select(*columns))
    ) == [
        (101, "PLAN 1", "HORIZON 4", 70, None, 100, None, 0),
        (102, None, None, None, None, None, None, 0),
    ]


def test_client_files_match_reference_sql_and_are_saved_in_order(spark, messy, output):
    client_files_df = reports.sampled_client_files(spark, messy, output=output)
    assert_same_rows(
        client_files_df.drop("summary"),
        connect_duckdb(messy).sql(statement("client_file_items")),
    )
    saved_rows = (
        SavedTable(spark, f"{output}/client_files")
        .read_in_order()
        .select("client_id", "item_sequence")
        .collect()
    )
    assert (
        saved_rows == sorted(saved_rows)
        and len(to_multiset(client_files_df.select("item_type", "selected"))) == 6
    )


def test_overlapping_requests_get_separate_reports_and_rerun_overwrites_only_its_partition(
    spark, dealer, output
):
    main_branch = dealer.branch("MAIN")
    sub_branch = dealer.sub_branch(main_branch, "SUB", branch_name="The annex")
    client = dealer.client(main_branch)
    for branch in (main_branch, sub_branch) * 3:
        dealer.trade(client, branch_id=branch["branch_id"], wire_number=None)
    source = dealer.write()

    def serve_requests(as_of, *requests):
        requests_df = spark.createDataFrame(
            requests, "branch_code string, override_flag string"
        )
        result_df = reports.serve_review_requests(
            spark, source, requests=requests_df, as_of=ts(as_of), output=output
        )
        return to_multiset(
            result_df.select(
                "requested_code",
                "override_flag",
                "error_code",
                "group_code",
                "sample_type",
            )
        )

    assert serve_requests(
        "2026-10-01",
        ("MAIN", "N"),
        ("sub", "n"),
        ("SUB", "n"),
        ("SUB", "Y"),
        ("NONE", "N"),
    ) == {
        ("MAIN", "N", None, "MAIN", "DIRECT"): 1,
        ("SUB", "n", None, "MAIN", "DIRECT"): 1,
        ("SUB", "Y", None, "SUB", None): 1,
        ("NONE", "N", 50001, None, None): 1,
    }
    assert serve_requests("2026-02-01", ("MAIN", "N")) == {
        ("MAIN", "N", None, "MAIN", None): 1
    }
    table = SavedTable(spark, f"{output}/requested_samples")
    (report,) = index_by("requested_code", table.read()).values()
    assert (
        report["requested_name"] == "The annex"
        and set(layouts.SAMPLE_LAYOUTS["current"].written.split()) < report.keys()
    )
    assert table.notes_of("SUB-N")["period_to"] == "2026-10-01 00:00:00"
