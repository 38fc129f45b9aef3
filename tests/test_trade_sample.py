"""Tests for the trade sample's gate thresholds, quotas, ordering and saved report."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from branchlens import SamplingPolicy, SavedTable
from branchlens.plans.reports import layouts, trade_sample
from branchlens.plans.review import SAMPLE_COLUMNS, TradeReview
from branchlens.plans.stages import eligible_population
from branchlens.plans.tuning import seeded_trade_sample
from branchlens.policies import Quota
from tests.support import DealerDataBuilder, ts, to_multiset, index_by, to_records


def build_groups(dealer):
    for code, candidate_count in [("NINE", 9), ("TEN", 10)]:
        client = dealer.client(dealer.branch(code))
        for _ in range(candidate_count):
            dealer.trade(client, gross_amount=10000.0)

    parent_branch = dealer.branch("SPLIT")
    for branch in (parent_branch, dealer.sub_branch(parent_branch, "SUB")):
        for _ in range(5):
            dealer.trade(dealer.client(branch), gross_amount=10000.0)

    client = dealer.client(dealer.branch("BACKFILL"))
    dealer.trade(client, gross_amount=10000.0)
    dealer.trade(client, gross_amount=12000.0)
    dealer.trade(client, dealer.plan(plan_code="18"), gross_amount=100.0)
    for _ in range(7):
        dealer.trade(client, trade_code=7111, gross_amount=90000.0)

    senior = dealer.client(dealer.branch("EVERY"), birth_date=ts("1940-01-01"))
    for amount in range(10001, 10011):
        dealer.trade(
            senior,
            dealer.plan(plan_setup=ts("2026-02-01")),
            wire_number=None,
            gross_amount=float(amount),
        )

    client = dealer.client(dealer.branch("OPENING"))
    plans = [dealer.plan(plan_setup=ts("2026-02-01")) for _ in range(5)]
    for plan in plans[1:]:
        dealer.trade(client, plan, gross_amount=None)
    dealer.trade(
        client, plans[0], trade_date=ts("2026-02-02"), gross_amount=900.0, versions=[]
    )
    dealer.trade(client, plans[0], trade_date=ts("2026-02-03"), gross_amount=-5.0)
    dealer.trade(client, plans[0], trade_date=ts("2026-02-03"), gross_amount=800.0)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    dealer = DealerDataBuilder(tmp_path_factory.mktemp("source"))
    build_groups(dealer)
    return dealer.write()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def sample(spark, source, folder):
    return to_records(
        trade_sample(spark, source, output=folder).orderBy("sample_sequence")
    )


def picks(rows, group_code, column):
    return [row[column] for row in rows if row["group_code"] == group_code]


def test_gate_threshold_is_inclusive(sample):
    assert picks(sample, "NINE", "sample_sequence") == []
    assert picks(sample, "TEN", "sample_sequence") == [1, 2, 3]


def test_ties_are_broken_by_trade_id(sample):
    assert picks(sample, "TEN", "trade_id") == sorted(picks(sample, "TEN", "trade_id"))


def test_gate_counts_candidates_across_branch_group(sample):
    assert sorted(picks(sample, "SPLIT", "branch_code")) == ["SPLIT"] * 5 + ["SUB"] * 5


def test_lower_priority_rules_fill_remaining_quota(sample):
    assert picks(sample, "BACKFILL", "gross_amount") == [100, 12000, 10000]
    assert picks(sample, "BACKFILL", "rule_id") == [102, 105, 105]


def test_trade_can_be_selected_for_every_sample_type(sample):
    sample_types = {
        row["sample_type"] for row in sample if row["gross_amount"] == 10010
    }
    assert sample_types == {"SUPERVISION", "DIRECT", "SENIOR", "NEW_ACCOUNT"}


def test_opening_trade_of_new_plan_is_first_approved_trade(sample):
    assert picks(sample, "OPENING", "gross_amount") == [-5]


def test_report_is_partitioned_by_group_sorted_and_excludes_tax_ids(
    spark, sample, folder
):
    report = SavedTable(spark, f"{folder}/trade_sample", version=1)
    assert len(report.folders()) == len({row["group_code"] for row in sample})
    written_rows = pq.read_table(
        *report.folders(["EVERY"]), partitioning=None
    ).to_pylist()
    sort_keys = [
        (row["sample_type"], row["rep_code"], row["sample_sequence"])
        for row in written_rows
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 6
    assert {
        "approver_name",
        "net_worth",
        "goal_growth",
        "settlement_date",
    } <= written_rows[0].keys()
    assert (
        not {"tax_id", "plan_code", "trade_code", "commission", "entry_user"}
        & written_rows[0].keys()
    )
    assert report.notes["period_to"] == "2026-10-01 00:00:00"


def test_rerun_overwrites_only_requested_groups(spark, source, sample, folder):
    policy = SamplingPolicy.load()
    stricter_policy = replace(
        policy, quotas=policy.quotas | {"SUPERVISION": Quota(per_rep=3, gate=11)}
    )
    rerun_rows = to_records(
        trade_sample(
            spark,
            source,
            branches=["sub ", "EVERY"],
            policy=stricter_policy,
            output=folder,
        )
    )

    assert sorted(row["sample_type"] for row in rerun_rows) == [
        "DIRECT",
        "NEW_ACCOUNT",
        "SENIOR",
    ]
    saved_rows = to_records(SavedTable(spark, f"{folder}/trade_sample").read())
    assert [
        len(picks(saved_rows, group, "trade_id")) for group in ("SPLIT", "EVERY", "TEN")
    ] == [0, 3, 3]


def test_run_parameters_are_stored_per_group(spark, source, output):
    trade_sample(spark, source, branches="sub", output=output)
    trade_sample(spark, source, branches="TEN", as_of=ts("2026-07-01"), output=output)
    split_metadata, ten_metadata = map(
        SavedTable(spark, f"{output}/trade_sample").notes_of, ("SPLIT", "TEN")
    )
    assert (split_metadata["requested"], split_metadata["period_to"]) == (
        {"SUB": "SPLIT"},
        "2026-10-01 00:00:00",
    )
    assert (ten_metadata["requested"], ten_metadata["period_to"]) == (
        {"TEN": "TEN"},
        "2026-07-01 00:00:00",
    )
    assert ten_metadata["policy"]["quotas"]["SUPERVISION"] == {"per_rep": 3, "gate": 10}


@pytest.mark.parametrize("job", [eligible_population, seeded_trade_sample])
def test_individual_branch_review_is_saved_to_separate_table(
    spark, source, output, job
):
    policy = SamplingPolicy.load()
    ungated_policy = replace(
        policy, quotas=dict.fromkeys(policy.quotas, Quota(per_rep=1, gate=0))
    )
    for override in "NY":
        job(
            spark,
            source,
            branches="SUB",
            override=override,
            policy=ungated_policy,
            output=output,
        )
    saved_dfs = (
        SavedTable(spark, f"{output}/{job.__name__}{suffix}").read()
        for suffix in ("", "_individual")
    )
    assert [len(index_by("trade_id", df)) for df in saved_dfs] == [10, 5]


def test_report_layout_column_counts():
    column_counts = {
        name: len(layout.written.split())
        for name, layout in layouts.SAMPLE_LAYOUTS.items()
    }
    assert column_counts == {"current": 91, "approved": 69, "flat": 63}


def test_group_sample_is_independent_of_other_groups_and_larger_quota_yields_superset(
    spark, messy
):
    def collect_sample(**options):
        return to_multiset(
            TradeReview.open(spark, messy, **options)
            .picks()
            .selectExpr(*SAMPLE_COLUMNS)
        )

    policy = SamplingPolicy.load()
    unlimited_policy = replace(
        policy,
        quotas={name: Quota(5000, quota.gate) for name, quota in policy.quotas.items()},
    )
    full_sample = collect_sample()
    group_sample = collect_sample(branches="M1")
    extended_sample = collect_sample(branches="M1", policy=unlimited_policy)
    assert set(group_sample) == {row for row in full_sample if row[0] == "M1"}
    assert set(group_sample) < set(extended_sample)
