"""Tests that iterative, ML, streaming and table-writing jobs handle empty source tables."""

import pytest

from branchlens.catalog import JOBS
from tests.support import started

JOB_NAMES = [
    "advisor_link_distance",
    "approx_active_clients",
    "audit_lake_load",
    "branch_ancestry",
    "capture_trade_changes",
    "confidence_sized_sample",
    "escalation_model",
    "heavy_trade_keys",
    "kyc_field_history",
    "latest_balance_upsert",
    "linked_client_groups",
    "monthly_source_copy",
    "order_archive_merge",
    "order_bucket_load",
    "rep_peer_groups",
    "review_pack_export",
    "reviewer_workload",
    "sampled_client_files",
    "senior_account_drain",
    "surveillance_case_queue",
    "trade_anomaly_ranking",
    "trade_month_refresh",
    *(name for name in JOBS if name.startswith("stream_")),
]


@pytest.fixture(scope="module")
def counts(spark, empty):
    with started(lambda name: JOBS[name](spark, empty).count(), JOB_NAMES) as futures:
        yield futures


@pytest.mark.parametrize("name", JOB_NAMES)
def test_empty_input_produces_empty_output(counts, name):
    assert counts[name].result() == 0


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "order_reviews.parquet").mkdir()
    assert JOBS["stream_order_state"](spark, tmp_path).count() == 0
