"""Test that a small incremental load into a large table writes few rows and matches a full rebuild."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from branchlens import SavedTable
from branchlens.catalog import JOBS
from branchlens.sources import revisions
from branchlens.sources.saved import Split
from branchlens.statements import statement
from tests.support import (
    assert_same_rows,
    to_multiset,
    append_source_file,
    connect_duckdb,
    started,
    write_tables,
)

INCREMENTAL_JOBS = [
    "kyc_field_history",
    "stream_kyc_edit_sessions",
    "stream_order_state",
    "stream_overdue_reviews",
]


def count_rows_written(output):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(output).rglob("*.parquet")
    )


@pytest.fixture(scope="module")
def second_deliveries(spark, sample_tables, tmp_path_factory):
    table_names = ("audit_log", "order_reviews", "trades")
    initial_batch = {
        name: pq.read_table(f"{sample_tables}/{name}.parquet").to_pylist()
        for name in table_names
    }
    edits, reviews, trades = (
        rows[:: len(rows) // 8] for rows in initial_batch.values()
    )
    timestamped_edits = [row for row in edits if row["changed_at"]]
    late_batch = {
        "audit_log": [
            row | {"changed_at": row["changed_at"] - timedelta(minutes=9)}
            for row in timestamped_edits
        ],
        "order_reviews": [
            row | {"snapshot_id": 10**9, "tier1_date": row["order_trade_date"]}
            for row in reviews
        ],
        "trades": [
            row | {"trade_id": -row["trade_id"], "order_id": -row["trade_id"]}
            for row in trades
        ],
    }

    def run_job(name):
        job_dir = tmp_path_factory.mktemp(name)
        row_counts = []
        for batch in (initial_batch, late_batch):
            for table, rows in batch.items():
                append_source_file(job_dir / "source", table, rows)
            result_df = JOBS[name](spark, job_dir / "source", output=job_dir / "output")
            row_counts.append(count_rows_written(job_dir / "output"))
        return job_dir / "source", result_df, row_counts

    with started(run_job, INCREMENTAL_JOBS) as futures:
        yield futures


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_sparse_updates_have_low_write_amplification(second_deliveries, name):
    source, result_df, (initial_count, total_count) = second_deliveries[name].result()
    assert 0 < total_count - initial_count < initial_count / 100
    assert_same_rows(
        result_df, connect_duckdb(write_tables(source, {})).sql(statement(name))
    )


def test_revisions_are_compacted_when_read_cost_doubles(spark, output, monkeypatch):
    def get_max_per_id(df):
        return df.groupBy("id").max("n").toDF("id", "n")

    monkeypatch.setattr(revisions, "_SPARE_FOLDERS", 0)
    table = SavedTable(spark, output, Split.by_id("id"))
    entry_counts = []
    for step in range(6):
        revisions.upsert_delivery(
            table,
            spark.range(1 if step else 3).selectExpr("id", f"{step} AS n"),
            ["id"],
            get_max_per_id,
        )
        assert to_multiset(SavedTable(spark, output).read()) == {
            (0, step): 1,
            (1, 0): 1,
            (2, 0): 1,
        }
        entry_counts.append(table.entries().count())
    assert entry_counts[:3] == [3, 5, 7] and 3 in entry_counts[3:]
