"""Tests for partition pruning on sources partitioned by year, month or day."""

import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from branchlens import DealerTables, Period
from branchlens.catalog import JOBS
from branchlens.operators.balances import get_latest_balances
from branchlens.plans.loads.layouts import copy_partitioned_by_month
from branchlens.sources.normalized import NormalizedTables
from branchlens.sources.schemas import SchemaMismatch
from branchlens.sources.tables import CatalogTables
from branchlens.statements import statement
from tests.support import (
    assert_same_rows,
    ts,
    to_multiset,
    append_source_file,
    connect_duckdb,
    get_physical_plan,
    started,
)

PERIOD = Period(ts("2025-12-31 12:00"), ts("2026-03-01"))
REVIEW_JOBS = [
    "trade_sample",
    "trade_blotter",
    "kyc_change_sample",
    "leveraged_plans",
    "senior_account_drain",
]


def corrupt_files(directories):
    """Deliberately corrupt every Parquet file in the directories so that reading one fails the test."""
    files = [file for directory in directories for file in directory.rglob("*.parquet")]
    assert files
    for file in files:
        file.write_bytes(b"not to be opened")


@pytest.fixture(scope="module")
def monthly(spark, sample_tables, tmp_path_factory):
    source_dir = Path(
        copy_partitioned_by_month(
            DealerTables(spark, sample_tables), str(tmp_path_factory.mktemp("monthly"))
        ).location
    )
    required_pattern = "(trade_month=2025-1.|(trade|entry|change)_month=2026-0.|balance_month=(2025-12|2026-10))-01"
    corrupt_files(
        partition
        for partition in source_dir.glob("*/*=*")
        if not re.fullmatch(required_pattern, partition.name)
    )
    return source_dir


def test_review_jobs_read_only_required_month_partitions(spark, sample_tables, monthly):
    with started(
        lambda name: to_multiset(JOBS[name](spark, monthly)), REVIEW_JOBS
    ) as futures:
        for name, future in futures.items():
            assert future.result() == to_multiset(
                connect_duckdb(sample_tables).sql(statement(name))
            ), name
    with pytest.raises(SchemaMismatch, match="it cannot be read"):
        DealerTables(spark, monthly)["plan_balances"]


def test_period_is_pushed_down_as_partition_filter_for_file_catalog_and_normalized_sources(
    spark, sample_tables, monthly
):
    file_tables = DealerTables(spark, monthly)
    expected_df = DealerTables(spark, sample_tables).during("trades", PERIOD)
    spark.sql("CREATE DATABASE monthly")
    schema_ddl = f"{expected_df.schema.toDDL()}, trade_month date"
    spark.sql(
        f"CREATE TABLE monthly.trades ({schema_ddl}) PARTITIONED BY (trade_month) LOCATION '{file_tables.path('trades')}'"
    )
    spark.catalog.recoverPartitions("monthly.trades")
    for tables in (
        file_tables,
        CatalogTables(spark, "monthly"),
        NormalizedTables(CatalogTables(spark, "monthly")),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*trade_month",
            get_physical_plan(tables.during("trades", PERIOD)),
        )
        assert_same_rows(tables.during("trades", PERIOD), expected_df)


@pytest.mark.parametrize(
    ("labels", "opened"),
    [
        ({"trade_year": "yyyy"}, 2),
        ({"trade_month": "yyyy-MM"}, 2),
        ({"trade_year": "yyyy", "trade_month": "M", "trade_day": "dd"}, 2),
        (
            {
                "region": "'east'",
                "trade_month": "yyyy-MM-01",
                "trade_day": "yyyy-MM-dd",
            },
            2,
        ),
        ({"trade_month": "yyyyMM"}, 5),
        ({"entry_month": "'1999-01'"}, 2),
    ],
    ids=["years", "months", "nested", "whole", "odd names", "another date"],
)
def test_each_partition_scheme_returns_all_rows_in_period(
    spark, tmp_path, labels, opened
):
    microsecond = timedelta(microseconds=1)
    boundaries = (
        PERIOD.start - microsecond,
        PERIOD.start,
        PERIOD.end - microsecond,
        PERIOD.end,
    )
    timestamps = [ts("2024-06-06"), *boundaries, ts("2027-01-01"), None]
    append_source_file(
        tmp_path / "flat",
        "trades",
        [
            {"trade_id": trade_id, "trade_date": timestamp}
            for trade_id, timestamp in enumerate(timestamps)
        ],
    )
    partition_exprs = (
        f'date_format(date(trade_date), "{pattern}") AS {column}'
        for column, pattern in labels.items()
    )
    trades_df = DealerTables(spark, tmp_path / "flat").raw("trades")
    trades_df.selectExpr("*", *partition_exprs).write.parquet(
        f"{tmp_path}/trades.parquet", partitionBy=list(labels)
    )
    tables = DealerTables(spark, tmp_path)
    assert_same_rows(tables.raw("trades"), trades_df)

    period_df = tables.during("trades", PERIOD).select("trade_id")
    assert sorted(trade_id for (trade_id,) in period_df.collect()) == [2, 3]
    scan = period_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == opened


def test_get_latest_balances_skips_older_partitions(spark, tmp_path):
    days = [date(2025, 9, 30), date(2025, 12, 31), date(2026, 1, 1), date(2026, 9, 30)]
    append_source_file(
        tmp_path / "flat",
        "plan_balances",
        [{"plan_id": plan_id, "balance_date": day} for plan_id, day in enumerate(days)],
    )
    balances_df = DealerTables(spark, tmp_path / "flat").raw("plan_balances")
    table_dir = tmp_path / "plan_balances.parquet"
    balances_df.write.parquet(str(table_dir), partitionBy="balance_date")
    balances_df.drop("balance_date").limit(0).write.parquet(
        f"{table_dir}/balance_date=2026-10-31"
    )
    corrupt_files(table_dir / f"balance_date={day}" for day in days[::2])

    tables = DealerTables(spark, tmp_path)
    assert list(
        to_multiset(get_latest_balances(tables).select("plan_id", "balance_date"))
    ) == [(3, days[3])]
    assert list(
        to_multiset(
            get_latest_balances(tables, before=date(2026, 1, 1)).select("plan_id")
        )
    ) == [(1,)]
