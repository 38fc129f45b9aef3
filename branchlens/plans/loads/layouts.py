"""Partitioned and bucketed copies of the source tables, so that reviews scan and shuffle less data."""

from __future__ import annotations

from datetime import datetime
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, literal
from branchlens.functions.values import trunc_to_month
from branchlens.operators.balances import get_latest_balances
from branchlens.operators.joins import union_all
from branchlens.operators.skew import find_hot_keys
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.parallel import run_in_parallel
from branchlens.plans.review import Request
from branchlens.plans.stages import approved_trades
from branchlens.sources.buckets import (
    BUCKETED_TABLES,
    BucketedTables,
    save_bucketed_tables,
)
from branchlens.sources.folders import PARTITION_PREFIXES
from branchlens.sources.schemas import DATE_COLUMN_BY_TABLE, TABLE_SCHEMAS
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import DealerTables, Source, open_tables


def copy_partitioned_by_month(tables: DealerTables, folder: str) -> DealerTables:
    """Copy all tables to a new folder, partitioning those with a date column by month. Never overwrites data."""

    def write_table(table: str) -> None:
        df, partition_columns = tables.raw(table), []
        if date_column := DATE_COLUMN_BY_TABLE.get(table):
            partition_columns = [f"{PARTITION_PREFIXES[date_column]}_month"]
            df = df.selectExpr(
                "*", f"{trunc_to_month(date_column)} AS {partition_columns[0]}"
            ).hint("rebalance", *partition_columns)
        df.write.parquet(target.path(table), partitionBy=partition_columns)

    target = DealerTables(tables.spark, folder)
    run_in_parallel(tables.spark, write_table, TABLE_SCHEMAS)
    return target


def monthly_source_copy(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Copy the source partitioned by month, so that reviews of the copy can prune partitions outside their period.

    The copy is written to ``<output>/monthly_source``. Returns row counts per table and month for the data that a
    review at ``as_of`` reads from it: the year to date, or the latest balance date for plan balances.
    """
    tables = copy_partitioned_by_month(
        open_tables(spark, source),
        f"{resolve_output_folder(spark, output)}/monthly_source",
    )

    def read_table(table: str) -> DataFrame:
        df = (
            get_latest_balances(tables)
            if table == "plan_balances"
            else tables.during(table, Period.year_to_date(as_of))
        )
        return df.selectExpr(
            f"{literal(table)} AS source_table",
            f"{trunc_to_month(DATE_COLUMN_BY_TABLE[table])} AS month",
        )

    return (
        union_all(*map(read_table, DATE_COLUMN_BY_TABLE))
        .groupBy("source_table", "month")
        .agg(*to_columns("count(*) AS row_count"))
    )


def bucket_by_order(
    tables: DealerTables, folder: str, buckets: int | None = None
) -> BucketedTables:
    """Save the trades and order reviews bucketed by ``order_id``, by default with one bucket per shuffle partition.

    Hot orders, which would each fill half a bucket of either table, are stored separately.
    """
    buckets = buckets or int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    min_share = 1 / (2 * buckets)
    hot_orders = {
        order
        for table in BUCKETED_TABLES
        for order in find_hot_keys(tables[table], ["order_id"], min_share)["order_id"]
    }
    save_bucketed_tables(tables, folder, buckets, hot_orders)
    return BucketedTables(tables, folder)


def order_bucket_load(
    spark: SparkSession,
    source: Source,
    *,
    buckets: int | None = None,
    output: str | None = None,
    **request: Unpack[Request],
) -> DataFrame:
    """Bucket trades and order reviews identically by ``order_id``, so that later reviews join them without a shuffle.

    They are written to ``<output>/order_buckets``, and a rerun replaces them atomically. Returns the approved trades of
    the requested review, read from the bucketed tables.
    """
    folder = f"{resolve_output_folder(spark, output)}/order_buckets"
    return approved_trades(
        spark, bucket_by_order(open_tables(spark, source), folder, buckets), **request
    )
