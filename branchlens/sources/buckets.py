"""Trades and order reviews bucketed by ``order_id``, so that a review can join them without a shuffle.

This is the only join between two event tables, and every review repeats it. Each bucket is read by a single task, so
rows that would cause skew are stored in unbucketed files (``APART``): those with a null ``order_id`` and those of a
few skewed orders.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame

from branchlens.functions.sql import to_columns, literal, is_in
from branchlens.sources import schemas
from branchlens.sources.files import FileSystem
from branchlens.sources.footers import ALL_PARTITIONS
from branchlens.sources.saved import SavedTable
from branchlens.sources.tables import DealerTables

BUCKETED, APART = "bucketed", "apart"
BUCKETED_TABLES = ("trades", "order_reviews")


def save_bucketed_tables(
    tables: DealerTables,
    folder: str,
    num_buckets: int,
    skewed_order_ids: Collection[int] = (),
) -> None:
    """Write both tables to a new subdirectory, then commit the load by recording it in the ``contents`` table.

    If a load fails partway, the previous one stays active. The catalog tables are external, so their files outlive
    the catalog.
    """
    folder = FileSystem(tables.spark, folder).full_name(folder)
    load_id = uuid4().hex
    is_bucketable = (
        f"order_id IS NOT NULL AND NOT {is_in('order_id', skewed_order_ids)}"
    )
    for table in BUCKETED_TABLES:
        df = tables.raw(table)
        path = f"{folder}/{load_id}/{table}"
        df.filter(f"NOT ({is_bucketable})").write.parquet(f"{path}/{APART}")
        # Spark uses the same hash for repartitioning and bucketing, so each task writes one complete bucket.
        writer = (
            df.filter(is_bucketable)
            .repartition(num_buckets, "order_id")
            .write.bucketBy(num_buckets, "order_id")
        )
        writer.sortBy("order_id").saveAsTable(
            _catalog_table_name(table, load_id), "parquet", path=f"{path}/{BUCKETED}"
        )
    written_df = tables.spark.read.schema("order_id long").parquet(
        f"{folder}/{load_id}", recursiveFileLookup=True
    )
    path_segment = "split_part(_metadata.file_path, '/', {})".format
    grouped = written_df.groupBy(
        *to_columns(
            f"{path_segment(-3)} AS source_table", f"{path_segment(-2)} AS placement"
        )
    )
    metadata = {
        "load": load_id,
        "buckets": num_buckets,
        "heavy_orders": sorted(skewed_order_ids),
    }
    SavedTable(tables.spark, f"{folder}/contents").replace(
        grouped.agg(*to_columns("count(*) AS row_count")), **metadata
    )


def _catalog_table_name(table: str, load_id: str) -> str:
    return f"{table}_by_order_{load_id}"


class BucketedTables(DealerTables):
    """Reads trades and order reviews from the latest ``save_bucketed_tables`` load in ``folder``.

    All other tables are delegated to ``base_tables``. The bucketed tables are registered in the session's current
    database if they do not exist there yet.
    """

    def __init__(self, base_tables: DealerTables, folder: str) -> None:
        super().__init__(
            base_tables.spark, base_tables.location, base_tables.file_format
        )
        manifest = SavedTable(self.spark, f"{folder}/contents")
        if not manifest.exists:
            raise FileNotFoundError(f"No finished load of buckets at {folder}")
        self._others = base_tables
        self._notes = manifest.notes
        # Qualify the path, since the catalog would resolve a relative one against its warehouse directory.
        self._files = FileSystem(self.spark, folder).full_name(
            f"{folder}/{manifest.notes['load']}"
        )

    def by_order(self) -> list[tuple[DealerTables, bool]]:
        if self._stand_ins.keys() & BUCKETED_TABLES:
            return super().by_order()
        subsets = []
        for placement in (
            (BUCKETED, APART) if self._notes["heavy_orders"] else (BUCKETED,)
        ):
            overrides = {
                table: schemas.normalize_codes(self._placed(table, placement), table)
                for table in BUCKETED_TABLES
            }
            subsets.append((self.replacing(**overrides), placement == BUCKETED))
        return subsets

    def raw(self, table: str, folders: str = ALL_PARTITIONS) -> DataFrame:
        return (
            self.as_stored(table)
            if table in BUCKETED_TABLES
            else self._others.raw(table, folders)
        )

    def as_stored(self, table: str) -> DataFrame:
        if table not in BUCKETED_TABLES:
            return self._others.as_stored(table)
        return self._placed(table, BUCKETED).union(self._placed(table, APART))

    def check(
        self,
        table: str,
        expected_types: Mapping[str, str] | None = None,
        folders: str = ALL_PARTITIONS,
    ) -> None:
        if table not in BUCKETED_TABLES:
            self._others.check(table, expected_types, folders)

    def folders(self, table: str) -> DataFrame | None:
        return None if table in BUCKETED_TABLES else self._others.folders(table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        return self._others.stream(table, files_per_batch)

    def check_arrivals(self) -> None:
        self._others.check_arrivals()

    def _placed(self, table: str, placement: str) -> DataFrame:
        path = f"{self._files}/{table}/{placement}"
        catalog_table = _catalog_table_name(table, self._notes["load"])
        if placement == APART:
            return self.spark.read.schema(schemas.to_ddl(table)).parquet(path)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {catalog_table} ({schemas.to_ddl(table)}) USING parquet
            CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self._notes["buckets"]} BUCKETS
            LOCATION {literal(path)}"""
        )
        return self.spark.table(catalog_table)
