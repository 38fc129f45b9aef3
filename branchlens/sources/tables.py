"""Access to a dealer's back-office tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from copy import copy
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from branchlens.functions.sql import literal
from branchlens.period import Period
from branchlens.sources import schemas
from branchlens.sources.files import FileSystem
from branchlens.sources.folders import DatePartitioning
from branchlens.sources.footers import (
    ALL_PARTITIONS,
    validate_file_schemas,
    validate_listed_files,
    list_input_files,
    list_files,
)
from branchlens.sources.sizes import estimate_input_bytes
from branchlens.sources.streams import create_file_stream_reader

# Formats with no embedded schema to validate.
_TEXT_FORMATS = ("csv", "json")

# Formats in which a catalog table is a plain set of files, with no schema enforcement.
_COLUMNAR_FORMATS = ("parquet", "orc")

# Successful schema checks, as (table path, size at the time, partition filter, expected column types).
_schema_check_cache: set[tuple[str, int, str, str]] = set()


class DealerTables:
    """Reader for the tables in one folder, each a file or folder named ``<table>.<file_format>``.

    ``tables["trades"]`` reads a table with its declared schema and normalized codes. It raises ``SchemaMismatch`` if
    any file is missing a column or stores it as a different type, since that column would read as nulls.
    A table's file listing is cached when the table is first opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | PathLike,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.file_format = file_format
        self._stand_ins: dict[str, DataFrame] = {}
        self._followed: set[str] = set()
        self._listed: dict[str, DataFrame] = {}
        self._opened: dict[tuple[str, str], DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        return (
            self._stand_ins[table]
            if table in self._stand_ins
            else self._in_folders(table, ALL_PARTITIONS)
        )

    def during(
        self, table: str, period: Period, date_column: str | None = None
    ) -> DataFrame:
        """Return the rows within ``period``, filtering on ``date_column`` or the table's default date column.

        If the table is partitioned by that date, other partitions are pruned and neither validated nor read.
        """
        date_column = date_column or schemas.DATE_COLUMN_BY_TABLE[table]
        partitioning = self._date_folders(table, date_column)
        df = (
            self._in_folders(table, partitioning.overlapping(period))
            if partitioning
            else self[table]
        )
        return df.filter(period.contains(date_column))

    def newest_first(self, table: str, before: date = date.max) -> Iterator[DataFrame]:
        """Yield the table's date partitions that start earlier than ``before``, newest first.

        If there are no such partitions, yield the whole table, so there is always at least one DataFrame.
        """
        partitioning, start_dates = (
            self._date_folders(table, schemas.DATE_COLUMN_BY_TABLE[table]),
            [],
        )
        if partitioning:
            date_partitions_df = self.folders(table).filter(partitioning.holds_dates)
            start_dates = [
                day
                for (day,) in date_partitions_df.selectExpr(partitioning.first_day)
                .distinct()
                .collect()
            ]
        if None in start_dates or not any(day < before for day in start_dates):
            yield self[table]
            return
        for day in sorted((day for day in start_dates if day < before), reverse=True):
            yield self._in_folders(table, f"{partitioning.first_day} = {literal(day)}")

    def by_order(self) -> list[tuple[DealerTables, bool]]:
        """Return these tables as shards of complete orders, each with a flag for whether its tables are co-bucketed."""
        return [(self, False)]

    def replacing(self, **overrides: DataFrame) -> DealerTables:
        """Return a copy in which the given DataFrames override the tables of the same name."""
        tables = copy(self)
        tables._stand_ins = self._stand_ins | overrides
        return tables

    def reopened(self) -> DealerTables:
        """Return a copy with the cached file listings cleared, so that it reads the current files."""
        tables = copy(self)
        tables._listed, tables._opened = {}, {}
        return tables

    def raw(self, table: str, folders: str = ALL_PARTITIONS) -> DataFrame:
        """Read a table without normalizing its values, optionally applying the partition filter ``folders``."""
        self.check(table, folders=folders)
        df = self._list(table)
        expected_columns = list(schemas.TABLE_SCHEMAS[table])
        return (
            df
            if df.columns == expected_columns
            else df.filter(folders).select(*expected_columns)
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with normalized codes."""
        return schemas.normalize_codes(
            self._raw_stream(
                table, create_file_stream_reader(self.spark, files_per_batch)
            ),
            table,
        )

    def check(
        self,
        table: str,
        expected_types: Mapping[str, str] | None = None,
        folders: str = ALL_PARTITIONS,
    ) -> None:
        """Validate every file against the expected schema. A passed check is cached until the table's size changes."""
        df = self.as_stored(table) if expected_types else self._list(table)
        expected_types = expected_types or schemas.get_spark_types(table)
        size_bytes = estimate_input_bytes(df)
        cache_key = self.path(table), size_bytes, folders, str(expected_types)
        if (
            size_bytes
            and cache_key not in _schema_check_cache
            and self.file_format not in _TEXT_FORMATS
        ):
            validate_file_schemas(
                self.spark, self.path(table), self.file_format, expected_types, folders
            )
            _schema_check_cache.add(cache_key)

    def check_arrivals(self) -> None:
        """Revalidate the schemas of the streamed tables, including newly arrived files."""
        for table in self._followed:
            self.reopened().check(table)

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with its stored schema instead of the declared one."""
        return self.spark.read.load(self.path(table), self.file_format)

    def folders(self, table: str) -> DataFrame | None:
        """Return a table's ``key=value`` partition values without opening any file, or None if it is unpartitioned."""
        if self._list(table).columns == list(schemas.TABLE_SCHEMAS[table]):
            return None
        return list_files(self.spark, self.path(table)).drop("file")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}.{self.file_format}"

    def _list(self, table: str) -> DataFrame:
        if table not in self._listed:
            self._listed[table] = self.spark.read.load(
                self.path(table), self.file_format, schemas.to_ddl(table)
            )
        return self._listed[table]

    def _in_folders(self, table: str, folders: str) -> DataFrame:
        if (table, folders) not in self._opened:
            self._opened[table, folders] = schemas.normalize_codes(
                self.raw(table, folders), table
            )
        return self._opened[table, folders]

    def _date_folders(self, table: str, date_column: str) -> DatePartitioning | None:
        partitions_df = None if table in self._stand_ins else self.folders(table)
        return (
            None
            if partitions_df is None
            else DatePartitioning.among(partitions_df.columns, date_column)
        )

    def _raw_stream(self, table: str, reader: DataStreamReader) -> DataFrame:
        refreshed_tables = self.reopened()
        path = self.path(table)
        refreshed_tables.check(table)
        self._followed.add(table)
        if FileSystem(self.spark, path).is_file(path):
            # A file stream requires a directory or a glob, so match a single file with a glob.
            path = f"{self.location}/{{{table}}}.{self.file_format}"
        return reader.load(path, self.file_format, refreshed_tables._list(table).schema)


class CatalogTables(DealerTables):
    """Reader for the dealer's tables in a catalog database, cast to the declared types.

    Partition columns come from the catalog. Each file of a plain Parquet or ORC table must contain the columns being
    read, with the catalog's types. The files behind views and other table formats are not validated.
    """

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark, database)

    def raw(self, table: str, folders: str = ALL_PARTITIONS) -> DataFrame:
        self._check_files(table, schemas.TABLE_SCHEMAS[table], folders)
        return schemas.cast_to_schema(self.as_stored(table).filter(folders), table)

    def check(
        self,
        table: str,
        expected_types: Mapping[str, str] | None = None,
        folders: str = ALL_PARTITIONS,
    ) -> None:
        schemas.validate_schema(self.as_stored(table), table, expected_types)
        self._check_files(
            table, expected_types or schemas.TABLE_SCHEMAS[table], folders
        )

    def check_arrivals(self) -> None:
        for table in self._followed:
            self.spark.catalog.refreshTable(self.path(table))
            self._check_files(table, schemas.TABLE_SCHEMAS[table], ALL_PARTITIONS)

    def as_stored(self, table: str) -> DataFrame:
        return self.spark.table(self.path(table))

    def folders(self, table: str) -> DataFrame | None:
        partition_columns = self._partition_columns(table)
        return (
            self.as_stored(table).select(*partition_columns)
            if partition_columns
            else None
        )

    def path(self, table: str) -> str:
        return f"{self.location}.{table}"

    def _partition_columns(self, table: str) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.path(table))
            if column.isPartition
        ]

    def _check_files(self, table: str, columns: Collection[str], folders: str) -> None:
        table_metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.path(table)}"
        ).collect()
        file_format = (
            {name: value for name, value, _ in table_metadata}
            .get("Provider", "")
            .lower()
        )
        if file_format in _COLUMNAR_FORMATS:
            df = self.as_stored(table)
            data_columns = {*columns} - {
                *map(str.lower, self._partition_columns(table))
            }
            catalog_types = {
                name.lower(): dtype
                for name, dtype in df.dtypes
                if name.lower() in data_columns
            }
            validate_listed_files(
                list_input_files(df.filter(folders)),
                self.path(table),
                file_format,
                catalog_types,
            )

    def _raw_stream(self, table: str, reader: DataStreamReader) -> DataFrame:
        self._followed.add(table)
        self.check_arrivals()
        return schemas.cast_to_schema(reader.table(self.path(table)), table)


Source = str | PathLike | DealerTables


def open_tables(spark: SparkSession, source: Source) -> DealerTables:
    """Open ``source`` as a folder of Parquet tables, or return it unchanged if it is already a ``DealerTables``."""
    return source if isinstance(source, DealerTables) else DealerTables(spark, source)
