"""Per-file schema validation and statistics based on file footers.

Spark infers a table's schema from one file, or takes it from the caller, and returns nulls for columns missing from
other files. This module instead reads every footer in Spark tasks. Files with identical footer schemas share a
*layout*. There are few distinct layouts, and Spark infers the schema of one sample file from each.

The tasks use Arrow. A file that Arrow cannot open (corrupt, in another format, or on a file system that only Spark
supports) is treated as its own layout, so it is still validated, just more slowly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from branchlens.functions.sql import to_columns
from branchlens.sources.schemas import SchemaMismatch, find_schema_errors

ALL_PARTITIONS = "TRUE"

_FOOTER_SCHEMA = (
    "file string, layout string, row_count long, null_counts map<string, long>"
)

# Up to this many files, opening each one directly is faster than distributing them to Python workers.
_SMALL_FILE_COUNT = 8
_LAYOUTS_AT_ONCE, _FAULTS_SHOWN = 16, 10


@dataclass(frozen=True)
class Layout:
    """A group of files with the same schema. ``example`` is the first file; ``schema`` is None if it is unreadable."""

    name: str
    example: str
    files: int
    schema: StructType | None

    @property
    def types(self) -> dict[str, str]:
        return {
            field.name.lower(): field.dataType.simpleString()
            for field in self.schema or ()
        }


def list_files(spark: SparkSession, path: str, any_depth: bool = False) -> DataFrame:
    """List each ``file`` of a table with its Hive-style partition columns, without opening any files.

    With ``any_depth``, directories of any name are searched recursively and no partition columns are inferred.
    """
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=any_depth)
    return listing_df.drop("modificationTime", "length", "content").withColumnRenamed(
        "path", "file"
    )


def read_files(
    spark: SparkSession,
    files: Sequence[str],
    file_format: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read exactly the given files, escaping characters that Spark would interpret as glob patterns."""
    return spark.read.load(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files],
        file_format,
        schema,
    )


def read_footers(files: DataFrame) -> DataFrame:
    """Return each ``file`` with its ``layout``, plus ``row_count`` and ``null_counts`` where fully available."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FOOTER_SCHEMA))

    def get_null_counts(footer: pq.FileMetaData) -> dict[str, int] | None:
        row_groups = list(map(footer.row_group, range(footer.num_row_groups)))
        null_counts = {}
        for index, column in enumerate(
            map(footer.schema.column, range(footer.num_columns))
        ):
            statistics = [
                row_group.column(index).statistics for row_group in row_groups
            ]
            # For arrays and structs, the statistics count null leaf values rather than null rows.
            is_flat = column.path == column.name and not column.max_repetition_level
            if not is_flat or not all(
                stats is not None and stats.has_null_count for stats in statistics
            ):
                return None
            null_counts[column.name.lower()] = sum(
                stats.null_count for stats in statistics
            )
        return null_counts

    def read_footer(file: str) -> dict:
        try:
            footer = pq.read_metadata(re.sub("^s3a:", "s3:", quote(file, safe=":/@")))
        except (OSError, pa.ArrowException):
            return {"file": file, "layout": file}
        # The Spark schema in the footer metadata, if present, takes precedence over the Parquet types.
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata", b""
        )
        schema_hash = sha256(
            str(footer.schema).partition("\n")[2].encode() + spark_schema
        ).hexdigest()
        return {
            "file": file,
            "layout": schema_hash,
            "row_count": footer.num_rows,
            "null_counts": get_null_counts(footer),
        }

    def read_footer_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(read_footer, batch["file"].to_pylist())), arrow_schema
            )

    # Spark would size the partitions by file size, but only the footers are read.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.select("file")
        .coalesce(num_partitions)
        .mapInArrow(read_footer_batches, _FOOTER_SCHEMA)
    )


def get_distinct_layouts(footers_df: DataFrame, file_format: str) -> list[Layout]:
    """Return the distinct layouts in ``footers_df``, sorted by the path of each one's first file."""
    groups = (
        footers_df.groupBy("layout").agg(*to_columns("min(file)", "count(*)")).collect()
    )
    return _opened(footers_df.sparkSession, groups, file_format)


def _opened(
    spark: SparkSession, groups: Sequence[tuple[str, str, int]], file_format: str
) -> list[Layout]:
    def infer_layout(group: tuple[str, str, int]) -> Layout:
        try:
            return Layout(*group, read_files(spark, [group[1]], file_format).schema)
        except (PySparkException, Py4JJavaError):
            return Layout(*group, None)

    with ThreadPoolExecutor(_LAYOUTS_AT_ONCE) as executor:
        return sorted(
            executor.map(infer_layout, groups), key=lambda layout: layout.example
        )


def validate_file_schemas(
    spark: SparkSession,
    path: str,
    file_format: str,
    declared: Mapping[str, str],
    folders: str = ALL_PARTITIONS,
) -> None:
    """Raise ``SchemaMismatch``, naming the files, if any lacks a ``declared`` column or has the wrong type for it.

    ``folders`` is a SQL partition filter. Partition columns need not be stored in the files. Extra columns and column
    order are ignored.
    """
    files_df = list_files(spark, path).where(folders)
    expected_types = {
        name: dtype
        for name, dtype in declared.items()
        if name not in map(str.lower, files_df.columns[1:])
    }
    validate_listed_files(files_df, path, file_format, expected_types)


def list_input_files(df: DataFrame) -> DataFrame:
    """List each input ``file`` of a catalog table's DataFrame, regardless of where its partitions are located."""
    return df.sparkSession.createDataFrame(
        pa.table({"file": pa.array(map(unquote, df.inputFiles()), pa.string())})
    )


def validate_listed_files(
    files: DataFrame, table: str, file_format: str, expected_types: Mapping[str, str]
) -> None:
    """Raise ``SchemaMismatch`` unless each listed ``file`` has every expected column with the expected type."""
    sample_files = [
        file for (file,) in files.select("file").take(_SMALL_FILE_COUNT + 1)
    ]
    if len(sample_files) <= _SMALL_FILE_COUNT:
        layouts = _opened(
            files.sparkSession, [(file, file, 1) for file in sample_files], file_format
        )
    else:
        layouts = get_distinct_layouts(read_footers(files), file_format)

    errors = []
    for layout in layouts:
        if layout_errors := (
            ["it cannot be read"]
            if layout.schema is None
            else find_schema_errors(layout.types, expected_types)
        ):
            count_suffix = f" and {layout.files - 1} more" if layout.files > 1 else ""
            errors.append(f"{layout.example}{count_suffix}: {'; '.join(layout_errors)}")
    if errors:
        raise SchemaMismatch(
            "\n  ".join(
                [f"{table} does not fit its declared schema.", *errors[:_FAULTS_SHOWN]]
            )
        )
