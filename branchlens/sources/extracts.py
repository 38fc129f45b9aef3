"""Read and write CSV extracts of a back-office table.

An extract has a header and one record per line, so that large files are splittable. Null is written as ``\\N`` to
distinguish it from an empty string. Characters that would break either rule can be percent-encoded if both the writer
and the reader enable it; otherwise percent signs are treated literally.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import literal
from branchlens.sources import schemas
from branchlens.sources.streams import create_file_stream_reader

CORRUPT_RECORD_COLUMN = "unreadable_line"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_PERCENT_ENCODINGS = [("%", "%25"), ("\\", "%5C"), ("\n", "%0A"), ("\r", "%0D")]


def write_extract(
    df: DataFrame, table: str, extract_dir: str, percent_encoded: bool = False
) -> None:
    """Append ``df`` to a table's extract directory as CSV files."""
    encoded_df = df.selectExpr(
        *_build_replace_exprs(table, _PERCENT_ENCODINGS if percent_encoded else [])
    )
    encoded_df.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT).csv(
        extract_dir, mode="append"
    )


def read_extract_stream(
    spark: SparkSession, table: str, extract_dir: str, percent_encoded: bool = False
) -> DataFrame:
    """Return a streaming DataFrame of the extracts that arrive in a directory.

    A line that does not match the declared schema is preserved in ``unreadable_line``. A mismatched header fails the
    stream, since every record in that file could be parsed incorrectly.
    """
    reader = create_file_stream_reader(spark).options(**_CSV_OPTIONS)
    raw_df = reader.csv(
        extract_dir,
        f"{schemas.to_ddl(table)}, {CORRUPT_RECORD_COLUMN} string",
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    decodings = [
        (encoded, plain)
        for plain, encoded in reversed(_PERCENT_ENCODINGS)
        if percent_encoded
    ]
    return raw_df.selectExpr(
        *_build_replace_exprs(table, decodings), CORRUPT_RECORD_COLUMN
    )


def _build_replace_exprs(
    table: str, replacements: list[tuple[str, str]]
) -> Iterable[str]:
    for name, dtype in schemas.get_spark_types(table).items():
        expr = name
        for old, new in replacements if dtype == schemas.TEXT else ():
            expr = f"replace({expr}, {literal(old)}, {literal(new)})"
        yield f"{expr} AS {name}"
