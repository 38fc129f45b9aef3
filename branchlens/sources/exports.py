"""Export results for use in other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV uses spreadsheet-compatible quoting and preserves leading and trailing whitespace.
_WRITE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "orc": {},
    "parquet": {},
}
EXPORT_FORMATS = tuple(_WRITE_OPTIONS)


def export_result(df: DataFrame, output_dir: str, file_format: str = "csv") -> None:
    """Write a result to a new directory. Fails rather than overwriting if the directory already exists."""
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"Cannot export as {file_format!r}; choose one of {', '.join(EXPORT_FORMATS)}."
        )
    df.write.save(output_dir, file_format, **_WRITE_OPTIONS[file_format])
