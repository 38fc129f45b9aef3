"""Detect schema drift between delivered files and their table's declared schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import (
    to_columns,
    create_inline_table,
    literal,
    map_codes,
    is_in,
)
from branchlens.operators.joins import join_lookup, union_all
from branchlens.sources import schemas
from branchlens.sources.files import FileSystem
from branchlens.sources.footers import (
    Layout,
    get_distinct_layouts,
    list_files,
    read_files,
    read_footers,
)
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import Source, open_tables

# Ordered by increasing severity. A delivery with any of the last three is rejected.
FINDINGS = OK, EXTRA, RETYPED, MISSING, UNREADABLE = (
    "OK",
    "EXTRA",
    "RETYPED",
    "MISSING",
    "UNREADABLE",
)

_FINDING_COLUMNS = ("layout", "column_name", "declared_type", "found_type", "finding")


def detect_file_drift(
    spark: SparkSession,
    folder: str,
    declared_types: Mapping[str, str],
    file_format: str = "parquet",
) -> DataFrame:
    """Return one row per ``file`` under a folder and ``column_name`` in ``declared_types`` or in the file.

    Each row has the ``finding``, the declared and actual types, the file's ``row_count`` and the column's non-null
    count (``filled``). Files in the same subfolder form one ``delivery``; a top-level file is its own delivery.
    A ``key=value`` partition directory counts as a column of that name.
    """
    footers = stage(read_footers(list_files(spark, folder, any_depth=True)), "footers")
    layouts = get_distinct_layouts(footers, file_format)
    findings = [
        (
            layout.name,
            column,
            declared_types.get(column),
            layout.types.get(column),
            _classify_column_drift(layout, column, declared_types),
        )
        for layout in layouts
        for column in {**declared_types, **layout.types}
    ]
    # An inline table cannot be empty, so add a placeholder row that matches no layout.
    findings = create_inline_table(
        spark, [*findings, [""] * len(_FINDING_COLUMNS)], *_FINDING_COLUMNS
    )
    relative_path = (
        f"substr(file, {len(FileSystem(spark, folder).full_name(folder)) + 2})"
    )
    delivery = f"coalesce(nullif(regexp_replace({relative_path}, '/[^/]*$', ''), ''), substring_index(file, '/', -1))"
    partition_prefix = "'/' || column_name || '='"
    return (
        join_lookup(
            _fill_missing_counts(footers, layouts, file_format), findings, "layout"
        )
        .selectExpr(
            "*",
            f"finding = '{MISSING}' AND contains('/' || lower({relative_path}), {partition_prefix}) AS is_label",
        )
        .selectExpr(
            f"{delivery} AS delivery",
            "file",
            "column_name",
            f"IF(is_label, '{OK}', finding) AS finding",
            "declared_type",
            "IF(is_label, declared_type, found_type) AS found_type",
            "row_count",
            f"""CASE
                WHEN NOT is_label THEN row_count - null_counts[column_name]
                WHEN NOT contains(file, {partition_prefix} || '__HIVE_DEFAULT_PARTITION__') THEN row_count
            END AS filled""",
        )
    )


def _classify_column_drift(
    layout: Layout, column: str, declared_types: Mapping[str, str]
) -> str:
    if layout.schema is None:
        return UNREADABLE
    if column not in layout.types:
        return MISSING
    if column not in declared_types:
        return EXTRA
    return OK if layout.types[column] == declared_types[column] else RETYPED


def _fill_missing_counts(
    footers: DataFrame, layouts: Sequence[Layout], file_format: str
) -> DataFrame:
    """Compute row and null counts for files whose footers lack statistics. No other files are scanned."""
    schema_by_layout = {layout.name: layout.schema for layout in layouts}
    files_by_schema = defaultdict(list)
    # Spark's reader needs the paths as a list; it is no larger than Spark's own file listing of the folder.
    for layout, file in (
        footers.filter("null_counts IS NULL").select("layout", "file").collect()
    ):
        if schema_by_layout[layout]:
            files_by_schema[schema_by_layout[layout]].append(file)
    if not files_by_schema:
        return footers
    scans = (
        read_files(footers.sparkSession, files, file_format, schema)
        for schema, files in files_by_schema.items()
    )
    return footers.join(
        union_all(*map(_count_rows_and_nulls_per_file, scans)), "file", "left"
    ).selectExpr(
        "file",
        "layout",
        "coalesce(row_count, counted_rows, 0) AS row_count",
        "coalesce(null_counts, counted_nulls) AS null_counts",
    )


def _count_rows_and_nulls_per_file(rows: DataFrame) -> DataFrame:
    null_count_exprs = (
        f"{literal(name.lower())}, count_if(`{name.replace('`', '``')}` IS NULL)"
        for name in rows.columns
    )
    by_file = rows.groupBy(
        *to_columns("url_decode(replace(_metadata.file_path, '+', '%2B')) AS file")
    )
    return by_file.agg(
        *to_columns(
            "count(*) AS counted_rows",
            f"map({', '.join(null_count_exprs)}) AS counted_nulls",
        )
    )


def summarize_delivery_drift(file_findings: DataFrame) -> DataFrame:
    """Aggregate ``detect_file_drift`` output to the worst finding per delivery and column, with an ``accepted`` flag.

    A column present in only some of a delivery's files counts as null in the others, unless it is declared, in which
    case it is reported as missing.
    """
    severity = f"array_position(array({', '.join(map(literal, FINDINGS))}), finding)"
    column_stats = file_findings.groupBy("delivery", "column_name").agg(
        *to_columns(
            f"min_by(struct(finding, file, declared_type, found_type), struct(-{severity}, file)) AS worst",
            "coalesce(sum(row_count), 0) AS seen",
            "coalesce(sum(filled), 0) AS filled",
        )
    )
    message_templates = {
        OK: "Stored as declared.",
        EXTRA: "Not declared, and stored as %3$s in %1$s.",
        RETYPED: "Declared as %2$s, but stored as %3$s in %1$s.",
        MISSING: "Declared as %2$s, but absent from %1$s.",
        UNREADABLE: "The file %1$s cannot be read.",
    }
    delivery_window = "OVER (PARTITION BY delivery)"
    return column_stats.selectExpr(
        "*", "worst.*", f"max(seen) {delivery_window} AS row_count"
    ).selectExpr(
        "delivery",
        "column_name",
        "finding",
        "row_count",
        f"IF({is_in('finding', [MISSING, UNREADABLE])}, NULL, row_count - filled) AS null_count",
        f"every({is_in('finding', [OK, EXTRA])}) {delivery_window} AS accepted",
        f"format_string({map_codes('finding', message_templates)}, file, declared_type, found_type) AS detail",
    )


def audit_deliveries(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "trades",
    deliveries: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate a table's delivered files against its declared schema, so missing columns are not read as nulls.

    Checks the files in the ``deliveries`` folder if given, otherwise the table's own files. Returns one row per
    delivery and column; an invalid or corrupt file never fails the audit. Per-file findings are saved with the
    declared and actual types.
    """
    tables = open_tables(spark, source)
    folder = str(deliveries or tables.path(table))
    file_findings = detect_file_drift(
        spark, folder, schemas.get_spark_types(table), tables.file_format
    )
    findings_table = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/file_findings/{table}",
        Split("kind", "finding"),
    )
    return summarize_delivery_drift(
        findings_table.replace(file_findings, folder=folder).read()
    )
