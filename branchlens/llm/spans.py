"""Helpers for detected spans ``(kind, start, end)``, with zero-based code point offsets and an exclusive end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from branchlens.functions.sql import is_in


def summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize each ``doc_id``'s sorted ``spans``: a count per base kind, a hash of the base spans and all spans as text."""

    def serialize_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans_sql = f"filter(spans, span -> {is_in('span.kind', base_kinds)})"
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({serialize_spans_sql(base_spans_sql)}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )
