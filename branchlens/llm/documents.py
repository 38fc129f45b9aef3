"""Shared helpers for the corpus operators: reading documents, building row keys and size-bounded batching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchlens.functions.sql import to_columns
from branchlens.operators.bloom import split_by_bloom_filter
from branchlens.operators.ranking import first_per_group
from branchlens.sources.scratch import stage

TEXT_OR_EMPTY = "coalesce(text, '')"

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``labels`` table, which has 0/1 ``quality`` and ``toxic`` labels for a subset of the documents."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def id_and_text_columns() -> list[Column]:
    """Return the input columns that every operator reads: ``doc_id`` as a long and ``text`` with nulls as empty."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.expr(TEXT_OR_EMPTY).alias("text"),
    ]


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns of ``df`` except ``excluded``, quoted so that special characters in names are safe."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def row_key(docs: DataFrame) -> Column:
    """Build a compact row key from a hash of all columns, since ``doc_id`` may be null or duplicated.

    This lets an operator work on narrow rows and join the texts back once, at the end, with ``join_documents``.
    """
    metadata_json = F.to_json(F.struct(*columns_except(docs, "text")))
    digest = F.xxhash64("text", F.isnull("text"), metadata_json)
    return F.concat_ws(":", F.col("doc_id"), F.hex(digest)).alias("row_key")


def join_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join each row of ``selected_df`` to its document on ``row_key``, adding the document as the struct ``row``."""
    keyed_df = docs.select(row_key(docs), F.struct(*columns_except(docs)).alias("row"))
    return selected_df.join(
        first_per_group(keyed_df, ["row_key"], ["row_key"]), "row_key"
    )


def filter_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` flagged as ``kept`` in ``decisions_df``.

    ``decisions_df`` must have one row for each row of ``docs``. A Bloom filter selects the rows that may need to be
    dropped or deduplicated, so the rest are never shuffled.
    """
    key_flags_df = decisions_df.groupBy("row_key").agg(
        *to_columns("any(kept) AS stays", "count(*) > 1 AS repeated")
    )
    affected_keys_df = stage(key_flags_df.filter("repeated OR NOT stays"), "contested")
    keyed_df = docs.select(row_key(docs), F.struct(*columns_except(docs)).alias("row"))
    candidates_df, unaffected_df = split_by_bloom_filter(
        keyed_df, affected_keys_df.select("row_key")
    )
    retained_df = first_per_group(candidates_df, ["row_key"], ["row_key"]).join(
        affected_keys_df.filter("NOT stays"), "row_key", "anti"
    )
    return unaffected_df.unionByName(retained_df).select("row.*")


def replace_text(df: DataFrame, text: Column, where: Column) -> DataFrame:
    """Flatten the struct ``row``, replacing its text with ``text`` on rows that match ``where``.

    If there is an ``n_chars`` field, it is recomputed for those rows.
    """
    updated_row = F.col("row").withField("text", text)
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
        )
    return df.select(
        F.when(where, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``batch_bytes`` of ``column`` each, to bound task memory. Values are never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // batch_bytes
        )
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes, strict=True):
            yield batch.slice(start, size)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the offsets that delimit each text."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    counts = np.bincount(
        pc.list_parent_indices(parts).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return parts.flatten().filter(is_word), np.append(0, counts.cumsum())


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    batch_bytes: int,
    consume: bool = False,
) -> DataFrame:
    """Append the columns declared in ``result_ddl`` by applying ``compute`` to each Arrow batch of ``column``.

    If ``consume`` is true, the input column is dropped, which avoids serializing it back to the JVM.
    """
    result_schema = StructType.fromDDL(result_ddl)
    df = df.select(*columns_except(df, *result_schema.names))
    # Rename the columns to their positions, since not every column name can be passed through Arrow.
    input_index = df.columns.index(column)
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    passthrough = {
        str(i): name
        for i, name in enumerate(df.columns)
        if i != input_index or not consume
    }

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes, str(input_index)):
            yield pa.record_batch(
                [*map(batch.column, passthrough), *compute(batch[input_index])],
                [*passthrough, *result_schema.names],
            )

    schema = StructType(
        [*(positional_df.schema[position] for position in passthrough), *result_schema]
    )
    return positional_df.mapInArrow(append_columns, schema).toDF(
        *passthrough.values(), *result_schema.names
    )
