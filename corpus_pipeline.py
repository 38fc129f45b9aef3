"""Turn raw documents into training tokens: toxicity filtering, exact and near deduplication, source mixing, encoding.

Each stage takes the session, the previous stage's output, and the folder of input tables. All but the last preserve
their input columns, including extra ones. Null text is treated as empty, ids may be null or duplicated, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchlens.llm.byte_pairs import encode_and_decode, read_ranks
from branchlens.llm.documents import TEXT_OR_EMPTY, read_documents
from branchlens.llm.exact_copies import drop_exact_duplicates
from branchlens.llm.mixing import mix_sources
from branchlens.llm.near_copies import drop_near_duplicates
from branchlens.llm.shuffles import spill
from branchlens.llm.toxicity import drop_toxic, fit_on_training_fold


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored 0.7 or higher by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, fit_on_training_fold(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHashes within Hamming distance 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's word count, cycling source weights 5, 2, 1. A row appears at most three times."""
    return mix_sources(docs, weights=(5, 2, 1), share=1.0, max_epochs=3)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, token ``ids``, ``n_tokens``, and whether the ids decode to its text."""
    encoded_df = encode_and_decode(
        docs.select("doc_id", "source", "text"), read_ranks()
    )
    metric_exprs = (
        "bigint(size(ids)) AS n_tokens",
        f"decoded = binary({TEXT_OR_EMPTY}) AS round_trip",
    )
    return encoded_df.selectExpr("doc_id", "source", "ids", *metric_exprs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("byte_bpe", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = spill(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
