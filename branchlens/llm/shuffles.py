"""Staging and salted join helpers for corpus-scale data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.operators.joins import join_skewed_summary
from branchlens.sources.scratch import new_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spill(
    df: DataFrame, label: str, spark_conf: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a large DataFrame to the shared scratch folder as zstd-compressed Parquet and read it back.

    Upstream shuffle files are deleted as soon as the write finishes. Spark would otherwise keep them until the next
    garbage collection, and a multi-pass job would need disk space for all passes at once. Shuffle cleanup is a session
    setting, so the write runs in a cloned session to avoid affecting the caller's other queries. Any ``spark_conf``
    overrides are also applied to the clone.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    cloned_session = spark._jsparkSession.cloneSession()
    for name, value in {_SHUFFLE_CLEANUP_CONF: "true", **(spark_conf or {})}.items():
        cloned_session.conf().set(name, value)
    cloned_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session, df._jdf.logicalPlan()
    )
    DataFrame(cloned_jdf, spark).write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_salted(
    df: DataFrame, summary_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a staged ``df`` to a summary with one row per ``key``, salting to spread hot keys across all tasks.

    Each summary row is replicated only for the salt values that occur with its key, so rare keys add no overhead.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )
    salted_summary_df = join_skewed_summary(
        salted_df.select(key, "_salt").distinct(), summary_df, [key]
    )
    return join_skewed_summary(salted_df, salted_summary_df, [key, "_salt"], how).drop(
        "_salt"
    )
