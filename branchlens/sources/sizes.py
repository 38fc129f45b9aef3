"""Estimate a DataFrame's input size from file listings, without executing the query."""

from pyspark.sql import DataFrame


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``. Spark reports an unknown size as a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether those tables together are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
