import pytest


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A session with automatic broadcast joins disabled, so that joins use the same strategies as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
