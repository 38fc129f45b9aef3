from pyspark.sql import functions as F

from branchlens.llm.documents import row_key, filter_kept_rows
from branchlens.llm.shuffles import spill
from tests.support import to_multiset, count_shuffled_rows


def test_filter_kept_rows_shuffles_only_drop_candidates(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs_df = spill(
        session.range(10_003).selectExpr(
            "least(id, 10000) AS doc_id", "'text' AS text"
        ),
        "docs",
    )
    filtered_df = filter_kept_rows(
        docs_df, docs_df.select(row_key(docs_df), F.expr("doc_id % 100 <> 7 AS kept"))
    )
    assert 101 <= count_shuffled_rows(filtered_df, "row") < 150
    assert to_multiset(filtered_df, "doc_id") == {
        (doc_id,): 1 for doc_id in range(10_001) if doc_id % 100 != 7
    }


def test_spill_conf_overrides_do_not_leak_into_session(spark):
    original_conf = spark.conf.getAll
    spilled_df = spill(
        spark.range(0, 6, numPartitions=1),
        "numbers",
        {"spark.sql.files.maxRecordsPerFile": "2"},
    )
    assert len(spilled_df.inputFiles()) == 3 and spark.conf.getAll == original_conf
