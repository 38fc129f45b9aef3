"""Test every operator and pipeline stage on nulls, duplicates, very long texts, column name collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from branchlens.llm import (
    byte_pairs,
    exact_copies,
    filter_audit,
    fingerprints,
    jaccard_join,
    language_model,
    mixing,
    near_copies,
    periodic_runs,
    personal_data,
    secret_scan,
    sharding,
    toxicity,
)
from branchlens.sources.scratch import new_scratch_folder
from tests.llm.corpus import make_docs_df, prose, split_words
from tests.support import to_records, started

# The email address and token are synthetic test data.
LONG_TEXT = f"{prose(1, 200_000)} someone@example.org token=12345678"
ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \n", "a"),
    (4, "the same row", "b"),
    (4, "the same row", "b"),
    (4, "another text under that id", None),
    (None, "no id 🙂 at all", "b"),
    (None, None, None),
    (-(2**63), LONG_TEXT, "a"),
]
ID_COUNTS = Counter(doc_id for doc_id, _, _ in ROWS)

# Column names the operators use internally, plus two that require quoting.
COLLIDING_COLUMNS = """row row_key size taken fingerprint component content record bucket shard slot spans score ids decoded
    count hit hits span walk slice block toxic part A good node digest locator runs collapsed _salt _best _metadata
    dotted.name back`tick""".split()


def coded(spark, docs, folder):
    ranks = byte_pairs.read_ranks()
    return byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)


def audited(spark, docs, folder):
    verdicts_df = filter_audit.evaluate_filters(
        docs, spark.read.parquet(f"{folder}/labels.parquet")
    )
    return filter_audit.audit_filters(verdicts_df, "AE", ["toxic"])


def wrap_operator(operator):
    return lambda spark, docs, folder: operator(docs)


OPERATORS = {
    "fingerprints": wrap_operator(fingerprints.with_fingerprints),
    "sanitise": wrap_operator(personal_data.sanitise),
    "exact_groups": wrap_operator(exact_copies.group_exact_copies),
    "secrets": wrap_operator(secret_scan.find_secrets),
    "coded": coded,
    "mix_plan": wrap_operator(mixing.plan_mix),
    "near_groups": wrap_operator(near_copies.group_near_copies),
    "backoff": wrap_operator(language_model.score_documents),
    "scores": lambda spark, docs, folder: toxicity.score_toxicity(
        docs, toxicity.fit_on_training_fold(spark, folder)
    ),
    "shards": lambda spark, docs, folder: sharding.write_shards(
        docs, new_scratch_folder(spark, "shards"), 3
    ),
    "jaccard": wrap_operator(jaccard_join.jaccard_classes),
    "runs": wrap_operator(periodic_runs.with_periodic_runs),
}
STEPS = OPERATORS | {"audit": audited} | dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    ids, texts, sources = map(list, zip(*ROWS))
    edge_case_df = (
        make_docs_df(spark, texts, ids, sources)
        .withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})
        .coalesce(2)
    )
    edge_case_df.write.parquet(f"{folder}/odd")
    edge_case_df.limit(0).write.parquet(f"{folder}/empty")
    edge_case_df.write.parquet(f"{folder}/documents.parquet")
    edge_case_df.selectExpr(
        "doc_id", "1 AS quality", "int(doc_id = 2) AS toxic"
    ).write.parquet(f"{folder}/labels.parquet")

    def run_case(case):
        name, table = case
        result_df = STEPS[name](spark, spark.read.parquet(f"{folder}/{table}"), folder)
        return result_df.dtypes, to_records(result_df)

    with started(
        run_case, [(name, table) for name in STEPS for table in ("odd", "empty")]
    ) as futures:
        yield lambda name, table="odd": futures[name, table].result()


def column(results, step_name, column_name):
    return [row[column_name] for row in results(step_name)[1]]


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    assert results(name, "empty") == (results(name)[0], [])


@pytest.mark.parametrize("name", [*OPERATORS, "toxicity", "byte_bpe"])
def test_returns_one_output_row_per_input_row(results, name):
    assert Counter(column(results, name, "doc_id")) == ID_COUNTS
    assert len(dict(results(name)[0])) == len(results(name)[0])


@pytest.mark.parametrize(
    "name",
    ["sanitise", "toxicity", "exact_dedup", "simhash_near_dedup", "source_mixing"],
)
def test_extra_columns_pass_through_unchanged(results, name):
    assert list(dict(results(name)[0])) == [
        "doc_id",
        "text",
        "source",
        "n_chars",
        *COLLIDING_COLUMNS,
    ]
    assert {
        value
        for column_name in COLLIDING_COLUMNS
        for value in column(results, name, column_name)
    } == {"extra"}


def test_dedup_removes_duplicates_and_treats_null_text_as_empty(results):
    assert Counter(column(results, "exact_dedup", "doc_id")) == {
        1: 1,
        3: 1,
        4: 2,
        None: 1,
        -(2**63): 1,
    }
    assert Counter(column(results, "simhash_near_dedup", "doc_id")) == {
        1: 1,
        4: 2,
        None: 1,
        -(2**63): 1,
    }


def test_audit_counts_every_row_in_every_part(results):
    steps = [row for row in results("audit")[1] if row["filter_order"] == ["E", "A"]]
    assert sorted(
        (row["part"], row["step"], row["kept"], row["removed"], row["toxic_lost"])
        for row in steps
    ) == [
        ("", 1, 2, 1, 0),
        ("", 2, 0, 2, 0),
        ("a", 1, 2, 1, 1),
        ("a", 2, 1, 1, 0),
        ("b", 1, 3, 0, 0),
        ("b", 2, 0, 3, 0),
    ]


def test_mixing_preserves_total_word_count(results):
    mixed_texts = column(results, "source_mixing", "text")
    assert sum(len(split_words(text)) for text in mixed_texts) == sum(
        len(split_words(text)) for _, text, _ in ROWS
    )
    assert mixed_texts.count("the same row") == 6


def test_long_texts_are_not_truncated(results):
    assert any(
        "[EMAIL]" in text[-40:] for text in column(results, "sanitise", "text") if text
    )
    assert [
        span["end"] for spans in column(results, "secrets", "spans") for span in spans
    ] == [len(LONG_TEXT)]
    assert (
        max(column(results, "backoff", "n_words"))
        == max(column(results, "mix_plan", "size"))
        == 200_002
    )
    assert max(column(results, "jaccard", "n_shingles")) > 199_000
    assert LONG_TEXT in column(results, "runs", "collapsed")
    assert all(
        row["decoded"].decode() == (row["text"] or "") for row in results("coded")[1]
    )
    assert all(column(results, "byte_bpe", "round_trip"))
