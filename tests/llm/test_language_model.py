import random
import re
from collections import Counter
from math import log10

import pytest

from branchlens.llm import language_model
from branchlens.llm.language_model import (
    backoff_report,
    count_ngrams,
    score_documents,
    score_words,
)
from branchlens.statements import statement
from tests.llm.corpus import make_docs_df, ascii_lower, run_reference_sql, split_words
from tests.support import to_multiset, index_by, get_physical_plan


def reference_score(text, corpus, order):
    counts = Counter()
    for words in (tuple(split_words(ascii_lower(doc))) for doc in corpus):
        counts.update(
            words[i : i + size]
            for size in range(1, order + 1)
            for i in range(len(words) - size + 1)
        )
        counts[()] += len(words)

    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(split_words(ascii_lower(text)))
    return sum(
        log10(score_ngram(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def make_random_texts(seed, count):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "a", "cat", "É", "é", *map(str, range(60))]
    weights = [40, 10, 20, 10, 3, 3, *[1] * 60]
    texts = [
        rng.choice(" \n").join(rng.choices(vocabulary, weights, k=rng.randint(0, 12)))
        for _ in range(count)
    ]
    return [*texts, None, " ", " the\t\ta ", texts[0]]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_leave_one_out_reference(as_if_large, order):
    texts = make_random_texts(order, 80)
    rows = index_by(
        "doc_id",
        score_documents(
            make_docs_df(as_if_large, texts),
            order=order,
            block_bytes=100,
            partition_words=20,
        ),
    )
    expected = [
        reference_score(text, texts[:doc_id] + texts[doc_id + 1 :], order)
        for doc_id, text in enumerate(texts)
    ]
    assert [
        rows[doc_id]["log10_score"] for doc_id in range(len(texts))
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "corpus", [make_random_texts(1, 80), []], ids=["full", "empty"]
)
def test_scores_documents_against_separate_training_corpus(spark, corpus):
    texts = make_random_texts(2, 20)
    rows = index_by(
        "doc_id",
        score_documents(make_docs_df(spark, texts), make_docs_df(spark, corpus)),
    )
    expected = [reference_score(text, corpus, 3) for text in texts]
    assert [
        rows[doc_id]["log10_score"] for doc_id in range(len(texts))
    ] == pytest.approx(expected)


def test_score_matches_hand_computed_value(spark):
    (row,) = score_documents(
        make_docs_df(spark, ["a b c a x"]), make_docs_df(spark, ["a b c", "a b d c a"])
    ).collect()
    likelihood = 3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 8)
    assert list(row) == pytest.approx(
        [0, 5, 1, 4, log10(likelihood), likelihood ** (-1 / 5)]
    )


def test_ngram_counts_can_be_saved_and_reused_for_scoring(spark, output):
    count_ngrams(make_docs_df(spark, ["a b c", "a b d c a"])).write.parquet(
        output, partitionBy="size"
    )
    counts_df = spark.read.parquet(output)
    assert to_multiset(counts_df.select("size", "total")) == {
        (1, 3): 1,
        (1, 2): 2,
        (1, 1): 1,
        (2, 2): 1,
        (2, 1): 4,
        (3, 1): 4,
    }
    (row,) = score_words(make_docs_df(spark, ["a b c a x"]), counts_df).collect()
    assert row.word_scores == pytest.approx(
        [log10(score) for score in (3 / 8, 2 / 3, 1 / 2, 0.4 / 2, 0.4**3 / 8)]
    )


def test_hot_ngram_is_joined_once_per_block_with_single_shuffle(spark):
    session = spark.newSession()
    for name, value in language_model._JOIN_SETTINGS.items():
        session.conf.set(name, value)
    blocks_df = language_model._build_blocks(
        make_docs_df(session, ["hot " * 5000] * 4), block_bytes=100
    )
    joined_df = language_model._join_counts(blocks_df, 2, None, partitions=3)
    assert [row.elsewhere for row in joined_df.collect()] == [3 * 4999] * 4
    final_plan = get_physical_plan(joined_df).partition("Initial Plan")[0]
    plan_nodes = re.findall(r"[-)] (\w*Exchange|\w+Join) ", final_plan)
    assert plan_nodes == ["ShuffledHashJoin", "Exchange", "ReusedExchange"]


def test_report_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(statement("backoff_report"), sample_tables)
    assert index_by("doc_id", backoff_report(spark, sample_tables)) == {
        k: pytest.approx(row) for k, row in expected.items()
    }
