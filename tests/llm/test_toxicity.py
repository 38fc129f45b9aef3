import random
import re
from collections import Counter
from functools import reduce
from math import exp, log
from zlib import crc32

import pytest

from branchlens.llm import toxicity
from branchlens.llm.documents import read_labels
from branchlens.llm.toxicity import (
    DEFAULT_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    compute_log_count_ratios,
    toxicity_report,
)
from tests.llm.corpus import make_docs_df, prose, read_texts
from tests.support import to_multiset, index_by

# These insults are made up for the tests.
INSULTS = ["zorkwit", "blaxhead", "vrönk"]


def make_toxic_text(seed, num_words=40):
    rng = random.Random(seed)
    words = prose(seed, num_words).split()
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TEXTS = [
    make_toxic_text(doc_id) if doc_id % 4 == 0 else prose(doc_id, 40)
    for doc_id in range(400)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 1), (1, None), (0, 0), (4, 1), (9999, 1)]
    return fit_toxicity_model(
        make_docs_df(spark, TEXTS),
        labels(
            spark,
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + edge_cases,
        ),
    )


def test_classifies_unseen_texts(spark, model):
    texts = [
        make_toxic_text(seed) if seed % 2 else prose(seed, 40)
        for seed in range(1000, 1100)
    ] + [None, "", "a"]
    assert set(index_by("doc_id", drop_toxic(make_docs_df(spark, texts), model))) == {
        *range(0, 100, 2),
        100,
        101,
        102,
    }


def test_detects_toxicity_in_spelling_variants_and_at_end_of_long_text(model):
    long_text = prose(5, 100_000)
    clean_score, *toxic_scores = model.scores(
        [long_text, f"{long_text} zorkwit vrönk", "You ZORKWITS!", "(blaxheaded)"]
    )
    assert clean_score < DEFAULT_THRESHOLD <= min(toxic_scores)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["zork", "wit", "", "zorkwit", "ba"]
    assert list(model.scores(texts)) == [model.scores([text])[0] for text in texts]


def reference_ngrams(text):
    """Return the hash buckets of each word's character n-grams."""

    def hash_ngram(ngram):
        return (
            reduce(
                lambda acc, char: (acc + ord(char)) * 0x9E3779B97F4A7C15 % 2**64,
                ngram,
                0,
            )
            >> 42
        )

    words = [
        f" {word} "
        for word in re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    ]
    return [
        [
            hash_ngram(word[i : i + n])
            for n in range(3, 7)
            for i in range(len(word) - n + 1)
        ]
        for word in words
    ]


def test_log_count_ratios_match_reference_document_frequencies(spark):
    doc_freqs = [Counter(), Counter()]
    class_sizes = (300, 100)
    expected_ratios = {}
    for doc_id, text in enumerate(TEXTS):
        doc_freqs[doc_id % 4 == 0].update(set().union(*reference_ngrams(text)))
    for bucket, total_freq in (doc_freqs[0] + doc_freqs[1]).items():
        cells = [
            (freqs[bucket], size * total_freq / 400)
            for freqs, size in zip(doc_freqs, class_sizes)
        ]
        cells += [
            (size - observed, size - expected)
            for (observed, expected), size in zip(cells, class_sizes)
        ]
        if (
            sum(
                2 * observed * log(observed / expected)
                for observed, expected in cells
                if observed
            )
            >= 6.63
        ):
            expected_ratios[bucket] = log(
                (doc_freqs[1][bucket] / 100 + 1 / 400)
                / (doc_freqs[0][bucket] / 300 + 1 / 400)
            )
    examples_df = make_docs_df(spark, TEXTS).selectExpr(
        "text", "int(doc_id % 4 = 0) AS toxic"
    )
    assert (
        dict(zip(*compute_log_count_ratios(examples_df, *class_sizes)))
        == pytest.approx(expected_ratios)
        and len(expected_ratios) > 50
    )


def test_scores_match_brute_force_window_search(model):
    texts = [
        None,
        "a",
        "ZORK-wit, Vrönk!",
        *(make_toxic_text(seed, 150) for seed in range(8)),
        prose(9, 100),
    ]
    weights = dict(zip(model.buckets, model.weights))
    expected = []
    for text in texts:
        word_scores = [
            sum(weights.get(bucket, 0) for bucket in word_buckets)
            for word_buckets in reference_ngrams(text)
        ]
        max_window_score = max(
            sum(word_scores[start : start + length])
            for start in range(len(word_scores) + 1)
            for length in range(97)
        )
        expected.append(1 / (1 + exp(-model.intercept - max_window_score)))
    assert list(model.scores(texts)) == pytest.approx(expected, abs=1e-5)


def test_detects_toxicity_at_any_offset_in_text_without_spaces(model):
    assert (
        min(
            model.scores(
                [
                    "的" * offset + "zorkwitblaxhead" + "的" * 5000
                    for offset in range(70)
                ]
            )
        )
        >= DEFAULT_THRESHOLD
    )


def test_score_is_independent_of_chunk_size(model, monkeypatch):
    unchunked_scores = model.scores(TEXTS[:9])
    monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", 7)
    assert list(model.scores(TEXTS[:9])) == list(unchunked_scores)


@pytest.mark.parametrize("rows", [[], [(1, 0), (2, 0)], [(0, 1)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, rows):
    assert set(
        fit_toxicity_model(make_docs_df(spark, TEXTS[:5]), labels(spark, rows)).scores(
            TEXTS[:5]
        )
    ) == {0.5}


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def run_report(name, label_fn):
        make_docs_df(spark, TEXTS).coalesce(1).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        labels(
            spark, [(doc_id, label_fn(doc_id)) for doc_id in range(400)]
        ).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return index_by("doc_id", toxicity_report(spark, f"{tmp_path}/{name}"))

    held_out_ids = {
        doc_id for doc_id in range(400) if crc32(str(doc_id).encode()) % 3 == 1
    }
    baseline = run_report("true", lambda doc_id: int(doc_id % 4 == 0))
    flipped = run_report(
        "flipped", lambda doc_id: int(doc_id % 4 == 0) ^ (doc_id in held_out_ids)
    )
    assert {
        doc_id for doc_id, row in baseline.items() if row["held_out"]
    } == held_out_ids
    assert flipped == {doc_id: pytest.approx(row) for doc_id, row in baseline.items()}


def test_held_out_precision_and_recall(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    held_out_df = (
        toxicity_report(spark, folder)
        .filter("held_out")
        .join(read_labels(spark, folder), "doc_id")
    )
    confusion_matrix = to_multiset(held_out_df.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )


def test_concatenated_clean_documents_cause_no_false_positives_or_negatives(
    spark, data_folder
):
    folder = str(data_folder / "sf0.1")
    rng = random.Random(1)
    model = toxicity.fit_on_training_fold(spark, folder)
    texts = read_texts(folder)
    held_out = index_by(
        "doc_id", read_labels(spark, folder).filter(toxicity.IS_HELD_OUT)
    )
    predictions = dict(
        zip(
            held_out,
            model.scores([texts[doc_id] for doc_id in held_out]) >= DEFAULT_THRESHOLD,
        )
    )
    clean, toxic = (
        [
            texts[doc_id]
            for doc_id in held_out
            if held_out[doc_id]["toxic"] == predictions[doc_id] == label
        ]
        for label in (0, 1)
    )
    padding = ["\n".join(rng.sample(clean, 60)) for _ in range(30)]
    assert (
        max(model.scores(padding))
        < DEFAULT_THRESHOLD
        <= min(model.scores(list(map("\n".join, zip(padding, toxic)))))
    )
