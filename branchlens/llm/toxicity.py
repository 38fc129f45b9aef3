"""Toxicity scoring with a linear classifier over character n-grams.

Following Wang and Manning, "Baselines and Bigrams" (2012), each n-gram feature is scaled by its naive Bayes
log-count ratio, and a logistic regression is fitted on top. The features are the counts of each word's n-grams, hashed
into a fixed number of buckets.

The classifier scores sliding *windows* of up to a few lines, and a text's score is the maximum over its windows, so
surrounding an abusive passage with clean text cannot lower the score. Labels are document-level, so training fits on
each example's highest-scoring window, then adds the windows that the fitted model scores highest and refits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from branchlens.functions.sql import to_columns
from branchlens.llm.documents import (
    id_and_text_columns,
    read_documents,
    read_labels,
    split_words,
    rebatch_by_bytes,
)
from branchlens.operators.joins import union_all
from branchlens.sources.scratch import stage

DEFAULT_THRESHOLD = 0.7

# Selects the third of the documents whose labels are held out for evaluation.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, FALSE)"

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
WINDOW_WORDS = 96

# G-test critical value for a bucket's association with the label (p < 0.01). Below it, the ratio is treated as 0.
_CHI_SQUARED_THRESHOLD = 6.63

# Maximum iterations per fit. The first fit only needs to select better windows; rare n-grams slow the last one's convergence.
_TRAINING_ITERATIONS = (30, 150)
_EXAMPLES_PER_TASK = 5000

_RUN_BYTES, _WORDS_AT_ONCE = 1 << 21, 1 << 13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Weights are summed in fixed point with this resolution, so a window's score does not depend on its position.
_WEIGHT_UNIT = 2.0**-24

# ASCII whitespace and punctuation are word delimiters, and every non-ASCII character is treated as a letter.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Longer words, as in scripts without spaces, are split into chunks. The chunks overlap so that no n-gram is lost.
_LONGEST_WORD, _OVERLAP = 64, NGRAM_SIZES[-1] - 1


def _words(texts: Sequence[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts, returning all lowercased words and the offsets that delimit each text's words."""
    normalized = pa.array(
        [
            (text or "").lower().encode().translate(_PUNCTUATION_TO_SPACE)
            for text in texts
        ],
        pa.string(),
    )
    words, offsets = split_words(normalized)
    if (pc.binary_length(words).to_numpy() > _LONGEST_WORD).any():
        chunk_pattern = (
            f"([^ ]{{{_LONGEST_WORD - _OVERLAP}}})([^ ]{{{_OVERLAP}}})([^ ])"
        )
        words, offsets = split_words(
            pc.replace_substring_regex(normalized, chunk_pattern, r"\1\2 \2\3")
        )
    return words.dictionary_encode(), offsets


def _ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of word indices and hash buckets for the n-grams of each word, padded with a space on both sides."""
    for offset in range(0, len(words), _WORDS_AT_ONCE):
        joined = f" {' '.join(words.slice(offset, _WORDS_AT_ONCE).to_numpy(zero_copy_only=False))} "
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        word_indices = offset - 1 + (code_points == ord(" ")).cumsum()
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, NGRAM_SIZES.stop):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                starts = np.flatnonzero(
                    word_indices[: len(hashes)] == word_indices[size - 2 : -1]
                )
                yield word_indices[starts], (hashes[starts] >> 64 - BUCKET_BITS).view(
                    np.int64
                )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of a window's log-odds: the selected hash buckets, their per-n-gram weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        log_odds = self.intercept + np.array(
            [weight for weight, _ in self.worst_windows(texts)]
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def worst_windows(
        self, texts: Sequence[str | None]
    ) -> Iterator[tuple[float, pa.DictionaryArray]]:
        """Yield the total weight and words of each text's highest-scoring window of 0 to ``WINDOW_WORDS`` words."""
        words, offsets = _words(texts)
        vocab_weights = np.zeros(len(words.dictionary), np.int64)
        for word_indices, feature_indices in self.features(words.dictionary):
            np.add.at(
                vocab_weights,
                word_indices,
                np.rint(self.weights[feature_indices] / _WEIGHT_UNIT).astype(np.int64),
            )
        token_weights = vocab_weights[words.indices.to_numpy()]
        for text_start, text_end in pairwise(offsets.tolist()):
            prefix_sums = np.concatenate(
                [
                    np.zeros(WINDOW_WORDS + 1, np.int64),
                    token_weights[text_start:text_end],
                ]
            ).cumsum()
            windows = sliding_window_view(prefix_sums, WINDOW_WORDS + 1)
            end = int((windows[:, -1] - windows.min(axis=1)).argmax())
            length = int(windows[end, ::-1].argmin())
            yield (windows[end, -1] - windows[end].min()) * _WEIGHT_UNIT, words.slice(
                text_start + end - length, length
            )

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of word indices and indices into ``buckets`` for the n-grams that have a weight."""
        for word_indices, buckets in _ngrams(words):
            weighted_indices = np.flatnonzero(
                self._has_weight[buckets >> 3] >> (buckets & 7) & 1
            )
            yield word_indices[weighted_indices], self.buckets.searchsorted(
                buckets[weighted_indices]
            )

    @cached_property
    def _has_weight(self) -> np.ndarray:
        return np.packbits(
            np.bincount(self.buckets, minlength=1 << BUCKET_BITS), bitorder="little"
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 20_000,
    reg_param: float = 0.003,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_per_class`` ids per class are sampled by hash, so the labels can be broadcast and no text is shuffled.
    Classes are weighted so that neutral evidence scores ``DEFAULT_THRESHOLD``. Null ids and labels are ignored, and an id
    with conflicting labels is treated as toxic. Every bucket significantly associated with the label gets a weight. If
    there are none, for example when a class has no examples, every text scores 0.5.
    """
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*to_columns("max(toxic) AS toxic"))
    )
    samples = [
        valid_labels.where(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    ]
    labelled_docs = docs.select(*id_and_text_columns()).join(
        F.broadcast(samples[0].union(samples[1])), "doc_id"
    )
    examples = stage(
        labelled_docs.selectExpr(
            "make_valid_utf8(text) AS text", "int(toxic) AS toxic"
        ),
        "examples",
    )
    n_clean, n_toxic = examples.agg(
        *to_columns("count_if(toxic = 0)", "count_if(toxic = 1)")
    ).first()
    buckets, ratios = compute_log_count_ratios(examples, n_clean, n_toxic)
    model = ToxicityModel(buckets, ratios, 0.0)
    window_dfs = []
    weight_sql = f"IF(toxic = 1, {DEFAULT_THRESHOLD}D / {n_toxic}, (1 - {DEFAULT_THRESHOLD}D) / {n_clean}) * {n_clean + n_toxic} AS weight"
    # Standardization would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        labelCol="toxic", weightCol="weight", regParam=reg_param, standardization=False
    )
    for max_iter in _TRAINING_ITERATIONS if len(buckets) else ():
        window_dfs.append(
            stage(_extract_window_features(examples, model, ratios), "windows")
        )
        train_df = (
            union_all(*window_dfs)
            .selectExpr("*", weight_sql)
            .coalesce(1 + (n_clean + n_toxic) // _EXAMPLES_PER_TASK)
        )
        lr_model = estimator.setMaxIter(max_iter).setTol(1e-5).fit(train_df)
        model = ToxicityModel(
            buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
        )
    return model


def _extract_window_features(
    examples: DataFrame, model: ToxicityModel, ratios: np.ndarray
) -> DataFrame:
    """Return each example's label and the scaled n-gram counts of the window that ``model`` scores highest."""
    vector_type = VectorUDT()

    def vectorize_window(window: pa.DictionaryArray) -> tuple:
        index_arrays = [
            indices for _, indices in model.features(window.dictionary_decode())
        ]
        indices, counts = np.unique_counts(
            np.concatenate([np.zeros(0, np.int64), *index_arrays])
        )
        return vector_type.serialize(
            SparseVector(len(ratios), indices, counts * ratios[indices])
        )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _RUN_BYTES):
            features = [
                vectorize_window(window)
                for _, window in model.worst_windows(batch["text"].to_pylist())
            ]
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "features": pa.array(features, to_arrow_type(vector_type)),
                }
            )

    return examples.mapInArrow(
        featurize_batches,
        StructType().add("toxic", "integer").add("features", vector_type),
    )


def compute_log_count_ratios(
    examples: DataFrame, clean: int, toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets significantly associated with the label, and their toxic-to-clean log-count ratios."""
    if not clean or not toxic:
        return np.zeros(0, np.int64), np.zeros(0)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in rebatch_by_bytes(batches, _RUN_BYTES):
            for text, label in zip(*batch.to_pydict().values(), strict=True):
                if bucket_arrays := [
                    buckets for _, buckets in _ngrams(_words([text])[0].dictionary)
                ]:
                    # NumPy increments a repeated index only once, so each bucket counts once per document.
                    doc_counts[label, np.concatenate(bucket_arrays)] += 1
        seen_buckets = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            [seen_buckets, doc_counts[0, seen_buckets], doc_counts[1, seen_buckets]],
            ["bucket", "clean", "toxic"],
        )

    counts = examples.mapInArrow(
        count_doc_frequencies, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    counts = counts.agg(*to_columns("sum(clean) AS clean", "sum(toxic) AS toxic"))
    doc_fraction = f"(clean + toxic) / {clean + toxic}"
    cells = {"clean": f"{clean} * {doc_fraction}", "toxic": f"{toxic} * {doc_fraction}"}
    cells |= {
        f"({clean} - clean)": f"{clean} * (1 - {doc_fraction})",
        f"({toxic} - toxic)": f"{toxic} * (1 - {doc_fraction})",
    }
    g_statistic = " + ".join(
        f"IF({observed} > 0, 2 * {observed} * ln({observed} / ({expected})), 0)"
        for observed, expected in cells.items()
    )
    # Additive smoothing keeps the ratio finite: one pseudo-document, split in proportion to the class sizes.
    smoothing = f"1D / {clean + toxic}"
    ratio_sql = f"ln((toxic / {toxic} + {smoothing}) / (clean / {clean} + {smoothing}))"
    ratios_df = counts.where(f"{g_statistic} >= {_CHI_SQUARED_THRESHOLD}").selectExpr(
        "bucket", f"{ratio_sql} AS ratio"
    )
    table = ratios_df.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, replacing any existing column of that name.

    The score depends only on the text, and appending words never lowers it. A null or empty text gets the same score as
    any text with no weighted n-grams.
    """
    return docs.withColumn("score", _build_score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged and including duplicates."""
    return docs.where(_build_score_column(model) < threshold)


def _build_score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], _RUN_BYTES)
        return pa.array(
            np.concatenate(
                [[], *(model.scores(batch["text"].to_pylist()) for batch in batches)]
            )
        )

    return score_texts(F.make_valid_utf8("text"))


def fit_on_training_fold(spark: SparkSession, source: str) -> ToxicityModel:
    """Fit a model on the documents and labels in the ``source`` folder, excluding the held-out labels."""
    return fit_toxicity_model(
        read_documents(spark, source),
        read_labels(spark, source).where(f"NOT {IS_HELD_OUT}"),
    )


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    scored_df = score_toxicity(
        read_documents(spark, source), fit_on_training_fold(spark, source)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}D) AS predicted",
    )
