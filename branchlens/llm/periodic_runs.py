"""Detect periodic runs (tandem repeats) of words, such as the output of a model stuck in a repetition loop.

A *run* of period q matches itself shifted by q words, with an overlap of its length minus q. It is therefore a long
segment of the self-alignment diagonal at lag q, and can be found by seed-and-extend:

1. Index the k-grams of each text, where k is the minimum self-overlap of any run.
2. Pair each k-gram occurrence with the next one in the same text. This is sufficient for periods up to k, because a
   k-gram that contains a full period cannot recur at a lag shorter than that period.
3. Extend each pair along its diagonal, skipping pairs that an earlier extension at the same lag already covers.

Longer periods guarantee a longer overlap, so the search repeats with k doubled on the k-grams that still recur. No step
compares all pairs of occurrences, so even a single repeated word takes O(n log n) steps. Words are matched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from branchlens.llm.documents import (
    id_and_text_columns,
    split_words,
    with_computed_columns,
)

_FINDINGS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_BATCH_BYTES = 1 << 19


def min_self_overlap(min_words: int, min_repeats: int) -> int:
    """Return the minimum overlap, in words, between any run and itself shifted by one period."""
    return min(
        max(min_words, min_repeats * period) - period
        for period in range(1, min_words + 1)
    )


def _find_repeated_kgrams(
    token_ids: np.ndarray, min_k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield k and the start positions and ids of repeated k-grams, doubling k from ``min_k``. Equal k-grams share an id.

    Uses prefix doubling: a k-gram's id is derived from the two shorter ones that cover it, and it can only repeat if
    both of them do.
    """
    k = 1
    starts = np.arange(len(token_ids))
    keys = token_ids
    while len(starts):
        kgram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(kgram_ids)[kgram_ids] > 1
        starts = starts[is_repeated]
        kgram_ids = kgram_ids[is_repeated]
        if k >= min_k:
            yield k, starts, kgram_ids
        step = k if k >= min_k else min(k, min_k - k)
        id_by_position = np.full(len(token_ids) + 1, -1)
        id_by_position[starts] = kgram_ids
        suffix_ids = id_by_position[starts + step]
        k = k + step
        starts = starts[suffix_ids >= 0]
        keys = (kgram_ids << 32 | suffix_ids)[suffix_ids >= 0]


def _next_occurrence_lags(starts: np.ndarray, kgram_ids: np.ndarray) -> np.ndarray:
    """Return the distance from each k-gram to its next occurrence, or 0 for the last occurrence."""
    order = np.argsort(kgram_ids, kind="stable")
    lags = np.zeros_like(starts)
    lags[order[:-1]] = np.diff(starts[order]) * (np.diff(kgram_ids[order]) == 0)
    return lags


def _extend_match(token_ids: np.ndarray, pos: int, lag: int) -> int:
    """Return the first position at or after ``pos`` whose word is not repeated ``lag`` words later."""
    stride = 64
    while len(shifted := token_ids[pos + lag : pos + lag + stride]):
        mismatches = token_ids[pos : pos + len(shifted)] != shifted
        if mismatches.any():
            return pos + int(mismatches.argmax())
        pos, stride = pos + len(shifted), 2 * stride
    return pos


def find_runs(
    token_ids: np.ndarray, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, smallest period)`` for each run in ``token_ids``, sorted by start and then period."""
    runs, prev_k = [], 0
    for k, starts, kgram_ids in _find_repeated_kgrams(
        token_ids, min_self_overlap(min_words, min_repeats)
    ):
        lags = _next_occurrence_lags(starts, kgram_ids)
        end_by_lag = {}
        is_seed = (prev_k < lags) & (lags <= k)
        # Seeds are processed left to right, so the first seed on a segment marks its start.
        for start, lag in zip(
            starts[is_seed].tolist(), lags[is_seed].tolist(), strict=True
        ):
            if start >= end_by_lag.get(lag, 0):
                end_by_lag[lag] = _extend_match(token_ids, start + k, lag)
                if (length := end_by_lag[lag] + lag - start) >= max(
                    min_words, min_repeats * lag
                ):
                    runs.append((start, length, lag))
        prev_k = k
    return sorted(runs, key=lambda run: (run[0], run[2]))


def with_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add a ``runs`` column with each text's periodic runs and a ``collapsed`` column with the repetitions removed.

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_repeats`` times its smallest
    period. Words are split on ASCII whitespace, case-sensitive and indexed from 0. Runs have a ``start``, ``length``
    and ``period``, are sorted by start and period, and may overlap or nest. ``collapsed`` drops every word that falls
    after the first period of a run and joins the remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Long texts are never truncated. Rows are
    processed independently, regardless of their other columns. Existing ``runs`` and ``collapsed`` columns are replaced.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError("A run has at least one word and three repeats.")

    def process_batch(texts: pa.Array) -> list[pa.Array]:
        words, offsets = split_words(texts)
        text_indices = np.arange(len(texts)).repeat(np.diff(offsets))
        # Token ids include the text index, so seeds and extensions never cross text boundaries.
        token_ids = text_indices << 32 | words.dictionary_encode().indices.to_numpy()
        starts, lengths, periods = (
            np.array(find_runs(token_ids, min_words, min_repeats), np.int64)
            .reshape(-1, 3)
            .T
        )
        fields = {
            "start": starts - offsets[text_indices[starts]],
            "length": lengths,
            "period": periods,
        }
        runs = pa.ListArray.from_arrays(
            starts.searchsorted(offsets), pa.record_batch(fields).to_struct_array()
        )

        start_counts, end_counts = (
            np.bincount(starts + delta, minlength=len(words) + 1)
            for delta in (periods, lengths)
        )
        keep_indices = np.flatnonzero((start_counts - end_counts).cumsum()[:-1] == 0)
        collapsed = pa.ListArray.from_arrays(
            keep_indices.searchsorted(offsets), words.take(keep_indices)
        )
        return [runs, pc.binary_join(collapsed, pa.scalar(" ", words.type))]

    return with_computed_columns(
        docs, "text", process_batch, _FINDINGS_SCHEMA, _BATCH_BYTES
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_runs``, most repeated run, and digests of its runs and collapsed text.

    The most repeated run has the highest length-to-period ratio, with ties going to the first. Its columns are null if
    the text has no runs.
    """
    has_more_repeats = "run.length * best.period > best.length * run.period"
    top_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> IF({has_more_repeats}, run, best)) AS top"
    run_lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    runs_df = with_periodic_runs(docs.select(*id_and_text_columns())).selectExpr(
        "*", top_run_expr
    )
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "top.*",
        "1000 * top.length DIV top.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
