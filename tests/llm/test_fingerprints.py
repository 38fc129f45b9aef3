import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchlens.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.llm.corpus import prose

BASE64_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"


def reference_hash(text):
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * 0x01000193 % 2**32
    value = (value ^ value >> 16) * 0x85EBCA6B % 2**32
    return value ^ value >> 15


def reference_signature(text, block_size):
    boundaries = [
        end
        for end in range(7, len(text))
        if reference_hash(text[end - 7 : end]) % block_size == block_size - 1
    ]
    chunk_hashes = [
        reference_hash(text[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(text)])
        if end > start
    ]
    return "".join(
        BASE64_ALPHABET[chunk_hash % 64]
        for i, chunk_hash in enumerate(chunk_hashes)
        if chunk_hash not in chunk_hashes[:i]
    )


def reference_similarity(left_text, right_text):
    signatures = []
    for block_size, fine, coarse, _ in (
        piecewise_hash(text).split(":") for text in (left_text, right_text)
    ):
        signatures.append({int(block_size): fine, 2 * int(block_size): coarse})
    if left_text == right_text or not (
        common_sizes := signatures[0].keys() & signatures[1].keys()
    ):
        return float(left_text == right_text)
    left_sig, right_sig = (
        by_block_size[min(common_sizes)] for by_block_size in signatures
    )
    costs = list(range(len(right_sig) + 1))
    for left_char in left_sig:
        previous, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right_sig):
            costs.append(
                min(
                    previous[i] + (left_char != right_char),
                    previous[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return max(1 - (costs[-1] + 1) / max(len(left_sig), len(right_sig)), 0)


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    return [
        value
        for (value,) in pairs_df.select(
            fingerprint_similarity(*map(fingerprint, pairs_df))
        ).collect()
    ]


@given(st.text(max_size=400) | st.builds(prose, st.integers(), st.integers(0, 300)))
@settings(deadline=None, database=None)
def test_signatures_match_non_rolling_reference(text):
    block_size, fine, coarse, _ = piecewise_hash(text).split(":")
    assert (fine, coarse) == (
        reference_signature(text, int(block_size)),
        reference_signature(text, 2 * int(block_size)),
    )


@pytest.mark.parametrize("unit", ["a", "ab", "the same line\n", "abcdefg🙂"])
def test_long_repetitive_text_has_short_suffix_sensitive_fingerprint(unit):
    text = unit * 50_000
    fingerprints = {piecewise_hash(text + suffix) for suffix in ("", "x", "y", "z")}
    assert len(fingerprints) == 4 and all(
        re.fullmatch(r"\d+:.{1,256}:.{1,256}:.{16}", value) for value in fingerprints
    )


def test_prefix_of_repeated_chunk_boundaries_does_not_dominate_similarity(spark):
    trigger = next(
        window
        for window in map("{:06} ".format, range(10**6))
        if reference_hash(window) % 3072 == 3071
    )
    text = trigger * 300 + prose(1, 2000)
    other = trigger * 300 + prose(2, 2000)
    same_prefix_score, same_body_score = compute_similarities(
        spark, [(text, other), (text, prose(1, 2000))]
    )
    assert same_prefix_score < 0.2 and same_body_score > 0.9


def test_distinct_lines_sharing_a_trigger_window_are_still_chunked(spark):
    # The log lines are synthetic test data.
    trigger = next(
        window
        for window in map("{:06} ".format, range(10**6))
        if reference_hash(window) % 3072 == 3071
    )
    lines = [f"{trigger}{prose(i, 30):72.72}\n" for i in range(1250)]
    text = "".join(lines)
    assert len(piecewise_hash(text).split(":")[1]) >= len(lines)
    assert (
        len(
            piecewise_hash("".join(f"{trigger}{i:12}\n" for i in range(5000))).split(
                ":"
            )[1]
        )
        <= 64**2
    )
    variants = [
        f"{text[:50_000]}#{text[50_001:]}",
        "".join(lines[1:]),
        "".join([*lines[:9], lines[-1], *lines[9:]]),
    ]
    assert all(
        0.9 < value < 1
        for value in compute_similarities(
            spark, [(text, variant) for variant in variants]
        )
    )


def test_unrelated_repetitive_or_short_texts_have_low_similarity(spark):
    repetitive_texts = [f"{prose(seed, 10)}\n" * 1000 for seed in range(60)]
    for texts, max_similarity in (
        (repetitive_texts, 0.4),
        (list(map(str, range(100))), 0),
    ):
        pairs_df = spark.createDataFrame(
            list(combinations(map(piecewise_hash, texts), 2))
        )
        assert (
            pairs_df.select(F.max(fingerprint_similarity(*pairs_df))).first()[0]
            <= max_similarity
        )
    assert (
        compute_similarities(
            spark,
            [
                (
                    repetitive_texts[0],
                    repetitive_texts[0][: len(repetitive_texts[0]) // 2],
                )
            ],
        )[0]
        > 0.8
    )


def test_similarity_decreases_with_edited_fraction(spark):
    text, other = prose(1, 2000), prose(2, 2000)
    half = len(text) // 2
    variants = [
        text,
        f"A new opening. {text}",
        text[:half] + other[half:],
        other,
        text[: len(text) // 10],
    ]
    identical, shifted, half_replaced, unrelated, truncated = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert [shifted, half_replaced, unrelated] == pytest.approx(
        [reference_similarity(text, variant) for variant in variants[1:4]]
    )
    assert (identical, truncated) == (1, 0)
    assert shifted > 0.9 and 0.3 < half_replaced < 0.7 and unrelated < 0.2


def test_fingerprints_are_compared_at_common_block_size(spark):
    pairs = [
        ("6:abcd:xy", "6:abce:zz"),
        ("6:ab:wxyz", "12:xz:q"),
        ("12:xy:q", "6:abcd:xy"),
        ("3:ab:a", "12:ab:a"),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, ("3::", "3:a:a"), (None, "3::")], "one string, other string"
    )
    rows = pairs_df.select(
        fingerprint_similarity(F.col("one"), F.col("other"))
    ).collect()
    assert [value for (value,) in rows] == [0.5, 0.25, 0.5, 0, 0, None]


def test_null_text_is_treated_as_empty(spark):
    assert compute_similarities(spark, [(None, ""), (None, "a")]) == [1, 0]
