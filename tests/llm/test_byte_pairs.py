import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from branchlens.llm.byte_pairs import (
    SPLIT_PATTERN,
    Encoder,
    PerfectHash,
    decode,
    byte_pair_merge,
    read_ranks,
    token_report,
)
from tests.llm.corpus import read_texts
from tests.support import index_by

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TEXTS = st.text(st.characters(exclude_categories=["Cs"])) | st.text(
    "a's 1\n\t\x1c\x85\xa0é!"
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4096])
def test_perfect_hash_is_minimal(size):
    keys = [b"%d" % number for number in range(size)]
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert byte_pair_merge(b"abc", BYTE_VOCAB | {b"bc": 256, b"ab": 257}) == [97, 256]
    assert byte_pair_merge(b"aaaaa", BYTE_VOCAB | {b"aa": 256}) == [256, 256, 97]


def test_matches_whole_pre_token_unreachable_by_merges():
    assert Encoder(BYTE_VOCAB | {b"abc": 256}).encode(["abc abc"]).to_pylist() == [
        [256, 32, 97, 98, 99]
    ]


@given(st.lists(TEXTS, min_size=1))
@settings(max_examples=300, deadline=None, database=None)
def test_token_ids_match_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode(texts).to_pylist() == list(map(expected_ids, texts))


def test_split_matches_tiktoken_for_all_code_points(encoder):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        reference = tiktoken.Encoding(
            "kind", pat_str=char_class, mergeable_ranks=BYTE_VOCAB, special_tokens={}
        )
        assert set(Encoder(BYTE_VOCAB, char_class).split(all_chars)) == set(
            reference.decode(reference.encode_ordinary(all_chars))
        )
    assert encoder.encode(["a\u0558's"]).to_pylist() == [[64, 145, 246, 6, 82]]


def test_encodes_very_long_pre_tokens(encoder, expected_ids):
    texts = [
        "a" * 20_001,
        " " * 20_000 + "x",
        "".join(random.Random(1).choices("etaoinü", k=20_000)),
    ]
    assert encoder.encode(texts).to_pylist() == list(map(expected_ids, texts))


def test_token_report_hashes_ids_and_round_tripped_text(
    spark, sample_tables, expected_ids
):
    rows_by_id = index_by("doc_id", token_report(spark, sample_tables))
    for doc_id, text in read_texts(sample_tables).items():
        ids = expected_ids(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        assert list(rows_by_id[doc_id].values()) == [doc_id, len(ids), *digests]


def test_decode_returns_bytes_and_rejects_unknown_ids(spark):
    def decode_ids(*id_lists):
        df = spark.createDataFrame(
            [(ids,) for ids in id_lists], "ids array<int>"
        ).coalesce(1)
        return [row.decoded for row in decode(df, BYTE_VOCAB | {b"ab": 300}).collect()]

    assert decode_ids(None, [], [300, 0xC3], None, [99]) == [
        b"",
        b"",
        b"ab\xc3",
        b"",
        b"c",
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids([299])
