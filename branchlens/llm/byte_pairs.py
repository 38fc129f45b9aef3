"""Byte-level BPE encoding and decoding with a rank file in the tiktoken format.

Each batch of texts is split into pre-tokens, and each distinct pre-token is encoded by one of two paths. The fast path
uses a minimal perfect hash to look up those already in the vocabulary. The rest go through BPE merging, which stores
their bytes as a linked list and takes candidate pairs from a min-heap. No shuffle is required.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, count
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from branchlens.llm.documents import (
    id_and_text_columns,
    read_documents,
    with_computed_columns,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_BATCH_BYTES = 1 << 20

# Limits of the per-task merge cache: maximum entries, and maximum size in bytes of a cached pre-token.
_REMEMBERED, _REMEMBERED_BYTES = 1 << 19, 32

# Letters and numbers added after Unicode 16.0, the version that tiktoken uses.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_CHAR_RANGES = "".join(
    re.sub(r"\w+", lambda match: chr(int(match[0], 16)), _NEWER_CODE_POINTS).split()
)

# Check the overall range first, so characters below the lowest newer code point are rejected in one comparison.
_NEWER_CHAR_PATTERN = re.compile(
    f"[{_NEWER_CHAR_RANGES[0]}-{_NEWER_CHAR_RANGES[-1]}](?<=[{_NEWER_CHAR_RANGES}])"
)
_UNASSIGNED_CHAR = "\uffff"

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Load the token-to-ID mapping from a local rank file, by default the 50k file in ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as file:
        return {
            b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, file))
        }


class PerfectHash:
    """Minimal perfect hash that maps n distinct keys to slots 0 to n - 1. Unknown keys map to an arbitrary slot.

    Built with hash-and-displace: keys are hashed into buckets, and each bucket, largest first, gets the first seed that
    maps its keys to free slots. Single-key buckets skip the search and store a free slot directly, as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = self._hashes(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("The keys must be distinct.")
        self._seeds = np.zeros(len(keys), np.int64)
        buckets: dict[int, list[int]] = {}
        for key_hash in hashes.tolist():
            buckets.setdefault(key_hash % len(keys), []).append(key_hash)
        free_slots = set(range(len(keys)))
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                self._seeds[bucket] = ~free_slots.pop()
                continue
            for seed in count():
                slots = {self._displaced(member, seed) for member in members}
                if len(slots) == len(members) and slots <= free_slots:
                    self._seeds[bucket] = seed
                    free_slots -= slots
                    break

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = self._hashes(keys)
        seeds = self._seeds[hashes % len(self._seeds)]
        return np.where(
            seeds < 0,
            ~seeds,
            self._displaced(hashes, seeds.astype(np.uint64)).astype(np.int64),
        )

    def _displaced(
        self, hashes: int | np.ndarray, seeds: int | np.ndarray
    ) -> int | np.ndarray:
        return (((hashes * (2 * seeds + 1)) & 0xFFFFFFFFFFFFFFFF) >> 32) % len(
            self._seeds
        )

    @staticmethod
    def _hashes(keys: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def byte_pair_merge(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token in O(n log n) by merging adjacent parts, lowest rank first and leftmost on ties.

    Parts are identified by their start offset. A heap entry is stale once its pair no longer ends at the stored offset.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], prev_start[end], next_start[middle] = end, start, size
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class Encoder:
    """BPE encoder for one vocabulary, using a perfect hash lookup with a fallback to byte-pair merging."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens = list(ranks)
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._index = PerfectHash(tokens)
        slot_order = np.argsort(self._index.slots(tokens))
        self._tokens = pa.array(tokens, pa.binary()).take(slot_order)
        self._packed_ids = pa.array(
            [pack("<i", rank) for rank in ranks.values()], pa.binary()
        ).take(slot_order)
        self._merged: dict[bytes, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens, treating characters added after Unicode 16.0 as unassigned."""
        masked, num_masked = _NEWER_CHAR_PATTERN.subn(_UNASSIGNED_CHAR, text)
        if not num_masked:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        pre_tokens = list(map(self.split, texts))
        pieces = (
            pa.array(list(chain.from_iterable(pre_tokens)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        packed = self._resolve(pieces.dictionary).take(pieces.indices)
        offsets, data = _concat_parts(packed, np.cumsum([0, *map(len, pre_tokens)]))
        return pa.ListArray.from_arrays(
            offsets // 4, np.frombuffer(data, "<i4", offsets[-1] // 4)
        )

    def _resolve(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token IDs of each pre-token, packed as little-endian int32 values."""
        slots = self._index.slots(pieces.to_numpy(zero_copy_only=False))
        miss_mask = pc.not_equal(self._tokens.take(slots), pieces)
        misses = pieces.filter(miss_mask).to_numpy(zero_copy_only=False)
        merged = pa.array(
            [self._merged.get(piece) or self._merge(piece) for piece in misses],
            pa.binary(),
        )
        return pc.replace_with_mask(self._packed_ids.take(slots), miss_mask, merged)

    def _merge(self, piece: bytes) -> bytes:
        ids = byte_pair_merge(piece, self._ranks)
        packed = pack(f"<{len(ids)}i", *ids)
        if len(self._merged) >= _REMEMBERED:
            self._merged.clear()
        if len(piece) <= _REMEMBERED_BYTES:
            self._merged[piece] = packed
        return packed


class Decoder:
    """BPE decoder that maps the token IDs of one vocabulary back to bytes."""

    def __init__(self, ranks: Ranks) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        offsets, data = _concat_parts(
            tokens, np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        )
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), data]
        )


def _to_python_strings(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _concat_parts(
    parts: pa.BinaryArray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Buffer]:
    """Concatenate the parts between consecutive ``bounds`` and return the offsets and data buffer.

    The parts are already contiguous in memory, so the data is not copied.
    """
    _, offsets, data = parts.buffers()
    return np.frombuffer(offsets, np.int32, len(parts) + 1)[
        bounds
    ], data or pa.py_buffer(b"")


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each text into an ``ids`` column, replacing any existing column of that name.

    There are no special tokens. Null or empty text yields an empty list, and invalid UTF-8 is read as U+FFFD. Each row
    is encoded independently, regardless of its other columns.
    """
    encoder = Encoder(ranks, pattern)
    return with_computed_columns(
        docs,
        "text",
        lambda texts: [encoder.encode(_to_python_strings(texts))],
        "ids array<int>",
        _BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    A null or empty list decodes to empty bytes. A null or out-of-vocabulary ID fails the job.
    """
    decoder = Decoder(ranks)
    return with_computed_columns(
        encoded_df,
        "ids",
        lambda ids: [decoder.decode(ids)],
        "decoded binary",
        _BATCH_BYTES,
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply the equivalent of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encoder = Encoder(ranks, pattern)
    decoder = Decoder(ranks)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(_to_python_strings(texts))
        return [ids, decoder.decode(ids)]

    return with_computed_columns(
        docs, "text", round_trip, "ids array<int>, decoded binary", _BATCH_BYTES
    )


def token_report(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Round-trip each document and report its token count and the SHA-256 digests of its IDs and decoded bytes."""
    return encode_and_decode(
        read_documents(spark, source).select(*id_and_text_columns()),
        read_ranks(rank_file),
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
