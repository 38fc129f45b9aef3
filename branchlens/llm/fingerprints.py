"""Document fingerprinting with context-triggered piecewise hashing (CTPH).

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing" (2006). A rolling hash
is computed over the last few characters, and a chunk ends wherever it hits a trigger value modulo the block size. Each
chunk maps to one signature character, so an edit only changes the characters of the chunks it affects. Chunks are
deduplicated, keeping the first occurrence, so repetitive text gets a smaller block size instead of a signature filled
with one repeated pattern.

The fingerprint format is ``block size:signature:signature at twice the block size:digest of the whole text``.
"""

from __future__ import annotations

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

WINDOW_SIZE = 7
MIN_BLOCK_SIZE = 3

# Target chunks per signature. The initial block size aims for between half this value and this value. It is then halved
# while the distinct chunk count is below a quarter of it, or doubled while the count exceeds its square (for example,
# when every line contains a trigger).
SIGNATURE_LENGTH = 64

_SIGNATURE_ALPHABET = np.frombuffer(f"{ascii_letters}{digits}+/".encode(), np.uint8)

# Base of the polynomial hash (modulo 2**32) used for both windows and chunks.
_HASH_BASE = 0x01000193
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 32)


def piecewise_hash(text: str) -> str:
    """Compute the fingerprint of a single text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    # Precompute powers and prefix sums so that the hash of text[start:end] is (prefix[end] - prefix[start]) * powers[end].
    powers = np.full(len(code_points) + 1, _HASH_BASE, np.uint32).cumprod(
        dtype=np.uint32
    )
    prefix = np.zeros(len(code_points) + 1, np.uint32)
    np.cumsum(
        (code_points + 1)
        * np.full(len(code_points), _HASH_BASE_INVERSE, np.uint32).cumprod(
            dtype=np.uint32
        ),
        out=prefix[1:],
    )
    rolling_hashes = _mix_hashes(
        (prefix[WINDOW_SIZE:] - prefix[:-WINDOW_SIZE]) * powers[WINDOW_SIZE:]
    )

    def build_signature(block_size: int) -> str:
        bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(rolling_hashes[:-1] % block_size == block_size - 1)
                + WINDOW_SIZE,
                [len(code_points)],
            ]
        )
        chunk_hashes = _mix_hashes(np.diff(prefix[bounds]) * powers[bounds[1:]])
        distinct_hashes = np.array(list(dict.fromkeys(chunk_hashes.tolist())))
        return (
            _SIGNATURE_ALPHABET[distinct_hashes % len(_SIGNATURE_ALPHABET)]
            .tobytes()
            .decode()
            if text
            else ""
        )

    block_size = MIN_BLOCK_SIZE
    while block_size * SIGNATURE_LENGTH < len(code_points):
        block_size *= 2
    fine = build_signature(block_size)
    coarse = build_signature(2 * block_size)
    while block_size > MIN_BLOCK_SIZE and len(fine) < SIGNATURE_LENGTH // 4:
        block_size, fine, coarse = (
            block_size // 2,
            build_signature(block_size // 2),
            fine,
        )
    while len(fine) > SIGNATURE_LENGTH**2:
        block_size, fine, coarse = (
            2 * block_size,
            coarse,
            build_signature(4 * block_size),
        )
    return f"{block_size}:{fine}:{coarse}:{xxh3_64_hexdigest(code_points)}"


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the high bits of polynomial hashes into the low bits, which otherwise depend only on the input's low bits."""
    hashes = (hashes ^ hashes >> 16) * np.uint32(0x85EBCA6B)
    return hashes ^ hashes >> 15


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of each text. Identical texts get identical fingerprints, and null is treated as empty."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [piecewise_hash(text.as_py() or "") for text in texts], pa.string()
        )

    return fingerprints(F.make_valid_utf8(text))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column of ``docs``. Each row is processed independently."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, based on signature edit distance. Only identical texts score 1.

    Signatures are compared at their smallest common block size. If there is none, the texts differ too much in length
    and the similarity is 0. Equal fingerprints score 1, even for empty texts, and a null fingerprint yields null.
    """
    (left_block, left_fine, left_coarse), (right_block, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        F.when(left == right, 1.0)
        .when(left_block == right_block, _signature_similarity(left_fine, right_fine))
        .when(
            left_block == 2 * right_block,
            _signature_similarity(left_fine, right_coarse),
        )
        .when(
            2 * left_block == right_block,
            _signature_similarity(left_coarse, right_fine),
        )
        .when(left_block != right_block, 0.0)
    )


def _parse_fingerprint(fingerprints: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        F.split_part(fingerprints, F.lit(":"), F.lit(part)) for part in (1, 2, 3)
    )
    return block_size.cast("long"), fine, coarse


def _signature_similarity(left: Column, right: Column) -> Column:
    """Return the normalized Levenshtein similarity, discounting one character because it may match by chance."""
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return (
        F.greatest(max_length - F.levenshtein(left, right) - 1, F.lit(0)) / max_length
    )
