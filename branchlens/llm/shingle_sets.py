"""Word shingle sets and the bounds used to compare them against a Jaccard similarity threshold.

A shingle set is a sorted array of 64-bit shingle hashes. The *distance* between two sets is the size of their symmetric
difference.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from branchlens.llm.documents import split_words

# Upper bound on the set size in each band. Bounds grow by about 25%, and the last exceeds the size of any text.
SIZE_BANDS = list(
    accumulate(range(96), lambda bound, _: bound + bound // 4 + 1, initial=1)
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return (values ^ values >> 29) * _HASH_MULTIPLIER


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle set. A text under ``shingle_size`` words yields one shingle, or none if it has no words."""
    words, offsets = split_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    hashes_by_width = [vocab_hashes[words.indices.to_numpy()]]
    for width in range(1, shingle_size):
        hashes_by_width.append(
            _mix_hashes(
                hashes_by_width[-1][:-1] * _HASH_MULTIPLIER + hashes_by_width[0][width:]
            )
        )
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        extra_words = max(min(shingle_size, end - start) - 1, 0)
        shingles = np.sort(
            hashes_by_width[extra_words][start : end - extra_words].view(np.int64)
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


@dataclass(frozen=True)
class JaccardThreshold:
    """A similarity threshold: two sets match if their intersection is at least ``percent`` percent of their union."""

    percent: int

    def __post_init__(self) -> None:
        if not isinstance(self.percent, int) or not 1 <= self.percent <= 100:
            raise ValueError("The similarity is a whole percentage from 1 to 100.")

    def max_distance(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum distance at which two sets match, given the sum of their sizes."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> list[int]:
        """Return the band for this set size, then the larger bands that can contain a match. An empty set has no bands."""
        return (
            SIZE_BANDS[
                bisect_left(SIZE_BANDS, size) : bisect_left(
                    SIZE_BANDS, size * 100 // self.percent
                )
                + 1
            ]
            if size
            else []
        )

    def slice_keys(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return a signature key for the set's shingles in each slice of the hash range, and the number of extra slices.

        Each differing shingle changes the key of one slice. There are more slices than the maximum distance between two
        matching sets up to this band, so by the pigeonhole principle they share at least one key, plus one per extra slice.
        """
        distance = self.max_distance(2 * band)
        extra_slices = (distance + 3) // 4
        num_slices = distance + 1 + extra_slices
        hashes = shingles.view(np.uint64)
        keys = _mix_hashes(
            np.arange(band << 32, (band << 32) + num_slices, dtype=np.uint64)
        )
        np.add.at(keys, ((hashes >> 32) * num_slices >> 32).view(np.int64), hashes)
        return keys.view(np.int64), extra_slices


def build_bitmaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set, as a row of 64-bit words in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the distance between their
    sets, which gives an upper bound on the overlap. Bitmaps have at least as many bits as the largest set has shingles.
    """
    num_bits = 64 * (max(map(len, shingle_sets)) // 64 + 1)
    bitmaps = [
        np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) & 1)
        for shingles in shingle_sets
    ]
    return np.stack(bitmaps).view(np.uint64)


def compute_set_distances(
    query: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact distance from the sorted ``query`` array to each candidate, computed from intersection sizes."""
    sizes = np.fromiter(map(len, candidates), np.int64)
    probes = np.concatenate(candidates)
    if not len(query):
        return sizes
    match_indices = np.flatnonzero(
        query.take(query.searchsorted(probes), mode="clip") == probes
    )
    return (
        len(query)
        + sizes
        - 2 * np.diff(match_indices.searchsorted(sizes.cumsum()), prepend=0)
    )


def diff_from_majority(shingle_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference from the majority shingles. This preserves distances and shrinks near-duplicates."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    majority_shingles = shingles[2 * counts > len(shingle_sets)]
    return [
        np.setxor1d(shingle_set, majority_shingles, assume_unique=True)
        for shingle_set in shingle_sets
    ]
