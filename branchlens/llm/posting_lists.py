"""Set operations on posting lists (sorted lists of distinct integers).

Both merges use galloping search, after Demaine, López-Ortiz and Munro, "Adaptive Set Intersections, Unions, and
Differences" (2000): a range of one list that no other list interleaves is found in logarithmic time and copied in bulk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappop, heappush


def galloping_search(ids: list[int], target: int, start: int) -> int:
    """Return the first index at or after ``start`` whose id is at least ``target``, using exponential search."""
    stride = 1
    while start + stride <= len(ids) and ids[start + stride - 1] < target:
        start, stride = start + stride, 2 * stride
    return bisect_left(ids, target, start, min(start + stride, len(ids)))


def union(posting_lists: Sequence[list[int]]) -> list[int]:
    """Return the union by k-way merge. Each step copies from the list with the smallest head, up to the next smallest."""
    heap = sorted(
        (ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists) if ids
    )
    merged = []
    while heap:
        head, list_index, start = heappop(heap)
        ids = posting_lists[list_index]
        end = galloping_search(ids, heap[0][0] + 1, start) if heap else len(ids)
        merged += ids[start + 1 if merged and merged[-1] == head else start : end]
        if end < len(ids):
            heappush(heap, (ids[end], list_index, end))
    return merged


def difference(ids: list[int], excluded_ids: list[int]) -> list[int]:
    """Return the ``ids`` not in ``excluded_ids``, alternately searching each list for the other's current head."""
    result, start, excluded_pos = [], 0, 0
    while start < len(ids) and (
        excluded_pos := galloping_search(excluded_ids, ids[start], excluded_pos)
    ) < len(excluded_ids):
        end = galloping_search(ids, excluded_ids[excluded_pos], start)
        result += ids[start:end]
        start = end if end > start else start + 1
    return result + ids[start:]
