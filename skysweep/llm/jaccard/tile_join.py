"""Per-tile similarity join: find candidates with an R-tree over count vectors, then verify them."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from skysweep.llm.common.arrays import (
    lengths_to_offsets,
    flatten_list_array,
    list_sums,
    ranges,
    run_offsets,
)
from skysweep.llm.jaccard import rtree

# Point layout: three key dimensions, the set size, then the shingle count of each hash group.
_BLOCK = 0
_SIDE = 1
_PIVOT = 2
_SIZE = 3
_COUNTS = slice(4, None)


def candidate_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs whose similarity upper bound meets the threshold.

    In each hash group, two sets overlap by at most the smaller of their counts. Summing these
    minima over the upper corners of two boxes bounds the overlap of any sets they contain (Zhang
    et al., 2017). Rows from different blocks or with the same pivot are never paired.
    """
    block_codes = np.unique(np.asarray(tile["block"]), return_inverse=True)[1]
    _, pivot_codes, pivot_counts = np.unique(
        tile["pivot"], return_inverse=True, return_counts=True
    )
    # Map all singleton pivots to 0 so that the tree sorts those rows by their count vectors.
    pivot_codes = np.where(pivot_counts[pivot_codes] > 1, pivot_codes + 1, 0)
    counts = flatten_list_array(tile["counts"])[0].reshape(len(tile), -1)
    leading_dims = np.column_stack(
        [block_codes, tile["side"], pivot_codes, counts.sum(axis=1)]
    ).astype(np.int32)

    def may_match(boxes: rtree.Boxes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = boxes
        mask = (low[a, _BLOCK] <= high[b, _BLOCK]) & (low[b, _BLOCK] <= high[a, _BLOCK])
        mask &= (low[a, _SIDE] + low[b, _SIDE] <= 0) & (
            high[a, _SIDE] + high[b, _SIDE] >= 0
        )
        min_pivot = np.minimum(low[a, _PIVOT], low[b, _PIVOT])
        mask &= (min_pivot == 0) | (
            min_pivot < np.maximum(high[a, _PIVOT], high[b, _PIVOT])
        )
        a, b = a[mask], b[mask]
        max_overlap = np.minimum(high[a, _COUNTS], high[b, _COUNTS]).sum(axis=1)
        max_overlap = np.minimum(
            max_overlap, np.minimum(high[a, _SIZE], high[b, _SIZE])
        )
        size_sum = np.maximum(low[a, _SIZE], max_overlap) + np.maximum(
            low[b, _SIZE], max_overlap
        )
        mask[mask] = _meets_threshold(max_overlap, size_sum - max_overlap, threshold)
        return mask

    return rtree.self_join(np.hstack([leading_dims, counts]), may_match, keys=_SIZE)


def filter_candidate_rows(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Keep rows that appear in a candidate pair, so only their shingle sets need to be fetched."""
    is_candidate = np.zeros(len(tile), bool)
    for left, right in candidate_pairs(tile, threshold):
        is_candidate[left] = is_candidate[right] = True
        if is_candidate.all():
            break
    return tile.select(["id", "pivot", "block", "tile", "side"]).filter(is_candidate)


def pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile's similar pairs as ``id_a`` < ``id_b`` with their ``similarity``."""
    ids = np.asarray(tile["id"])
    empty = np.zeros(0, np.int64)
    pair_batches = [(empty, empty, np.zeros(0)), *_find_similar_pairs(tile, threshold)]
    left, right, similarity = map(np.concatenate, zip(*pair_batches))
    id_a = np.minimum(ids[left], ids[right])
    id_b = np.maximum(ids[left], ids[right])
    return pa.table({"id_a": id_a, "id_b": id_b, "similarity": similarity})


def summarize_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Aggregate similar pairs to one row per ``id``, with the number of ``linked`` documents and
    ``parent``, the smallest id in its connected component within the tile."""
    ids, node_idx = np.unique(np.asarray(tile["id"]), return_inverse=True)
    copy_counts = np.asarray(tile["copies"])
    root = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for left, right, _ in _find_similar_pairs(tile, threshold):
        a, b = node_idx[left], node_idx[right]
        np.add.at(link_counts, a, copy_counts[right])
        np.add.at(link_counts, b, copy_counts[left])
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
    return pa.table({"id": ids, "parent": ids[root], "linked": link_counts}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield verified row pairs and their similarity, each only from its first common block."""
    shingle_sets = _EncodedSets(tile["shingles"])
    earlier_blocks = _EncodedSets(tile["earlier_blocks"])
    for left, right in candidate_pairs(tile, threshold):
        is_first_block = earlier_blocks.overlaps(left, right) == 0
        left = left[is_first_block]
        right = right[is_first_block]
        overlap = shingle_sets.overlaps(left, right)
        union = shingle_sets.sizes[left] + shingle_sets.sizes[right] - overlap
        is_similar = _meets_threshold(overlap, union, threshold)
        yield left[is_similar], right[is_similar], overlap[is_similar] / union[
            is_similar
        ]


def _meets_threshold(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= union * threshold.numerator


class _EncodedSets:
    """A column of sets, dictionary-encoded so intersections can use a boolean lookup table."""

    def __init__(self, list_column: pa.ChunkedArray):
        values, self._bounds = flatten_list_array(list_column)
        distinct_values, self._members = np.unique(values, return_inverse=True)
        self._marked = np.zeros(len(distinct_values), bool)
        self.sizes = np.diff(self._bounds)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = np.zeros(len(left), np.int64)
        order = np.flatnonzero((self.sizes[left] > 0) & (self.sizes[right] > 0))
        order = order[np.argsort(left[order])]
        offsets = run_offsets(left[order])
        for start, stop in zip(offsets[:-1], offsets[1:]):
            pair_idx = order[start:stop]
            left_row = left[pair_idx[0]]
            right_rows = right[pair_idx]
            left_codes = self._members[
                self._bounds[left_row] : self._bounds[left_row + 1]
            ]
            right_codes = self._members[
                ranges(self._bounds[right_rows], self.sizes[right_rows])
            ]
            self._marked[left_codes] = True
            overlaps[pair_idx] = list_sums(
                self._marked[right_codes], lengths_to_offsets(self.sizes[right_rows])
            )
            self._marked[left_codes] = False
        return overlaps
