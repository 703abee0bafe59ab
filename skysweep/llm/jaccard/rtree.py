"""A packed in-memory R-tree for spatial self-joins within a single task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
# Number of node pairs expanded at a time, which bounds the join's memory usage.
_NODE_PAIR_BATCH_SIZE = 1024


class Boxes(NamedTuple):
    """Minimum and maximum corners of the nodes at one tree level. For a point, both are equal."""

    low: np.ndarray
    high: np.ndarray


def self_join(
    points: np.ndarray,
    may_match: Callable[[Boxes, np.ndarray, np.ndarray], np.ndarray],
    keys: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for matching pairs of points, without self-pairs or duplicates.

    ``may_match(boxes, a, b)`` returns a mask of the node pairs that could contain matching points.
    Both sides are traversed in lockstep and all other pairs are pruned (Brinkhoff et al., 1993).
    Nodes are split on the first ``keys`` dimensions before any others.
    """
    order, levels = _bulk_load(points, keys)
    child_a, child_b = np.divmod(np.arange(FANOUT**2), FANOUT)

    def traverse(depth: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple]:
        boxes = levels[depth]
        is_leaf_level = depth == len(levels) - 1
        a = (a[:, None] * FANOUT + child_a).ravel()
        b = (b[:, None] * FANOUT + child_b).ravel()
        is_valid = (a + is_leaf_level <= b) & (b < len(boxes.low))
        a, b = a[is_valid], b[is_valid]
        is_candidate = may_match(boxes, a, b)
        a, b = a[is_candidate], b[is_candidate]
        if is_leaf_level:
            yield order[a], order[b]
            return
        for start in range(0, len(a), _NODE_PAIR_BATCH_SIZE):
            batch = slice(start, start + _NODE_PAIR_BATCH_SIZE)
            yield from traverse(depth + 1, a[batch], b[batch])

    root = np.zeros(1, np.int64)
    return traverse(0, root, root)


def _bulk_load(points: np.ndarray, keys: int) -> tuple[np.ndarray, list[Boxes]]:
    """Build the tree top-down, splitting each node into equal children along its longest axis."""
    order = positions = np.arange(len(points))
    node_size = FANOUT
    while node_size < len(points):
        node_size *= FANOUT
    boxes = _compute_bounding_boxes(points, node_size)
    levels = []
    while node_size > 1:
        extents = boxes.high - boxes.low
        key_varies = extents[:, :keys] > 0
        split_axis = np.where(
            key_varies.any(axis=1), key_varies.argmax(axis=1), extents.argmax(axis=1)
        )
        node_idx = positions // node_size
        order = order[np.lexsort((points[order, split_axis[node_idx]], node_idx))]
        node_size //= FANOUT
        boxes = _compute_bounding_boxes(points[order], node_size)
        levels.append(boxes)
    return order, levels


def _compute_bounding_boxes(points: np.ndarray, node_size: int) -> Boxes:
    if node_size == 1:
        return Boxes(points, points)
    starts = np.arange(0, len(points), node_size)
    return Boxes(
        np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    )
