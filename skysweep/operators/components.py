"""Connected components of a graph whose edges link nearby grid points.

The grid is partitioned into a hierarchy of tiles. The smallest tiles resolve their internal edges
first. Each larger tile then processes only the edges that cross between its child tiles, with the
endpoints already replaced by component labels. A task therefore holds at most one tile's edges,
and the number of passes is bounded by the number of tile sizes, regardless of graph diameter.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    lit,
    when,
    zip_with,
)

from skysweep.operators.joins import lookup
from skysweep.workspace import materialize

# Log2 of each tile's side length. The largest tile covers all coordinates within +/-2^22.
TILE_BITS = (9, 13, 17, 21, 24)
# Makes coordinates positive and keeps the origin, where sites cluster, away from tile boundaries.
_GRID_OFFSET = 0x555555


def connected_components(
    edges: DataFrame, within: Sequence[str] = (), tile_bits: Sequence[int] = TILE_BITS
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node id connected to it.

    Nodes that are their own component label are omitted. ``edges`` has the integer ids ``src`` and
    ``dst``, and their grid coordinates as the arrays ``src_at`` and ``dst_at``. The ``within``
    columns partition the edges into independent graphs.
    """
    max_coord_xor = array_max(
        zip_with(
            "src_at",
            "dst_at",
            lambda a, b: (a + _GRID_OFFSET).bitwiseXOR(b + _GRID_OFFSET),
        )
    )
    tile_expr = (
        f"xxhash64(transform(src_at, at -> shiftright(at + {_GRID_OFFSET}, bits)))"
    )
    tiled_edges = materialize(
        edges.withColumn("differing", max_coord_xor)
        .withColumn(
            "bits", coalesce(*(when(col("differing") < 2**b, b) for b in tile_bits))
        )
        .selectExpr(*within, "src", "dst", "bits", f"{tile_expr} AS tile")
    )
    labels = tiled_edges.selectExpr(*within, "src AS node", "src AS component").where(
        "false"
    )
    for bits in sorted(tiled_edges.agg(collect_set("bits")).first()[0]):
        level_edges = tiled_edges.where(col("bits") == bits)
        level_edges = relabel(relabel(level_edges, labels, "src"), labels, "dst")
        new_labels = level_edges.groupBy(*within, "tile").applyInArrow(
            lambda tile_edges: _union_find_tile(tile_edges, within), labels.schema
        )
        labels = materialize(
            relabel(labels, new_labels, "component").unionByName(new_labels)
        )
    return labels


def relabel(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Replace the ids in ``node_col`` with their component labels, keeping unlabelled ids."""
    within = [name for name in labels.columns if name not in ("node", "component")]
    label_lookup = labels.selectExpr(
        *within, f"node AS {node_col}", "component AS _component"
    )
    joined = lookup(df, label_lookup, [*within, node_col], "left")
    return joined.withColumn(node_col, coalesce("_component", node_col)).select(
        *df.columns
    )


def grid_id(*coordinates: str) -> Column:
    """Pack up to three coordinates within +/-2^20 into a long that preserves their sort order."""
    packed = lit(0).cast("long")
    for coordinate in coordinates:
        packed = packed * 2**21 + (col(coordinate) + 2**20)
    return packed


def _union_find_tile(edges: pa.Table, within: Sequence[str]) -> pa.Table:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    group_cols = {
        name: pa.repeat(edges[name][0], int(is_non_root.sum())) for name in within
    }
    return pa.table(
        group_cols | {"node": nodes[is_non_root], "component": nodes[root][is_non_root]}
    )
