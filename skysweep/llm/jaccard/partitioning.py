"""Partition shingle sets across R-trees using prefix filtering, without missing any similar pair.

Bounding boxes in about a hundred dimensions overlap too much for a single corpus-wide tree, so the
corpus is indexed as a forest. Two sets can only reach similarity ``t`` if their prefixes, the first
``size - ceil(t * size) + 1`` shingles in any fixed order, intersect (Chaudhuri et al., 2006).
Shingles are ordered rarest first so that boilerplate such as menus and license text does not
generate candidate pairs.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    when,
    xxhash64,
)

from skysweep.llm.common.arrays import (
    flatten_list_array,
    to_list_array,
    parent_indices,
    run_offsets,
)
from skysweep.llm.jaccard.sets import shingle_batches
from skysweep.operators.joins import lookup
from skysweep.workspace import materialize

# Approximate number of shingles a task holds in memory, per counting bucket and per tile.
BUCKET_SHINGLES = 1_000_000
TILE_SHINGLES = 500_000
# Per-set overhead in a tile (count vector and metadata), measured in shingles.
_POINT_WEIGHT = 300


def prefix_length(threshold: Fraction) -> Column:
    """Return one more than the maximum number of a set's shingles that a similar set can lack."""
    max_distance = 1 - threshold
    return expr(f"size * {max_distance.numerator} div {max_distance.denominator} + 1")


def count_unique_shingles(
    texts: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return ``id`` and ``private``, a lower bound on the number of shingles unique to that text.

    A text whose prefix contains only unique shingles cannot match any other, which is the common
    case. To detect this, shingles are counted across all texts for a hash-based sample twice the
    size of the prefix. Texts that are not pruned here fall through to the full count in ``blocks``.
    """
    sample_fraction = min(1.0, 2 * float(1 - threshold))
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_shingles * sample_fraction / BUCKET_SHINGLES),
    )

    def bucket_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, offsets in shingle_batches(batches, width):
            sample_idx = np.flatnonzero(shingles & 0xFF < sample_fraction * 256)
            # Two occurrences prove a shingle is shared; drop the rest to avoid bucket skew.
            sample_idx = sample_idx[_first_two_mask(shingles[sample_idx])]
            doc_ids = ids.to_numpy()[parent_indices(offsets)[sample_idx]]
            shingles = shingles[sample_idx]
            # 32 bits are enough within a bucket, since a collision can only lower the bound.
            short_hashes = (shingles >> 32).astype(np.int32)
            yield _pack_buckets(
                (shingles >> 8) % n_buckets, ids=doc_ids, values=short_hashes
            )

    def count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
        shingles = flatten_list_array(bucket["values"])[0]
        doc_ids = flatten_list_array(bucket["ids"])[0]
        order = np.argsort(shingles)
        offsets = run_offsets(shingles[order])
        ids, counts = np.unique(
            doc_ids[order[offsets[:-1][np.diff(offsets) == 1]]], return_counts=True
        )
        id_hashes = (ids * np.int64(0x2545F4914F6CDD1D)) >> 32
        return pa.table(
            _pack_buckets(
                id_hashes % n_buckets, ids=ids, values=counts.astype(np.int32)
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        ids, inverse = np.unique(
            flatten_list_array(bucket["ids"])[0], return_inverse=True
        )
        totals = np.bincount(inverse, flatten_list_array(bucket["values"])[0]).astype(
            np.int64
        )
        return pa.table({"id": ids, "private": totals})

    bucket_schema = "bucket long, ids array<long>, values array<int>"
    postings = texts.mapInArrow(bucket_postings, bucket_schema)
    partial_counts = postings.groupBy("bucket").applyInArrow(
        count_unique_in_bucket, bucket_schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "id long, private long"
    )


def blocks(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``id``, ``size`` and ``block`` rows such that any two similar sets share a block.

    The blocking key of a prefix shingle is the smallest id containing it, so near-duplicates share
    a few blocks rather than one per common shingle. ``rarer`` is the number of the set's shingles
    that precede its first shingle in the block.
    """
    postings = shingle_sets.select("id", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("id").alias("block"))
        .where("holders > 1")
    )
    shingle_counts = (
        lookup(postings, shared_shingles, ["shingle"])
        .groupBy("id", "holders", "block")
        .count()
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), desc("block"))
    return (
        shingle_counts.withColumn("not_rarer", F.sum("count").over(frequency_window))
        .join(shingle_sets.select("id", "size"), "id")
        .withColumn("rarer", col("size") - col("not_rarer"))
        .where(col("rarer") < prefix_length(threshold))
        .groupBy("id", "size", "block")
        .agg(F.min("rarer").alias("rarer"))
    )


def tiles(block_members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign block members to size-bounded tiles (one R-tree each), adding ``tile`` and ``side``.

    Small blocks share a tile. Large blocks are split into slices, and each pair of slices forms a
    tile with sides -1 and 1. Any two members of a block are compared in exactly one tile, either on
    opposite sides or both on side 0. Members with the same ``pivot`` need no comparison, so a
    block's largest pivot group gets dedicated slices that are paired only with the other slices.
    """
    largest_group = expr(
        "max(struct(if(count > 1, weight, 0) AS weight, `pivot`)) AS crowd"
    )
    block_weights = materialize(
        block_members.groupBy("block", "pivot")
        .agg(
            F.sum(col("size") + _POINT_WEIGHT).alias("weight"),
            count("*").alias("count"),
        )
        .groupBy("block")
        .agg(F.sum("weight").alias("weight"), count("*").alias("pivots"), largest_group)
        .where("pivots > 1")
    )
    n_shared_tiles = (
        1 + (block_weights.agg(F.sum("weight")).first()[0] or 0) // tile_shingles
    )

    is_small_block = col("weight") <= tile_shingles
    n_dense_slices = when(is_small_block, 0).otherwise(
        ceil(col("crowd.weight") / tile_shingles)
    )
    n_regular_slices = ceil((col("weight") - col("crowd.weight")) / tile_shingles)
    in_dense_group = (n_dense_slices > 0) & (col("pivot") == col("crowd.pivot"))
    id_hash = xxhash64("id")
    other_slice = col("other")
    own_slice = when(in_dense_group, n_regular_slices + pmod(id_hash, n_dense_slices))
    own_slice = own_slice.otherwise(pmod(id_hash, n_regular_slices))
    n_paired_slices = n_regular_slices + when(in_dense_group, 0).otherwise(
        n_dense_slices
    )
    tile = when(is_small_block, pmod(xxhash64("block"), lit(n_shared_tiles))).otherwise(
        xxhash64(
            "block", least(own_slice, other_slice), greatest(own_slice, other_slice)
        )
    )
    side = sign(own_slice - other_slice).cast("int")
    return (
        lookup(block_members, block_weights, ["block"])
        .withColumn("other", explode(sequence(lit(0), n_paired_slices - 1)))
        .select("id", "pivot", "block", tile.alias("tile"), side.alias("side"))
    )


def _first_two_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that keeps at most two occurrences of each value."""
    order = np.argsort(values)
    mask = np.ones(len(values), bool)
    mask[order[2:]] = values[order[2:]] != values[order[:-2]]
    return mask


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of lists per bucket, far cheaper to shuffle than a row per value."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket_ids[order])
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[offsets[:-1]]], **list_columns})
