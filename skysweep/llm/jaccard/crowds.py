"""Resolve dense groups of near-duplicates against a pivot to avoid pairwise comparisons."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, size, struct

from skysweep.operators.joins import lookup
from skysweep.workspace import materialize

# Minimum number of sets a block needs to be assigned a pivot.
MIN_DENSE_GROUP_SIZE = 32


def pivots(
    block_members: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``id`` and ``pivot`` for sets reaching ``min_similarity`` to their largest block's pivot.

    A block's pivot is the member with the lowest ``rarer`` count. In a group of near-duplicates,
    this is the text the others were derived from. Each set is compared only once, regardless of
    group size.
    """
    dense_blocks = materialize(
        block_members.groupBy("block")
        .agg(
            count("*").alias("count"), F.min(struct("rarer", "id"))["id"].alias("pivot")
        )
        .where(col("count") >= MIN_DENSE_GROUP_SIZE)
    )
    assignments = (
        lookup(block_members, dense_blocks, ["block"])
        .groupBy("id")
        .agg(F.max(struct("count", "pivot"))["pivot"].alias("pivot"))
    )
    pivot_sets = shingle_sets.selectExpr("id AS pivot", "shingles AS centre").join(
        dense_blocks, "pivot", "semi"
    )
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    size_factor = min_similarity.numerator
    overlap_factor = min_similarity.numerator + min_similarity.denominator
    return (
        lookup(shingle_sets.join(materialize(assignments), "id"), pivot_sets, ["pivot"])
        .where(overlap * overlap_factor >= (col("size") + size("centre")) * size_factor)
        .select("id", "pivot")
    )
