"""Find captures that detected mostly the same transmitters and therefore cover the same area.

Identical transmitter sets are deduplicated first. MinHash (Broder, 1997) with LSH banding then
generates candidate pairs, whose intersections are counted exactly. The false negative rate is 0.1%
at the similarity threshold, lower for more similar pairs, and zero for identical sets.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    sequence,
    struct,
    xxhash64,
)

from skysweep.model.packets import IS_VALID, filter_known_senders
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup, salted_join
from skysweep.sources.tables import read_table
from skysweep.workspace import materialize

MACS_PER_SHARD = 1024

_HASHES_PER_BAND = 3
_FALSE_NEGATIVE_RATE = 0.001
_SHARD_ID_SQL = "pmod(hash(sourcemac), shiftleft(1, halvings))"


def find_similar_captures(
    packets: DataFrame, min_jaccard: float = 0.5, shard_macs: int = MACS_PER_SHARD
) -> DataFrame:
    """Return similar capture pairs with their exact ``shared`` count and Jaccard similarity."""
    senders = filter_known_senders(packets.where(IS_VALID)).select(
        "capture_id", "sourcemac"
    )
    capture_macs = materialize(senders.distinct())
    capture_sets = materialize(_hash_address_sets(capture_macs))
    distinct_sets = capture_sets.groupBy("set", "size").agg(
        F.min("capture_id").alias("capture_id")
    )
    members = lookup(capture_macs, distinct_sets, ["capture_id"]).drop("capture_id")

    similar_pairs = (
        _count_shared_addresses(
            _find_candidate_pairs(members, min_jaccard),
            members,
            min_jaccard,
            shard_macs,
        )
        .selectExpr(
            "set_a", "set_b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
        .where(col("jaccard") >= min_jaccard)
    )
    self_pairs = distinct_sets.selectExpr(
        "set AS set_a", "set AS set_b", "size AS shared", "1D AS jaccard"
    )
    return _expand_to_capture_pairs(similar_pairs.unionByName(self_pairs), capture_sets)


def _hash_address_sets(capture_macs: DataFrame) -> DataFrame:
    """Return each capture's address count (``size``) and order-independent 128-bit hash (``set``)."""
    hash_parts = (
        expr(f"bit_xor(xxhash64({seed}, sourcemac)) AS half_{seed}") for seed in (0, 1)
    )
    return capture_macs.groupBy("capture_id").agg(
        struct(*hash_parts).alias("set"), count("*").alias("size")
    )


def _expand_to_capture_pairs(
    set_pairs: DataFrame, capture_sets: DataFrame
) -> DataFrame:
    left, right = (
        capture_sets.selectExpr(f"set AS set_{side}", f"capture_id AS {side}")
        for side in "ab"
    )
    return (
        salted_join(materialize(lookup(left, set_pairs, ["set_a"])), right, ["set_b"])
        .where("set_a != set_b OR a < b")
        .selectExpr(
            "least(a, b) AS capture_a",
            "greatest(a, b) AS capture_b",
            "shared",
            "jaccard",
        )
    )


def _find_candidate_pairs(members: DataFrame, min_jaccard: float) -> DataFrame:
    collision_prob = min(min_jaccard**_HASHES_PER_BAND, 1 - _FALSE_NEGATIVE_RATE)
    num_bands = math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - collision_prob))
    minhashes = (
        expr(f"min(xxhash64(mac, band, {seed}))") for seed in range(_HASHES_PER_BAND)
    )
    hashed = members.withColumns(
        {
            "mac": xxhash64("sourcemac"),
            "halvings": _num_shard_bits(col("size"), MACS_PER_SHARD),
        }
    )
    buckets = materialize(
        repartition_across_cluster(hashed, "set", expr(_SHARD_ID_SQL))
        .withColumn("band", explode(lit(list(range(num_bands)))))
        .groupBy("set", "size", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    left, right = (
        buckets.selectExpr("bucket", f"set AS set_{side}", f"size AS size_{side}")
        for side in "ab"
    )
    return (
        salted_join(left, right, ["bucket"])
        .where("set_a < set_b")
        .where(f"least(size_a, size_b) >= {min_jaccard} * greatest(size_a, size_b)")
        .drop("bucket")
        .distinct()
    )


def _num_shard_bits(size: Column, shard_macs: int) -> Column:
    """Return the number of hash bits needed to split a set into shards of about ``shard_macs``."""
    return ceil(log2(greatest(size / shard_macs, lit(1)))).cast("int")


def _count_shared_addresses(
    pairs: DataFrame, members: DataFrame, min_jaccard: float, shard_macs: int
) -> DataFrame:
    """Count each pair's common addresses, intersecting shard by shard to keep the arrays small.

    The larger set determines a pair's shard count, so each set is sharded at every shard count
    that one of its pairs could require.
    """
    size_bounds = col("size"), col("size") / min_jaccard + 1
    shard_bits_range = sequence(
        *(_num_shard_bits(size, shard_macs) for size in size_bounds)
    )
    set_shards = (
        members.withColumn("halvings", explode(shard_bits_range))
        .groupBy("set", "halvings", expr(f"{_SHARD_ID_SQL} AS shard"))
        .agg(collect_list("sourcemac").alias("macs"))
    )
    pair_shards = pairs.withColumn(
        "halvings", _num_shard_bits(greatest("size_a", "size_b"), shard_macs)
    )
    pair_shards = pair_shards.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, halvings) - 1)) AS shard"
    )
    for side in "ab":
        side_shards = set_shards.withColumnsRenamed(
            {"set": f"set_{side}", "macs": f"macs_{side}"}
        )
        pair_shards = lookup(
            pair_shards, side_shards, [f"set_{side}", "halvings", "shard"]
        )
    return pair_shards.groupBy(*pairs.columns).agg(
        F.sum(F.size(array_intersect("macs_a", "macs_b"))).alias("shared")
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_similar_captures(read_table(spark, data_dir, "packets"))
