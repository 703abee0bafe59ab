"""Assign documents to shards with jump consistent hashing (Lamping and Veach, 2014).

A document's shard depends only on its id and the shard count, so no hash ring or lookup table is
needed. Adding shards moves the minimum number of rows, and only into the new shards. Within a
shard, ``slot`` is the zero-based row number in a deterministic pseudorandom order. Edge cases:

- Rows with the same id go to the same shard, as do all rows with a null id. Each gets its own slot.
- Text may be null, empty or long; it does not affect the shard.
- Empty input gives an empty result. Existing ``shard`` and ``slot`` columns are overwritten, and
  all other columns are returned unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from skysweep.llm.common.columns import column, let
from skysweep.llm.common.frames import row_as_struct
from skysweep.llm.common.running import running_sum
from skysweep.llm.tables import read_corpus

# Multiplier of the linear congruential generator used in the paper.
_MULTIPLIER = 2862933555777941757
# A key needs about ln(shards) jumps. None of the 2^64 keys is expected to approach this limit.
_MAX_JUMPS = 128
_LOW_32_BITS_MASK = 0xFFFFFFFF


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the shard for a 64-bit key, matching other jump consistent hash implementations."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def make_state(key: Column, shard: Column, next_shard: Column) -> Column:
        return struct(
            key.alias("key"), shard.alias("shard"), next_shard.alias("following")
        )

    def jump(state: Column, _: Column) -> Column:
        def advance(key: Column) -> Column:
            scale = float(2**31) / (shiftrightunsigned(key, 33) + 1)
            return make_state(
                key, state["following"], floor((state["following"] + 1) * scale)
            )

        return when(
            state["following"] < n_shards, let(_next_random(state["key"]), advance)
        ).otherwise(state)

    zero = lit(0).cast("long")
    iterations = array_repeat(zero, min(n_shards, _MAX_JUMPS))
    return aggregate(iterations, make_state(key, zero, zero), jump)["shard"].cast("int")


def _next_random(key: Column) -> Column:
    """Compute ``key * _MULTIPLIER + 1`` mod 2^64 in 32-bit halves to avoid ANSI overflow errors."""
    mult_high = (_MULTIPLIER >> 32) + 1
    mult_low = (_MULTIPLIER & _LOW_32_BITS_MASK) - 2**32
    key_high = shiftright(key, 32)
    key_low = key.bitwiseAND(_LOW_32_BITS_MASK)
    low = key_low * mult_low + 1
    high = (
        shiftright(low, 32)
        + (key_high * mult_low).bitwiseAND(_LOW_32_BITS_MASK)
        + key_low * mult_high
    )
    return shiftleft(high, 32).bitwiseOR(low.bitwiseAND(_LOW_32_BITS_MASK))


@dataclass(frozen=True)
class Sharder:
    """Assigns rows to ``shards`` shards by hashing the stable key in ``id_col`` as a string."""

    shards: int = 16
    id_col: str = "doc_id"

    def shard(self) -> Column:
        return jump_hash(xxhash64(column(self.id_col).cast("string")), self.shards)

    def assign(self, docs_df: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot``. Rows are shuffled once, with each shard split over tasks."""
        docs_df = docs_df.drop("shard", "slot")
        hashable_cols = (
            name
            for name, dtype in docs_df.dtypes
            if not re.search("map<|variant", dtype)
        )
        sort_key = xxhash64(lit("slot"), *map(column, hashable_cols))
        # Use about sqrt(rows per shard) blocks to keep both levels of the running sum small.
        block_bits = max(1, (docs_df.count() // self.shards).bit_length() // 2)
        keyed_df = docs_df.select(
            row_as_struct(docs_df), self.shard().alias("shard"), sort_key.alias("place")
        )
        keyed_df = keyed_df.withColumn("block", shiftright("place", 64 - block_bits))
        ranked_df = running_sum(keyed_df, ["shard"], ["place"], rank=lit(1))
        return ranked_df.select("row.*", "shard", (col("rank") - 1).alias("slot"))

    def write(self, docs_df: DataFrame, path: str) -> None:
        """Write Parquet to a new ``path``, partitioned by shard, with files and rows in slot order."""
        sharded_df = self.assign(docs_df).repartitionByRange("shard", "slot")
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)

    def moves(self, docs_df: DataFrame, n_shards: int) -> DataFrame:
        """Return the id, ``shard`` and ``new_shard`` of rows moved by resharding to ``n_shards``."""
        new_shard = Sharder(n_shards, self.id_col).shard().alias("new_shard")
        assignments_df = docs_df.select(
            column(self.id_col), self.shard().alias("shard"), new_shard
        )
        return assignments_df.where("shard != new_shard")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard, slot and shard after adding one."""
    sharder = Sharder()
    content = coalesce("text", lit("")).cast("binary")
    manifest_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharder.assign(manifest_df).withColumn(
        "grown_shard", Sharder(sharder.shards + 1).shard()
    )
