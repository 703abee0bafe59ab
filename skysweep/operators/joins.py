"""Skew-tolerant equi-joins."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit, pmod, xxhash64

from skysweep.operators.groups import repartition_across_cluster

# Target number of (left, right) rows per salt bucket of a join key.
SALT_BUCKET_ROWS = (16_384, 256)


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key, before joining them to their own aggregate.

    Spark would infer this filter for one side only. Applying it to both keeps their plans
    identical, so the upstream shuffles are reused.
    """
    return rows.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution
    (AQE) splits a skewed key across tasks, but only if the join has its own shuffles. Next to an
    aggregate, a window or another join on the same key, it reuses their partitioning and the
    skewed key stays in one task. An extra join key, unused by adjacent operators, forces separate
    shuffles.
    """
    key_exprs = (
        f"try_cast({key} AS {table.schema[key].dataType.simpleString()})" for key in on
    )
    route_key = expr(
        f"hash({zlib.crc32(' '.join(table.columns).encode())}, {', '.join(key_exprs)})"
    )
    keyed_df = rows.withColumn("_route", route_key)
    return keyed_df.join(
        table.withColumn("_route", route_key), [*on, "_route"], how
    ).drop("_route")


def hashed_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a lookup as a shuffle hash join.

    Intended for a table with one row per key that grows with ``rows`` but stays much smaller. Such
    a table becomes too large to broadcast, and a sort-merge join would sort all of ``rows``. Here
    each task holds only its partition of the table and streams the other side.
    """
    return lookup(rows, table.hint("shuffle_hash"), on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    slice_rows: tuple[int, int] = SALT_BUCKET_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys on both sides.

    Such keys have a small input but a large output, so AQE does not detect the skew. Their rows
    on each side are hashed into salt buckets, and each pair of buckets is joined separately. Both
    inputs are read twice and should be cheap to compute.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = (
        rows.select(*on, lit(side).alias("side")) for side, rows in sides.items()
    )
    bucket_count_exprs = (
        expr(f"ceil(count_if(side = '{side}') / {bucket_size}) AS {side}")
        for side, bucket_size in zip(sides, slice_rows)
    )
    bucket_counts = DataFrame.union(*tagged_keys).groupBy(*on).agg(*bucket_count_exprs)
    skewed_keys = bucket_counts.where("_left > 1 OR _right > 1")

    def add_salt(this_side: str, other_side: str) -> DataFrame:
        rows = sides[this_side]
        return (
            lookup(rows, skewed_keys, on, "left")
            .withColumn(
                this_side, pmod(xxhash64(*rows.columns), greatest(this_side, lit(1)))
            )
            .withColumn(
                other_side, expr(f"explode(sequence(0, greatest({other_side}, 1) - 1))")
            )
        )

    join_keys = [*on, *sides]
    return (
        repartition_across_cluster(add_salt("_left", "_right"), *join_keys)
        .join(add_salt("_right", "_left"), join_keys)
        .drop(*sides)
    )
