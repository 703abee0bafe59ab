"""Cumulative aggregates that scale to arbitrarily large groups.

The input needs a ``block`` column that is non-decreasing in sort order. A window function runs
within each block, so the task that handles the whole group processes only one row per block. The
group columns and ``block`` must not be null.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from skysweep.workspace import materialize


def with_range_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition id as ``block``."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("block", spark_partition_id())
    )


def running_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add the cumulative sum of each expression within its group, including the current row."""
    return _prefix_scan(df, group_cols, order_cols, exprs, F.sum, operator.add)


def running_xor(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **exprs: Column
) -> DataFrame:
    """Like ``running_sum``, but with bitwise XOR instead of addition."""
    return _prefix_scan(
        df, group_cols, order_cols, exprs, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )


def _prefix_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: dict[str, Column],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    keys = [*group_cols, "block"]
    carry_window = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    df = df.withColumns(exprs)
    block_totals = df.groupBy(*keys).agg(*(agg_fn(name).alias(name) for name in exprs))
    carry_cols = (
        coalesce(agg_fn(name).over(carry_window), lit(0)).alias(name) for name in exprs
    )
    result_cols = {
        name: combine_fn(agg_fn(name).over(block_window), col("carried")[name])
        for name in exprs
    }
    return (
        df.join(block_totals.select(*keys, struct(*carry_cols).alias("carried")), keys)
        .withColumns(result_cols)
        .drop("carried")
    )
