"""Exponential moving average (EMA) over each capture's rows, computed block by block.

The recurrence is linear, so each block's initial value is a weighted sum of the preceding rows,
which Spark can aggregate. Within a block, whose size is bounded, the recurrence is evaluated
sequentially so that floating-point rounding matches the rig exactly.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    row_number,
)

from skysweep.operators.joins import drop_null_keys
from skysweep.operators.ordered import region

_BLOCK_KEYS = ("capture_id", "block")
# Number of epochs after which a weight underflows double precision.
_NUM_EPOCHS = 3


def next_average(average: float, value: float, alpha: float) -> float:
    return alpha * value + (1 - alpha) * average


def add_moving_average(
    df: DataFrame, value: str, output_col: str, alpha: float
) -> DataFrame:
    """Add ``output_col``, the EMA of ``value`` in ``seq`` order with an initial value of zero."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}")
    df = drop_null_keys(df, _BLOCK_KEYS)
    seeded_df = df.join(
        _compute_block_initial_values(df, value, output_col, alpha),
        list(_BLOCK_KEYS),
        "left",
    )
    return resume_moving_average(seeded_df, value, output_col, alpha)


def resume_moving_average(
    df: DataFrame, value: str, output_col: str, alpha: float
) -> DataFrame:
    """Compute the EMA within each block, starting from the initial value in ``output_col``."""

    def smooth_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("seq")
        _, *averages = accumulate(
            block[value].to_numpy().tolist(),
            lambda average, x: next_average(average, x, alpha),
            initial=block[output_col][0].as_py(),
        )
        return block.set_column(
            block.column_names.index(output_col), output_col, pa.array(averages)
        )

    return df.groupBy(*_BLOCK_KEYS).applyInArrow(smooth_block, df.schema)


def _compute_block_initial_values(
    df: DataFrame, value: str, output_col: str, alpha: float
) -> DataFrame:
    """Compute each block's initial EMA from earlier blocks in its region and earlier regions."""
    decay = lit(1 - alpha)
    region_keys = ["capture_id", "region"]
    newest_first = Window.partitionBy(*_BLOCK_KEYS).orderBy(desc("seq"))
    contributions = (
        df.withColumn("age", row_number().over(newest_first) - 1)
        .groupBy(*_BLOCK_KEYS)
        .agg(
            count("*").alias("length"),
            F.sum(F.pow(decay, "age") * alpha * col(value)).alias("share"),
        )
    )
    blocks = _add_boundary_averages(
        contributions.withColumn("region", region()), region_keys, "block", alpha
    )
    region_totals = blocks.groupBy(*region_keys).agg(
        F.sum("length").alias("length"), max_by("at_end", "block").alias("share")
    )
    regions = _add_boundary_averages(region_totals, ["capture_id"], "region", alpha)
    region_carry = col("inherited") * F.pow(decay, col("ends_at") - col("length"))
    joined_df = blocks.join(
        regions.selectExpr(*region_keys, "at_start AS inherited"), region_keys, "left"
    )
    return joined_df.select(
        *_BLOCK_KEYS, (col("at_start") + region_carry).alias(output_col)
    )


def _add_boundary_averages(
    contributions: DataFrame, keys: Sequence[str], order_col: str, alpha: float
) -> DataFrame:
    """Add the EMA ``at_start`` and ``at_end`` of consecutive segments, starting from zero.

    Dividing each contribution by its decay factor turns the recurrence into a cumulative sum. To
    prevent overflow, the sum resets every epoch, and each epoch's total is carried forward until
    it has decayed to zero.
    """
    decay = 1 - alpha
    rows_per_epoch = math.ceil(math.log(math.ulp(0)) / math.log(decay) / _NUM_EPOCHS)
    segment_window = Window.partitionBy(*keys).orderBy(order_col)
    epoch_window = Window.partitionBy(*keys).orderBy("epoch")
    decay_factor = F.pow(decay, col("ends_at") % rows_per_epoch)
    total = F.sum("unfaded").over(Window.partitionBy(*keys, "epoch").orderBy(order_col))
    for lag in range(1, _NUM_EPOCHS + 1):
        epoch_carry = F.sum("unfaded").over(epoch_window.rangeBetween(-lag, -lag))
        total += coalesce(epoch_carry, lit(0.0)) * decay ** (lag * rows_per_epoch)
    return (
        contributions.withColumn("ends_at", F.sum("length").over(segment_window))
        .withColumn("epoch", expr(f"ends_at div {rows_per_epoch}"))
        .withColumn("unfaded", col("share") / decay_factor)
        .withColumn("at_end", total * decay_factor)
        .withColumn("at_start", F.lag("at_end", 1, 0.0).over(segment_window))
    )
