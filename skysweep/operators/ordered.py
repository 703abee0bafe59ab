"""Running aggregates over ordered rows, computed as a distributed prefix scan.

A window partitioned by capture would sort the docked rig's unbounded capture in a single task.
Instead, each key's rows are split into consecutive blocks. Each block is aggregated to one summary
row, a window over the summaries computes each block's carry-in from the other blocks, and a window
within each block produces the final values. The result does not depend on the block boundaries.

Sequence numbers may be so sparse that every row is its own block. The block summaries are
therefore grouped into regions and scanned in the same way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from skysweep.functions import ColumnOrName, as_column
from skysweep.functions.clock import HOUR_S
from skysweep.operators.joins import drop_null_keys

SEQ_BLOCK_BITS = 16
REGION_BITS = 16


def seq_block(seq: ColumnOrName = "seq") -> Column:
    """Return the block ID, with at most 65,536 sequence numbers per block."""
    return shiftright(seq, SEQ_BLOCK_BITS)


def region(block: ColumnOrName = "block") -> Column:
    """Return the region ID, with at most 65,536 block IDs per region."""
    return shiftright(block, REGION_BITS)


def hour_block(ts_sec: ColumnOrName = "ts_sec") -> Column:
    """Return the block ID for one-hour blocks."""
    return floor(as_column(ts_sec) / HOUR_S)


def day_block(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp without time zone, for use as a block ID."""
    return as_column(timestamp).cast("date")


@dataclass(frozen=True)
class _WindowFrames:
    """Window frames for one partitioning and ordering, relative to the current row."""

    partition: Sequence[str]
    order: Sequence[str]

    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.partition)

    def through(self) -> WindowSpec:
        return (
            self.whole().orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        )

    def before(self) -> WindowSpec:
        return (
            self.whole().orderBy(*self.order).rowsBetween(Window.unboundedPreceding, -1)
        )

    def after(self) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row, so reverse the order instead.
        descending = self.whole().orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Running:
    """A running aggregate, defined by the three phases of a blockwise prefix scan.

    ``summarize`` aggregates a block, given the ordering column. ``inherit`` returns the running
    aggregate over block summaries that yields each block's carry-in. ``finish`` combines the
    carry-in with the block's own rows.
    """

    summarize: Callable[[Column], Column]
    inherit: Callable[[str], "Running"]
    finish: Callable[[Column, _WindowFrames], Column]


def _nearest_non_null(
    value: ColumnOrName, agg_fn: Callable, carry_fn: Callable, frame_fn: Callable
) -> Running:
    value = as_column(value)
    return Running(
        lambda order: agg_fn(value, when(value.isNotNull(), order)),
        carry_fn,
        lambda carry, frames: coalesce(last(value, True).over(frame_fn(frames)), carry),
    )


def last_non_null(value: ColumnOrName) -> Running:
    """Return the last non-null value up to and including the current row."""
    return _nearest_non_null(value, max_by, previous, _WindowFrames.through)


def previous(value: ColumnOrName) -> Running:
    """Return the last non-null value before the current row."""
    return _nearest_non_null(value, max_by, previous, _WindowFrames.before)


def following(value: ColumnOrName) -> Running:
    """Return the first non-null value after the current row."""
    return _nearest_non_null(value, min_by, following, _WindowFrames.after)


def earlier_max(value: ColumnOrName) -> Running:
    """Return the maximum value before the current row."""
    return Running(
        lambda _: F.max(value),
        earlier_max,
        lambda carry, frames: greatest(F.max(value).over(frames.before()), carry),
    )


def _added(aggregate: Column, frame_fn: Callable) -> Running:
    def add_carry(carry: Column, frames: _WindowFrames) -> Column:
        return coalesce(aggregate.over(frame_fn(frames)), lit(0)) + coalesce(
            carry, lit(0)
        )

    return Running(lambda _: aggregate, earlier_sum, add_carry)


def earlier_sum(value: ColumnOrName) -> Running:
    """Return the sum of the values before the current row, or 0 for the first row."""
    return _added(F.sum(value), _WindowFrames.before)


def running_count(condition: ColumnOrName | None = None) -> Running:
    """Count rows up to and including the current row, optionally filtered by ``condition``."""
    count_expr = (
        count("*") if condition is None else count(when(as_column(condition), 1))
    )
    return _added(count_expr, _WindowFrames.through)


def total(value: ColumnOrName) -> Running:
    """Return the sum of all values for the key."""
    return Running(
        lambda _: F.sum(value),
        total,
        lambda carry, frames: coalesce(carry, F.sum(value).over(frames.whole())),
    )


def total_count() -> Running:
    """Return the total row count for the key."""
    return total(lit(1))


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Running
) -> DataFrame:
    """Add or replace a column for each running aggregate.

    ``df`` must have a ``block`` column that is non-decreasing in ``order_by``, and ``order_by``
    must be unique within a key. Rows with a null key or block are dropped.
    """
    df = drop_null_keys(df, [*keys, "block"])
    if list(order_by) == ["seq"]:
        return _prefix_scan(
            df, keys, order_by, values, {"block": col("block"), "_region": region()}
        )
    return _prefix_scan(df, keys, order_by, values, {"block": col("block")})


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: dict[str, Running],
    levels: dict[str, Column],
) -> DataFrame:
    """Scan recursively through ``levels``, finest first, ending with a single window per key."""
    if not levels:
        frames = _WindowFrames(keys, order_by)
        return df.withColumns(
            {name: v.finish(lit(None), frames) for name, v in values.items()}
        )

    (level, level_expr), *coarser_levels = levels.items()
    df = df if level in df.columns else df.withColumn(level, level_expr)
    block_keys = [*keys, level]
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    carry_cols = {name: f"_carried_{name}" for name in values}
    block_frames = _WindowFrames(block_keys, order_by)

    summaries = df.groupBy(*block_keys).agg(
        *(
            value.summarize(sort_key).alias(carry_cols[name])
            for name, value in values.items()
        )
    )
    carry_aggs = {
        carry_cols[name]: value.inherit(carry_cols[name])
        for name, value in values.items()
    }
    carry_df = _prefix_scan(summaries, keys, [level], carry_aggs, dict(coarser_levels))
    return (
        df.join(carry_df.select(*block_keys, *carry_aggs), block_keys, "left")
        .withColumns(
            {
                name: v.finish(col(carry_cols[name]), block_frames)
                for name, v in values.items()
            }
        )
        .drop(*carry_cols.values())
    )
