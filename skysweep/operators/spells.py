"""Sessionization of messages into maximal consecutive runs with the same state."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, min_by, when

from skysweep.operators.ordered import region


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    state_col: str,
    aggregations: dict[str, Callable[[str], Column]],
    max_gap_ms: int | None = None,
) -> DataFrame:
    """Return one row per run of equal ``state_col`` values in ``seq`` order.

    ``df`` must have ``block``, ``seq`` and ``recv_ms``. A run also ends where ``recv_ms`` increases
    by more than ``max_gap_ms``. The result has ``first_seq``, ``last_seq``, ``start_ms``,
    ``end_ms``, ``length`` and one column per entry in ``aggregations``, which maps a column name to
    its aggregate function (sum, min or max).

    Runs are first found within each block. Only a block's first and last runs can cross its
    boundaries, so only those are merged per region, and then in the same way per key.
    """

    def merge_runs(
        partial_runs: DataFrame, partition_cols: list[str], can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, *partition_cols).orderBy("first_seq")
        is_continuation = can_merge & _is_same_session(window, state_col, max_gap_ms)
        return (
            partial_runs.withColumn("starts", when(is_continuation, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(window))
            .groupBy(*keys, *partition_cols, "run", state_col)
            .agg(
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
                min_by("start_ms", "first_seq").alias("start_ms"),
                max_by("end_ms", "last_seq").alias("end_ms"),
                F.sum("length").alias("length"),
                *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
            )
        )

    single_row_runs = df.selectExpr(
        "*",
        "seq AS first_seq",
        "seq AS last_seq",
        "recv_ms AS start_ms",
        "recv_ms AS end_ms",
        "1 AS length",
    )
    is_first_run = col("run") == 1
    block_runs = merge_runs(single_row_runs, ["block"], lit(True))
    block_runs = block_runs.withColumns(
        {"enclosed": _interior_run_id(*keys, "block"), "region": region()}
    )
    region_runs = merge_runs(
        block_runs, ["region", "enclosed"], is_first_run
    ).withColumn(
        "enclosed", coalesce("enclosed", _interior_run_id(*keys, "region", "enclosed"))
    )
    return merge_runs(region_runs, ["enclosed"], is_first_run).drop("enclosed", "run")


def _interior_run_id(*partition_cols: str) -> Column:
    """Return a unique ID for each run, or null for the first and last runs of a partition."""
    run = col("run")
    last_run = F.max("run").over(Window.partitionBy(*partition_cols))
    return when((run > 1) & (run < last_run), col("first_seq"))


def _is_same_session(
    window: WindowSpec, state_col: str, max_gap_ms: int | None
) -> Column:
    is_same_state = col(state_col) == lag(state_col).over(window)
    if max_gap_ms is None:
        return is_same_state
    gap_ms = col("start_ms").cast("double") - lag("end_ms").over(window)
    return is_same_state & (gap_ms <= max_gap_ms)
