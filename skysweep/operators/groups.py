"""Helpers for partitioning grouped rows and sizing tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skysweep.functions import ColumnOrName
from skysweep.session import is_local_mode

# Maximum number of rows of one group that a task may hold in memory.
TASK_ROWS = 200_000
# Target number of rows per sort task.
SORTED_ROWS = 1_000_000
# Spark streams shuffle output for up to this many partitions. Above that, each map task buffers
# and sorts all of its rows.
_TASK_COUNT_SOFT_LIMIT = 200
# To avoid that cost, tasks may grow to this multiple of their target size before more are added.
_MAX_SHARES_PER_TASK = 3


def repartition_across_cluster(
    df: DataFrame, *keys: ColumnOrName, at_least: int = 1
) -> DataFrame:
    """Repartition across the whole cluster for a stage that is expensive relative to its input.

    Adaptive query execution (AQE) sizes partitions by bytes and would give such a stage too few.
    It also does not add partitions as data grows, so a stage that buffers its rows should set a
    minimum partition count with ``at_least``.
    """
    num_partitions = max(at_least, df.sparkSession.sparkContext.defaultParallelism)
    # In local mode, extra partitions would only add task startup overhead.
    if not is_local_mode(df.sparkSession):
        num_partitions = max(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
    return df.repartition(num_partitions, *keys)


def estimate_sort_tasks(df: DataFrame) -> int:
    """Return the task count to sort ``df`` in bounded partitions, with at least one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, estimate_task_count(df.count(), SORTED_ROWS))


def estimate_task_count(total_size: int, target_size: int) -> int:
    """Return the task count for ``target_size`` per task, or a few times that for large inputs."""
    ideal_count = math.ceil(total_size / target_size)
    return max(
        min(ideal_count, _TASK_COUNT_SOFT_LIMIT),
        math.ceil(ideal_count / _MAX_SHARES_PER_TASK),
    )


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys of the groups that have more than ``max_rows`` rows."""
    return df.groupBy(*keys).count().where(col("count") > max_rows).drop("count")
