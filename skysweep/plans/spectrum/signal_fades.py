"""Detect seconds in which a transmitter's signal dropped sharply below its rolling baseline.

Each series is partitioned by hour. The last few seconds of each hour are replicated into the next
partition to fill the lookback window, so no task needs a whole series.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    sequence,
    size,
    sort_array,
)

from skysweep.model.packets import filter_measured_packets
from skysweep.operators.ordered import hour_block
from skysweep.sources.tables import read_table

_SERIES_KEYS = ("capture_id", "sourcemac", "frequency")


def signal_fades(
    packets: DataFrame,
    lookback_s: int = 10,
    min_history: int = 3,
    min_drop_db: int = 10,
) -> DataFrame:
    """Return the per-second peaks that are at least ``min_drop_db`` below their baseline.

    ``baseline`` is the median of the series' peaks over the preceding ``lookback_s`` seconds.
    """
    ts = col("ts_sec").cast("double")
    lookback_window = (
        Window.partitionBy(*_SERIES_KEYS, "block")
        .orderBy(ts)
        .rangeBetween(-lookback_s, -1)
    )
    target_blocks = sequence(hour_block(), hour_block(ts + lookback_s))
    median_sql = (
        "(double(get(past, (history - 1) div 2)) + get(past, history div 2)) / 2"
    )
    return (
        filter_measured_packets(packets)
        .groupBy(*_SERIES_KEYS, "ts_sec")
        .agg(F.max("signal").alias("peak"))
        .withColumn("block", explode(target_blocks))
        .withColumn("past", sort_array(collect_list("peak").over(lookback_window)))
        .where(col("block") == hour_block())
        .withColumn("history", size("past"))
        .withColumn("baseline", expr(median_sql))
        .where(f"history >= {min_history} AND peak <= baseline - {min_drop_db}")
        .select(*_SERIES_KEYS, "ts_sec", "peak", "baseline", "history")
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_fades(read_table(spark, data_dir, "packets"))
