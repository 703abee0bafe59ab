"""Compute the receiver's position for each second of a capture, forward-filling short gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, sequence

from skysweep.model.report import (
    POSITION_COLUMNS,
    SECOND_KEYS,
    position_readings,
    build_track_per_second,
)
from skysweep.operators.ordered import following, hour_block, last_non_null, scan
from skysweep.sources.tables import read_table


def receiver_track(packets: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Return one position per second, filling gaps of up to ``max_gap_s``.

    ``observed`` is false for gap-filled rows; ``age_s`` is the time since the last known latitude.
    """
    track = build_track_per_second(position_readings(packets))
    filled = scan(
        track.select(*SECOND_KEYS, hour_block().alias("block"), *POSITION_COLUMNS),
        ["capture_id"],
        ["ts_sec"],
        **{name: last_non_null(name) for name in POSITION_COLUMNS},
        located_at=last_non_null(expr("nvl2(latitude, ts_sec, NULL)")),
        next_ts=following("ts_sec"),
    )
    is_short_gap = f"try_subtract(next_ts, ts_sec) <= {max_gap_s}"
    fill_end_ts = expr(f"if({is_short_gap}, next_ts - 1, ts_sec)")
    return filled.withColumn(
        "second", explode(sequence("ts_sec", fill_end_ts))
    ).selectExpr(
        "capture_id",
        "second AS ts_sec",
        "second = ts_sec AS observed",
        *POSITION_COLUMNS,
        "try_subtract(second, located_at) AS age_s",
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return receiver_track(read_table(spark, data_dir, "packets"))
