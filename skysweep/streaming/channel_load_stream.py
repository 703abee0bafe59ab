"""Aggregate per-channel traffic over a one-minute sliding window, quarantining late packets.

Spark's watermark is global to the stream, so one rig's packets would make another's late. Lateness
is instead measured against a per-capture watermark.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    try_subtract,
)
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.packets import valid_packets, with_channel
from skysweep.sinks.store import Store, Table
from skysweep.sinks.tables import quarantine
from skysweep.streaming.resume import (
    BLOCK_KEYS,
    CaptureState,
    block_window,
    attach_resume_state,
    with_resume_points,
)
from skysweep.streaming.runner import (
    make_append_handler,
    batch_partition_path,
    for_each_batch,
)

_WINDOW_KEYS = ("capture_id", "window_start", "band", "channel")

# Distinct counts are not additive, so store one row per window and sender.
WINDOWS = Table(
    "windows",
    "capture_id string, window_start long, band string, channel int, sourcemac string, "
    "packets long",
    combine=lambda df: df.groupBy(*_WINDOW_KEYS, "sourcemac").agg(
        F.sum("packets").alias("packets")
    ),
)


@dataclass
class ClockState(CaptureState):
    """The maximum event time seen so far in a capture, in seconds."""

    clock: int = -(2**63)

    @staticmethod
    def inputs() -> dict[str, Column]:
        return {"ts_sec": col("ts_sec")}

    @staticmethod
    def decisive(ts_sec: np.ndarray) -> list[int]:
        return [ts_sec.argmax()]

    def advance(self, seq: int, ts_sec: int) -> None:
        self.clock = max(self.clock, ts_sec)


def start(
    packets: DataFrame,
    out_dir: str,
    every: str | None = None,
    slide_s: int = 15,
    slides_per_window: int = 4,
    max_delay_s: int = 30,
) -> StreamingQuery:
    """Start a query that maintains the windows table and writes late packets to ``too_late``."""
    append_windows = make_append_handler(Store(packets.sparkSession, out_dir), WINDOWS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_late = col("delay_s") > max_delay_s
        quarantine(
            batch.where(is_late).drop("block"),
            out_dir,
            batch_partition_path("too_late", batch_id),
        )
        slide_counts = _aggregate_per_slide(batch.where(~is_late), slide_s)
        window_starts = (
            try_subtract("slide", lit(n * slide_s)) for n in range(slides_per_window)
        )
        append_windows(
            slide_counts.withColumn("window_start", explode(array(*window_starts))),
            batch_id,
        )

    in_band = with_channel(valid_packets(packets)).where("band IS NOT NULL")
    projected = in_band.select(
        "capture_id", "seq", "ts_sec", "sourcemac", "band", "channel", "signal"
    )
    stream = with_resume_points(projected, ClockState)
    return for_each_batch(stream, out_dir, every, process_batch, prepare=_with_delay)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    windows = Store(spark, out_dir).read(WINDOWS).groupBy(*_WINDOW_KEYS)
    return windows.agg(
        F.sum("packets").alias("packets"), count("*").alias("transmitters")
    )


def _with_delay(batch: DataFrame) -> DataFrame:
    running_window = block_window().rowsBetween(Window.unboundedPreceding, 0)
    max_event_time = greatest(F.max("ts_sec").over(running_window), "resume.clock")
    delay_s = floor(max_event_time.cast("double") - col("ts_sec"))
    return attach_resume_state(batch).withColumn("delay_s", delay_s).drop("resume")


def _aggregate_per_slide(packets: DataFrame, slide_s: int) -> DataFrame:
    """Pre-aggregate packets per slide interval so only the counts are exploded into windows."""
    slide = expr(f"try_subtract(ts_sec, pmod(ts_sec, {slide_s})) AS slide")
    by_sender = packets.groupBy(*BLOCK_KEYS, slide, "band", "channel", "sourcemac")
    return by_sender.agg(count("*").alias("packets"))
