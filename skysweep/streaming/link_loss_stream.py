"""Detect autopilot link losses and record the last known position before each one."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lag, last, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from skysweep.functions.geo import is_valid_position
from skysweep.functions.units import message_degrees
from skysweep.model.telemetry import IS_COMPLETE, IS_HEARTBEAT, IS_POSITION
from skysweep.sinks.tables import write_table
from skysweep.streaming.fixes import HeartbeatState, new_messages, with_telemetry_state
from skysweep.streaming.resume import CaptureState, block_window
from skysweep.streaming.runner import (
    batch_partition_path,
    for_each_batch,
    read_appended,
)

_LINK_LOSS_SCHEMA = (
    "capture_id string, lost_seq long, lost_ms long, resumed_seq long, gap_ms long, lat double, "
    "lon double"
)


@dataclass
class LinkState(CaptureState):
    """Tracks the last heartbeat, the position at that heartbeat, and the latest position."""

    gate_open: bool = False
    beat_seq: int = 0
    beat_ms: int = 0
    beat_lat: float = math.nan
    beat_lon: float = math.nan
    lat: float = math.nan
    lon: float = math.nan

    @staticmethod
    def inputs() -> dict[str, Column]:
        position = {
            name: coalesce(_coordinate_or_null(name), lit(math.nan))
            for name in ("lat", "lon")
        }
        return HeartbeatState.inputs() | {"recv_ms": col("recv_ms")} | position

    @staticmethod
    def decisive(
        heartbeat: np.ndarray, recv_ms: np.ndarray, lat: np.ndarray, lon: np.ndarray
    ):
        heartbeat_indices = np.flatnonzero(heartbeat)
        fix_indices = np.flatnonzero(~np.isnan(lat))
        prior_fix_indices = fix_indices[fix_indices < heartbeat_indices.max(initial=0)]
        return [
            *heartbeat_indices[:1],
            *prior_fix_indices[-1:],
            *heartbeat_indices[-1:],
            *fix_indices[-1:],
        ]

    def advance(
        self, seq: int, heartbeat: bool, recv_ms: int, lat: float, lon: float
    ) -> None:
        if heartbeat:
            self.gate_open, self.beat_seq, self.beat_ms = True, seq, recv_ms
            self.beat_lat, self.beat_lon = self.lat, self.lon
        elif self.gate_open and not math.isnan(lat):
            self.lat, self.lon = lat, lon


def start(
    telemetry: DataFrame, out_dir: str, every: str | None = None, max_gap_ms: int = 5000
) -> StreamingQuery:
    """Start the query. A link loss is recorded only when the heartbeat that ends it arrives."""

    def find_losses(batch: DataFrame) -> DataFrame:
        return _find_heartbeat_gaps(new_messages(batch)).where(
            col("gap_ms") > max_gap_ms
        )

    def write_losses(losses: DataFrame, batch_id: int) -> None:
        write_table(losses, out_dir, batch_partition_path("losses", batch_id))

    stream = with_telemetry_state(
        telemetry.where(f"{IS_HEARTBEAT} OR {IS_POSITION}"), LinkState
    )
    return for_each_batch(stream, out_dir, every, write_losses, prepare=find_losses)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, out_dir, "losses", _LINK_LOSS_SCHEMA)


def _coordinate_or_null(coordinate: str) -> Column:
    """Return the coordinate in degrees for a complete, valid position message, otherwise null."""
    is_valid = is_valid_position(message_degrees("lat"), message_degrees("lon"))
    is_fix = expr(f"{IS_POSITION} AND {IS_COMPLETE}")
    return when(is_fix & is_valid, message_degrees(coordinate))


def _find_heartbeat_gaps(messages: DataFrame) -> DataFrame:
    window = block_window()
    last_known_position = {
        name: coalesce(
            last(when(col("past_gate"), _coordinate_or_null(name)), True).over(window),
            f"resume.{name}",
        )
        for name in ("lat", "lon")
    }
    saved_heartbeat = expr(
        """if(resume.gate_open, struct(resume.beat_seq AS seq, resume.beat_ms AS recv_ms,
                                       resume.beat_lat AS lat, resume.beat_lon AS lon), NULL)"""
    )
    previous_heartbeat = lag(struct("seq", "recv_ms", "lat", "lon")).over(window)
    return (
        messages.withColumns(last_known_position)
        .where(IS_HEARTBEAT)
        .withColumn("lost", coalesce(previous_heartbeat, saved_heartbeat))
        .selectExpr(
            "capture_id",
            "lost.seq AS lost_seq",
            "lost.recv_ms AS lost_ms",
            "seq AS resumed_seq",
            "try_subtract(recv_ms, lost.recv_ms) AS gap_ms",
            "lost.lat",
            "lost.lon",
        )
    )
