"""Per-capture heartbeat gating and speed smoothing for telemetry streams."""

import sys
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag, when

from skysweep.functions.units import ground_speed, to_knots
from skysweep.model import telemetry
from skysweep.model.telemetry import IS_COMPLETE, IS_HEARTBEAT, IS_POSITION, SPEED_ALPHA
from skysweep.operators.smoothing import resume_moving_average, next_average
from skysweep.sources.tables import fill_arrival_time
from skysweep.streaming.resume import (
    BLOCK_KEYS,
    CaptureState,
    block_window,
    attach_resume_state,
    with_resume_points,
)

# Upper bound on any speed computed from 64-bit components, and so on any average of speeds.
_MAX_SPEED = 2.0**64


@dataclass
class HeartbeatState(CaptureState):
    """Tracks whether the capture has received a heartbeat."""

    gate_open: bool = False

    @staticmethod
    def inputs() -> dict[str, Column]:
        return {"heartbeat": expr(f"({IS_HEARTBEAT}) <=> true")}

    @staticmethod
    def decisive(heartbeat: np.ndarray) -> list[int]:
        return list(np.flatnonzero(heartbeat)[:1])

    def advance(self, seq: int, heartbeat: bool) -> None:
        self.gate_open |= heartbeat


@dataclass
class SpeedState(CaptureState):
    """Tracks the heartbeat gate and the exponential moving average (EMA) of the speed."""

    gate_open: bool = False
    speed_ema: float = 0.0

    @staticmethod
    def inputs() -> dict[str, Column]:
        is_position = expr(f"{IS_POSITION} AND {IS_COMPLETE}")
        speed = when(is_position, ground_speed("vx", "vy")).otherwise(-1.0)
        return HeartbeatState.inputs() | {"speed": speed}

    @staticmethod
    def decisive(heartbeat: np.ndarray, speed: np.ndarray) -> list[int]:
        """Return the indices of the first heartbeat and enough trailing fixes to reproduce the EMA.

        The EMA update is monotonic, so a tail that converges to the same double from both zero
        and the maximum speed converges to it from any initial value in between.
        """
        fix_indices = np.flatnonzero(speed >= 0)
        update_ema = partial(next_average, alpha=SPEED_ALPHA)
        tail_length = 1
        while tail_length < len(fix_indices):
            tail = speed[fix_indices[-tail_length:]].tolist()
            if (
                reduce(update_ema, tail, _MAX_SPEED) - reduce(update_ema, tail, 0.0)
                < sys.float_info.min
            ):
                break
            tail_length *= 2
        return [*HeartbeatState.decisive(heartbeat), *fix_indices[-tail_length:]]

    def advance(self, seq: int, heartbeat: bool, speed: float) -> None:
        if self.gate_open and speed >= 0:
            self.speed_ema = next_average(self.speed_ema, speed, SPEED_ALPHA)
        self.gate_open |= heartbeat


def with_telemetry_state(stream: DataFrame, state_cls: type[CaptureState]) -> DataFrame:
    """Add the arrival times and resume points that the functions below require."""
    return with_resume_points(fill_arrival_time(stream), state_cls)


def new_messages(batch: DataFrame) -> DataFrame:
    """Deduplicate messages within and across batches, and add the ``past_gate`` flag."""
    window = block_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prior_heartbeat_count = count_if(expr(IS_HEARTBEAT)).over(preceding_window)
    return (
        attach_resume_state(batch)
        .where("seq > resume.last_seq")
        .withColumns(
            {
                "repeated": lag("seq").over(window).eqNullSafe(col("seq")),
                "past_gate": col("resume.gate_open") | (prior_heartbeat_count > 0),
            }
        )
        .where("NOT repeated")
        .drop("repeated")
    )


def smoothed_fixes(messages: DataFrame) -> DataFrame:
    """Extract fixes from new messages, resuming ``speed_ema`` and ``knots`` from saved state."""
    fixes = telemetry.convert_position_messages(messages.where("past_gate"))
    seeded = fixes.select(
        *BLOCK_KEYS, "seq", *telemetry.FIX_COLUMNS, "resume.speed_ema"
    )
    smoothed = resume_moving_average(seeded, "speed", "speed_ema", SPEED_ALPHA)
    return smoothed.withColumn("knots", to_knots("speed_ema"))
