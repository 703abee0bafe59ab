"""Fuse positions and velocities into a smooth, glitch-free track with per-point uncertainty.

Velocities are integrated into a dead-reckoned track. A Kalman filter with a backward pass (Rauch,
Tung and Striebel, 1965) estimates the slow drift between that track and the measured positions.
A position that deviates from the rolling median is flagged as a glitch and gets no weight, and
link outages are interpolated at one-second intervals.

The filter's memory decays within a few dozen fixes, so each capture is split into segments that
overlap by more than that and are smoothed independently.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skysweep.functions.geo import METRES_PER_DEGREE
from skysweep.model.telemetry import (
    FLIGHT_GAP_MS,
    get_fixes_with_duplicates,
    deduplicate_messages,
    usable,
)
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.ordered import running_count, scan
from skysweep.sources.tables import read_table

FIXES_PER_SEGMENT = 20_000

_OVERLAP_FIXES = 200
# Standard errors of position (m), velocity (m/s) and unmodelled acceleration (m/s^2).
_POSITION_ERROR = 1.0
_VELOCITY_ERROR = 0.3
_ACCELERATION = 1.0
_MAX_SPEED_MPS = 50
_GLITCH_M, _GLITCH_NEIGHBOURS = 15, 11
_OUTAGE_THRESHOLD_MS = 2000
_TRACK_SCHEMA = (
    "capture_id string, seq long, step int, recv_ms long, source string, lat double, lon double, "
    "uncertainty_m double"
)


def track_fusion(
    telemetry: DataFrame, fixes_per_segment: int = FIXES_PER_SEGMENT
) -> DataFrame:
    """Return one row per usable fix (``step`` 0) and one per interpolated second after it.

    ``source`` is ``fix``, ``glitch`` (the position was replaced) or ``bridged`` (interpolated).
    """
    fixes = deduplicate_messages(
        usable(get_fixes_with_duplicates(telemetry)),
        "recv_ms",
        "lat",
        "lon",
        "vx",
        "vy",
    )
    first_segment, last_segment = (
        f"floor((fix_no + {offset}) / {fixes_per_segment})"
        for offset in (-_OVERLAP_FIXES, _OVERLAP_FIXES)
    )
    segments = (
        scan(fixes, ["capture_id"], ["seq"], fix_no=running_count())
        .selectExpr(
            "*",
            f"explode(sequence(greatest({first_segment}, 0), {last_segment})) AS stretch",
        )
        .withColumn("own", expr(f"stretch = floor(fix_no / {fixes_per_segment})"))
    )
    keys = ("capture_id", "stretch")
    return (
        repartition_across_cluster(segments, *keys)
        .groupBy(*keys)
        .applyInPandas(_fuse_fixes, _TRACK_SCHEMA)
    )


def _fuse_fixes(fixes: pd.DataFrame) -> pd.DataFrame:
    """Fuse one segment, working in metres on a local complex plane (real north, imaginary east)."""
    fixes = fixes.sort_values("seq")
    lat, lon, recv_ms = (fixes[name].to_numpy() for name in ("lat", "lon", "recv_ms"))
    lat0 = np.median(lat)
    lon0 = np.sort(lon)[len(lon) // 2]
    east_scale = METRES_PER_DEGREE * np.cos(np.radians(lat0))
    measured = (lat - lat0) * METRES_PER_DEGREE + 1j * _wrap_degrees(
        lon - lon0
    ) * east_scale

    velocity = _replace_velocity_outliers(
        (fixes["vx"].to_numpy() + 1j * fixes["vy"].to_numpy()) / 100
    )
    elapsed = np.diff(recv_ms, prepend=recv_ms[0]) / 1000
    position, variance, is_glitch = _smooth_positions(measured, velocity, elapsed)

    fix_idx, step, position, variance = _interpolate_outages(
        position, variance, velocity, elapsed
    )
    track = {
        "capture_id": fixes["capture_id"].iat[0],
        "seq": fixes["seq"].to_numpy()[fix_idx],
        "step": step,
        "recv_ms": recv_ms[fix_idx] + 1000 * step,
        "source": np.where(
            step > 0, "bridged", np.where(is_glitch[fix_idx], "glitch", "fix")
        ),
        "lat": (lat0 + position.real / METRES_PER_DEGREE).clip(-90, 90),
        "lon": _wrap_degrees(lon0 + position.imag / east_scale),
        "uncertainty_m": np.sqrt(variance),
    }
    return pd.DataFrame(track)[fixes["own"].to_numpy()[fix_idx]]


def _wrap_degrees(degrees: np.ndarray) -> np.ndarray:
    return (degrees + 180) % 360 - 180


def _replace_velocity_outliers(velocity: np.ndarray) -> np.ndarray:
    """Replace implausibly high velocities by interpolating between their valid neighbours."""
    valid_idx = np.flatnonzero(np.abs(velocity) <= _MAX_SPEED_MPS)
    if not valid_idx.size:
        return np.zeros_like(velocity)
    return np.interp(np.arange(len(velocity)), valid_idx, velocity[valid_idx])


def _smooth_positions(
    measured: np.ndarray, velocity: np.ndarray, elapsed: np.ndarray
) -> tuple:
    """Return each fix's smoothed position, its variance, and whether the measurement is a glitch."""
    in_flight = (elapsed >= 0) & (elapsed * 1000 <= FLIGHT_GAP_MS)
    dead_reckoned = np.cumsum(
        (velocity + np.roll(velocity, 1)) / 2 * elapsed * in_flight
    )
    drift = measured - dead_reckoned
    baseline = pd.DataFrame({"north": drift.real, "east": drift.imag})
    baseline = baseline.rolling(_GLITCH_NEIGHBOURS, 1, center=True).quantile(
        0.5, "nearest"
    )
    is_glitch = np.abs(drift - baseline.to_numpy() @ [1, 1j]) > _GLITCH_M
    # The true elapsed time is unknown when the clock stalls or resets, so add extra variance.
    clock_variance = np.where(elapsed > 0, 0, np.abs(velocity) ** 2)
    process_noise = (
        (_VELOCITY_ERROR * elapsed) ** 2
        + (_ACCELERATION * elapsed**2 / 2) ** 2
        + clock_variance
    )
    smoothed_drift, variance = _kalman_smooth(
        drift.tolist(), process_noise.tolist(), is_glitch.tolist()
    )
    return dead_reckoned + smoothed_drift, np.array(variance), is_glitch


def _kalman_smooth(
    measurements: list, process_noise: list, skip_mask: list
) -> tuple[list, list]:
    """Return the smoothed means and variances of a random walk with noisy measurements."""
    mean = 0j
    variance = 1e12
    means = []
    variances = []
    for measurement, step_noise, skip in zip(measurements, process_noise, skip_mask):
        variance += step_noise
        if not skip:
            gain = variance / (variance + _POSITION_ERROR**2)
            mean = mean + gain * (measurement - mean)
            variance = gain * _POSITION_ERROR**2
        means.append(mean)
        variances.append(variance)
    for k in reversed(range(len(means) - 1)):
        gain = variances[k] / (variances[k] + process_noise[k + 1])
        means[k] += gain * (means[k + 1] - means[k])
        variances[k] = gain * process_noise[k + 1] + gain**2 * variances[k + 1]
    return means, variances


def _interpolate_outages(
    position: np.ndarray,
    variance: np.ndarray,
    velocity: np.ndarray,
    elapsed: np.ndarray,
) -> tuple:
    """Fill outages with one point per second on a cubic Hermite spline matching both velocities.

    Returns each point's fix index, seconds since that fix, position and variance.
    """
    gap = np.roll(elapsed, -1)
    is_outage = (gap * 1000 > _OUTAGE_THRESHOLD_MS) & (gap * 1000 <= FLIGHT_GAP_MS)
    point_counts = np.where(is_outage, np.ceil(gap), 1).astype(int)
    fix_idx = np.repeat(np.arange(len(position)), point_counts)
    step = np.arange(len(fix_idx)) - (np.cumsum(point_counts) - point_counts)[fix_idx]
    next_idx = np.minimum(fix_idx + 1, len(position) - 1)
    duration = np.maximum(gap[fix_idx], 1)
    t = step / duration
    weight = t * t * (3 - 2 * t)
    tangent_term = (
        duration * t * (1 - t) * ((1 - t) * velocity[fix_idx] - t * velocity[next_idx])
    )
    outage_variance = (_ACCELERATION * (duration * t * (1 - t)) ** 2 / 2) ** 2
    return (
        fix_idx,
        step,
        position[fix_idx]
        + weight * (position[next_idx] - position[fix_idx])
        + tangent_term,
        variance[fix_idx]
        + weight * (variance[next_idx] - variance[fix_idx])
        + outage_variance,
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_fusion(read_table(spark, data_dir, "telemetry"))
