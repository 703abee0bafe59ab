"""Estimate each transmitter's position and power by fitting a path loss model to its samples.

The model is ``signal = power - 12.5 * log10(ground^2 + height^2 + 1)``. For a given position the
optimal power is a mean and the RMSE a standard deviation, so only the position has to be searched.
Each iteration evaluates damped Gauss-Newton steps, which cover any distance in a few iterations,
and short fixed steps in the four compass directions. It takes the best candidate and stops when
none improves the fit, so position outliers cannot make the search diverge.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    cos,
    count,
    count_distinct,
    expr,
    inline,
    max_by,
    radians,
    struct,
)

from skysweep.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE, to_cartesian
from skysweep.functions.radio import dbm_to_milliwatts
from skysweep.model.packets import (
    CELL_KEYS,
    MAX_HEIGHT_M,
    filter_known_senders,
    samples,
)
from skysweep.model.sites import SITE_MAC_KEYS, with_site
from skysweep.operators.groups import TASK_ROWS
from skysweep.operators.joins import lookup
from skysweep.operators.solve import solve_groups
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

PATH_LOSS_FACTOR = 12.5

_MIN_IMPROVEMENT_DB = 0.001
# The path loss gradient along an axis, per metre, is this * the axis offset / the squared range.
_PATH_LOSS_SLOPE = 2 * PATH_LOSS_FACTOR / math.log(10)
# Gauss-Newton damping as fractions of the curvature; the minimum caps a step at hundreds of metres.
_DAMPING_FACTORS = (0.0, 0.2, 2.0)
_MIN_DAMPING = 1e-4
# (north, east) offsets of the compass search steps, in metres.
_SEARCH_OFFSETS_M = [
    (north * length, east * length)
    for length in (1.25, 5.0, 20.0)
    for north, east in ((1, 0), (-1, 0), (0, 1), (0, -1))
]
_COVARIANCES = ("nn", "ne", "ee", "pn", "pe")
_FIT_SCHEMA = "samples long, lat double, lon double, power double, rmse double"


class _Fit(NamedTuple):
    lat: float
    lon: float
    power: float
    rmse: float


def transmitter_multilateration(
    packets: DataFrame,
    captures: DataFrame,
    min_cells: int = 10,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    site_samples = filter_known_senders(samples(packets)).where(
        F.abs("alt") <= MAX_HEIGHT_M
    )
    site_samples = with_site(site_samples, captures)
    eligible_transmitters = (
        site_samples.groupBy(*SITE_MAC_KEYS)
        .agg(count_distinct(*CELL_KEYS).alias("cells"))
        .where(col("cells") >= min_cells)
    )
    df = lookup(site_samples, eligible_transmitters, SITE_MAC_KEYS, "semi")
    df = df.select(*SITE_MAC_KEYS, "lat", "lon", "alt", "signal")
    return solve_groups(
        df, SITE_MAC_KEYS, _FIT_SCHEMA, _fit_in_task, _fit_on_cluster, task_rows
    )


def _compute_candidate_steps(
    covariance: Callable[[str, str], float | Column],
) -> list[tuple]:
    """Return the candidate steps as (north, east) offsets in metres.

    ``covariance`` gives the covariance, over the samples, of any two of the implied transmit power
    ``p`` and its partial derivatives ``n`` and ``e`` as the transmitter moves north or east.
    """
    nn, ne, ee, pn, pe = (covariance(*pair) for pair in _COVARIANCES)
    steps = []
    for damping in _DAMPING_FACTORS:
        ridge = damping * (nn + ee) + _MIN_DAMPING
        det = (nn + ridge) * (ee + ridge) - ne * ne
        steps.append(
            ((ne * pe - (ee + ridge) * pn) / det, (ne * pn - (nn + ridge) * pe) / det)
        )
    return steps + _SEARCH_OFFSETS_M


def _fit_in_task(heard: pa.Table) -> list[tuple]:
    lat, lon, alt, signal = (
        heard[name].to_numpy() for name in ("lat", "lon", "alt", "signal")
    )
    peak_idx = np.lexsort((lon, lat, signal))[-1]
    # Use a nearby origin to preserve floating-point precision over short distances.
    origin = _to_unit_vectors(lat[peak_idx], lon[peak_idx])
    receivers = _to_unit_vectors(lat, lon) - origin
    norm_sq = (receivers**2).sum(axis=1)
    height_sq = alt**2 + 1

    def best_fit(lats: np.ndarray, lons: np.ndarray) -> _Fit:
        candidates = _to_unit_vectors(lats, lons) - origin
        chord_sq = (
            (candidates**2).sum(axis=1)[:, None]
            + norm_sq
            - 2 * candidates @ receivers.T
        )
        ground_m = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(chord_sq.clip(0, 4)) / 2)
        power = signal + PATH_LOSS_FACTOR * np.log10(ground_m**2 + height_sq)
        rmse = power.std(axis=1)
        best_idx = rmse.argmin()
        return _Fit(
            lats[best_idx], lons[best_idx], power[best_idx].mean(), rmse[best_idx]
        )

    def covariances_at(fit: _Fit) -> Callable[[str, str], float]:
        north = (fit.lat - lat) * METRES_PER_DEGREE
        east = (fit.lon - lon) * METRES_PER_DEGREE * np.cos(np.radians(fit.lat))
        range_sq = north**2 + east**2 + height_sq
        values = {
            "n": _PATH_LOSS_SLOPE * north / range_sq,
            "e": _PATH_LOSS_SLOPE * east / range_sq,
        }
        values["p"] = signal + PATH_LOSS_FACTOR * np.log10(range_sq)
        return lambda a, b: (values[a] - values[a].mean()) @ values[b] / len(heard)

    weights = 10 ** ((signal - signal[peak_idx]) / 10)
    fit = best_fit(
        *(np.array([np.average(v, weights=weights), v[peak_idx]]) for v in (lat, lon))
    )
    while True:
        north, east = (
            np.array(_compute_candidate_steps(covariances_at(fit))).T
            / METRES_PER_DEGREE
        )
        next_fit = best_fit(
            fit.lat + north, fit.lon + east / np.cos(np.radians(fit.lat))
        )
        if not next_fit.rmse < fit.rmse - _MIN_IMPROVEMENT_DB:
            return [(len(heard), *fit)]
        fit = next_fit


def _to_unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    ).T


def _fit_on_cluster(heard: DataFrame) -> DataFrame:
    """Fit transmitters with too many samples for one task, using one aggregation per iteration."""
    readings = heard.groupBy(*heard.columns).agg(count("*").alias("times"))
    readings = materialize(readings.withColumns(to_cartesian("lat", "lon")))
    weight = col("times") * dbm_to_milliwatts("signal")
    centroid = (
        (F.sum(weight * col(v)) / F.sum(weight)).alias(v) for v in ("lat", "lon")
    )
    peak_position = max_by(struct("lat", "lon"), struct("signal", "lat", "lon"))
    initial_positions = array_distinct(array(struct(*centroid), peak_position))
    initial_candidates = readings.groupBy(*SITE_MAC_KEYS).agg(
        initial_positions.alias("places")
    )
    fit = col("fit")
    next_positions = (
        struct(
            (fit["lat"] + north / METRES_PER_DEGREE).alias("lat"),
            (fit["lon"] + east / METRES_PER_DEGREE / cos(radians(fit["lat"]))).alias(
                "lon"
            ),
        )
        for north, east in _compute_candidate_steps(lambda a, b: fit[a + b])
    )
    next_candidates = array_distinct(array(*next_positions)).alias("places")

    active = materialize(_select_best_fits(readings, initial_candidates))
    converged = []
    while not active.isEmpty():
        evaluated = materialize(
            _select_best_fits(readings, active.select(*SITE_MAC_KEYS, next_candidates))
            .join(active.withColumnRenamed("fit", "before"), list(SITE_MAC_KEYS))
            .withColumn(
                "better", expr(f"fit.rmse < before.rmse - {_MIN_IMPROVEMENT_DB}")
            )
        )
        converged.append(
            evaluated.where("NOT better").select(*SITE_MAC_KEYS, "before.*")
        )
        active = evaluated.where("better").select(*SITE_MAC_KEYS, "fit")
    return reduce(DataFrame.unionByName, converged).drop(*_COVARIANCES)


def _select_best_fits(readings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each transmitter's lowest-RMSE ``fit`` among the candidate positions in ``places``."""
    positions = (
        candidates.select(*SITE_MAC_KEYS, inline("places"))
        .withColumns(to_cartesian("lat", "lon"))
        .select(*SITE_MAC_KEYS, struct("lat", "lon", "x", "y", "z").alias("at"))
    )
    chord_sq = " + ".join(
        f"({axis} - at.{axis}) * ({axis} - at.{axis})" for axis in "xyz"
    )
    ground_m = f"{2 * EARTH_RADIUS_M}D * asin(least(sqrt({chord_sq}) / {2 * EARTH_RADIUS_M}D, 1))"
    slope = f"{_PATH_LOSS_SLOPE * METRES_PER_DEGREE}D / range_sq"

    def mean(value: str) -> str:
        return f"(sum(times * {value}) / sum(times))"

    covariances = (
        expr(f"{mean(f'{a} * {b}')} - {mean(a)} * {mean(b)} AS {a}{b}")
        for a, b in (*_COVARIANCES, "pp")
    )
    return (
        lookup(readings, positions, SITE_MAC_KEYS)
        .withColumn("range_sq", expr(f"pow({ground_m}, 2) + alt * alt + 1"))
        .selectExpr(
            "*",
            f"signal + {PATH_LOSS_FACTOR}D * log10(range_sq) AS p",
            f"{slope} * (at.lat - lat) AS n",
            f"{slope} * (at.lon - lon) * cos(radians(at.lat)) AS e",
        )
        .groupBy(*SITE_MAC_KEYS, "at.lat", "at.lon")
        .agg(
            F.sum("times").alias("samples"),
            expr(mean("p")).alias("power"),
            *covariances,
        )
        .withColumn("rmse", expr("sqrt(greatest(pp, 0))"))
        .groupBy(*SITE_MAC_KEYS)
        .agg(
            F.min(
                struct("rmse", "lat", "lon", "power", "samples", *_COVARIANCES)
            ).alias("fit")
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return transmitter_multilateration(
        *read_tables(spark, data_dir, "packets", "captures")
    )
