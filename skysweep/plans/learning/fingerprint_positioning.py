"""Estimate the receiver's position from signal fingerprints during periods without a satellite fix.

Training windows are aggregated into a radio map: the mean and variance of the receiver's position
for each site, transmitter and signal level. A window's position is the weighted average of the map
entries for the transmitters it observed, with lower-variance entries weighted more. Windows are
never compared pairwise, so the cost is linear in the number of packets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    floor,
    lit,
    percentile_approx,
    pmod,
    try_subtract,
    when,
)

from skysweep.functions.geo import METRES_PER_DEGREE, distance_m, is_valid_position
from skysweep.model.packets import (
    convert_to_degrees,
    filter_known_senders,
    filter_measured_packets,
)
from skysweep.model.sites import SITE_MAC_KEYS, with_site
from skysweep.operators.joins import lookup
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

WINDOW_S = 5
HOLDOUT_INTERVAL_S = 25

_WINDOW_KEYS = ("capture_id", "window_start")
_SIGNAL_BIN_DB = 3
# Training positions farther than this from a transmitter's median reception position are outliers.
_MAX_RECEPTION_RANGE_M = 500
# Prior standard deviation of a radio map position, before any training windows are observed.
_PRIOR_SPREAD_M = 100
# Exponent of the inverse-variance weights, so that many imprecise estimates do not outweigh a precise one.
# Use ``compute_validation_error`` to tune it for a fleet.
SHARPNESS = 6


def fingerprint_positioning(
    packets: DataFrame, captures: DataFrame, sharpness: float = SHARPNESS
) -> DataFrame:
    """Predict a position for each held-out window and each window without a ground-truth position."""
    measured_packets = convert_to_degrees(filter_measured_packets(packets)).withColumn(
        "window_start", try_subtract("ts_sec", pmod("ts_sec", WINDOW_S))
    )
    has_position = is_valid_position("lat", "lon")
    windows = measured_packets.groupBy(*_WINDOW_KEYS).agg(
        *(
            avg(when(has_position, col(name))).alias(f"true_{name}")
            for name in ("lat", "lon")
        )
    )
    is_training = expr(
        f"true_lat IS NOT NULL AND window_start % {HOLDOUT_INTERVAL_S} != 0"
    )
    windows = materialize(
        with_site(windows, captures).withColumn("trains", is_training)
    )
    signal_levels = (
        filter_known_senders(measured_packets)
        .groupBy(*_WINDOW_KEYS, "sourcemac")
        .agg(floor(avg("signal") / _SIGNAL_BIN_DB).alias("level"))
    )
    fingerprints = materialize(lookup(signal_levels, windows, _WINDOW_KEYS))

    query_fingerprints = fingerprints.where("NOT trains").select(
        *_WINDOW_KEYS, *SITE_MAC_KEYS, "level"
    )
    estimates = (
        lookup(
            query_fingerprints,
            build_radio_map(fingerprints.where("trains"), sharpness),
            [*SITE_MAC_KEYS, "level"],
        )
        .groupBy(*_WINDOW_KEYS)
        .agg(*(expr(f"sum(weight * {c}) / sum(weight) AS {c}") for c in ("lat", "lon")))
    )
    site_medians = _compute_median_position(windows.where("trains"), "site_id")
    return (
        lookup(windows.where("NOT trains"), site_medians, ["site_id"])
        .join(estimates, list(_WINDOW_KEYS), "left")
        .selectExpr(
            *_WINDOW_KEYS,
            "site_id",
            "true_lat",
            "true_lon",
            "coalesce(lat, usual_lat) AS lat",
            "coalesce(lon, usual_lon) AS lon",
        )
    )


def compute_validation_error(
    packets: DataFrame, captures: DataFrame, sharpness: float
) -> float | None:
    """Return the median error in metres on a quarter of the training windows, fitting on the rest.

    The held-out windows are excluded, so tuning hyperparameters on this does not leak test data.
    """
    train_packets = packets.where(pmod("ts_sec", HOLDOUT_INTERVAL_S) >= WINDOW_S)
    shifted_packets = train_packets.withColumn(
        "ts_sec", try_subtract("ts_sec", lit(2 * WINDOW_S))
    )
    predictions = fingerprint_positioning(shifted_packets, captures, sharpness)
    error_m = distance_m("true_lat", "true_lon", "lat", "lon")
    return predictions.agg(percentile_approx(error_m, 0.5)).first()[0]


def build_radio_map(train_df: DataFrame, sharpness: float = SHARPNESS) -> DataFrame:
    """Return the mean receiver position and its ``weight`` for each site, transmitter and ``level``."""
    distance_from_median = distance_m("true_lat", "true_lon", "usual_lat", "usual_lon")
    observed_variance = f"""(var_pop(true_lat) + var_pop(true_lon) * pow(cos(radians(avg(true_lat))), 2))
                  * {METRES_PER_DEGREE**2}D"""
    regularized_variance = (
        f"(count(*) * {observed_variance} + {_PRIOR_SPREAD_M**2}) / count(*)"
    )
    return (
        lookup(
            train_df, _compute_median_position(train_df, *SITE_MAC_KEYS), SITE_MAC_KEYS
        )
        .where(distance_from_median <= _MAX_RECEPTION_RANGE_M)
        .withColumn("level", expr("explode(array(level - 1, level, level + 1))"))
        .groupBy(*SITE_MAC_KEYS, "level")
        .agg(
            avg("true_lat").alias("lat"),
            avg("true_lon").alias("lon"),
            expr(f"pow({regularized_variance}, -{sharpness})").alias("weight"),
        )
    )


def _compute_median_position(train_df: DataFrame, *keys: str) -> DataFrame:
    return train_df.groupBy(*keys).agg(
        *(
            percentile_approx(f"true_{c}", 0.5, 100).alias(f"usual_{c}")
            for c in ("lat", "lon")
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprint_positioning(*read_tables(spark, data_dir, "packets", "captures"))
