"""Map captures to sites, aggregate signals per site and look up registered access points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, upper

from skysweep.functions.geo import distance_m, is_valid_position
from skysweep.model.packets import CELL_KEYS, samples, replace_nans_with_null
from skysweep.operators.joins import lookup

SITE_CELL_KEYS = ("site_id", *CELL_KEYS)
SITE_MAC_KEYS = ("site_id", "sourcemac")
CAPTURE_ORDER = ("started_at", "capture_id")

# Minimum signal strength to provide good service and to cause interference, respectively.
SERVICE_DBM = -67
INTERFERENCE_DBM = -75


def with_capture_columns(
    df: DataFrame, captures: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` from the upload log, dropping captures where any of them is null."""
    return lookup(df, captures.select("capture_id", *columns).dropna(), ["capture_id"])


def with_site(df: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``site_id``, dropping rows whose capture has no site."""
    return with_capture_columns(df, captures, "site_id")


def aggregate_cell_signals(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Compute ``peak``, ``mean_dbm`` and ``first_ts`` per site, grid cell and transmitter.

    Samples are pre-aggregated per capture before the join with the upload log, so far fewer rows
    are shuffled. Spark prunes any aggregates that a job does not use.
    """
    per_capture = (
        samples(packets)
        .groupBy("capture_id", *CELL_KEYS, "sourcemac")
        .agg(
            F.max("signal").alias("peak"),
            F.sum(col("signal").cast("double")).alias("signal_sum"),
            count("*").alias("samples"),
            F.min("ts_sec").alias("first_ts"),
        )
    )
    return (
        with_site(per_capture, captures)
        .groupBy(*SITE_CELL_KEYS, "sourcemac")
        .agg(
            F.max("peak").alias("peak"),
            expr("sum(signal_sum) / sum(samples)").alias("mean_dbm"),
            F.min("first_ts").alias("first_ts"),
        )
    )


def register(access_points: DataFrame) -> DataFrame:
    """Return the latest registry ``entry`` per site and upper-cased MAC address (``sourcemac``)."""
    entry = struct("asset_id", "ssid", "frequency", "lat", "lon", "height_m")
    return (
        replace_nans_with_null(access_points.where("mac IS NOT NULL"))
        .groupBy("site_id", upper("mac").alias("sourcemac"))
        .agg(max_by(entry, "asset_id").alias("entry"))
    )


def with_registered(df: DataFrame, access_points: DataFrame) -> DataFrame:
    """Add a ``registered`` flag that is true if ``sourcemac`` is in the site's registry."""
    registered_macs = register(access_points).select(
        *SITE_MAC_KEYS, lit(True).alias("registered")
    )
    return lookup(df, registered_macs, SITE_MAC_KEYS, "left").fillna(
        {"registered": False}
    )


def with_registered_location(
    site_samples: DataFrame, access_points: DataFrame
) -> DataFrame:
    """Add the registry ``entry`` and the ground distance to the access point, ``ground_m``.

    Samples from transmitters without a valid registered position are dropped.
    """
    located_aps = register(access_points).where(
        is_valid_position("entry.lat", "entry.lon")
    )
    return lookup(site_samples, located_aps, SITE_MAC_KEYS).withColumn(
        "ground_m", distance_m("lat", "lon", "entry.lat", "entry.lon")
    )
