"""Audit registered access points: when each was last seen, and whether it matches the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from skysweep.functions.radio import MISSING
from skysweep.model.devices import with_ssid, device_names
from skysweep.model.packets import valid_packets
from skysweep.model.sites import SITE_MAC_KEYS, register, with_site
from skysweep.sources.tables import read_tables


def access_point_audit(
    access_points: DataFrame,
    captures: DataFrame,
    packets: DataFrame,
    devices: DataFrame,
) -> DataFrame:
    """Compare registered SSIDs and frequencies with the capture that last saw each access point."""
    frequency_mode_sql = (
        "min_by(frequency, nvl2(frequency, struct(-packets, frequency), NULL))"
    )
    per_capture = (
        valid_packets(packets)
        .groupBy("capture_id", "sourcemac", "frequency")
        .agg(count("*").alias("packets"), F.max("ts_sec").alias("last_ts"))
        .groupBy("capture_id", "sourcemac")
        .agg(
            F.max("last_ts").alias("last_ts"),
            expr(frequency_mode_sql).alias("frequency"),
        )
    )
    last_seen = (
        with_site(per_capture, captures)
        .groupBy(*SITE_MAC_KEYS)
        .agg(F.max(struct("last_ts", "capture_id", "frequency")).alias("last"))
        .select(*SITE_MAC_KEYS, "last.*")
    )
    observed = with_ssid(last_seen, device_names(devices)).replace(
        MISSING, None, ["ssid"]
    )
    return (
        register(access_points)
        .join(observed, list(SITE_MAC_KEYS), "left")
        .selectExpr(
            "site_id",
            "sourcemac AS mac",
            "entry.asset_id",
            "last_ts",
            "capture_id",
            "ssid AS heard_ssid",
            "frequency AS heard_frequency",
            "ssid = entry.ssid AS name_ok",
            "frequency = entry.frequency AS frequency_ok",
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "access_points", "captures", "packets", "devices"
    )
    return access_point_audit(*tables)
