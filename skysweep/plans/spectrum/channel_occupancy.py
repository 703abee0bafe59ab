"""Compute Wi-Fi channel occupancy at each site, with subtotals per band and site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from skysweep.model.packets import valid_packets, with_channel
from skysweep.model.sites import with_site
from skysweep.sources.tables import read_tables

_AGGREGATION_LEVELS_SQL = """
    explode(array(named_struct('level', 'channel', 'band', band, 'channel', channel),
                  named_struct('level', 'band', 'band', band, 'channel', NULL),
                  named_struct('level', 'site', 'band', NULL, 'channel', NULL)))
"""


def channel_occupancy(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Return traffic and occupancy at the channel, band and site levels.

    ``occupancy`` is the fraction of the site's active seconds in which the channel was active.
    Packets are pre-aggregated per capture before being exploded into the three levels.
    """
    channel_packets = with_channel(valid_packets(packets)).fillna({"band": "unknown"})

    def count_and_explode_levels(column: str) -> DataFrame:
        counts = channel_packets.groupBy(
            "capture_id", "band", "channel", column
        ).count()
        return counts.withColumn("scope", expr(_AGGREGATION_LEVELS_SQL))

    traffic = (
        with_site(count_and_explode_levels("sourcemac"), captures)
        .groupBy("site_id", "scope")
        .agg(
            F.sum("count").alias("packets"),
            count_distinct("sourcemac").alias("transmitters"),
        )
    )
    seconds_per_capture = (
        count_and_explode_levels("ts_sec")
        .groupBy("capture_id", "scope")
        .agg(count_distinct("ts_sec").alias("seconds"))
    )
    activity = (
        with_site(seconds_per_capture, captures)
        .groupBy("site_id", "scope")
        .agg(F.sum("seconds").alias("active_seconds"))
    )
    site_active_seconds = F.max("active_seconds").over(Window.partitionBy("site_id"))
    return traffic.join(activity, ["site_id", "scope"]).select(
        "site_id",
        "scope.*",
        "packets",
        "transmitters",
        "active_seconds",
        (col("active_seconds") / site_active_seconds).alias("occupancy"),
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_occupancy(*read_tables(spark, data_dir, "packets", "captures"))
