"""Find each band's heavy hitters by packet count among a long tail of short-lived MAC addresses.

Each task keeps a fixed-size frequent-items sketch per band, so per-address counts are never
shuffled.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline

from skysweep.model.packets import valid_packets, with_channel
from skysweep.sources.tables import read_table


def find_heavy_transmitters(packets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all addresses with at least ``min_share`` of a band's packets, and none below half that.

    A sketch that tracks k items has an error of at most 3.5 / k of the total. It is sized to keep
    the error below ``min_share / 4``, and results are filtered at ``0.75 * min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    return (
        with_channel(valid_packets(packets))
        .where("band IS NOT NULL")
        .groupBy("band")
        .agg(
            count("*").alias("band_packets"),
            expr(f"approx_top_k(sourcemac, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select("band", inline("top").alias("sourcemac", "packets"), "band_packets")
        .where(col("packets") >= col("band_packets") * min_share * 0.75)
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_heavy_transmitters(read_table(spark, data_dir, "packets"))
