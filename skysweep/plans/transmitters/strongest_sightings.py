"""Find each transmitter's strongest sightings, at most one per capture, to help locate it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from skysweep.model.devices import with_ssid, device_names
from skysweep.model.packets import samples, get_strongest_sample
from skysweep.sources.tables import read_tables


def strongest_sightings(
    packets: DataFrame, devices: DataFrame, top_n: int = 3
) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so frequent transmitters don't cause skew.
    rank_window = Window.partitionBy("sourcemac").orderBy(
        desc("signal"), "ts_sec", "capture_id"
    )
    sightings = (
        get_strongest_sample(samples(packets), ["sourcemac", "capture_id"])
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
    )
    return with_ssid(sightings, device_names(devices)).select(
        "sourcemac",
        "place",
        "capture_id",
        "seq",
        "ts_sec",
        "signal",
        "lat",
        "lon",
        "alt",
        "ssid",
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return strongest_sightings(*read_tables(spark, data_dir, "packets", "devices"))
