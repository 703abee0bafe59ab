"""Enrich each valid packet with its transmitter's SSID, band, channel and series label."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.functions.radio import wifi_band
from skysweep.model.devices import device_names
from skysweep.model.report import with_label, with_series_keys
from skysweep.sources.tables import read_tables


def labelled_packets(packets: DataFrame, devices: DataFrame) -> DataFrame:
    labelled = with_label(with_series_keys(packets), device_names(devices))
    return labelled.withColumn("band", wifi_band("frequency")).select(
        "capture_id",
        "seq",
        "ts_sec",
        "sourcemac",
        "signal",
        "ssid",
        "band",
        "channel",
        "label",
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_packets(*read_tables(spark, data_dir, "packets", "devices"))
