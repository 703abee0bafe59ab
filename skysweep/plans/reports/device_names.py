"""Extract one name per device and capture from the device's latest raw JSON record."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.devices import device_names
from skysweep.sources.tables import read_table


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_names(read_table(spark, data_dir, "devices"))
