"""Convert position messages to fixes in physical units, with ground speed and its moving average."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.telemetry import (
    FIX_COLUMNS,
    SPEED_ALPHA,
    get_fixes_with_duplicates,
    deduplicate_messages,
    with_smoothed_speed,
)
from skysweep.sources.tables import read_table


def telemetry_fixes(telemetry: DataFrame, alpha: float = SPEED_ALPHA) -> DataFrame:
    fixes = deduplicate_messages(get_fixes_with_duplicates(telemetry), *FIX_COLUMNS)
    return with_smoothed_speed(fixes, alpha).drop("block")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry_fixes(read_table(spark, data_dir, "telemetry"))
