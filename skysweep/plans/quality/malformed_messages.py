"""List the position messages skipped during conversion, each with its first missing field."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.telemetry import filter_after_first_heartbeat, malformed
from skysweep.sources.tables import read_table


def malformed_messages(telemetry: DataFrame) -> DataFrame:
    """Return distinct malformed messages after the first heartbeat; earlier ones are never converted."""
    return malformed(filter_after_first_heartbeat(telemetry)).distinct()


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_messages(read_table(spark, data_dir, "telemetry"))
