"""List the signal columns of each capture's wide report, in order of first detection.

Use it to look up a transmitter's report and column without reading any CSV headers.
"""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.report import build_report_legend
from skysweep.sources.tables import read_tables


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    legend = build_report_legend(*read_tables(spark, data_dir, "packets", "devices"))
    return legend.select("capture_id", "column_no", "label", "first_ts")
