"""Aggregate all flights of a site into one signal matrix of map cells by transmitters.

Transmitters vary by site, so each row stores its signals as an array, and a legend maps array
positions to transmitters. Columns are in order of first detection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from skysweep.functions.sparse import collect_cells, to_dense_array
from skysweep.model.report import with_detection_order
from skysweep.model.sites import SITE_CELL_KEYS, SITE_MAC_KEYS, aggregate_cell_signals
from skysweep.operators.joins import lookup
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path


def site_signal_matrix(
    packets: DataFrame, captures: DataFrame, out_dir: str
) -> DataFrame:
    """Write the ``legend`` and return the matrix rows."""
    peaks = materialize(aggregate_cell_signals(packets, captures).drop("mean_dbm"))
    first_detections = peaks.groupBy(*SITE_MAC_KEYS).agg(
        F.min("first_ts").alias("first_ts")
    )
    legend = write_table(
        with_detection_order(first_detections, *SITE_MAC_KEYS), out_dir, "legend"
    )
    return (
        lookup(peaks, legend.drop("first_ts"), SITE_MAC_KEYS)
        .groupBy(*SITE_CELL_KEYS, "columns")
        .agg(collect_cells("column_no", "peak").alias("cells"))
        .select(
            *SITE_CELL_KEYS,
            size("cells").alias("heard"),
            to_dense_array("cells", "columns").alias("signals"),
        )
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    packets, captures = read_tables(spark, data_dir, "packets", "captures")
    return site_signal_matrix(
        packets, captures, out_dir or new_scratch_path(spark, "matrix")
    )
