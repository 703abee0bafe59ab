"""Estimate distinct transmitter counts per site and month, with subtotals and a grand total.

One HyperLogLog sketch is stored per site and month. Sketches are mergeable, so totals never
rescan the packets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from skysweep.functions.clock import utc_date, utc_month
from skysweep.model.packets import IS_VALID
from skysweep.model.sites import with_site
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import new_scratch_path

# 2^14 registers give a standard error of 0.8%, and a small set takes only a few bytes per member.
_REGISTER_BITS = 14


def build_monthly_sketches(packets: DataFrame, captures: DataFrame) -> DataFrame:
    per_capture = (
        packets.where(IS_VALID)
        .groupBy("capture_id", utc_date("ts_sec").alias("date"), "sourcemac")
        .agg(count("*").alias("packets"), F.min("ts_sec").alias("ts_sec"))
    )
    # Hash the MAC address first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sourcemac"), _REGISTER_BITS)
    return (
        with_site(per_capture, captures)
        .groupBy("site_id", utc_month("ts_sec").alias("month"))
        .agg(F.sum("packets").alias("packets"), sketch.alias("sketch"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate counts per site and month, per site, per month and overall; null keys mark totals."""
    return sketches.cube("site_id", "month").agg(
        F.sum("packets").alias("packets"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("transmitters"),
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    sketches = build_monthly_sketches(
        *read_tables(spark, data_dir, "packets", "captures")
    )
    return estimate_distinct_counts(
        write_table(
            sketches, out_dir or new_scratch_path(spark, "distinct"), "sketches"
        )
    )
