"""Estimate each rig's receiver offset in dB from spots measured by multiple rigs.

A spot is a (transmitter, frequency, cell) combination. Each reading is modelled as the spot's level
plus the rig's offset, with a ridge penalty on the offsets. Given the offsets, each level is a mean,
which leaves a linear system with one row per rig. It is solved by matrix-free conjugate gradient,
using joins and aggregations. The matrix depends only on how many spots each group of rigs shares,
so each iteration processes those groups rather than the individual readings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from skysweep.model.packets import CELL_KEYS, filter_known_senders, samples
from skysweep.model.sites import with_capture_columns
from skysweep.operators.joins import lookup
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

_MEASUREMENT_KEYS = ("sourcemac", "frequency", *CELL_KEYS)
# The system's eigenvalues are at least 1, so the residual norm bounds the error of every offset.
_TOLERANCE_DB = 0.01


def rig_calibration(packets: DataFrame, captures: DataFrame) -> DataFrame:
    valid_samples = filter_known_senders(samples(packets)).where(
        "frequency IS NOT NULL"
    )
    shared_spots = materialize(
        with_capture_columns(valid_samples, captures, "rig_id")
        .groupBy(*_MEASUREMENT_KEYS, "rig_id")
        .agg(avg("signal").alias("reading"))
        .groupBy(*_MEASUREMENT_KEYS)
        .agg(
            sort_array(collect_list(struct("rig_id", "reading"))).alias("readings"),
            avg("reading").alias("level"),
        )
        .where("size(readings) > 1")
        .drop(*_MEASUREMENT_KEYS)
    )
    rig_stats = (
        shared_spots.select(inline("readings"), "level")
        .groupBy("rig_id")
        .agg(count("*").alias("spots"), expr("sum(reading - level)").alias("excess"))
    )
    return _solve_conjugate_gradient(
        materialize(_build_rig_groups(shared_spots)), materialize(rig_stats)
    )


def _build_rig_groups(shared_spots: DataFrame) -> DataFrame:
    """Return one row per rig per group (``team``); ``weight`` counts the spots measured by exactly that group."""
    return (
        shared_spots.groupBy(col("readings.rig_id").alias("rigs"))
        .agg(count("*").alias("weight"))
        .withColumn("team", monotonically_increasing_id())
        .select("team", "weight", explode("rigs").alias("rig_id"))
    )


def _apply_laplacian(rig_groups: DataFrame, search_direction: DataFrame) -> DataFrame:
    """Multiply the search direction by the Laplacian: per rig, sum ``way`` minus the spot mean over its spots."""
    return (
        lookup(rig_groups, search_direction, ["rig_id"])
        .withColumn("level", avg("way").over(Window.partitionBy("team")))
        .groupBy("rig_id")
        .agg(expr("sum(weight * (way - level))").alias("push"))
    )


def _solve_conjugate_gradient(rig_groups: DataFrame, rig_stats: DataFrame) -> DataFrame:
    """Solve for the offsets by conjugate gradient, preconditioned by each rig's spot count."""
    state = rig_stats.selectExpr(
        "rig_id", "spots", "0D AS offset_db", "excess AS residual", "0D AS way"
    )
    previous_rho = 1.0
    while True:
        residual_norm, rho = state.selectExpr(
            "sqrt(sum(residual * residual))", "sum(residual * residual / (spots + 1))"
        ).first()
        if residual_norm is None or residual_norm <= _TOLERANCE_DB:
            return state.select("rig_id", "spots", "offset_db")
        state = state.withColumn(
            "way", expr("residual / (spots + 1)") + col("way") * (rho / previous_rho)
        )
        laplacian_product = _apply_laplacian(rig_groups, state.select("rig_id", "way"))
        state = materialize(
            state.join(laplacian_product, "rig_id").withColumn(
                "push", expr("push + way")
            )
        )
        step_size = rho / state.selectExpr("sum(way * push)").first()[0]
        state = state.withColumns(
            {
                "offset_db": col("offset_db") + col("way") * step_size,
                "residual": col("residual") - col("push") * step_size,
            }
        ).drop("push")
        previous_rho = rho


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return rig_calibration(*read_tables(spark, data_dir, "packets", "captures"))
