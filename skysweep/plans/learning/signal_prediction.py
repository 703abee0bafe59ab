"""Predict a transmitter's signal in unmeasured cells, evaluated on held-out cells.

A cell's features come from the training cells in concentric rings around it: their mean deviation
from the transmitter's overall mean, and their count, since signal is weak at the edge of coverage.
One fleet-wide linear regression learns the ring weights. A training cell is excluded from its own
features, which avoids target leakage and keeps training consistent with prediction.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit

from skysweep.model.packets import CELL_KEYS, filter_known_senders
from skysweep.model.sites import SITE_MAC_KEYS, aggregate_cell_signals
from skysweep.operators.joins import lookup
from skysweep.operators.proximity import explode_to_nearby_cells
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

HOLDOUT_CONDITION = "(cell_y + 2 * cell_x) % 5 = 0"

_NEIGHBOUR_RADIUS_CELLS = 2
# Squared outer radius of each ring, in cells. Each ring includes the smaller ones.
_RINGS = (1, 2, 8)
_FEATURES = [f"{kind}_{ring}" for ring in _RINGS for kind in ("lift", "cells")]


def signal_prediction(
    packets: DataFrame, captures: DataFrame, min_cells: int = 10
) -> DataFrame:
    """Predict each held-out cell's signal, for transmitters with at least ``min_cells`` training cells."""
    cell_signals = aggregate_cell_signals(
        filter_known_senders(packets), captures
    ).selectExpr(
        *SITE_MAC_KEYS,
        *CELL_KEYS,
        "mean_dbm AS actual_dbm",
        f"{HOLDOUT_CONDITION} AS held_out",
    )
    cell_features = materialize(
        _build_cell_features(materialize(cell_signals), min_cells)
    )
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        cell_features
    )
    train_df = examples.where("NOT held_out").withColumn(
        "label", expr("actual_dbm - baseline_dbm")
    )
    test_df = examples.where("held_out")
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    return predictions.selectExpr(
        *SITE_MAC_KEYS,
        *CELL_KEYS,
        "actual_dbm",
        "baseline_dbm",
        "baseline_dbm + prediction AS predicted_dbm",
    )


def _build_cell_features(cell_signals: DataFrame, min_cells: int) -> DataFrame:
    baselines = (
        cell_signals.where("NOT held_out")
        .groupBy(*SITE_MAC_KEYS)
        .agg(
            avg("actual_dbm").alias("baseline_dbm"), count("*").alias("training_cells")
        )
        .where(col("training_cells") >= min_cells)
    )
    feature_exprs = []
    for ring in _RINGS:
        in_ring = f"NOT held_out AND dy * dy + dx * dx BETWEEN 1 AND {ring}"
        mean_deviation = f"avg(actual_dbm - baseline_dbm) FILTER (WHERE {in_ring})"
        feature_exprs += [
            f"coalesce({mean_deviation}, 0) AS lift_{ring}",
            f"count_if({in_ring}) AS cells_{ring}",
        ]
    actual_dbm_expr = "max(actual_dbm) FILTER (WHERE dy = 0 AND dx = 0) AS actual_dbm"
    return (
        explode_to_nearby_cells(
            lookup(cell_signals, baselines, SITE_MAC_KEYS),
            SITE_MAC_KEYS,
            _NEIGHBOUR_RADIUS_CELLS,
        )
        .groupBy(*SITE_MAC_KEYS, *CELL_KEYS, "baseline_dbm")
        .agg(*map(expr, [*feature_exprs, actual_dbm_expr]))
        .where("actual_dbm IS NOT NULL")
        .withColumn("held_out", expr(HOLDOUT_CONDITION))
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_prediction(*read_tables(spark, data_dir, "packets", "captures"))
