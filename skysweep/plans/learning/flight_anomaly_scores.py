"""Rank captures by anomaly score to find the rigs that need inspection.

Each capture has link, clock, navigation and receiver metrics, where higher is worse. The baseline
is the fleet-wide median and interdecile range of each metric, both robust to faulty captures.
A metric's excess is its distance above the median, scaled by that range, and the score is the
Euclidean norm of the excesses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, struct

from skysweep.functions.geo import distance_m, is_valid_position
from skysweep.functions.radio import wifi_band
from skysweep.functions.units import message_degrees
from skysweep.model import telemetry as messages
from skysweep.model.packets import IS_VALID, convert_to_degrees
from skysweep.operators.joins import lookup
from skysweep.operators.ordered import earlier_sum, previous, scan
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

# Metric name -> smallest meaningful difference, used as a lower bound on the metric's scale.
ANOMALY_METRICS = {
    "malformed_positions": 0.01,
    "positions_without_lock": 0.02,
    "link_silence": 0.02,
    "clock_steps": 0.005,
    "position_glitches": 0.01,
    "invalid_packets": 0.01,
    "unmeasured_signals": 0.01,
    "unknown_frequencies": 0.02,
    "packets_without_position": 0.05,
    "weak_reception": 1.0,
}

_SILENCE_THRESHOLD_MS = 5000
_GLITCH_THRESHOLD_M = 30


def flight_anomaly_scores(
    telemetry: DataFrame, packets: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return one row per capture with any data; ``rank`` 1 is the most anomalous.

    ``symptom`` is the metric with the largest excess. ``rig_score`` is the mean score of the
    capture's rig, which distinguishes a persistent rig fault from a one-off anomaly.
    """
    metrics = materialize(
        _compute_message_metrics(telemetry)
        .join(_compute_track_metrics(telemetry), "capture_id", "left")
        .join(_compute_reception_metrics(packets, captures), "capture_id", "full")
        .join(captures.select("capture_id", "rig_id"), "capture_id", "left")
    )
    scores = materialize(_score(metrics))
    rig_scores = scores.groupBy("rig_id").agg(avg("score").alias("rig_score"))
    return lookup(_rank_by_score(scores), rig_scores, ["rig_id"], "left").select(
        "capture_id", "rig_id", "rank", "score", "symptom", "rig_score"
    )


def _fraction_where(condition: str | Column, name: str) -> Column:
    condition = expr(condition) if isinstance(condition, str) else condition
    return avg(condition.cast("int")).alias(name)


def _compute_message_metrics(telemetry: DataFrame) -> DataFrame:
    has_gps_lock = is_valid_position(message_degrees("lat"), message_degrees("lon"))
    return (
        telemetry.where(messages.IS_POSITION)
        .groupBy("capture_id")
        .agg(
            _fraction_where(f"NOT ({messages.IS_COMPLETE})", "malformed_positions"),
            _fraction_where(~has_gps_lock, "positions_without_lock"),
        )
    )


def _compute_track_metrics(telemetry: DataFrame) -> DataFrame:
    columns = ("recv_ms", "lat", "lon", "speed")
    fixes = messages.deduplicate_messages(
        messages.usable(messages.get_fixes_with_duplicates(telemetry)), *columns
    )
    step_distance_m = distance_m("before.lat", "before.lon", "lat", "lon")
    silence_fraction = f"try_divide(sum(if(step_ms > {_SILENCE_THRESHOLD_MS}, step_ms, 0)), sum(greatest(step_ms, 0)))"
    return (
        scan(fixes, ["capture_id"], ["seq"], before=previous(struct(*columns)))
        .withColumn("step_ms", expr("double(recv_ms) - before.recv_ms"))
        .where(col("step_ms") <= messages.FLIGHT_GAP_MS)
        .groupBy("capture_id")
        .agg(
            expr(silence_fraction).alias("link_silence"),
            _fraction_where("step_ms < 0", "clock_steps"),
            _fraction_where(
                step_distance_m
                > expr(f"speed * abs(step_ms) / 1000 + {_GLITCH_THRESHOLD_M}"),
                "position_glitches",
            ),
        )
    )


def _compute_reception_metrics(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Compute packet quality metrics per capture; ``weak_reception`` is relative to the site mean."""
    capture_metrics = (
        convert_to_degrees(packets)
        .groupBy("capture_id")
        .agg(
            _fraction_where(f"NOT ({IS_VALID})", "invalid_packets"),
            _fraction_where("signal IS NULL OR signal >= 0", "unmeasured_signals"),
            _fraction_where(wifi_band("frequency").isNull(), "unknown_frequencies"),
            _fraction_where(
                ~is_valid_position("lat", "lon").eqNullSafe(True),
                "packets_without_position",
            ),
            expr("avg(signal) FILTER (WHERE signal < 0)").alias("mean_dbm"),
        )
        .join(captures.select("capture_id", "site_id"), "capture_id", "left")
    )
    site_means = capture_metrics.groupBy("site_id").agg(
        avg("mean_dbm").alias("usual_dbm")
    )
    return lookup(capture_metrics, site_means, ["site_id"], "left").withColumn(
        "weak_reception", expr("usual_dbm - mean_dbm")
    )


def _score(metrics: DataFrame) -> DataFrame:
    """Compute each capture's anomaly score, treating null metrics as normal."""
    metric_quantiles = metrics.approxQuantile(
        list(ANOMALY_METRICS), [0.1, 0.5, 0.9], 0.001
    )
    excess_structs = []
    for (name, min_scale), quantiles in zip(ANOMALY_METRICS.items(), metric_quantiles):
        p10, median, p90 = quantiles or (0, 0, 0)
        excess_expr = (
            f"greatest(({name} - {median}D) / {max(p90 - p10, min_scale)}D, 0)"
        )
        excess_structs.append(f"struct({excess_expr} AS excess, '{name}' AS name)")
    return metrics.selectExpr(
        "*", f"array({', '.join(excess_structs)}) AS excesses"
    ).selectExpr(
        "capture_id",
        "rig_id",
        "round(sqrt(aggregate(excesses, 0D, (sum, e) -> sum + e.excess * e.excess)), 3) AS score",
        "if(array_max(excesses).excess > 0, array_max(excesses).name, NULL) AS symptom",
    )


def _rank_by_score(scores: DataFrame) -> DataFrame:
    """Rank by descending score. Ties share a rank, so only the score histogram needs sorting."""
    histogram = scores.groupBy("score").count()
    keyed_histogram = histogram.selectExpr(
        "*", "'all' AS fleet", "-score AS place", "floor(-score) AS block"
    )
    ranks = scan(keyed_histogram, ["fleet"], ["place"], higher=earlier_sum("count"))
    return lookup(scores, ranks.selectExpr("score", "higher + 1 AS rank"), ["score"])


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_anomaly_scores(
        *read_tables(spark, data_dir, "telemetry", "packets", "captures")
    )
