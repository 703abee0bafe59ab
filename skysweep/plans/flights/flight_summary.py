"""Summarize each flight's start and end times, distance, range, altitude and speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, max_by, min_by

from skysweep.functions.geo import distance_m
from skysweep.model.telemetry import (
    FLIGHT_KEYS,
    get_fixes_with_duplicates,
    deduplicate_messages,
    usable,
    with_flights,
)
from skysweep.operators import quantiles
from skysweep.operators.joins import lookup
from skysweep.sources.tables import read_tables


def flight_summary(telemetry: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per flight, pre-aggregating by speed to build the histogram for the median."""
    fixes = deduplicate_messages(
        usable(get_fixes_with_duplicates(telemetry)),
        "recv_ms",
        "lat",
        "lon",
        "alt",
        "speed",
    )
    speed_histogram = (
        with_flights(fixes)
        .groupBy(*FLIGHT_KEYS, "speed")
        .agg(
            count("*").alias("n"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("recv_ms", "seq").alias("start_ms"),
            max_by("recv_ms", "seq").alias("end_ms"),
            F.sum(distance_m("before.lat", "before.lon", "lat", "lon")).alias(
                "distance_m"
            ),
            F.max(distance_m("origin.lat", "origin.lon", "lat", "lon")).alias(
                "range_m"
            ),
            F.max("alt").alias("max_alt"),
        )
    )
    aggregations = {
        "start_ms": min_by("start_ms", "first_seq"),
        "end_ms": max_by("end_ms", "last_seq"),
        "fixes": F.sum("n"),
        "distance_m": coalesce(F.sum("distance_m"), lit(0.0)),
        "range_m": F.max("range_m"),
        "max_alt": F.max("max_alt"),
        "median_speed": quantiles.median("speed"),
    }
    flights = (
        quantiles.rank_histogram(speed_histogram, FLIGHT_KEYS, "speed")
        .groupBy(*FLIGHT_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    rigs = captures.select("capture_id", "rig_id")
    return lookup(flights, rigs, ["capture_id"], "left").select(
        *FLIGHT_KEYS, "rig_id", *aggregations
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_summary(*read_tables(spark, data_dir, "telemetry", "captures"))
