"""Detect rigs that were airborne close to each other at the same time.

Positions are self-joined on the second and on a small 3D grid cube, regardless of site.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from skysweep.functions.geo import to_cartesian, distance_m
from skysweep.model.telemetry import get_fixes_with_duplicates, usable
from skysweep.operators.joins import salted_join
from skysweep.operators.proximity import (
    AXES,
    CUBE_KEYS,
    with_cube,
    explode_to_nearby_cubes,
)
from skysweep.sources.tables import read_table
from skysweep.workspace import materialize

_MIN_AIRBORNE_ALT_MM = 2000
_POSITION_COLUMNS = ("lat", "lon", "relative_alt")


def close_approaches(
    telemetry: DataFrame, max_horizontal_m: float = 50, max_vertical_mm: int = 15_000
) -> DataFrame:
    """Return one row per pair of captures, using each rig's last fix per second as its position."""
    airborne = materialize(
        usable(get_fixes_with_duplicates(telemetry))
        .groupBy("capture_id", expr("floor(recv_ms / 1000) AS ts_sec"))
        .agg(*(max_by(name, "seq").alias(name) for name in _POSITION_COLUMNS))
        .where(col("relative_alt") >= _MIN_AIRBORNE_ALT_MM)
    ).withColumns(to_cartesian("lat", "lon"))

    def select_positions(alias: str) -> DataFrame:
        return airborne.select(
            "ts_sec", *AXES, struct("capture_id", *_POSITION_COLUMNS).alias(alias)
        )

    cube_size_m = 8 * max_horizontal_m
    probes = explode_to_nearby_cubes(
        select_positions("a"), cube_size_m, max_horizontal_m
    ).drop(*AXES)
    return (
        salted_join(
            probes,
            with_cube(select_positions("b"), cube_size_m).drop(*AXES),
            ["ts_sec", *CUBE_KEYS],
        )
        .where("a.capture_id < b.capture_id")
        .where(f"abs(a.relative_alt - b.relative_alt) <= {max_vertical_mm}")
        .withColumn("distance_m", distance_m("a.lat", "a.lon", "b.lat", "b.lon"))
        .where(col("distance_m") <= max_horizontal_m)
        .groupBy(expr("a.capture_id AS capture_a"), expr("b.capture_id AS capture_b"))
        .agg(
            count("*").alias("seconds"),
            F.min("ts_sec").alias("first_ts"),
            F.max("ts_sec").alias("last_ts"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_approaches(read_table(spark, data_dir, "telemetry"))
