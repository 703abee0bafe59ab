"""Incrementally upsert the stored survey report as late packets and newer device records arrive.

A late packet can change the position forward-filled into later seconds, and a new SSID changes
labels. The store therefore also keeps the state the report is derived from: per-second position
readings and each device's SSID, with their arrival sequence numbers. This state and the peak
signals are merged by taking a maximum, so loads are order-independent and idempotent, and earlier
packets are never reread.

The report is recomputed per capture and day. A small table of each day's transmitters and last
position identifies the other days a load affects; rows of unaffected days are not read or written.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, max_by

from skysweep.functions.clock import DAY_S
from skysweep.functions.radio import MISSING
from skysweep.model import report
from skysweep.model.devices import extract_ssids, newest_names
from skysweep.model.report import POSITION_COLUMNS
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup
from skysweep.sinks.store import Store, Table
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, run_concurrently

_DAY_KEYS = ("capture_id", "day")


def _epoch_day() -> Column:
    return floor(col("ts_sec") / DAY_S)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", _epoch_day())


def _get_latest_daily_positions(days: DataFrame) -> DataFrame:
    return days.groupBy(*_DAY_KEYS, "sourcemac").agg(
        *(F.max(name).alias(name) for name in POSITION_COLUMNS)
    )


REPORT = Table(
    "report",
    f"{report.REPORT_SCHEMA}, day long, sourcemac string, channel int, mhz double",
    _DAY_KEYS,
)
READINGS = Table(
    "readings",
    "capture_id string, day long, ts_sec long"
    + "".join(f", {name} double, {name}_seq long" for name in POSITION_COLUMNS),
    key=_DAY_KEYS,
    combine=lambda readings: _with_day(report.build_track_per_second(readings)),
)
NAMES = Table(
    "names",
    "capture_id string, devmac string, ssid string, seq long",
    key=["capture_id"],
    combine=newest_names,
)
# One row per transmitter per day, plus a row with a null sourcemac for the day's last readings.
DAYS = Table(
    "days",
    "capture_id string, day long, sourcemac string"
    + "".join(
        f", {name} struct<ts_sec: long, seq: long, value: double>"
        for name in POSITION_COLUMNS
    ),
    key=["capture_id"],
    combine=_get_latest_daily_positions,
)


def merge_load(store: Store, packets: DataFrame, devices: DataFrame) -> None:
    """Upsert one load into the report, leaving captures outside the load unchanged."""
    spark = store.spark
    series = report.with_series_keys(packets)
    with store.load():
        capture_ids = packets.select("capture_id").union(devices.select("capture_id"))
        old_ssids, old_days, new_readings = run_concurrently(
            spark,
            lambda: store.partial_results(NAMES, capture_ids),
            lambda: store.partial_results(DAYS, capture_ids),
            lambda: store.append(
                READINGS, _extract_position_readings(packets), arranged=True
            ),
        )
        new_ssids, new_days = run_concurrently(
            spark,
            lambda: store.append(NAMES, extract_ssids(devices)),
            lambda: store.append(DAYS, _build_daily_rows(series, new_readings)),
        )
        days = materialize(
            _merge_days_with_ssids(
                _union_old_and_new(old_days, new_days),
                _union_old_and_new(old_ssids, new_ssids),
            )
        )
        stale_days = materialize(_find_stale_days(days))
        existing_report, readings = run_concurrently(
            spark,
            lambda: store.fetch(REPORT, stale_days),
            lambda: store.partial_results(READINGS, stale_days),
        )

        columns = (*report.SECOND_KEYS, *report.SERIES_KEYS, "signal")
        signals = _with_day(
            existing_report.select(*columns).union(series.select(*columns))
        )
        transmitters = lookup(
            days.select(*_DAY_KEYS, "sourcemac", "ssid").dropna(),
            stale_days,
            _DAY_KEYS,
            "semi",
        )
        initial_positions = stale_days.withColumns(
            {f"{name}_seq": lit(0) for name in POSITION_COLUMNS}
        )
        track = readings.unionByName(initial_positions, allowMissingColumns=True)
        updated_report = report.build_report_blocks(signals, transmitters, track, "day")
        store.replace(REPORT, updated_report, stale_days, arranged=True)


def read_stored_report(store: Store) -> DataFrame:
    return store.read(REPORT).select(*report.REPORT_COLUMNS)


def _extract_position_readings(packets: DataFrame) -> DataFrame:
    """Return the position readings recorded in each second, partitioned by capture and day."""
    readings = _with_day(
        report.position_readings(
            repartition_across_cluster(packets, "capture_id", _epoch_day())
        )
    )
    return report.build_track_per_second(readings, "day").sortWithinPartitions(
        *report.SECOND_KEYS
    )


def _build_daily_rows(series: DataFrame, readings: DataFrame) -> DataFrame:
    position_exprs = (
        f"nvl2({name}, struct(ts_sec, {name}_seq AS seq, {name} AS value), NULL) AS {name}"
        for name in POSITION_COLUMNS
    )
    transmitters = _with_day(series).select(*_DAY_KEYS, "sourcemac").distinct()
    return transmitters.unionByName(
        readings.selectExpr(*_DAY_KEYS, *position_exprs), allowMissingColumns=True
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("old", lit(True)).union(
        new_df.withColumn("old", lit(False))
    )


def _merge_days_with_ssids(days: DataFrame, ssids: DataFrame) -> DataFrame:
    """Merge the daily rows, adding the latest ``ssid`` and a ``touched`` flag for rows the load affects."""
    transmitter_window = Window.partitionBy("capture_id", "sourcemac")
    current_ssid, previous_ssid = (
        coalesce(max_by("ssid", expr(seq_expr)).over(transmitter_window), lit(MISSING))
        for seq_expr in ("seq", "if(old, seq, NULL)")
    )
    last_positions = (
        F.max(col(name).withField("old", col("old"))).alias(name)
        for name in POSITION_COLUMNS
    )
    return (
        days.unionByName(
            ssids.withColumnRenamed("devmac", "sourcemac"), allowMissingColumns=True
        )
        .withColumns({"ssid": current_ssid, "former": previous_ssid})
        .where("day IS NOT NULL")
        .groupBy(*_DAY_KEYS, "sourcemac", "ssid")
        .agg(expr("any(NOT old OR ssid != former) AS touched"), *last_positions)
    )


def _find_stale_days(days: DataFrame) -> DataFrame:
    """Return the days to recompute, each with the position carried forward from earlier days.

    A day is stale if it has new packets or a changed SSID, or if it inherits a new position reading.
    """
    preceding_days = Window.partitionBy("capture_id").orderBy("day")
    preceding_days = preceding_days.rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.groupBy(*_DAY_KEYS)
        .agg(*(F.max(name).alias(name) for name in ("touched", *POSITION_COLUMNS)))
        .withColumns(
            {name: F.max(name).over(preceding_days) for name in POSITION_COLUMNS}
        )
        .where(
            " OR ".join(["touched", *(f"NOT {name}.old" for name in POSITION_COLUMNS)])
        )
        .selectExpr(
            *_DAY_KEYS, *(f"{name}.value AS {name}" for name in POSITION_COLUMNS)
        )
    )


def run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge the packets and devices in ``data_dir`` as a single load."""
    store = Store(spark, out_dir)
    merge_load(store, *read_tables(spark, data_dir, "packets", "devices"))
    return read_stored_report(store)
