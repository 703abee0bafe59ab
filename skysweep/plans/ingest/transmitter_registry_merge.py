"""Merge uploaded captures into a fleet-wide transmitter registry.

Each capture yields one partial aggregate per transmitter, and these are combined with sum, min and
max. Merged capture IDs are recorded in the same commit, so no capture is counted twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct

from skysweep.functions.radio import MISSING
from skysweep.model.devices import with_ssid, device_names
from skysweep.model.packets import IS_VALID
from skysweep.operators.groups import estimate_sort_tasks
from skysweep.operators.joins import lookup
from skysweep.operators.ordered import seq_block
from skysweep.sinks.store import Store, Table
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import new_scratch_path, run_concurrently


def _merge_registry_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries per transmitter, keeping the SSID from the latest capture that has one."""
    ssid_priority = struct(col("ssid") != MISSING, "named_at", "named_in", "ssid")
    return (
        entries.groupBy("sourcemac")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("packets").alias("packets"),
            F.sum("captures").alias("captures"),
            F.max("peak").alias("peak"),
            F.max(ssid_priority).alias("naming"),
        )
        .select("*", "naming.*")
    )


REGISTRY = Table(
    "registry",
    "sourcemac string, ssid string, first_ts long, last_ts long, packets long, captures long, "
    "peak long, named_at long, named_in string",
    combine=_merge_registry_entries,
)
MERGED_CAPTURES = Table("merged_captures", "capture_id string")


def split_loads_by_month(
    packets: DataFrame, devices: DataFrame, captures: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Return (packets, devices) for each upload month, oldest first, with unlisted captures last.

    Both tables are written once, partitioned by month, so each load reads only its own rows. A full
    input split is too large for one task to sort, so rows are first repartitioned to a bounded size.
    """
    upload_months = captures.selectExpr(
        "capture_id", "left(string(uploaded_at), 7) AS month"
    )
    staging_dir = new_scratch_path(packets.sparkSession, "months")

    def write_by_month(df: DataFrame, table_name: str, *columns: str) -> DataFrame:
        with_month = lookup(df, upload_months, ["capture_id"], "left").fillna(
            {"month": "unlisted"}
        )
        repartitioned = with_month.repartition(
            estimate_sort_tasks(df), "capture_id", seq_block()
        )
        return write_table(
            repartitioned.select(*columns, "month"), staging_dir, table_name, "month"
        )

    tables = run_concurrently(
        packets.sparkSession,
        lambda: write_by_month(
            packets, "packets", "capture_id", "ts_sec", "sourcemac", "signal"
        ),
        lambda: write_by_month(devices, "devices", *devices.columns),
    )
    months = sorted(tables[0].agg(collect_set("month")).first()[0])
    return [tuple(df.where(col("month") == month) for df in tables) for month in months]


def merge_load(store: Store, packets: DataFrame, devices: DataFrame) -> None:
    """Merge complete captures into the registry, skipping those already merged."""
    transmitter_stats = (
        packets.where(IS_VALID)
        .groupBy("capture_id", "sourcemac")
        .agg(
            F.min("ts_sec").alias("first_ts"),
            F.max("ts_sec").alias("last_ts"),
            count("*").alias("packets"),
            expr("max(if(signal < 0, signal, NULL))").alias("peak"),
        )
    )
    new_stats = lookup(
        transmitter_stats, store.read(MERGED_CAPTURES), ["capture_id"], "anti"
    )
    entries = with_ssid(new_stats, device_names(devices)).selectExpr(
        "*", "1L AS captures", "last_ts AS named_at", "capture_id AS named_in"
    )
    with store.load():
        run_concurrently(
            store.spark,
            lambda: store.append(REGISTRY, entries),
            lambda: store.append(
                MERGED_CAPTURES, new_stats.select("capture_id").distinct()
            ),
        )


def read_registry(store: Store) -> DataFrame:
    return store.read(REGISTRY).drop("named_at", "named_in")


def run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge the captures in ``data_dir``, one upload month at a time."""
    store = Store(spark, out_dir)
    for load in split_loads_by_month(
        *read_tables(spark, data_dir, "packets", "devices", "captures")
    ):
        merge_load(store, *load)
    return read_registry(store)
