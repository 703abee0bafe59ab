"""Incrementally ingest an archive of capture database files into tables, each file exactly once.

Rows from new files are committed atomically with their ingestion records, so an interrupted run
neither loses nor duplicates data. Unreadable files are quarantined and retried on the next run,
since they may have been only partially uploaded.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, try_sum

from skysweep.operators.joins import lookup
from skysweep.schemas import TABLES, to_ddl
from skysweep.sinks.store import Store, Table
from skysweep.sources.capture_files import CaptureArchive, find_capture_files
from skysweep.workspace import materialize, run_concurrently

PACKETS = Table("packets", to_ddl(TABLES["packets"]))
DEVICES = Table("devices", to_ddl(TABLES["devices"]))
INGESTED_FILES = Table(
    "ingested_files", "capture_id string, path string, devices_problem string"
)
UNREADABLE_FILES = Table(
    "unreadable_files",
    "capture_id string, path string, reason string",
    key=["capture_id"],
)

_log = logging.getLogger(__name__)


def ingest_files(files: DataFrame, out_dir: str) -> Store:
    """Load the listed files, skipping any that have already been ingested."""
    spark = files.sparkSession
    store = Store(spark, out_dir)
    new_files = materialize(
        files.join(store.read(INGESTED_FILES), "capture_id", "anti")
    )
    if new_files.isEmpty():
        return store

    archive = CaptureArchive.open(new_files)
    file_statuses = archive.files().withColumnRenamed("packets_problem", "reason")
    unreadable_files = file_statuses.where("reason IS NOT NULL")
    with store.load():
        *_, quarantined_files = run_concurrently(
            spark,
            lambda: store.append(PACKETS, archive.packets()),
            lambda: store.append(DEVICES, archive.devices()),
            lambda: store.append(INGESTED_FILES, file_statuses.where("reason IS NULL")),
            lambda: store.replace(
                UNREADABLE_FILES, unreadable_files, new_files.select("capture_id")
            ),
        )
    if not quarantined_files.isEmpty():
        _log.warning(
            "Some files could not be read; see %s in %s", UNREADABLE_FILES.name, out_dir
        )
    return store


def summarize_ingested_captures(store: Store) -> DataFrame:
    """Return control totals per ingested capture, for reconciling the tables with the source files."""
    totals = materialize(
        store.read(PACKETS)
        .groupBy("capture_id")
        .agg(
            count("*").alias("packet_rows"),
            F.min("ts_sec").alias("first_ts"),
            F.max("ts_sec").alias("last_ts"),
            try_sum("signal").alias("signal_sum"),
            F.max("seq").alias("seq"),
        )
    )
    # Join back for the last MAC: aggregating a string would make every task sort its whole split.
    source_macs = store.read(PACKETS).selectExpr(
        "capture_id", "seq", "sourcemac AS last_mac"
    )
    packet_stats = lookup(source_macs, totals, ["capture_id", "seq"])
    device_stats = (
        store.read(DEVICES)
        .groupBy("capture_id")
        .agg(
            count("*").alias("device_rows"),
            F.sum(length("device")).alias("document_bytes"),
        )
    )
    count_columns = ["packet_rows", "device_rows"]
    value_columns = ["first_ts", "last_ts", "signal_sum", "last_mac"]
    return (
        store.read(INGESTED_FILES)
        .join(packet_stats, "capture_id", "left")
        .join(device_stats, "capture_id", "left")
        .fillna(0, [*count_columns, "document_bytes"])
        .select("capture_id", *count_columns, *value_columns, "document_bytes")
    )


def run(spark: SparkSession, pattern: str, out_dir: str) -> DataFrame:
    return summarize_ingested_captures(
        ingest_files(find_capture_files(spark, pattern), out_dir)
    )
