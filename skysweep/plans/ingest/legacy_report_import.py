"""Unpivot legacy wide CSV reports, each with its own columns, into one long-format table.

Files are split into records and repartitioned across the cluster, so that a large file is not
processed by a single task. Each column header is parsed once and joined to its cells.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    forall,
    get,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    translate,
    when,
)

from skysweep.functions.clock import to_unix_seconds
from skysweep.functions.csv_text import split_fields, split_records
from skysweep.functions.radio import parse_signal_label
from skysweep.model.report import LEADING_COLUMNS, LEADING_HEADERS, POSITION_COLUMNS
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup
from skysweep.sinks.store import Store, Table
from skysweep.sources.tables import read_table
from skysweep.workspace import materialize, new_scratch_path, run_concurrently

SIGNALS = Table(
    "signals",
    "file_name string, record_no long, column_no int, ts_sec long, latitude double, "
    "longitude double, altitude double, heading double, ssid string, mac string, channel int, "
    "mhz double, signal double",
    key=["file_name"],
)
REJECTED = Table(
    "rejected",
    "file_name string, record_no long, reason string, record string",
    key=["file_name"],
)

_NUM_LEADING_FIELDS = len(LEADING_HEADERS)
_SIGNAL_FIELDS_SQL = f"slice(fields, {_NUM_LEADING_FIELDS + 1}, size(fields))"
_NUMBER_OR_EMPTY_PATTERN = r"\A([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?)?\z"


def import_reports(report_files: DataFrame, out_dir: str) -> DataFrame:
    """Write one row per non-empty signal cell, replacing any earlier import of the same files.

    Invalid records go to the ``rejected`` table; a rejected file appears there as record 0.
    """
    records = materialize(_parse_records(report_files))
    headers = records.where("record_no = 0").withColumn(
        "known",
        F.slice("fields", 1, _NUM_LEADING_FIELDS).eqNullSafe(
            lit(list(LEADING_HEADERS))
        ),
    )
    validated = _validate_records(
        records.where("record_no > 0"), headers.where("known")
    )
    signals = _extract_signals(
        validated.where("reason IS NULL"), headers.where("known")
    )
    rejected = validated.where("reason IS NOT NULL").unionByName(
        headers.where("NOT known").withColumn(
            "reason", expr("nvl2(record, 'header', 'empty')")
        ),
        allowMissingColumns=True,
    )

    store = Store(report_files.sparkSession, out_dir)
    file_names = report_files.select("file_name")
    with store.load():
        run_concurrently(
            store.spark,
            lambda: store.replace(SIGNALS, signals, file_names),
            lambda: store.replace(REJECTED, rejected, file_names),
        )
    return store.read(SIGNALS)


def _parse_records(report_files: DataFrame) -> DataFrame:
    exploded_records = posexplode_outer(split_records("body")).alias(
        "record_no", "record"
    )
    records = repartition_across_cluster(
        report_files.select("file_name", exploded_records), "file_name", "record_no"
    )
    return records.withColumns(
        {"record_no": expr("coalesce(record_no, 0L)"), "fields": split_fields("record")}
    )


def _validate_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``ts_sec`` and a rejection ``reason``, which is null for valid records."""
    field_counts = headers.select("file_name", size("fields").alias("width"))
    time = regexp_extract(get("fields", 1), r"\A\d\d:\d\d:\d\d\z", 0)
    is_numeric = forall(
        F.slice("fields", 3, size("fields")),
        lambda f: f.rlike(_NUMBER_OR_EMPTY_PATTERN),
    )
    return (
        lookup(records, field_counts, ["file_name"])
        .withColumn(
            "ts_sec", to_unix_seconds(get("fields", 0), translate(time, ":", ""))
        )
        .withColumn(
            "reason",
            when(size("fields") != col("width"), "field_count")
            .when(isnull("ts_sec"), "date_or_time")
            .when(~is_numeric, "not_a_number"),
        )
    )


def _extract_signals(records: DataFrame, headers: DataFrame) -> DataFrame:
    signal_labels = headers.selectExpr(
        "file_name", f"posexplode({_SIGNAL_FIELDS_SQL}) AS (at, label)"
    )
    position_exprs = (
        f"try_cast(fields[{LEADING_COLUMNS.index(p)}] AS double) AS {p}"
        for p in POSITION_COLUMNS
    )
    cells = (
        records.selectExpr("*", *position_exprs)
        .selectExpr("*", f"posexplode({_SIGNAL_FIELDS_SQL}) AS (at, cell)")
        .where("cell != ''")
        .selectExpr("*", "at + 1 AS column_no", "try_cast(cell AS double) AS signal")
    )
    return lookup(
        cells,
        signal_labels.withColumns(parse_signal_label("label")),
        ["file_name", "at"],
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    report_files = read_table(spark, data_dir, "report_files")
    return import_reports(report_files, out_dir or new_scratch_path(spark, "legacy"))
