"""Write a wide CSV report per capture: one row per second, one column per transmitter and frequency.

Each capture has its own set of columns, so no pivot is used. Columns are numbered per capture,
and rows are shuffled in sparse form and only expanded to dense CSV text at write time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    shiftright,
    split,
    struct,
    when,
)

from skysweep.functions.csv_text import quote_field
from skysweep.functions.decimals import plain_decimals
from skysweep.functions.sparse import collect_cells, to_dense_text
from skysweep.model import report
from skysweep.model.packets import require_packets
from skysweep.operators.groups import estimate_sort_tasks, repartition_across_cluster
from skysweep.operators.joins import hashed_lookup, lookup
from skysweep.sinks.text_files import TextFiles, read_records
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path, run_concurrently

_HEADER_BLOCK = -(2**63)
# Blocks of about four minutes stay small even when a row has 100,000 columns.
_BLOCK_BITS = 8
# Approximate size of a CSV line, excluding delimiters.
_ESTIMATED_LINE_BYTES = 150


@dataclass(frozen=True)
class WideReports:
    """Wide reports for a set of packets: ``legend`` defines the columns and ``track`` the rows."""

    packets: DataFrame
    legend: DataFrame
    track: DataFrame

    @classmethod
    def of(
        cls, packets: DataFrame, devices: DataFrame, positions: DataFrame | None = None
    ) -> "WideReports":
        """Build and materialize the legend and the forward-filled track.

        ``positions`` has one row per second with valid packets. It defaults to the positions
        stored in the packets.
        """
        if positions is None:
            positions = report.build_track_per_second(report.position_readings(packets))
        legend, track = run_concurrently(
            packets.sparkSession,
            lambda: materialize(report.build_report_legend(packets, devices)),
            lambda: materialize(report.forward_fill(positions)),
        )
        return cls(packets, legend, track)

    def write(self, out_dir: str) -> DataFrame:
        """Write ``reports/<capture>.csv``, replacing all existing reports; return the listing."""
        header = _build_header_fragments(self.legend)
        lines = _build_csv_lines(self.packets, self.legend, self.track)
        column_counts = self.legend.where("column_no = 1").select(
            "capture_id", "columns"
        )
        size_estimates = header.select(
            "capture_id", "block", octet_length("lead").alias("bytes")
        ).union(
            lookup(self.track, column_counts, ["capture_id"]).select(
                "capture_id", _time_block(), col("columns") + _ESTIMATED_LINE_BYTES
            )
        )
        signal_text = concat(to_dense_text("cells", "columns"), lit("\n"))
        fragments = header.unionByName(lines, allowMissingColumns=True)
        files = TextFiles(out_dir, "reports", ".csv")
        return files.write(
            fragments, ["place"], concat_ws("", "lead", signal_text), size_estimates
        )


def write_reports(packets: DataFrame, devices: DataFrame, out_dir: str) -> DataFrame:
    """Write ``reports/<capture>.csv`` from the stored positions, and return the file listing."""
    return WideReports.of(packets, devices).write(out_dir)


def read_reports(listing: DataFrame) -> DataFrame:
    """Parse each record of the listed files into six leading columns and the raw ``cells`` text."""
    column_types = dict(
        zip(report.LEADING_COLUMNS, ("date", "string", *["double"] * 4))
    )
    return (
        read_records(listing)
        .withColumn("fields", split("text", ",", len(column_types) + 1))
        .selectExpr(
            "capture_id",
            "record_no",
            *(
                f"if(record_no > 0, try_cast(fields[{index}] AS {dtype}), NULL) AS {name}"
                for index, (name, dtype) in enumerate(column_types.items())
            ),
            f"fields[{len(column_types)}] AS cells",
        )
    )


def _build_header_fragments(legend: DataFrame) -> DataFrame:
    column_no = col("column_no")
    text = concat(
        when(column_no == 1, ",".join(report.LEADING_HEADERS)).otherwise(""),
        lit(","),
        quote_field("label"),
        when(column_no == col("columns"), "\n").otherwise(""),
    )
    return legend.select(
        "capture_id",
        lit(_HEADER_BLOCK).alias("block"),
        column_no.alias("place"),
        text.alias("lead"),
    )


def _build_csv_lines(
    packets: DataFrame, legend: DataFrame, track: DataFrame
) -> DataFrame:
    """Build one sparse CSV row per capture and second.

    Each task holds all the peaks of its blocks, so the task count scales with packet volume.
    Positions are unioned with the signals as rows without a cell, which avoids a join.
    """
    # Wrap the keys in a struct so the join is null-safe on channel and frequency.
    series_key = struct(*report.SERIES_KEYS).alias("series")
    column_lookup = legend.select("capture_id", series_key, "column_no", "columns")
    signals = report.with_series_keys(packets).select(
        *report.SECOND_KEYS, series_key, "signal"
    )
    indexed_signals = hashed_lookup(
        signals, column_lookup, ["capture_id", "series"]
    ).drop("series")
    rows = indexed_signals.unionByName(track, allowMissingColumns=True).select(
        _time_block(), "*"
    )
    partitioned = repartition_across_cluster(
        rows, "capture_id", "block", at_least=estimate_sort_tasks(packets)
    )
    line_columns = ("columns", *report.POSITION_COLUMNS)
    per_second = (
        report.aggregate_peak_signal(partitioned, ("block", "column_no"), line_columns)
        .withColumn("cell", expr("signal || '.0'"))
        .groupBy(*report.SECOND_KEYS, "block")
        .agg(
            collect_cells("column_no", "cell").alias("cells"),
            *(F.max(name).alias(name) for name in line_columns),
        )
        .where("columns IS NOT NULL")
    )
    leading_values = (
        col("date").cast("string"),
        "time",
        *map(plain_decimals, report.POSITION_COLUMNS),
    )
    leading_text = array_join(array(*leading_values), ",", null_replacement="")
    return report.with_date_and_time(per_second).select(
        "capture_id",
        "block",
        col("ts_sec").alias("place"),
        leading_text.alias("lead"),
        "cells",
        "columns",
    )


def _time_block() -> Column:
    return shiftright("ts_sec", _BLOCK_BITS).alias("block")


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    packets, devices = read_tables(spark, data_dir, "packets", "devices")
    require_packets(packets)
    return read_reports(
        write_reports(packets, devices, out_dir or new_scratch_path(spark, "csv"))
    )
