"""Build a flight's survey report from NMEA logs and packets, for rigs without telemetry.

Stored packet positions are ignored. Each second uses the latest usable NMEA fix unless it is
stale, and any missing values are forward-filled from earlier seconds in the report.
"""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model import report
from skysweep.model.geotags import FIX_VALUES, get_recent_fixes
from skysweep.model.packets import require_packets, valid_packets
from skysweep.plans.navigation.nmea_log_to_fixes import usable_sentence_fixes
from skysweep.plans.quality.nmea_checksum_audit import quarantine_damaged_lines
from skysweep.plans.reports.survey_report_csv import WideReports
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import new_scratch_path, run_concurrently


def build_report_from_sentences(
    nmea_lines: DataFrame, packets: DataFrame, devices: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``reports/<capture>.csv``, ``damaged_lines`` and ``report``, and return ``report``."""
    require_packets(packets)
    seconds = valid_packets(packets).select(*report.SECOND_KEYS).distinct()
    geotagged = seconds.join(
        get_recent_fixes(usable_sentence_fixes(nmea_lines)),
        list(report.SECOND_KEYS),
        "left",
    )
    fix_exprs = (
        f"fix.{field} AS {name}"
        for field, name in zip(FIX_VALUES, report.POSITION_COLUMNS)
    )
    wide_reports = WideReports.of(
        packets, devices, geotagged.selectExpr(*report.SECOND_KEYS, *fix_exprs)
    )
    report_rows = report.build_report_from_track(wide_reports.track, packets, devices)
    report_table, _, _ = run_concurrently(
        packets.sparkSession,
        lambda: write_table(report_rows, out_dir, "report"),
        lambda: wide_reports.write(out_dir),
        lambda: quarantine_damaged_lines(nmea_lines, out_dir),
    )
    return report_table


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir, "nmea_lines", "packets", "devices")
    return build_report_from_sentences(
        *tables, out_dir or new_scratch_path(spark, "sentence-report")
    )
