"""Convert each capture database file in a directory to a CSV survey report."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count

from skysweep.model.packets import NoPacketsError
from skysweep.plans.reports.capture_summary import summarize
from skysweep.plans.reports.survey_report_csv import WideReports
from skysweep.sinks.tables import write_table
from skysweep.sources.capture_files import CaptureArchive, find_capture_files
from skysweep.workspace import materialize, run_concurrently

_PROBLEM_REASON_SQL = """
    coalesce(packets_problem,
             if(valid_packets = 0, 'no valid packet', NULL),
             'no names: ' || devices_problem)
"""

_log = logging.getLogger(__name__)


def run(spark: SparkSession, pattern: str, out_dir: str) -> DataFrame:
    """Write ``reports/<capture>.csv`` and return the status and read/write counts of each file.

    A file that produces no report, or a report without device names, is recorded in ``problems``
    with the reason and does not affect other files.
    """
    archive = CaptureArchive.open(find_capture_files(spark, pattern))
    packets, devices = run_concurrently(
        spark,
        lambda: materialize(archive.packets()),
        lambda: materialize(archive.devices()),
    )
    reports = WideReports.of(packets, devices)
    summaries = summarize(reports.legend, reports.track, devices).where(
        "valid_packets > 0"
    )
    written_counts = (
        reports.write(out_dir)
        .groupBy("capture_id")
        .agg((F.sum("records") - 1).alias("written_rows"))
    )
    results = materialize(
        archive.files()
        .join(summaries, "capture_id", "left")
        .join(written_counts, "capture_id", "left")
        .fillna({"valid_packets": 0})
    )
    count_mismatch = results.where("NOT report_rows <=> written_rows").first()
    if count_mismatch:
        raise OSError(f"The report of {count_mismatch.path} was not written in full.")

    problems = results.selectExpr(
        "capture_id",
        "path",
        "if(valid_packets = 0, 'error', 'warning') AS severity",
        f"{_PROBLEM_REASON_SQL} AS reason",
    )
    _log_problems(
        write_table(problems.where("reason IS NOT NULL"), out_dir, "problems")
    )
    return results.selectExpr(
        "capture_id",
        "if(valid_packets > 0, 'written', 'no_packets') AS status",
        "valid_packets",
        "device_macs",
        "report_rows",
        "report_columns",
    )


def verify(results: DataFrame) -> None:
    """Raise ``NoPacketsError`` if no report was written, so calling scripts can detect the failure."""
    if results.where("status = 'written'").isEmpty():
        raise NoPacketsError("No file gave a report; see the table of problems.")


def _log_problems(problems: DataFrame) -> None:
    example_expr = F.min(concat_ws(": ", "path", "reason"))
    for severity, file_count, example in (
        problems.groupBy("severity").agg(count("*"), example_expr).collect()
    ):
        log = _log.error if severity == "error" else _log.warning
        log(
            "%d file(s) are listed in the table of problems, such as %s",
            file_count,
            example,
        )
