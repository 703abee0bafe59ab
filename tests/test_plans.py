"""Tests for the jobs' query plans and their behavior on empty input."""

import inspect
import re
from pathlib import Path

import pytest

from skysweep import catalog
from skysweep.model.packets import NoPacketsError
from skysweep.model.report import build_survey_report
from skysweep.plans.navigation import telemetry_fixes
from skysweep.plans.reports import receiver_track
from skysweep.plans.spectrum import signal_fades
from skysweep.sources.tables import read_tables
from tests.support.datasets import write_tables
from tests.support.plans import equi_joins_only, executed_plan, planned, settings
from tests.support.rows import NEW_YEAR_EPOCH_SEC, heartbeat, packet, position

TABLE_JOBS = {
    name: job
    for name, job in catalog.discover_batch_jobs().items()
    if "data_dir" in inspect.signature(job.run).parameters
}
JOBS_WITHOUT_SQL = [
    name
    for name, job in TABLE_JOBS.items()
    if not Path(job.__file__).with_suffix(".sql").exists()
]
JOBS_REQUIRING_PACKETS = (
    "survey_report_long",
    "survey_report_csv",
    "flight_survey_report",
    "sentence_survey_report",
)
TIMEZONE_SENSITIVE_JOBS = (
    "survey_report_csv",
    "receiver_track",
    "telemetry_to_nmea",
    "geotag_packets",
    "geotag_interpolated",
    "message_rates",
    "packet_quality_audit",
    "position_jumps",
    "signal_fades",
    "flight_phases",
    "flight_summary",
)


def run(job, spark, data_dir, out_dir):
    writes_output = "out_dir" in inspect.signature(job.run).parameters
    return (
        job.run(spark, data_dir, out_dir) if writes_output else job.run(spark, data_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def wild_clock_dir(tmp_path_factory):
    """Write synthetic tables with deliberately corrupt timestamps whose differences overflow."""
    timestamps = [2**63 - 1, -(2**63), NEW_YEAR_EPOCH_SEC, 2**63 - 1]
    return write_tables(
        tmp_path_factory.mktemp("wild"),
        packets=[packet(ts_sec=ts, lat=0.1, lon=0.1) for ts in timestamps],
        telemetry=[
            heartbeat(),
            *(position(ts, lat=n * 10**7) for n, ts in enumerate(timestamps)),
        ],
    )


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_empty_input_returns_no_rows_or_raises(spark, empty_dir, out_dir, name):
    if name in JOBS_REQUIRING_PACKETS:
        with pytest.raises(NoPacketsError):
            run(TABLE_JOBS[name], spark, empty_dir, out_dir)
    else:
        with equi_joins_only(spark):
            assert run(TABLE_JOBS[name], spark, empty_dir, out_dir).collect() == []


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_use_only_equi_joins(spark, tiny_dir, out_dir, name):
    """Jobs with reference SQL get the same check in their SQL comparison tests."""
    with equi_joins_only(spark):
        run(TABLE_JOBS[name], spark, tiny_dir, out_dir).collect()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = planned(signal_fades.run(spark, tiny_dir))
    assert "LessThan(signal,0)" in plan
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "capture_id",
        "ts_sec",
        "sourcemac",
        "frequency",
        "signal",
    ]


def test_survey_report_uses_no_python_udfs(spark, tiny_dir):
    plan = planned(
        build_survey_report(*read_tables(spark, tiny_dir, "packets", "devices"))
    )
    assert not re.findall("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize("job", [receiver_track, telemetry_fixes])
def test_block_summaries_reuse_input_exchange(spark, tiny_dir, job):
    assert "ReusedExchange" in executed_plan(job.run(spark, tiny_dir))


@pytest.mark.parametrize("name", TIMEZONE_SENSITIVE_JOBS)
def test_extreme_timestamps_do_not_fail_job(spark, wild_clock_dir, out_dir, name):
    run(TABLE_JOBS[name], spark, wild_clock_dir, out_dir).write.format("noop").mode(
        "append"
    ).save()
