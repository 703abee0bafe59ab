from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from skysweep.model.packets import NoPacketsError
from skysweep.model.report import build_survey_report, pivot_report
from skysweep.plans.reports import (
    flight_survey_report,
    sentence_survey_report,
    survey_report_csv,
    survey_report_long,
)
from skysweep.plans.reports.capture_summary import capture_summary
from skysweep.plans.reports.receiver_track import receiver_track
from skysweep.plans.reports.site_signal_matrix import site_signal_matrix
from skysweep.schemas import SchemaError
from skysweep.sinks import text_files
from tests.support import flight
from tests.support.compare import assert_same_rows
from tests.support.datasets import count_stored_rows, write_tables
from tests.support.faults import fail_first_attempts
from tests.support.plans import planned, recorded_plans
from tests.support.rows import (
    NEW_YEAR_EPOCH_SEC,
    capture,
    device,
    heartbeat,
    sample_in_cell,
    fix_sentences,
    packet,
    position,
)


def test_csv_report_matches_expected_bytes(make, out_dir):
    survey_report_csv.write_reports(
        make.packets(flight.PACKETS), make.devices(flight.DEVICES), out_dir
    )
    assert [file.name for file in Path(out_dir, "reports").iterdir()] == ["run.csv"]
    assert (
        Path(out_dir, "reports/run.csv").read_bytes() == flight.EXPECTED_REPORT.encode()
    )


def test_long_capture_is_written_in_parts_and_merged_into_one_file(
    make, out_dir, monkeypatch
):
    monkeypatch.setattr(text_files, "PART_BYTES", 500)
    packets_df = make.packets(
        [packet(ts_sec=NEW_YEAR_EPOCH_SEC + 1800 * n, signal=-n) for n in range(1, 13)]
    )
    with fail_first_attempts(text_files, "_publish"):
        manifest_df = survey_report_csv.write_reports(
            packets_df, make.devices([]), out_dir
        )
    assert manifest_df.count() > 2
    assert sorted(path.name for path in Path(out_dir).iterdir()) == ["files", "reports"]
    [file] = Path(out_dir, "reports").iterdir()
    cells = ["NaN [AA]  @ CH1 (2412.0MHz)", *(f"-{n}.0" for n in range(1, 13))]
    assert [line.split(",")[-1] for line in file.read_text().splitlines()] == cells
    records_df = survey_report_csv.read_reports(manifest_df)
    assert_same_rows(records_df.select("record_no", "cells"), enumerate(cells))


def test_rerun_removes_stale_report_of_capture_without_valid_packets(make, out_dir):
    runs = [packet(), packet(capture_id="y")], [
        *flight.PACKETS,
        packet(None, capture_id="y"),
    ]
    for rows in runs:
        survey_report_csv.write_reports(
            make.packets(rows), make.devices(flight.DEVICES), out_dir
        )
    current_reports = {
        file.name: file.read_text() for file in Path(out_dir, "reports").iterdir()
    }
    assert current_reports == {"run.csv": flight.EXPECTED_REPORT}
    replaced_files = Path(out_dir).glob("_replaced/reports-*/*")
    assert {file.name for file in replaced_files} == {"run.csv", "y.csv"}


def test_csv_padding_is_generated_only_after_last_shuffle(spark, make, out_dir):
    with recorded_plans(spark) as recorded_dfs:
        survey_report_csv.write_reports(
            make.packets(flight.PACKETS), make.devices([]), out_dir
        )
    post_shuffle_plan, _, pre_shuffle_plan = planned(recorded_dfs[-1]).partition(
        "Exchange"
    )
    assert "repeat(,," in post_shuffle_plan
    assert "repeat(,," not in pre_shuffle_plan + "".join(
        map(planned, recorded_dfs[:-1])
    )


def test_unsafe_capture_ids_map_to_distinct_files_in_output_dir(make, out_dir):
    ids = [
        "../up",
        "a/b",
        "a%2Fb",
        "a//b",
        "/a/b",
        "a/b.csv/c",
        "",
        "é " * 200,
        "é " * 201,
    ]
    packets_df = make.packets([packet(capture_id=capture_id) for capture_id in ids])
    manifest_df = survey_report_csv.write_reports(packets_df, make.devices([]), out_dir)
    assert sum(path.is_file() for path in Path(out_dir, "reports").rglob("*")) == len(
        ids
    )
    records_df = survey_report_csv.read_reports(manifest_df).select(
        "capture_id", "record_no"
    )
    assert_same_rows(
        records_df, [(capture_id, n) for capture_id in ids for n in (0, 1)]
    )


def test_pivoted_report_matches_csv(make):
    report_df = build_survey_report(
        make.packets(flight.PACKETS), make.devices(flight.DEVICES)
    )
    pivoted_pdf = pivot_report(report_df).toPandas().drop(columns="capture_id")
    assert pivoted_pdf.to_csv(index=False) == flight.EXPECTED_REPORT
    with pytest.raises(ValueError, match="More than 3 labels"):
        pivot_report(report_df, most_labels=3)


def test_capture_summary_includes_failed_captures(make):
    packets_df = make.packets([*flight.PACKETS, packet(None, capture_id="failed")])
    devices_df = make.devices([*flight.DEVICES, device("AA", None, capture_id="deaf")])
    assert_same_rows(
        capture_summary(packets_df, devices_df),
        [
            ("run", 6, 2, 4, 10),
            ("failed", 0, 0, None, None),
            ("deaf", 0, 1, None, None),
        ],
    )


def test_sentence_report_forward_fills_only_fixes_matched_to_packets(
    spark, make, out_dir
):
    lines = [
        *fix_sentences(1, 10, 20, 5.0),
        *fix_sentences(4, 11, 21, 6.0),
        *fix_sentences(8, 12, -120),
    ]
    # The last line is synthetic test data and deliberately malformed.
    lines += [
        *fix_sentences(9, 0, 0, 7.0),
        *fix_sentences(9, 1, 1, line="$GPRMC,noise"),
    ]
    packets = [
        packet(ts_sec=NEW_YEAR_EPOCH_SEC + second, lat=0.5, alt=99.0)
        for second in (0, 3, 7, 9)
    ]
    sentence_survey_report.build_report_from_sentences(
        make.nmea_lines(lines), make.packets(packets), make.devices([]), out_dir
    )
    assert Path(out_dir, "reports/run.csv").read_text().splitlines()[1:] == [
        "2024-01-01,00:00:00,,,,,-50.0",
        "2024-01-01,00:00:03,10.0,20.0,5.0,90.0,-50.0",
        "2024-01-01,00:00:07,10.0,20.0,5.0,90.0,-50.0",
        "2024-01-01,00:00:09,12.0,-120.0,5.0,90.0,-50.0",
    ]
    assert spark.read.parquet(f"{out_dir}/damaged_lines").count() == 1


def test_rerun_overwrites_only_captures_in_its_input(make, out_dir):
    def write_report(rows):
        stored_df = survey_report_long.store_report(
            make.packets(rows), make.devices([]), out_dir
        )
        return stored_df.select("capture_id", "signal")

    write_report(
        [packet("AA", -1, capture_id=name) for name in ("kept", "redone", "emptied")]
    )
    rerun_packets = [
        packet("BB", -2, capture_id="redone"),
        packet(None, capture_id="emptied"),
    ]
    initial_row_count = count_stored_rows(out_dir)
    assert_same_rows(write_report(rerun_packets), [("kept", -1), ("redone", -2)])
    # One report row, one metadata row for its file, and one metadata row per replaced capture.
    assert count_stored_rows(out_dir) - initial_row_count == 4


@pytest.mark.parametrize(
    "job", [survey_report_long, survey_report_csv, flight_survey_report]
)
def test_raises_when_no_packets_are_valid(spark, tmp_path, out_dir, job):
    data_dir = write_tables(
        tmp_path / "data", packets=[packet(None), packet(ts_sec=None)]
    )
    with pytest.raises(NoPacketsError):
        job.run(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_schema_error_lists_mistyped_and_missing_columns(make, out_dir):
    packets_df = make.packets([packet()]).drop("alt").withColumn("signal", lit("loud"))
    with pytest.raises(
        SchemaError, match="signal should be bigint but is string; alt .* missing"
    ):
        survey_report_long.store_report(packets_df, make.devices([]), out_dir)


def test_track_fills_gaps_of_at_most_one_minute(make):
    packets = [packet(ts_sec=0, lat=1.0), packet(ts_sec=60), packet(ts_sec=121)]
    track_df = receiver_track(make.packets(packets)).select(
        "ts_sec", "observed", "latitude", "age_s"
    )
    assert_same_rows(
        track_df, [(s, s in (0, 60, 121), 60.0, s) for s in [*range(61), 121]]
    )


def test_flight_report_writes_geotagged_packets_and_malformed_messages(
    spark, make, out_dir
):
    messages = [
        heartbeat(0),
        position(5000, lat=10**7),
        position(5000, lat=None),
        position(5001),
    ]
    packets = [
        packet(ts_sec=4, lat=0.5),
        packet(ts_sec=5, lat=0.5),
        packet(ts_sec=900_000),
    ]
    flight_survey_report.build_flight_report(
        make.telemetry(messages), make.packets(packets), make.devices([]), out_dir
    )
    geotagged_df = spark.read.parquet(f"{out_dir}/geotagged_packets").select(
        "ts_sec", "latitude"
    )
    assert_same_rows(geotagged_df, [(4, None), (5, 1.0), (900_000, 10.0)])
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/malformed").select("bad_field"), [("lat",)]
    )


def test_matrix_legend_maps_columns_to_macs(spark, make, out_dir):
    packets = [
        sample_in_cell("b", -1, 1, 1, ts_sec=5),
        sample_in_cell("B", -2, 1, 2, ts_sec=5),
        sample_in_cell("z", -3, 1, 1, ts_sec=4),
    ]
    matrix_df = site_signal_matrix(
        make.packets(packets), make.captures([capture()]), out_dir
    )
    assert_same_rows(
        matrix_df, [(1, 1, 1, 2, [-3, None, -1]), (1, 1, 2, 1, [None, -2, None])]
    )
    legend_df = spark.read.parquet(f"{out_dir}/legend").select(
        "column_no", "sourcemac", "first_ts"
    )
    assert_same_rows(legend_df, [(1, "z", 4), (2, "B", 5), (3, "b", 5)])
