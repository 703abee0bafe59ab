"""Tests that jobs shuffle wide rows only once and keep per-task sort sizes bounded."""

import re
from pathlib import Path

from skysweep.model.packets import get_strongest_sample
from skysweep.model.telemetry import convert_position_messages
from skysweep.operators import groups
from skysweep.plans.ingest import capture_archive_ingest
from skysweep.plans.ingest.transmitter_registry_merge import split_loads_by_month
from skysweep.plans.learning.rig_calibration import rig_calibration
from skysweep.plans.navigation.geotag_interpolated import geotag_interpolated
from skysweep.plans.quality import clean_packet_archive
from skysweep.plans.reports import flight_survey_report, sentence_survey_report
from skysweep.plans.reports.labelled_packets import labelled_packets
from skysweep.plans.reports.survey_report_csv import write_reports
from skysweep.sinks import text_files
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.plans import (
    get_last_join_type,
    planned,
    count_column_scans,
    recorded_plans,
)
from tests.support.rows import (
    NEW_YEAR_EPOCH_SEC,
    capture,
    device,
    device_document,
    heartbeat,
    sample_in_cell,
    fix_sentences,
    packet,
    position,
)


def test_cleaning_shuffles_full_packet_rows_once(spark, tmp_path, out_dir):
    packets = [
        packet(capture_id="a", seq=1, alt=float("nan")),
        packet(capture_id="a", seq=2),
        packet(capture_id="a", seq=3, ts_sec=None),
        packet(capture_id="b", seq=4),
    ]
    with recorded_plans(spark) as recorded_dfs:
        result_df = clean_packet_archive.run(
            spark, write_tables(tmp_path, packets=packets), out_dir
        )
    full_row_plans = [
        plan
        for plan in map(planned, recorded_dfs)
        if count_column_scans(plan, "heading")
    ]
    assert (
        sum(" AS outcome" in plan or "first_seq" in plan for plan in full_row_plans)
        == 1
    )
    assert_same_rows(
        result_df.select("seq", "outcome"),
        [(1, "kept"), (2, "repeat"), (3, "no_time"), (4, "copy")],
    )


def assert_labelled_after_the_last_shuffle(recorded_dfs):
    [plan] = [
        planned(df) for df in recorded_dfs if {"label", "latitude"} <= set(df.columns)
    ]
    assert plan.index(" AS label#") < plan.index("Exchange")


def test_calibration_iterations_read_only_aggregated_rows(spark, make):
    signal_by_rig = {1: -50, 2: -60}
    packets = [
        sample_in_cell("AA", signal, 1, x, capture_id=f"c{rig}")
        for rig, signal in signal_by_rig.items()
        for x in range(99)
    ]
    captures_df = make.captures(
        [capture(f"c{rig}", None, rig) for rig in signal_by_rig]
    )
    with recorded_plans(spark) as recorded_dfs:
        offsets_df = rig_calibration(make.packets(packets), captures_df)
    input_files = {
        file for df in recorded_dfs if "push" in df.columns for file in df.inputFiles()
    }
    assert sum(spark.read.parquet(file).count() for file in input_files) == 4
    assert_same_rows(offsets_df, [(1, 99, 4.95), (2, 99, -4.95)])


def test_sentence_report_does_not_shuffle_labelled_rows(spark, make, out_dir):
    packets = [
        packet("AA", -60),
        packet("AA", -50),
        packet("BB", -70, ts_sec=NEW_YEAR_EPOCH_SEC + 7200),
    ]
    tables = (
        make.nmea_lines(fix_sentences(0, 1.0, 2.0)),
        make.packets(packets),
        make.devices([]),
    )
    with recorded_plans(spark) as recorded_dfs:
        report_df = sentence_survey_report.build_report_from_sentences(*tables, out_dir)
    assert_labelled_after_the_last_shuffle(recorded_dfs)
    assert_same_rows(
        report_df["time", "latitude", "signal"],
        [("00:00:00", 1.0, -50), ("02:00:00", 1.0, -70)],
    )


def test_labelled_packets_uses_shuffled_hash_join(make):
    devices_df = make.devices([device("AA", device_document(ssid="Lab"))])
    labelled_df = labelled_packets(
        make.packets([packet("AA"), packet("BB")]), devices_df
    )
    assert get_last_join_type(labelled_df) == "ShuffledHashJoin"
    assert_same_rows(labelled_df["sourcemac", "ssid"], [("AA", "Lab"), ("BB", "NaN")])


def test_strongest_sample_sorts_only_peak_signal_rows(make):
    packets = [
        packet("AA", signal, ts_sec=ts)
        for ts, signal in enumerate([-70, -40, -40, -60])
    ]
    strongest_df = get_strongest_sample(
        make.packets([*packets, packet(None, -9, ts_sec=5)]), ["sourcemac"]
    )
    assert "ShuffledHashJoin" in planned(strongest_df).rpartition("Sort [")[2]
    assert_same_rows(
        strongest_df["sourcemac", "signal", "ts_sec"], [("AA", -40, 1), (None, -9, 5)]
    )


def test_flight_report_does_not_sort_or_shuffle_geotagged_rows(spark, make, out_dir):
    tables = (
        make.telemetry([heartbeat(), position()]),
        make.packets([packet()]),
        make.devices([]),
    )
    with recorded_plans(spark) as recorded_dfs:
        report_df = flight_survey_report.build_flight_report(*tables, out_dir)
    assert_labelled_after_the_last_shuffle(recorded_dfs)
    [geotagged_df] = [
        df for df in recorded_dfs if {"seq", "latitude"} <= set(df.columns)
    ]
    assert get_last_join_type(geotagged_df) == "ShuffledHashJoin"
    assert_same_rows(report_df["latitude", "signal"], [(10.0, -50)])


def test_geotag_interpolated_uses_shuffled_hash_join(make):
    messages = [heartbeat(), position(3_599_500, relative_alt=0), position(3_601_500)]
    geotagged_df = geotag_interpolated(
        make.packets([packet(ts_sec=3600)]), make.telemetry(messages)
    )
    assert get_last_join_type(geotagged_df) == "ShuffledHashJoin"
    assert_same_rows(geotagged_df["gap_ms", "alt"], [(2000, 15.0)])


def test_large_input_partition_is_split_by_month_across_tasks(make, monkeypatch):
    monkeypatch.setattr(groups, "SORTED_ROWS", 50)
    packets_df = make.packets([packet(seq=n * 2**16) for n in range(400)]).coalesce(1)
    [(month_df, _)] = split_loads_by_month(
        packets_df, make.devices([]), make.captures([capture()])
    )
    assert (len(month_df.inputFiles()), month_df.count()) == (8, 400)


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle in the plan, last shuffle first."""
    return list(
        map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\), ", planned(df)))
    )


def test_report_partition_count_scales_with_packet_count(
    spark, make, out_dir, monkeypatch
):
    monkeypatch.setattr(groups, "SORTED_ROWS", 50)
    packets = [
        packet("AA", -n, seq=n, ts_sec=n // 2 * 600, alt=None if n else 7.0)
        for n in range(450)
    ]
    with recorded_plans(spark) as recorded_dfs:
        write_reports(make.packets(packets), make.devices([]), out_dir)
    assert 9 in get_shuffle_partition_counts(recorded_dfs[-1])
    assert "SortMergeJoin" not in planned(recorded_dfs[-1])
    _, *lines = Path(out_dir, "reports/run.csv").read_text().splitlines()
    altitudes_and_peak_signals = [line.split(",")[4::2] for line in lines]
    assert altitudes_and_peak_signals == [["7.0", f"{-n}.0"] for n in range(0, 450, 2)]


def write_nine_parts(spark, out_dir):
    """Write and verify two files with one part per line, and return the last recorded DataFrame."""
    chunks_df = spark.createDataFrame(
        [("ab"[n % 2], n, f"{n}\n") for n in range(9)],
        "capture_id string, block long, text string",
    )
    sizes_df = chunks_df.selectExpr(
        "capture_id", "block", f"{text_files.PART_BYTES} AS bytes"
    )
    with recorded_plans(spark) as recorded_dfs:
        text_files.TextFiles(out_dir, "text", ".txt").write(
            chunks_df, [], sizes=sizes_df
        )
    contents = {file.name: file.read_text() for file in Path(out_dir, "text").iterdir()}
    assert contents == {"a.txt": "0\n2\n4\n6\n8\n", "b.txt": "1\n3\n5\n7\n"}
    return recorded_dfs[-1]


def test_text_sink_partition_count_scales_with_output_size(spark, out_dir):
    assert get_shuffle_partition_counts(write_nine_parts(spark, out_dir))[0] == 9


def test_text_sink_uses_shuffled_hash_join_for_many_blocks(spark, out_dir, monkeypatch):
    monkeypatch.setattr(text_files, "TASK_ROWS", 8)
    assert get_last_join_type(write_nine_parts(spark, out_dir)) == "ShuffledHashJoin"


def test_estimated_task_count_bounds_size_per_task():
    sizes = (0, 1, 11, 2000, 6000, 6001, 3_000_000)
    assert [groups.estimate_task_count(size, 10) for size in sizes] == [
        0,
        1,
        2,
        200,
        200,
        201,
        100_000,
    ]
