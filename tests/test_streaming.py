"""Streaming tests that restart the query for each micro-batch and crash once before a commit."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skysweep.model.sentences import to_sentences
from skysweep.model.telemetry import convert_position_messages
from skysweep.plans.navigation.telemetry_fixes import telemetry_fixes
from skysweep.sources.tables import read_stream
from skysweep.streaming import (
    channel_load_stream,
    contact_sessions_stream,
    fleet_status_stream,
    geotag_stream,
    link_loss_stream,
    new_transmitter_stream,
    nmea_bridge_stream,
    peak_signal_stream,
    runner,
    telemetry_landing_stream,
)
from tests.support import flight
from tests.support.compare import assert_same_rows
from tests.support.datasets import count_stored_rows
from tests.support.faults import Stopped
from tests.support.rows import (
    access_point,
    arrow_table,
    capture,
    heartbeat,
    message,
    packet,
    position,
)


def crash_before_batch_commit():
    """Return a patch that fails a micro-batch after its writes but before Spark commits it."""
    original_cached = runner.cached

    @contextmanager
    def cache_then_crash(df):
        with original_cached(df) as cached_df:
            yield cached_df
        raise Stopped

    return mock.patch.object(runner, "cached", cache_then_crash)


@pytest.fixture
def play(spark, tmp_path, out_dir):
    """Provide a function that runs a streaming job on per-table batches and returns its result."""

    def run_stream(job, batches: dict[str, list[list[dict]]], **options):
        def process_available_data() -> None:
            streams = {
                table: read_stream(spark, str(tmp_path / table), table)
                for table in batches
            }
            job.start(**streams, **options, out_dir=out_dir).awaitTermination()

        for batch_index, table_rows in enumerate(zip(*batches.values())):
            for table, rows in zip(batches, table_rows):
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(table, rows[::-1]),
                    tmp_path / table / f"{batch_index}.parquet",
                )
            if batch_index == 1:
                with crash_before_batch_commit(), pytest.raises(
                    StreamingQueryException
                ):
                    process_available_data()
            process_available_data()
        return job.result(spark, out_dir)

    return run_stream


def test_bridge_preserves_heartbeat_and_speed_state_across_restarts(
    spark, play, out_dir
):
    messages = flight.MESSAGES
    no_heartbeat = [position(capture_id="no heartbeat")]
    play(
        nmea_bridge_stream,
        {
            "telemetry": [
                messages[:3] + no_heartbeat,
                messages[2:6] * 2,
                messages[6:] + messages[:3],
            ]
        },
    )
    output = b"".join(
        file.read_bytes() for file in sorted(Path(out_dir, "text").iterdir())
    )
    assert output == flight.SENTENCES.encode("ascii")
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/malformed").select("bad_field"), [("lat",)]
    )


def test_bridge_matches_batch_conversion_on_large_micro_batches(make, play):
    speeds = [n * n % 900 for n in range(7000)] + [2**40] + [0] * 5500 + [300] * 500
    messages = [heartbeat(seq=0)] + [
        position(n, seq=11 * n + 1, vx=vx) for n, vx in enumerate(speeds)
    ]
    actual_df = play(
        nmea_bridge_stream, {"telemetry": [messages[:7010], messages[3000:]]}
    )
    expected_df = to_sentences(telemetry_fixes(make.telemetry(messages)))
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize(
    "job",
    [
        peak_signal_stream,
        contact_sessions_stream,
        channel_load_stream,
        new_transmitter_stream,
    ],
)
def test_rows_written_per_batch_do_not_grow_with_history(
    spark, make, tmp_path, out_dir, job
):
    input_dir = tmp_path / "packets"
    num_batches = 20 if job is peak_signal_stream else 4
    input_dir.mkdir()
    for n in range(num_batches):
        rows = [
            packet(f"{n}:{rig}", capture_id=f"c{rig}", ts_sec=n) for rig in range(3)
        ]
        pq.write_table(arrow_table("packets", rows), input_dir / f"{n:02}.parquet")
    tables = {
        "packets": read_stream(spark, str(input_dir), "packets", maxFilesPerTrigger="1")
    }
    if job is new_transmitter_stream:
        tables["captures"] = make.captures([capture(f"c{rig}") for rig in range(3)])
        tables["access_points"] = make.access_points([])
    job.start(**tables, out_dir=out_dir).awaitTermination()
    assert count_stored_rows(out_dir) == num_batches * 3 * (
        4 if job is channel_load_stream else 1
    )


def test_landing_classifies_and_counts_every_message(spark, play, out_dir):
    first_batch = [position(seq=1), heartbeat(seq=2), position(None, seq=3)]
    second_batch = [
        position(7, seq=70_000),
        message(None, seq=70_001),
        position(seq=70_002, vx=None, hdg=None),
    ]
    summary_df = play(
        telemetry_landing_stream,
        {"telemetry": [first_batch, first_batch + second_batch * 2]},
    )
    assert_same_rows(
        summary_df.drop("capture_id"),
        [
            ("before_heartbeat", None, 1, 1, 1),
            ("heartbeat", None, 1, 2, 2),
            ("accepted", None, 2, 3, 70_000),
            ("other_type", None, 1, 70_001, 70_001),
            ("malformed", "hdg", 1, 70_002, 70_002),
        ],
    )
    recv_ms_by_seq = dict(
        spark.read.parquet(f"{out_dir}/accepted").select("seq", "recv_ms").collect()
    )
    assert recv_ms_by_seq[70_000] == 7 and recv_ms_by_seq[3] > 1_700_000_000_000


def test_fleet_status_matches_batch_average_speed(make, play):
    long_flight = [heartbeat(seq=0)] + [
        position(n, seq=100 * n, vx=n * n % 900) for n in range(1, 1500)
    ]
    older_flight = [heartbeat(capture_id="older"), position(5, capture_id="older")]
    unlisted_flight = [
        heartbeat(capture_id="unlisted"),
        position(capture_id="unlisted"),
    ]
    status_df = play(
        fleet_status_stream,
        {
            "telemetry": [
                long_flight[:1497],
                long_flight[1490:] + older_flight + unlisted_flight,
            ]
        },
        captures=make.captures(
            [capture(), capture("older"), capture("idle", rig_id=2)]
        ),
    )
    expected_knots = (
        telemetry_fixes(make.telemetry(long_flight))
        .where("recv_ms = 1499")
        .first()
        .knots
    )
    assert status_df.select("rig_id", "capture_id", "knots", "fixes").collect() == [
        (1, "run", expected_knots, 1500)
    ]


def test_link_loss_reports_position_before_last_heartbeat(play):
    batches = [
        [position(seq=1), heartbeat(0, seq=2), position(seq=3, lat=10**7)],
        [
            position(seq=4, lat=0, lon=0),
            heartbeat(5001, seq=5),
            position(seq=6, lat=2 * 10**7),
        ],
        [
            heartbeat(5001, seq=5),
            heartbeat(20_000, seq=99_000),
            heartbeat(25_000, seq=99_001),
        ]
        + [heartbeat(31_000, seq=200_000)],
    ]
    assert_same_rows(
        play(link_loss_stream, {"telemetry": batches}).drop("capture_id"),
        [
            (2, 0, 5, 5001, None, None),
            (5, 5001, 99_000, 14_999, 1.0, 20.0),
            (99_001, 25_000, 200_000, 6000, 2.0, 20.0),
        ],
    )


def test_late_packets_update_stored_peak_signals(play):
    first_batch = [
        packet("AA", -70, ts_sec=1),
        packet("AA", None, ts_sec=9000, frequency=None),
        packet(None),
    ]
    second_batch = [packet("AA", 0, ts_sec=1), packet("aa", -5, ts_sec=1)]
    assert_same_rows(
        play(peak_signal_stream, {"packets": [first_batch, second_batch]}).drop(
            "capture_id"
        ),
        [
            (1, "AA", 2412000.0, 1, 0, 2),
            (1, "aa", 2412000.0, 1, -5, 1),
            (9000, "AA", None, None, None, 1),
        ],
    )


def test_geotag_joins_packets_to_fixes_regardless_of_arrival_order(play):
    packets = [
        [packet(ts_sec=3600, seq=1), packet(ts_sec=3602, seq=2)],
        [],
        [packet(ts_sec=9000, seq=3)],
    ]
    telemetry = [
        [position(3_602_000, seq=1), heartbeat(seq=2), position(3_598_000, seq=3)],
        [position(8_999_000, seq=4), position(3_599_999, seq=5)],
        [position(3_602_000, seq=1)],
    ]
    geotagged_df = play(geotag_stream, {"packets": packets, "telemetry": telemetry})
    assert_same_rows(geotagged_df.select("seq", "fix_seq"), [(1, 5), (2, None), (3, 4)])


def test_earlier_sighting_replaces_existing_alert(make, play):
    ignored_packets = [
        packet("OWN"),
        packet("00:00:00:00:00:00"),
        packet("weak", -71),
        packet("x", 0),
    ]
    first_batch = [
        packet("own", -70, ts_sec=9),
        packet("BB", ts_sec=9),
        packet("y", capture_id="unlisted"),
    ]
    alerts_df = play(
        new_transmitter_stream,
        {
            "packets": [
                first_batch + ignored_packets,
                [packet("own", ts_sec=5), packet("BB", ts_sec=10)],
            ]
        },
        captures=make.captures([capture()]),
        access_points=make.access_points(
            [access_point("own"), access_point("BB", site_id=2)]
        ),
    )
    assert_same_rows(
        alerts_df.select("site_id", "sourcemac", "ts_sec"),
        [(1, "own", 5), (1, "BB", 9)],
    )


def test_late_packet_merges_two_sessions(play):
    first_batch = [
        packet(signal=0, ts_sec=ts_sec) for ts_sec in (100, 131, 3560, 3590, 3650, 3650)
    ]
    sessions_df = play(
        contact_sessions_stream, {"packets": [first_batch, [packet(ts_sec=3620)]]}
    )
    assert_same_rows(
        sessions_df.drop("capture_id", "sourcemac"),
        [(100, 100, 1, None), (131, 131, 1, None), (3560, 3650, 5, -50)],
    )


def test_watermark_is_tracked_per_capture(spark, play, out_dir):
    first_batch = [packet(ts_sec=3630), packet(ts_sec=9000, frequency=0.0)]
    second_batch = [
        packet("BB", ts_sec=3600),
        packet(ts_sec=3599),
        packet(capture_id="old", ts_sec=45),
    ]
    windows_df = play(channel_load_stream, {"packets": [first_batch, second_batch]})
    expected_counts = {3555: 1, 3570: 1, 3585: 2, 3600: 2, 3615: 1, 3630: 1}
    assert_same_rows(
        windows_df.drop("band", "channel"),
        [("run", start, n, n) for start, n in expected_counts.items()]
        + [("old", s, 1, 1) for s in (0, 15, 30, 45)],
    )
    late_df = spark.read.parquet(f"{out_dir}/too_late").select("ts_sec", "delay_s")
    assert_same_rows(late_df, [(3599, 31)])
