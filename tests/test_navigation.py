import json
import random
from datetime import UTC, datetime
from fractions import Fraction
from functools import reduce
from operator import xor
from pathlib import Path

from skysweep.plans.navigation.geotag_from_sentences import geotag_from_sentences
from skysweep.plans.navigation.geotag_interpolated import geotag_interpolated
from skysweep.plans.navigation.geotag_packets import geotag_packets
from skysweep.plans.navigation.nmea_log_to_fixes import nmea_log_to_fixes
from skysweep.plans.navigation.nmea_standard_export import export_standard_nmea
from skysweep.plans.navigation.telemetry_to_nmea import convert_log
from skysweep.sinks import text_files
from tests.support import flight
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    NEW_YEAR_EPOCH_SEC,
    heartbeat,
    fix_sentences,
    packet,
    position,
)


def test_nmea_file_matches_expected_and_is_overwritten_on_rerun(
    spark, tmp_path, out_dir
):
    log_path = tmp_path / "log.json"
    for messages in (
        [heartbeat(), *(position() for _ in range(9))],
        flight.MESSAGES * 2,
    ):
        log_path.write_text("\n".join(map(json.dumps, reversed(messages))))
        convert_log(spark, str(log_path), out_dir, form="json")
    assert Path(out_dir, "text/run.nmea").read_bytes() == flight.SENTENCES.encode(
        "ascii"
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/malformed").select("bad_field"), [("lat",)]
    )


def test_multipart_log_is_merged_and_stale_files_are_removed(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(text_files, "PART_BYTES", 200)
    log_path = tmp_path / "log.json"
    stale_messages = [heartbeat(capture_id="y"), position(capture_id="y")]
    sparse_messages = [
        message | {"seq": n << 31} for n, message in enumerate(flight.MESSAGES)
    ]
    for messages in (stale_messages, sparse_messages + stale_messages[:1]):
        log_path.write_text("\n".join(map(json.dumps, messages)))
        convert_log(spark, str(log_path), out_dir, form="json")
    assert spark.read.parquet(f"{out_dir}/files").count() > 1
    files = {file.name: file.read_bytes() for file in Path(out_dir, "text").iterdir()}
    assert files == {"run.nmea": flight.SENTENCES.encode("ascii")}


def test_missing_arrival_times_default_to_ingestion_time(spark, tmp_path, out_dir):
    log_path = tmp_path / "log.json"
    start_time = datetime.now(UTC)
    log_path.write_text("\n".join(map(json.dumps, [heartbeat(None), position(None)])))
    convert_log(spark, str(log_path), out_dir, form="json")
    date = Path(out_dir, "text/run.nmea").read_text().split(",")[-4]
    assert date in (f"{start_time:%d%m%y}", f"{datetime.now(UTC):%d%m%y}")


def test_sentences_without_gps_lock_do_not_geotag_packets(make):
    lines = [
        *fix_sentences(1, 9, 9),
        *fix_sentences(1, 10, -20, 5.0),
        *fix_sentences(2, 0, 0),
    ]
    packet_rows = [
        packet(ts_sec=NEW_YEAR_EPOCH_SEC + second, seq=second)
        for second in (0, 2, 3, 4)
    ]
    packets_df = make.packets([*packet_rows, packet(capture_id="no log")])
    assert_same_rows(
        geotag_from_sentences(packets_df, make.nmea_lines(lines)).select(
            "seq", "lat", "lon", "alt"
        ),
        [
            (0, *[None] * 3),
            (2, 10.0, -20.0, 5.0),
            (3, 10.0, -20.0, 5.0),
            (4, *[None] * 3),
        ],
    )


def test_standard_nmea_export_round_trips_coordinates(make, out_dir):
    rng = random.Random(5)
    coords = [
        (900_000_000, -1_800_000_000),
        (-1, 0),
        (0, 1),
        (9_999_999, -1_224_194_000),
    ]
    coords += [
        (rng.randint(-9, 9) * 10**8 // 11, rng.randrange(18 * 10**8))
        for _ in range(300)
    ]
    invalid_coords = [(0, 0), (900_000_001, 5)]
    messages = [
        heartbeat(),
        *(position(lat=lat, lon=lon) for lat, lon in invalid_coords + coords),
    ]
    export_standard_nmea(make.telemetry(messages), out_dir)

    def parse_degrees_e7(text: str, hemisphere: str) -> Fraction:
        degrees = int(text[:-9]) + Fraction(text[-9:]) / 60
        return degrees * 10**7 * (-1 if hemisphere in "SW" else 1)

    lines = Path(out_dir, "text/run.nmea").read_bytes().decode("ascii").split("\r\n")
    gga = [line.split(",") for line in lines[:-1:2]]
    assert [
        (parse_degrees_e7(*fields[2:4]), parse_degrees_e7(*fields[4:6]))
        for fields in gga
    ] == coords
    assert gga[3][2:6] == ["0059.999994", "N", "12225.164000", "W"]


def test_altitude_comes_only_from_matching_gga_on_previous_line(make):
    def add_checksum(body: str) -> str:
        return f"${body}*{reduce(xor, body.encode()):02x}"

    # Synthetic test data with deliberately malformed sentences.
    gga, rmc, other_gga = flight.SENTENCES.split()[:3]
    lines = [gga, rmc, rmc, gga, None, rmc, other_gga, rmc, gga[:-1] + "0", rmc]
    lines += [
        add_checksum(rmc[1:-3].replace(*edit))
        for edit in [("311223", "300223"), (",A,3", ",V,3")]
    ]
    lines += [
        add_checksum(rmc[1:-3] + ","),
        add_checksum(rmc[1:-3].replace("2.4,", "-2.4,")),
        rmc + " ",
    ]
    rows = [
        {"capture_id": "run", "seq": n * 50_000, "line": line}
        for n, line in enumerate(lines)
    ]
    expected_altitudes = {1: 12.2, 2: None, 5: None, 7: None, 9: None}
    assert_same_rows(
        nmea_log_to_fixes(make.nmea_lines(rows)),
        [
            (
                "run",
                n * 50_000,
                NEW_YEAR_EPOCH_SEC - 1,
                37.7749,
                -122.4194,
                alt,
                2.4,
                90.0,
            )
            for n, alt in expected_altitudes.items()
        ],
    )


def test_geotagging_matches_by_timestamp_not_arrival_order(make):
    messages = [
        heartbeat(0, seq=1),
        position(10_000, seq=2),
        position(8000, seq=3),
        position(8000, seq=4),
    ]
    seconds = [None, 7, 8, 10, 12, 13]
    tables = make.packets(
        [packet(ts_sec=s, seq=n) for n, s in enumerate(seconds)]
    ), make.telemetry(messages)
    expected = [(0, None, None), (1, None, None), (2, 4, 0), (3, 2, 0), (4, 2, 2000)]
    columns = ("seq", "fix_seq", "age_ms")
    assert_same_rows(
        geotag_packets(*tables).select(*columns), [*expected, (5, None, None)]
    )
    assert_same_rows(
        geotag_packets(*tables, max_age_ms=None).select(*columns),
        [*expected, (5, 2, 3000)],
    )


def test_interpolation_stops_at_long_gaps(make):
    fixes = [position(ms, relative_alt=ms) for ms in (1500, 6500, 11_501)]
    packets_df = make.packets(
        [packet(ts_sec=second, seq=second) for second in (0, 1, 3, 6, 12)]
    )
    geotagged_df = geotag_interpolated(
        packets_df, make.telemetry([heartbeat(seq=0), *fixes])
    )
    expected = [
        (0, None, None),
        (1, 5000, 1.5),
        (3, 5000, 3.5),
        (6, 5001, None),
        (12, None, None),
    ]
    assert_same_rows(geotagged_df.select("seq", "gap_ms", "alt"), expected)
