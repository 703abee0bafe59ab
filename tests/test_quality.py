import random

from skysweep.plans.quality import duplicate_captures
from skysweep.plans.quality.clean_packet_archive import clean_packets
from skysweep.plans.quality.nmea_checksum_audit import audit_lines
from skysweep.plans.quality.repaired_positions import repaired_positions
from skysweep.plans.quality.stored_position_audit import stored_position_audit
from skysweep.specs import load_job_sql
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.datasets import write_tables
from tests.support.rows import heartbeat, fix_sentences, packet, position


def frames(capture_id: str, seconds) -> list[dict]:
    return [
        packet(signal=None, frequency=None, capture_id=capture_id, ts_sec=s)
        for s in seconds
    ]


def test_finds_original_capture_despite_larger_partial_overlaps(make):
    seconds_by_capture = {
        "first half": [*range(50), *range(200, 300)],
        "second half": [*range(50, 100), *range(300, 400)],
        "whole": range(100),
        "whole again": range(100),
        "ninety percent": [*range(5, 95), *range(500, 510)],
        "short of it": [*range(89), *range(600, 610)],
    }
    packets_df = make.packets(
        [row for item in seconds_by_capture.items() for row in frames(*item) * 2]
    )
    duplicates_df = duplicate_captures.duplicate_captures(packets_df).where(
        "duplicate_of IS NOT NULL"
    )
    assert_same_rows(
        duplicates_df,
        [(name, 100, "ninety percent", 90) for name in ("whole", "whole again")],
    )


def test_duplicates_among_many_overlapping_captures(spark, tmp_path):
    rng = random.Random(6)
    packets = [packet(None, capture_id="no frames")]
    for capture_no in range(60):
        start = rng.randrange(60)
        seconds = [
            s for s in range(start, start + rng.randrange(1, 45)) if rng.random() < 0.9
        ]
        packets += frames(f"c{capture_no}", seconds)
    data_dir = write_tables(tmp_path, packets=packets)
    result_df = duplicate_captures.run(spark, data_dir)
    assert_matches_sql(result_df, data_dir, load_job_sql(duplicate_captures))


def test_each_position_encoding_is_recognized(make):
    messages = [heartbeat(), position(lat=300_000_000, lon=-1_230_000_000)]
    stored_coords = [
        (0.5, -2.05),
        (0.5, -1 - 23 / 60),
        (30.0, -123.0),
        (0.5, 0.5),
        (0.0, 0.0),
        (None, 1.0),
    ]
    packets = [packet(lat=lat, lon=lon) for lat, lon in stored_coords] + [
        packet(ts_sec=1, lat=0.5, lon=0.5)
    ]
    categories = ("times_60", "hundreds", "degrees", "mismatch", "no_fix")
    audit_df = stored_position_audit(make.packets(packets), make.telemetry(messages))
    assert_same_rows(audit_df, [("run", category, 1, 0.2) for category in categories])


def test_position_repair_also_applies_to_packets_without_fix(make):
    messages = [heartbeat(), position(lat=300_000_000, lon=-1_230_000_000)]
    coords = {"lat": 0.5, "lon": -1 - 23 / 60}
    packets = [
        packet(**coords),
        packet(ts_sec=1, **coords),
        packet(capture_id="alone", **coords),
    ]
    packets += [packet(), packet(capture_id="logged", **coords)]
    lines_df = make.nmea_lines(fix_sentences(0, 30, -123, capture_id="logged"))
    repaired_df = repaired_positions(
        make.packets(packets), make.telemetry(messages), lines_df
    )
    assert_same_rows(
        repaired_df.select("confirmed", "lat", "lon"),
        [(True, 30.0, -123.0)] * 3 + [(False, 30.0, -83.0), (True, None, None)],
    )


def test_malformed_lines_are_quarantined(spark, make, out_dir):
    # Synthetic test data with deliberately malformed sentences.
    lines = [
        {"capture_id": "run", "seq": n, "line": t}
        for n, t in enumerate(["$A*41", "$A*00", None])
    ]
    audit_lines(make.nmea_lines(lines), out_dir)
    quarantined_df = spark.read.parquet(f"{out_dir}/damaged_lines").select(
        "seq", "verdict"
    )
    assert_same_rows(quarantined_df, [(1, "bad_checksum"), (2, "empty")])


def test_every_packet_is_cleaned_or_quarantined_unmodified(spark, make, out_dir):
    raw_fields = {"ts_sec": 1, "frequency": 2400.0, "lat": 0.0, "lon": 0.0, "alt": 3.0}
    rows = [
        packet(mac, 0, seq=seq, **raw_fields)
        for seq, mac in enumerate(["aé ", "aé ", "Aé "], 1)
    ]
    rows += [packet(None, seq=4, ts_sec=None), packet(None, seq=5)]
    rows += [packet("B", -1, seq=6, ts_sec=2, frequency=0.0, lat=0.5, lon=0.0, alt=3.0)]
    rows += frames("original", range(20)) + frames("copy", [*range(9), 99])
    tables = make.packets(rows), make.telemetry([]), make.nmea_lines([])
    cleaned_df = clean_packets(*tables, out_dir)
    assert_same_rows(
        cleaned_df.where("capture_id = 'run' AND outcome = 'kept'").drop(
            "capture_id", "outcome"
        ),
        [
            (1, 1, "Aé ", 2400000.0, None, None, None, None, None),
            (3, 1, "Aé ", 2400000.0, None, None, None, None, None),
            (6, 2, "B", None, -1, 30.0, 0.0, 3.0, None),
        ],
    )
    assert cleaned_df.count() == len(rows)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/rejected").select("outcome", "sourcemac"),
        [("repeat", "aé "), ("no_time", None), ("no_mac", None), *[("copy", "AA")] * 9],
    )
