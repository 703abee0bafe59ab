"""Small hand-computed test cases covering ties, inclusive bounds, nulls and case sensitivity."""

import math
from datetime import datetime

import pytest

from skysweep import catalog
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.rows import (
    NEW_YEAR_EPOCH_SEC,
    access_point,
    capture,
    device,
    device_document,
    heartbeat,
    sample_in_cell,
    message,
    packet,
    position,
    sample,
    site,
    non_sample_packets,
)

# Metres per degree of latitude.
METRES_PER_DEGREE = 6_371_000 * math.pi / 180
UNKNOWN_MAC = "00:00:00:00:00:00"
SQUARE = [(10.0, 20.0), (10.0, 21.0), (11.0, 21.0), (11.0, 20.0)]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on given rows. Capture ``run`` is at site 1 by default."""

    def run_job(job_name: str, **tables: list[dict]):
        data_dir = write_tables(tmp_path / "data", **{"captures": [capture()]} | tables)
        return catalog.discover_batch_jobs()[job_name].run(spark, data_dir)

    return run_job


def capture_on_day(capture_id: str, day: int) -> dict:
    return capture(capture_id) | {"started_at": datetime(2024, 1, day)}


class TestCoverage:
    def test_best_server_breaks_ties_by_mac_and_uses_inclusive_threshold(self, run):
        packets = [
            sample_in_cell("BB", -67, 1, 1),
            sample_in_cell("AA", -67, 1, 1),
            sample_in_cell("CC", -68, 1, 1),
        ]
        packets += [
            sample_in_cell("aa", -10, 1, 1),
            sample_in_cell("aa", -10, 1, 2),
            sample_in_cell("CC", -90, 1, 3),
        ]
        access_points = [access_point(mac) for mac in ("aa", "AA", "BB", "CC")]
        assert_same_rows(
            run(
                "best_server_map",
                packets=packets + non_sample_packets("AA"),
                access_points=access_points,
            ),
            [
                (1, 1, 1, "AA", -67, "BB", -67, 2),
                (1, 1, 2, None, None, None, None, 0),
                (1, 1, 3, "CC", -90, None, None, 0),
            ],
        )

    def test_grid_interpolates_median_and_averages_in_milliwatts(self, run):
        packets = [
            sample_in_cell("AA", signal, -1, 2, ts_sec=5) for signal in (-10, -30, -30)
        ]
        packets += [sample_in_cell("AA", -20, -1, 2, capture_id="again", ts_sec=9)]
        packets += [
            sample_in_cell("aa", -5, -1, 2, ts_sec=1),
            sample_in_cell("AA", -1, -1, 2, capture_id="stray"),
        ]
        assert_same_rows(
            run(
                "coverage_grid", packets=packets, captures=[capture(), capture("again")]
            ),
            [
                (1, -1, 2, "AA", 4, 2, -10, -25.0, 10 * math.log10(0.112 / 4), 9),
                (1, -1, 2, "aa", 1, 1, -5, -5.0, -5.0, 1),
            ],
        )

    def test_interpolation_requires_three_neighbours_within_two_cells(self, run):
        packets = [
            sample_in_cell("AA", -30, 8, 8),
            sample_in_cell("AA", -50, 8, 8),
            sample_in_cell("AA", -60, 12, 12),
        ]
        packets += [
            sample_in_cell("AA", -80, 10, 12),
            sample_in_cell("aa", -20, 10, 11),
        ]
        assert_same_rows(
            run("coverage_interpolation", packets=packets).drop("site_id"),
            [
                ("AA", 8, 8, -40.0, 0),
                ("AA", 12, 12, -60.0, 0),
                ("AA", 10, 12, -80.0, 0),
                ("AA", 10, 10, (-40 / 8 - 60 / 8 - 80 / 4) / 0.5, 3),
                ("aa", 10, 11, -20.0, 0),
            ],
        )


class TestSpectrum:
    def test_altitude_profile_floors_buckets_and_uses_discrete_quantiles(self, run):
        packets = [sample("Aa"[n % 2], -n, 1, 1, alt=9.9) for n in range(1, 11)]
        packets += [
            sample("A", -7, 1, 1, alt=alt) for alt in (-0.1, 10_000.0, 10_000.1, None)
        ]
        packets += [sample("A", -7, 1, 1, alt=1.0, frequency=2484000.0)]
        assert_same_rows(
            run("altitude_signal_profile", packets=packets).drop("site_id", "band"),
            [
                (0, 10, 2, -5.5, -10, -6, -2),
                (-10, 1, 1, -7.0, -7, -7, -7),
                (10_000, 1, 1, -7.0, -7, -7, -7),
            ],
        )

    def test_antenna_sectors_are_centred_on_heading(self, run):
        def sample_south_of_ap(metres: float, heading: float) -> dict:
            return sample("AA", -60, 1 - metres / METRES_PER_DEGREE, 1, heading=heading)

        packets = [
            sample_south_of_ap(100, heading)
            for heading in (0.0, 14.9, 360.0, 15.1, 90.0, 360.1)
        ]
        packets += [sample_south_of_ap(19.9, 0.0), sample_south_of_ap(1000.1, 0.0)]
        access_points = [
            access_point("AA", lat=5.0, lon=5.0),
            access_point("aa", lat=1.0, lon=1.0),
        ]
        assert_same_rows(
            run("antenna_pattern", packets=packets, access_points=access_points),
            [(1, 0, 3, 1, -20.0), (1, 11, 1, 1, -20.0), (1, 9, 1, 1, -20.0)],
        )

    def test_occupancy_recomputes_distinct_counts_at_each_rollup_level(self, run):
        packets = [packet("AA", ts_sec=1), packet("AA", ts_sec=1, frequency=2437000.0)]
        packets += [packet("aa", ts_sec=2, frequency=None), packet(None, ts_sec=3)]
        assert_same_rows(
            run("channel_occupancy", packets=packets).drop("site_id"),
            [
                ("channel", "2.4", 1, 1, 1, 1, 0.5),
                ("channel", "2.4", 6, 1, 1, 1, 0.5),
                ("channel", "unknown", None, 1, 1, 1, 0.5),
                ("band", "2.4", None, 2, 1, 1, 0.5),
                ("band", "unknown", None, 1, 1, 1, 0.5),
                ("site", None, None, 3, 2, 2, 1.0),
            ],
        )

    def test_radios_four_channels_apart_do_not_overlap(self, run):
        packets = [sample_in_cell("AA", -40, 1, x) for x in (1, 2, 3)] + [
            sample_in_cell(UNKNOWN_MAC, -40, 1, 1)
        ]
        for x, signal in enumerate((-75, -60, -76), start=1):
            packets.append(sample_in_cell("BB", signal, 1, x, frequency=2427000.0))
        packets.append(sample_in_cell("aa", -30, 1, 1, frequency=2432000.0))
        assert_same_rows(
            run("cochannel_pairs", packets=packets).drop("site_id"),
            [
                ("AA", 2412e3, "BB", 2427e3, 2, -60),
                ("BB", 2427e3, "aa", 2432e3, 1, -75),
            ],
        )

    def test_quantiles_use_peak_signals_grouped_by_utc_month(self, run):
        packets = [
            packet("AA", s, ts_sec=NEW_YEAR_EPOCH_SEC + n)
            for n in range(20)
            for s in (-1 - n, -99, 0)
        ]
        packets.append(packet("AA", -5, ts_sec=NEW_YEAR_EPOCH_SEC - 1))
        assert_same_rows(
            run("signal_quantiles_approx", packets=packets),
            [
                ("2024-01", "2.4", 1, 20, -20, -11, -2),
                ("2023-12", "2.4", 1, 1, -5, -5, -5),
            ],
        )

    def test_path_loss_requires_thirty_samples(self, run):
        readings = [(12.0, -59), (12.0, -61)] * 7 + [(1002.0, -119), (1002.0, -121)] * 8
        packets = [
            sample("AA", signal, 30, 30, alt=alt)
            for alt, signal in readings + [(1002.1, -1)]
        ]
        packets += [
            sample("AA", s, 30, 30, alt=alt, frequency=5180000.0)
            for alt, s in readings[1:]
        ]
        access_points = [access_point("aa", lat=30.0, lon=30.0, height_m=2.0)]
        fits_df = run("path_loss_model", packets=packets, access_points=access_points)
        assert_same_rows(fits_df, [(1, "2.4", 30, -30.0, 3.0, 1.0)])


class TestFlights:
    def test_geofence_boundary_and_ceiling_are_inclusive(self, run):
        track = [(0, 50_000), (-1, 50_001), (-1, 40_000), (1, 60_000)]
        fixes = [
            position(
                n, seq=n, lat=10**8 + lat_offset, lon=205_000_000, relative_alt=alt
            )
            for n, (lat_offset, alt) in enumerate(track, start=1)
        ]
        messages = [heartbeat(seq=0), *fixes, fixes[1]]
        breaches_df = run(
            "geofence_breaches", telemetry=messages, sites=[site(1, SQUARE, 50.0)]
        )
        assert_same_rows(
            breaches_df.drop("capture_id", "site_id"),
            [
                ("boundary", 2, 3, 2, 3, 2, 50.001),
                ("ceiling", 2, 2, 2, 2, 1, 50.001),
                ("ceiling", 4, 4, 4, 4, 1, 60.0),
            ],
        )

    def test_gap_of_exactly_one_minute_does_not_split_flight(self, run):
        messages = [position(0, lat=1), heartbeat(), position(0, vx=300, vy=400)]
        messages += [
            position(60_000, lat=110_000_000, vx=100),
            position(60_001, lat=0, lon=0),
        ]
        messages += [
            position(59_000, lat=105_000_000),
            position(59_001, lat=105_000_000, vx=900),
        ]
        messages += [position(119_002, relative_alt=-5)]
        assert_same_rows(
            run("flight_summary", telemetry=messages + messages[3:], captures=[]),
            [
                (
                    "run",
                    1,
                    None,
                    0,
                    59_001,
                    4,
                    1.5 * METRES_PER_DEGREE,
                    METRES_PER_DEGREE,
                    30.0,
                    3.0,
                ),
                ("run", 2, None, 119_002, 119_002, 1, 0.0, 0.0, -0.005, 0.0),
            ],
        )

    def test_site_match_breaks_ties_by_lowest_id_and_ignores_declared_site(self, run):
        messages = [heartbeat(), position(), position(lat=105_000_000), position(lat=1)]
        messages += [heartbeat(capture_id="lost"), position(capture_id="lost", lat=1)]
        rings = [[*SQUARE, None], SQUARE[:2], SQUARE[::-1], SQUARE]
        sites = [site(site_id, ring) for site_id, ring in enumerate(rings)]
        matches_df = run("capture_site_match", telemetry=messages, sites=sites)
        assert_same_rows(matches_df, [("run", 3, 2, 2, 1), ("lost", 1, None, 0, None)])

    def test_jump_is_flagged_as_spike_only_if_track_returns(self, run):
        # In 1e-7 degrees of latitude, 4,496 is just under 50 metres and 4,497 is just over.
        track = [
            (0, 0),
            (0, 4496),
            (100, 8993),
            (50, 4496),
            (2050, 13_488),
            (2050, 20_000),
        ]
        fixes = [
            position(ms, seq=n, lat=10**8 + lat_offset)
            for n, (ms, lat_offset) in enumerate(track, start=1)
        ]
        assert_same_rows(
            run("position_jumps", telemetry=[heartbeat(seq=0), *fixes]).drop(
                "capture_id"
            ),
            [
                (3, 4497e-7 * METRES_PER_DEGREE, 100, True),
                (4, 4497e-7 * METRES_PER_DEGREE, -50, True),
                (6, 6512e-7 * METRES_PER_DEGREE, 0, False),
            ],
        )


class TestQuality:
    def test_rates_include_negative_and_zero_intervals_but_exclude_duplicates(
        self, run
    ):
        heartbeats = [heartbeat(ms) for ms in (0, 0, 1000, 900, 1001)]
        messages = [
            *heartbeats,
            heartbeats[2],
            heartbeats[2],
            message(None),
            message("heartbeat"),
        ]
        assert_same_rows(
            run("message_rates", telemetry=messages).drop("capture_id"),
            [
                ("HEARTBEAT", 5, 2, 50.5, 1000, 1),
                ("heartbeat", 1, 0, None, None, 0),
                (None, 1, 0, None, None, 0),
            ],
        )

    def test_packet_can_fail_multiple_quality_checks(self, run):
        def null_packet() -> dict:
            return packet(None, None, ts_sec=None, frequency=None)

        packets = [sample("AA", -1, 90, -180, ts_sec=100), null_packet(), null_packet()]
        packets += [
            sample("AA", 0, 0, 0, ts_sec=93),
            sample("AA", -1, 91, 0, ts_sec=100),
        ]
        assert_same_rows(
            run("packet_quality_audit", packets=packets, captures=[capture("idle")]),
            [("run", False, 5, 2, 2, 3, 2, 4, 1, 1, 7), ("idle", True, *[0] * 9)],
        )


class TestTransmitters:
    def test_audit_compares_latest_access_point_record_with_latest_capture(self, run):
        packets = [
            packet("AA", capture_id="a", ts_sec=9),
            packet("aa", capture_id="a", ts_sec=10),
        ]
        packets += [
            packet(capture_id="b", ts_sec=9, frequency=f)
            for f in (5.0, 4.0, None, None)
        ]
        access_points = [
            access_point("AA", asset_id=1),
            access_point("BB", asset_id=3, ssid="Spare"),
        ]
        access_points += [
            access_point("aa", asset_id=2, ssid="lab", frequency=4.0),
            access_point(None),
        ]
        audit_df = run(
            "access_point_audit",
            packets=packets,
            devices=[device("AA", device_document(ssid="Lab"), capture_id="b")],
            captures=[capture("a"), capture("b")],
            access_points=access_points,
        )
        assert_same_rows(
            audit_df,
            [(1, "AA", 2, 9, "b", "Lab", 4.0, False, True), (1, "BB", 3, *[None] * 6)],
        )

    def test_census_uses_latest_record_per_access_point(self, run):
        def make_device(
            mac: str, crypt: object, capture_id: str, device_type: str = "Wi-Fi AP"
        ) -> dict:
            return device(
                mac,
                device_document(device_type=device_type, crypt=crypt),
                capture_id=capture_id,
            )

        devices = [make_device("aa", "WPA3", "new"), make_device("AA", "Open", "old")]
        devices += [
            make_device("AA", "WEP", "new", "Wi-Fi Client"),
            make_device("BB", "", "old"),
        ]
        devices += [make_device("CC", 7, "old"), make_device("DD", "Open", "old")]
        census_df = run(
            "encryption_census",
            devices=devices,
            captures=[capture_on_day("old", 1), capture_on_day("new", 2)],
            access_points=[access_point("Aa"), access_point("AA")],
        )
        assert_same_rows(
            census_df.drop("site_id"),
            [
                (True, "WPA3", 1, 1.0),
                (False, "unknown", 2, 2 / 3),
                (False, "Open", 1, 1 / 3),
            ],
        )

    def test_reverting_to_previous_ssid_creates_new_version(self, run):
        sightings = {
            "a": (1, "Lab"),
            "b": (2, ""),
            "c": (3, "Lab"),
            "d": (4, "lab"),
            "e": (4, "Lab"),
        }
        devices = [
            device("AA", device_document(ssid=ssid), capture_id=c)
            for c, (_, ssid) in sightings.items()
        ]
        history_df = run(
            "name_history",
            devices=[
                *devices,
                device("AA", device_document(ssid="X"), capture_id="unlisted"),
            ],
            captures=[
                capture_on_day(capture_id, day)
                for capture_id, (day, _) in sightings.items()
            ],
        )
        jan_1 = datetime(2024, 1, 1)
        jan_4 = datetime(2024, 1, 4)
        assert_same_rows(
            history_df.drop("devmac"),
            [
                (1, "Lab", jan_1, jan_4, 2),
                (2, "lab", jan_4, jan_4, 1),
                (3, "Lab", jan_4, None, 1),
            ],
        )

    def test_resurvey_change_requires_at_least_ten_decibels(self, run):
        peaks = {"up": (-60, -50), "same": (-60, -51), "down": (-50, -60)}
        peaks |= {"x": (-1, 0), "X": (0, -1)}
        packets = [
            packet(m, s, capture_id=c) for m in peaks for c, s in zip("ac", peaks[m])
        ]
        changes_df = run(
            "resurvey_changes",
            packets=[*packets, packet("up", 0, capture_id="b")],
            captures=[capture(capture_id) for capture_id in "abc"],
        )
        assert_same_rows(
            changes_df,
            [
                ("c", "up", 1, "a", "stronger", -60, -50),
                ("c", "down", 1, "a", "weaker", -50, -60),
                ("c", "x", 1, "a", "gone", -1, None),
                ("c", "X", 1, "a", "new", None, -1),
            ],
        )

    def test_sightings_deduplicate_by_capture_and_break_ties_by_earliest(self, run):
        sightings = [
            ("a", -10, 9),
            ("a", -10, 9),
            ("d", -20, 1),
            ("c", -20, 2),
            ("b", -20, 2),
        ]
        packets = [
            sample("AA", signal, 30, 15, capture_id=capture_id, ts_sec=ts_sec, seq=n)
            for n, (capture_id, signal, ts_sec) in enumerate(sightings)
        ]
        devices = [device("AA", device_document(ssid="Lab"), capture_id="d")]
        assert_same_rows(
            run(
                "strongest_sightings",
                packets=packets + non_sample_packets("AA"),
                devices=devices,
            ),
            [
                ("AA", 1, "a", 0, 9, -10, 30.0, 15.0, None, "NaN"),
                ("AA", 2, "d", 2, 1, -20, 30.0, 15.0, None, "Lab"),
                ("AA", 3, "b", 4, 2, -20, 30.0, 15.0, None, "NaN"),
            ],
        )

    def test_location_requires_five_samples_and_is_weighted_by_signal(self, run):
        packets = [sample("AA", -40, 15, -1)] + [
            sample("AA", -50, 1, 13) for _ in range(4)
        ]
        packets += [sample(mac, -50, 1, 1) for mac in ["aa"] * 4 + [UNKNOWN_MAC] * 5]
        locations_df = run(
            "transmitter_locations", packets=packets + non_sample_packets("aa")
        )
        assert_same_rows(locations_df, [(1, "AA", 11.0, 3.0, 5, 1, -40)])
