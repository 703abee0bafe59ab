import itertools
import math
import random
import zlib
from statistics import fmean, median

import numpy as np
import pytest

from skysweep.plans.learning import (
    access_point_classifier,
    coverage_kriging,
    fingerprint_positioning,
    signal_prediction,
)
from skysweep.plans.learning.flight_anomaly_scores import flight_anomaly_scores
from skysweep.plans.learning.rig_calibration import rig_calibration
from skysweep.sources.tables import read_table, read_tables
from tests.support import rows as build
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.naive import distance_m, group_by, query_rows

KNOWN_SENDER_FILTER = "sourcemac <> '00:00:00:00:00:00'"
BEACON_CELLS = {"AA": (3, 4), "BB": (15, 6), "CC": (9, 17)}


def rms(errors) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


def true_dbm(mac: str, cell: tuple[int, int]) -> float:
    return -40 - 25 * math.log10(1 + math.dist(cell, BEACON_CELLS[mac]))


def lawnmower_flight() -> list[dict]:
    """Simulate a square grid survey, five seconds per cell, with noisy samples of three beacons."""
    rng = random.Random(16)
    return build.non_sample_packets("AA") + [
        build.sample_in_cell(
            mac, round(rng.gauss(true_dbm(mac, cell), 1)), *cell, ts_sec=5 * n
        )
        for n, cell in enumerate(itertools.product(range(1, 20), repeat=2))
        for mac in BEACON_CELLS
    ]


class TestCalibration:
    @staticmethod
    def assert_offsets_minimize(actual: list, data_dir: str) -> None:
        readings = query_rows(
            data_dir,
            f"""SELECT sourcemac, frequency, cell_y, cell_x, rig_id, avg(signal) AS dbm
                FROM samples JOIN captures USING (capture_id)
                WHERE {KNOWN_SENDER_FILTER} AND frequency IS NOT NULL AND rig_id IS NOT NULL
                GROUP BY ALL""",
        )
        groups = group_by(
            readings, "sourcemac", "frequency", "cell_y", "cell_x"
        ).values()
        groups = [group for group in groups if len(group) > 1]
        by_rig = group_by(itertools.chain(*groups), "rig_id")
        equations = [np.eye(len(by_rig), len(by_rig) + 1)]
        for group in groups:
            rows = np.array(
                [[*(r["rig_id"] == rig for rig in by_rig), r["dbm"]] for r in group]
            )
            equations.append(rows - rows.mean(axis=0))
        system = np.vstack(equations)
        offsets = np.linalg.lstsq(system[:, :-1], system[:, -1])[0]
        assert {rig: rest for rig, *rest in actual} == {
            rig: [len(by_rig[rig]), pytest.approx(offset, abs=0.01)]
            for rig, offset in zip(by_rig, offsets)
        }

    def test_offsets_match_least_squares_reference(self, spark, awkward_dir):
        result = rig_calibration(
            *read_tables(spark, awkward_dir, "packets", "captures")
        )
        self.assert_offsets_minimize(result.collect(), awkward_dir)

    def test_calibrates_chain_of_overlapping_rigs(self, spark, tmp_path):
        rng = random.Random(17)
        packets = build.non_sample_packets("AA", "c0") + [
            build.sample_in_cell("AA", -9, 1, 1, capture_id="no rig")
        ]
        for rig, x, _ in itertools.product(range(6), range(12), range(2)):
            signal = -70 + 3 * rig + rng.randrange(3)
            packets.append(
                build.sample_in_cell("AA", signal, 1, x + 5 * rig, capture_id=f"c{rig}")
            )
        captures = [build.capture(f"c{rig}", None, rig) for rig in range(6)]
        data_dir = write_tables(
            tmp_path,
            packets=packets,
            captures=[*captures, build.capture("no rig", 1, None)],
        )
        result = rig_calibration(*read_tables(spark, data_dir, "packets", "captures"))
        self.assert_offsets_minimize(result.collect(), data_dir)


class TestSignalPrediction:
    def test_beats_baseline_on_held_out_cells(self, spark, data_dir):
        held_out = query_rows(
            data_dir,
            f"""SELECT site_id, sourcemac, cell_y, cell_x, dbm, avg(dbm) FILTER (trains) OVER mac
                FROM (SELECT site_id, sourcemac, cell_y, cell_x, avg(signal) AS dbm,
                             (cell_y + 2 * cell_x) % 5 <> 0 AS trains
                      FROM site_samples WHERE {KNOWN_SENDER_FILTER} GROUP BY ALL)
                WINDOW mac AS (PARTITION BY site_id, sourcemac)
                QUALIFY NOT trains AND count(*) FILTER (trains) OVER mac >= 10""",
        )
        result = signal_prediction.run(spark, data_dir).collect()
        assert_same_rows(
            [row[:-1] for row in result], [row.values() for row in held_out]
        )
        baseline_rmse = rms(row.baseline_dbm - row.actual_dbm for row in result)
        assert (
            rms(row.predicted_dbm - row.actual_dbm for row in result)
            < 0.7 * baseline_rmse
        )

    def test_beats_baseline_on_synthetic_field(self, make):
        tables = make.packets(lawnmower_flight()), make.captures([build.capture()])
        result = signal_prediction.signal_prediction(*tables).collect()
        cells = itertools.product(range(1, 20), repeat=2)
        assert len(result) == len(BEACON_CELLS) * sum(
            (y + 2 * x) % 5 == 0 for y, x in cells
        )
        baseline_rmse = rms(row.baseline_dbm - row.actual_dbm for row in result)
        assert (
            rms(row.predicted_dbm - row.actual_dbm for row in result)
            < 0.4 * baseline_rmse
        )

    def test_held_out_signals_do_not_leak_into_predictions(self, make):
        def predict(packets: list[dict]):
            result = signal_prediction.signal_prediction(
                make.packets(packets), make.captures([build.capture()])
            )
            return result.drop("actual_dbm")

        held_out_outliers = [
            build.sample_in_cell("AA", -1, 1, 2),
            build.sample_in_cell("BB", -99, 5, 5),
        ]
        assert_same_rows(
            predict(lawnmower_flight() + held_out_outliers),
            predict(lawnmower_flight()).collect(),
        )


class TestFingerprints:
    def test_beats_site_centre_baseline_on_held_out_windows(self, spark, data_dir):
        windows = query_rows(
            data_dir,
            """SELECT capture_id, p.ts_sec // 5 * 5 AS start, site_id,
                      avg(s.lat) AS lat, avg(s.lon) AS lon
               FROM valid_packets p JOIN captures USING (capture_id)
               LEFT JOIN samples s USING (capture_id, seq)
               WHERE p.signal < 0 AND site_id IS NOT NULL GROUP BY ALL""",
        )
        train_by_site = group_by(
            (w for w in windows if w["lat"] is not None and w["start"] % 25), "site_id"
        )
        centres = {
            site: [median(w[c] for w in site_windows) for c in ("lat", "lon")]
            for site, site_windows in train_by_site.items()
        }
        query_windows = [
            w
            for w in windows
            if (w["lat"] is None or w["start"] % 25 == 0) and w["site_id"] in centres
        ]
        result = fingerprint_positioning.run(spark, data_dir).collect()
        assert_same_rows(
            [row[:-2] for row in result], [w.values() for w in query_windows]
        )
        held_out = [row for row in result if row.true_lat is not None]
        baseline_error = median(
            distance_m(r.true_lat, r.true_lon, *centres[r.site_id]) for r in held_out
        )
        assert (
            median(distance_m(r.true_lat, r.true_lon, r.lat, r.lon) for r in held_out)
            < 0.6 * baseline_error
        )

    def test_beats_baseline_on_synthetic_flight(self, make):
        tables = make.packets(lawnmower_flight()), make.captures([build.capture()])
        result = (
            fingerprint_positioning.fingerprint_positioning(*tables).dropna().collect()
        )
        baseline_error = median(
            distance_m(r.true_lat, r.true_lon, 10 / 4000, 10 / 4000) for r in result
        )
        assert (
            median(distance_m(r.true_lat, r.true_lon, r.lat, r.lon) for r in result)
            < 0.8 * baseline_error
        )

    def test_validation_excludes_held_out_windows(self, make):
        flight = lawnmower_flight()
        captures = make.captures([build.capture()])
        perturbed = [
            p | {"lat": 0.9} if (p["ts_sec"] or 0) % 25 < 5 else p for p in flight
        ]
        errors = [
            fingerprint_positioning.compute_validation_error(
                make.packets(rows), captures, sharpness=2
            )
            for rows in (flight, perturbed)
        ]
        assert 0 < errors[0] == pytest.approx(errors[1])

    def test_held_out_positions_do_not_leak_into_estimates(self, make):
        def estimate_positions(packets: list[dict]):
            tables = make.packets(packets), make.captures([build.capture()])
            return fingerprint_positioning.fingerprint_positioning(*tables).select(
                "window_start", "lat", "lon"
            )

        flight = [*lawnmower_flight(), build.packet("never heard before", ts_sec=9001)]
        masked = [
            p | {"lat": None} if p["ts_sec"] is None or p["ts_sec"] % 25 == 0 else p
            for p in flight
        ]
        expected = estimate_positions(flight).collect()
        assert all(math.isfinite(row.lat + row.lon) for row in expected)
        assert_same_rows(estimate_positions(masked), expected)


class TestClassifier:
    def test_model_has_high_held_out_auc_and_can_be_reloaded(
        self, spark, data_dir, out_dir
    ):
        labels = query_rows(
            data_dir,
            f"""SELECT sourcemac, bool_or(device_type = 'Wi-Fi AP') AS is_ap
                FROM (SELECT DISTINCT sourcemac FROM valid_packets WHERE {KNOWN_SENDER_FILTER})
                LEFT JOIN device_records ON devmac = sourcemac GROUP BY ALL""",
        )
        result = access_point_classifier.run(spark, data_dir, out_dir).collect()
        assert_same_rows([row[:2] for row in result], [row.values() for row in labels])
        for mac, is_ap, split, score in result:
            hash_split = "train" if zlib.crc32(mac.encode()) % 5 else "test"
            assert (
                split == ("unlabelled" if is_ap is None else hash_split)
                and 0 <= score <= 1
            )
        scores_by_class = (
            [r.score for r in result if r.split == "test" and r.is_ap == ap]
            for ap in (True, False)
        )
        assert (
            fmean(
                (a > b) + (a == b) / 2 for a, b in itertools.product(*scores_by_class)
            )
            > 0.9
        )

        reloaded_scores = access_point_classifier.score_transmitters(
            read_table(spark, data_dir, "packets"), out_dir
        )
        assert_same_rows(
            reloaded_scores, [(row.sourcemac, row.score) for row in result]
        )

    def test_fits_on_train_split_only(self, make, out_dir):
        """Fixed-frequency transmitters are access points; the test split's labels are inverted."""
        packets = build.non_sample_packets("m1")
        devices = []
        for n in range(120):
            mac, is_fixed_frequency = f"m{n}", n % 2 == 0
            for second in range(10 + n % 7):
                khz = 2412000.0 + (0 if is_fixed_frequency else 25_000 * (second % 3))
                packets.append(build.packet(mac, ts_sec=second, frequency=khz))
            device_type = (
                "Wi-Fi AP"
                if is_fixed_frequency == bool(zlib.crc32(mac.encode()) % 5)
                else "Wi-Fi Client"
            )
            devices.append(
                build.device(
                    mac,
                    (
                        build.device_document(device_type=device_type)
                        if n > 9
                        else b"{cut"
                    ),
                )
            )
        result = access_point_classifier.access_point_classifier(
            make.packets(packets), make.devices(devices), out_dir
        ).collect()
        assert {row.split for row in result} == {"train", "test", "unlabelled"}
        assert all(
            (row.score > 0.5) == (int(row.sourcemac[1:]) % 2 == 0) for row in result
        )

    @pytest.mark.parametrize(
        "kind, score", [("Wi-Fi AP", 1.0), ("Wi-Fi Client", 0.0), (7, 0.5)]
    )
    def test_handles_single_class_or_no_labels(self, make, out_dir, kind, score):
        packets = make.packets(
            [build.packet("BB", None, frequency=None), *build.non_sample_packets("AA")]
        )
        devices = make.devices(
            [
                build.device(mac, build.device_document(device_type=kind))
                for mac in ("AA", "BB")
            ]
        )
        result = access_point_classifier.access_point_classifier(
            packets, devices, out_dir
        )
        assert_same_rows(
            result.select("sourcemac", "score"), [("AA", score), ("BB", score)]
        )


def test_kriging_predicts_unsurveyed_cells_with_uncertainty_growing_with_distance(
    spark, make, out_dir
):
    def is_in_surveyed_cell(packet: dict) -> bool:
        y, x = divmod((packet["ts_sec"] or 0) // 5, 19)
        return y % 2 == 0 and x < 13

    boundary = [
        (y / 4000, x / 4000)
        for y, x in [(0.5, 0.5), (0.5, 19.5), (19.5, 19.5), (19.5, 0.5)]
    ]
    cells = coverage_kriging.coverage_kriging(
        make.packets(list(filter(is_in_surveyed_cell, lawnmower_flight()))),
        make.captures([build.capture()]),
        make.sites(
            [build.site(1, boundary), build.site(2, boundary), build.site(3, None)]
        ),
        out_dir,
    ).collect()
    assert len(cells) == 2 * 19 * 19
    site_cells = [cell for cell in cells if cell.site_id == 1]
    measured = [c for c in site_cells if c.measured_dbm is not None]
    interpolated = [c for c in site_cells if c.measured_dbm is None and c.cell_x <= 13]
    extrapolated = [c for c in site_cells if c.cell_x >= 17]

    ground_truth = [
        max(true_dbm(mac, (c.cell_y, c.cell_x)) for mac in BEACON_CELLS)
        for c in interpolated
    ]
    baseline_rmse = rms(dbm - fmean(ground_truth) for dbm in ground_truth)
    assert (
        rms(c.predicted_dbm - dbm for c, dbm in zip(interpolated, ground_truth))
        < 0.4 * baseline_rmse
    )
    uncertainties = [
        fmean(c.uncertainty_db for c in group)
        for group in (measured, interpolated, extrapolated)
    ]
    assert uncertainties == sorted(uncertainties)
    waypoints = (
        spark.read.parquet(f"{out_dir}/waypoints").where("site_id = 1").collect()
    )
    assert sorted(cell.priority for cell in waypoints) == list(range(1, 11))
    assert all(cell.cell_x >= (17 if cell.priority <= 5 else 14) for cell in waypoints)
    for a, b in itertools.combinations(waypoints, 2):
        assert max(abs(a.cell_y - b.cell_y), abs(a.cell_x - b.cell_x)) >= 3


def test_kriging_recovers_known_variogram_parameters(spark, make, out_dir):
    grid_size = 160
    lags = np.minimum(np.arange(512), 512 - np.arange(512))
    covariance = 36 * np.exp(-27.8 * np.hypot(lags[:, None], lags) / 300)
    noise = np.random.default_rng(19).normal(size=covariance.shape)
    field = np.fft.ifft2(
        np.sqrt(np.abs(np.fft.fft2(covariance))) * np.fft.fft2(noise)
    ).real
    cells = itertools.product(range(1, grid_size), repeat=2)
    coverage_kriging.coverage_kriging(
        make.packets(
            [
                build.sample_in_cell("AA", round(field[cell] - 60), *cell)
                for cell in cells
            ]
        ),
        make.captures([build.capture()]),
        make.sites([build.site(1, None)]),
        out_dir,
    )
    variogram = spark.read.parquet(f"{out_dir}/variograms").first()
    assert (variogram.range_m, variogram.sill) == pytest.approx((300, 36), rel=0.35)


def test_anomalous_captures_rank_first_with_expected_symptom(make):
    rng = random.Random(18)
    faults = {
        "c0": "position_glitches",
        "c1": "weak_reception",
        "c2": "link_silence",
        "c3": "clock_steps",
    }
    messages = []
    packets = [build.sample("AA", -60, 1, 1, capture_id="packets only")]
    for capture_id in (f"c{n}" for n in range(40)):
        fault, recv_ms = faults.get(capture_id), 0
        messages.append(build.heartbeat(capture_id=capture_id))
        for n in range(60):
            recv_ms += (
                {"link_silence": 9000, "clock_steps": -900}.get(fault, 500)
                if n % 10 == 5
                else 500
            )
            lat_offset = 90_000 * (fault == "position_glitches" and n % 10 == 5)
            messages.append(
                build.position(recv_ms, capture_id=capture_id, lat=10**8 + lat_offset)
            )
            signal = rng.randrange(-70, -50) - 20 * (fault == "weak_reception")
            packets.append(build.sample("AA", signal, 1, 1, capture_id=capture_id))
    captures = [build.capture(f"c{n}", rig_id=n // 4) for n in range(40)]
    scores = flight_anomaly_scores(
        make.telemetry(messages), make.packets(packets), make.captures(captures)
    )
    ranked = scores.orderBy("rank").collect()
    assert len(ranked) == 41 and [row.rank for row in ranked[:4]] == [1, 2, 3, 4]
    assert {row.capture_id: row.symptom for row in ranked[:4]} == faults
    assert ranked[0].rig_score > 10 * max(row.rig_score for row in ranked if row.rig_id)
