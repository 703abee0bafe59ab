import math
import random
import string
from statistics import fmean, pstdev

import pytest

from skysweep.operators.density import assign_density_clusters
from skysweep.operators.groups import TASK_ROWS
from skysweep.plans.transmitters import impostor_networks, transmitter_hotspots
from skysweep.plans.transmitters.transmitter_multilateration import (
    transmitter_multilateration,
)
from skysweep.sources.tables import read_tables
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.naive import distance_m, group_by, query_rows
from tests.support.plans import equi_joins_only
from tests.support.rows import (
    access_point,
    capture,
    device,
    device_document,
    sample,
    non_sample_packets,
)

DEGREES_PER_METRE = 1 / 111_195
KNOWN_SENDER_FILTER = "sourcemac <> '00:00:00:00:00:00'"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def reference_impostors(data_dir: str):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    access_points_by_site = group_by(
        query_rows(data_dir, "SELECT * FROM access_points"), "site_id"
    )
    ssid_rows = query_rows(
        data_dir,
        "SELECT * FROM names JOIN captures USING (capture_id) WHERE ssid <> 'NaN'",
    )
    for (site_id, mac, ssid), sightings in group_by(
        ssid_rows, "site_id", "devmac", "ssid"
    ).items():
        access_points = access_points_by_site.get(site_id, [])
        distances = [
            (
                edit_distance(
                    ssid.translate(ascii_lower), ap["ssid"].translate(ascii_lower)
                ),
                ap["ssid"],
            )
            for ap in access_points
            if ap["ssid"]
        ]
        min_distance, nearest_ssid = min(distances, default=(3, None))
        registered_macs = {
            ap["mac"].upper() for ap in access_points if ap["mac"] is not None
        }
        if min_distance <= 2 and mac.upper() not in registered_macs:
            yield site_id, mac, ssid, nearest_ssid, min_distance, len(sightings)


def test_impostors_match_reference_on_edge_case_dataset(spark, awkward_dir):
    assert_same_rows(
        impostor_networks.run(spark, awkward_dir), reference_impostors(awkward_dir)
    )


def test_impostors_match_reference_with_many_similar_ssids(spark, tmp_path):
    rng = random.Random(8)

    def random_ssid() -> str:
        return "".join(
            rng.choices("aAb É\U0001f4e1", [5, 2, 5, 1, 1, 1], k=rng.randrange(1, 11))
        )

    data_dir = write_tables(
        tmp_path,
        captures=[capture(f"c{n}", site_id=n) for n in range(30)],
        access_points=[
            access_point(f"m{n}", n % 30, ssid=random_ssid()) for n in range(60)
        ],
        devices=[
            device(
                f"M{n % 70}",
                device_document(ssid=random_ssid()),
                capture_id=f"c{n % 31}",
            )
            for n in range(1500)
        ],
    )
    assert_same_rows(
        impostor_networks.run(spark, data_dir), reference_impostors(data_dir)
    )


def dbscan(points: dict[str, tuple]):
    neighbours = {
        name: {
            other
            for other in points
            if other != name and distance_m(*coords, *points[other]) <= 30
        }
        for name, coords in points.items()
    }
    cores, labels = {name for name in points if len(neighbours[name]) >= 3}, {}
    for seed in sorted(cores):
        frontier = {seed} - labels.keys()
        while frontier:
            labels |= dict.fromkeys(frontier, seed)
            frontier = {
                other for name in frontier for other in neighbours[name] & cores
            } - labels.keys()
    for name, coords in points.items():
        cluster_id = min(
            (labels[core] for core in (neighbours[name] | {name}) & cores), default=None
        )
        role = "core" if name in cores else "noise" if cluster_id is None else "border"
        yield name, *coords, role, cluster_id


def test_hotspots_match_reference_on_edge_case_dataset(spark, awkward_dir):
    order_by = "signal DESC, ts_sec, capture_id, seq"
    samples = query_rows(
        awkward_dir,
        f"SELECT * FROM samples WHERE {KNOWN_SENDER_FILTER} ORDER BY {order_by}",
    )
    points = {
        mac: (rows[0]["lat"], rows[0]["lon"])
        for mac, rows in group_by(samples, "sourcemac").items()
    }
    assert_same_rows(transmitter_hotspots.run(spark, awkward_dir), dbscan(points))


def test_hotspots_locate_transmitter_at_earliest_strongest_sample(make):
    packets = [
        sample(mac, -50, 30, 30 + 10 * n * DEGREES_PER_METRE)
        for n, mac in enumerate("DCBA")
    ]
    packets += [
        sample("A", -51, 6, 6),
        sample("A", -50, 6, 6, ts_sec=2**40),
        *non_sample_packets("A"),
    ]
    packets += [
        sample("a", -60, 30, 30 + 62 * DEGREES_PER_METRE),
        sample("far", -60, 6, 6),
    ]
    packets += [sample("00:00:00:00:00:00", -1, 30, 30)]
    hotspots_df = transmitter_hotspots.transmitter_hotspots(
        make.packets(packets * 2)
    ).drop("lat", "lon")
    core_rows = [(mac, "core", "A") for mac in "ABCD"]
    assert_same_rows(
        hotspots_df, [*core_rows, ("a", "border", "A"), ("far", "noise", None)]
    )


@pytest.mark.parametrize("few_places", [3, 16])
def test_clustering_handles_dense_points_antimeridian_and_pole(spark, few_places):
    rng = random.Random(9)
    locations = [
        (0.0, 179.9999),
        (0.0, -179.9999),
        (0.0, 180.0),
        (0.0, 180.0),
        (5.0, 5.0),
    ]
    locations += [
        (90 - 12 * DEGREES_PER_METRE, float(lon)) for lon in (0, 90, 180, -90)
    ]
    east_m = 0
    for gap_m in (31, 33, 34, 35, 36, 37, 38, 34.5, 35.5, 60):
        east_m += gap_m
        for angle in (rng.uniform(0, math.tau) for _ in range(40)):
            locations.append(
                (
                    3 * math.sin(angle) * DEGREES_PER_METRE,
                    (east_m + 3 * math.cos(angle)) * DEGREES_PER_METRE,
                )
            )
    locations += [
        (
            rng.uniform(25, 150) * DEGREES_PER_METRE,
            rng.uniform(0, 500) * DEGREES_PER_METRE,
        )
        for _ in range(50)
    ]
    points = {f"{rng.random():.8f}": coords for coords in locations}
    points_df = spark.createDataFrame(
        [(name, *coords) for name, coords in points.items()],
        "name string, lat double, lon double",
    )
    clusters_df = assign_density_clusters(points_df, 30, 3, few_places)
    assert_same_rows(
        clusters_df.select("name", "lat", "lon", "role", "cluster"), dbscan(points)
    )


def assert_fits_are_local_optima(fits: list, data_dir: str) -> None:
    def compute_power_and_rmse(
        samples: list[dict], lat: float, lon: float
    ) -> tuple[float, float]:
        powers = [
            s["signal"]
            + 12.5
            * math.log10(
                distance_m(s["lat"], s["lon"], lat, lon) ** 2 + s["alt"] ** 2 + 1
            )
            for s in samples
        ]
        return fmean(powers), pstdev(powers)

    valid_samples = query_rows(
        data_dir,
        f"SELECT * FROM site_samples WHERE {KNOWN_SENDER_FILTER} AND abs(alt) <= 10000",
    )
    groups = group_by(valid_samples, "site_id", "sourcemac")
    eligible_keys = [
        key
        for key, samples in groups.items()
        if len(group_by(samples, "cell_y", "cell_x")) >= 10
    ]
    assert sorted((fit.site_id, fit.sourcemac) for fit in fits) == sorted(eligible_keys)
    for fit in fits:
        samples = groups[fit.site_id, fit.sourcemac]
        assert fit.samples == len(samples)
        assert (fit.power, fit.rmse) == pytest.approx(
            compute_power_and_rmse(samples, fit.lat, fit.lon), abs=1e-6
        )
        weights = [10 ** (s["signal"] / 10) for s in samples]
        lat_step, lon_step = 5 * DEGREES_PER_METRE, 5 * DEGREES_PER_METRE / math.cos(
            math.radians(fit.lat)
        )
        candidates = [
            [fmean([s[column] for s in samples], weights) for column in ("lat", "lon")]
        ]
        candidates += [
            (fit.lat + dy, fit.lon + dx)
            for dy, dx in [(lat_step, 0), (-lat_step, 0), (0, lon_step), (0, -lon_step)]
        ]
        assert all(
            fit.rmse <= compute_power_and_rmse(samples, *candidate)[1] + 0.002
            for candidate in candidates
        )


def test_multilateration_finds_local_optima_on_edge_case_dataset(spark, awkward_dir):
    fits_df = transmitter_multilateration(
        *read_tables(spark, awkward_dir, "packets", "captures")
    )
    assert_fits_are_local_optima(fits_df.collect(), awkward_dir)


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 150])
def test_multilateration_locates_transmitters_outside_surveyed_area(
    spark, tmp_path, task_rows
):
    rng = random.Random(10)
    true_locations = {"AA": (50 + 130 * DEGREES_PER_METRE, 8.0), "BB": (50.0, 8.0005)}
    packets = non_sample_packets("AA") + [sample("rare", -50, 50, 8, alt=1.0)] * 20
    for mac in ["AA", "AA", "BB"] * 100:
        lat = 50 + rng.uniform(-100, 100) * DEGREES_PER_METRE
        lon = 8 + rng.uniform(-150, 150) * DEGREES_PER_METRE
        signal = -20 - 12.5 * math.log10(
            distance_m(lat, lon, *true_locations[mac]) ** 2 + 901
        )
        packets.append(sample(mac, round(signal), lat, lon, alt=30.0))
    data_dir = write_tables(tmp_path, packets=packets, captures=[capture()])
    tables = read_tables(spark, data_dir, "packets", "captures")
    with equi_joins_only(spark):
        fits = transmitter_multilateration(*tables, task_rows=task_rows).collect()
    assert_fits_are_local_optima(fits, data_dir)
    assert all(
        distance_m(fit.lat, fit.lon, *true_locations[fit.sourcemac]) < 4 for fit in fits
    )
