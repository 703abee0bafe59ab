import math
import random
from statistics import fmean

import pytest

from skysweep.operators.groups import TASK_ROWS
from skysweep.plans.flights.close_approaches import close_approaches
from skysweep.plans.flights.flight_phases import flight_phases
from skysweep.plans.flights.track_fusion import track_fusion
from skysweep.plans.flights.track_simplification import track_simplification
from skysweep.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.naive import distance_m, group_by, query_rows
from tests.support.plans import equi_joins_only, recorded_plans
from tests.support.rows import heartbeat, position

UNITS_PER_METRE = 1e7 / 111_195


def douglas_peucker(points: list[complex], start: int, end: int) -> set[int]:
    def distance_to_segment(point: complex) -> float:
        segment = points[end] - points[start]
        offset = point - points[start]
        fraction = min(max((offset / segment).real, 0), 1) if segment else 0
        return abs(offset - fraction * segment)

    farthest = max(range(start, end + 1), key=lambda n: distance_to_segment(points[n]))
    if distance_to_segment(points[farthest]) <= 2:
        return {start, end}
    return douglas_peucker(points, start, farthest) | douglas_peucker(
        points, farthest, end
    )


def reference_simplified_fixes(data_dir: str):
    fixes = query_rows(
        data_dir,
        "SELECT capture_id, seq, flight_no, lat, lon FROM flight_fixes ORDER BY seq",
    )
    for flight in group_by(fixes, "capture_id", "flight_no").values():
        lon_scale = math.cos(math.radians(flight[0]["lat"]))
        points = [
            111_195 * complex(fix["lon"] * lon_scale, fix["lat"]) for fix in flight
        ]
        yield from (
            flight[n].values() for n in douglas_peucker(points, 0, len(points) - 1)
        )


def test_simplification_matches_reference(spark, awkward_dir):
    simplified = track_simplification(read_table(spark, awkward_dir, "telemetry"))
    assert_same_rows(simplified, reference_simplified_fixes(awkward_dir))


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 60])
def test_simplification_is_independent_of_task_size(spark, tmp_path, task_rows):
    rng = random.Random(11)
    messages = [position(lat=5), heartbeat()]
    loop = [
        (4000 * math.sin(n * math.tau / 200), 9000 * math.sin(n * math.pi / 200))
        for n in range(1, 200)
    ]
    loop = [
        (0, 0),
        *((y + rng.gauss(0, 70), x + rng.gauss(0, 70)) for y, x in loop),
        (0, 0),
    ]
    straight = [(100 * n, rng.randrange(50)) for n in range(100)]
    for start_ms, track in [(0, loop), (70_000, straight), (140_000, [(1, 1)])]:
        messages += [
            position(start_ms, lat=10**8 + round(y), lon=round(x)) for y, x in track
        ]
    messages += [position(lat=0, lon=0), position(hdg=None), *messages[::7]]
    data_dir = write_tables(tmp_path, telemetry=messages)
    with equi_joins_only(spark):
        simplified = track_simplification(
            read_table(spark, data_dir, "telemetry"), task_rows=task_rows
        )
        assert_same_rows(simplified, reference_simplified_fixes(data_dir))


def test_simplification_passes_scale_with_chunks_not_laps(spark, tmp_path):
    lap = [
        (0, 0),
        (31, 4000),
        (-57, 9000),
        (2500, 8800),
        (5100, 9300),
        (4700, 300),
        (2400, 45),
    ]
    messages = [heartbeat(), *(position(lat=10**8 + y, lon=x) for y, x in lap * 150)]
    data_dir = write_tables(tmp_path, telemetry=messages)
    with recorded_plans(spark) as plans:
        simplified = track_simplification(
            read_table(spark, data_dir, "telemetry"), task_rows=300
        )
    assert len(plans) <= 8
    assert_same_rows(simplified, reference_simplified_fixes(data_dir))


class TestFusion:
    GLITCHES = (0, 150, 151, 700)
    OUTAGE = range(400, 420)

    @staticmethod
    def true_place(recv_ms: int) -> tuple[float, float]:
        """Return the true position on a 100 m radius circle flown at 5 m/s across the date line."""
        angle = recv_ms / 20_000
        return (
            100 * math.sin(angle) / 111_195,
            (100 * math.cos(angle) / 111_195) % 360 - 180,
        )

    @pytest.fixture
    def telemetry(self, make):
        rng = random.Random(12)
        messages = [
            heartbeat(),
            heartbeat(capture_id="one fix"),
            position(capture_id="one fix"),
        ]
        for n in (n for n in range(1000) if n not in self.OUTAGE):
            lat, lon = (
                d * 1e7 + rng.gauss(0, UNITS_PER_METRE)
                for d in self.true_place(500 * n)
            )
            messages.append(
                position(
                    500 * n,
                    lat=round(lat) + 900_000 * (n in self.GLITCHES),
                    lon=max(min(round(lon), 18 * 10**8), -18 * 10**8),
                    vx=(
                        32767
                        if n == 300
                        else round(500 * math.cos(n / 40) + rng.gauss(0, 20))
                    ),
                    vy=round(-500 * math.sin(n / 40) + rng.gauss(0, 20)),
                )
            )
        return make.telemetry(
            [*messages, *messages[::9], position(lat=0, lon=0), position(vx=None)]
        )

    def test_fused_track_is_more_accurate_than_raw_fixes(self, telemetry):
        points = [
            row.asDict()
            for row in track_fusion(telemetry).where("capture_id = 'run'").collect()
        ]
        for point in points:
            point["error"] = distance_m(
                point["lat"], point["lon"], *self.true_place(point["recv_ms"])
            )
        by_source = group_by(points, "source")
        assert sorted(p["recv_ms"] // 500 for p in by_source["glitch"]) == list(
            self.GLITCHES
        )
        assert len(by_source["bridged"]) == len(self.OUTAGE) // 2
        assert fmean(p["error"] for p in by_source["fix"]) < 0.5
        assert all(p["error"] < 5 * p["uncertainty_m"] for p in points)
        assert max(p["uncertainty_m"] for p in by_source["bridged"]) > 3

    def test_result_is_independent_of_chunk_size(self, telemetry):
        unchunked, chunked = (track_fusion(telemetry, size) for size in (10_000, 130))
        assert_same_rows(chunked, unchunked.collect())


def test_smoothed_speed_of_exactly_one_is_cruising(make):
    messages = [
        heartbeat(),
        position(0, vx=400),
        position(1),
        position(60_002),
        position(relative_alt=1999),
    ]
    phases = flight_phases(make.telemetry(messages)).orderBy("first_seq")
    assert [row.phase for row in phases.collect()] == [
        "cruise",
        "hover",
        "hover",
        "ground",
    ]


def test_detects_close_approach_across_date_line(make):
    rigs = {
        "east": (1_799_999_000, 9000),
        "west": (-1_799_999_000, 24_000),
        "high": (18 * 10**8, 39_001),
    }
    messages = [heartbeat(capture_id=name) for name in rigs]
    messages += [
        position(capture_id=n, lat=0, lon=lon, relative_alt=alt)
        for n, (lon, alt) in rigs.items()
    ]
    pairs = close_approaches(make.telemetry(messages)).select(
        "capture_a", "capture_b", "seconds"
    )
    assert_same_rows(pairs, [("east", "west", 1)])
