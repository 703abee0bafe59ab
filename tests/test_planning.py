import random

import pytest

from skysweep.operators.groups import TASK_ROWS
from skysweep.plans.planning.channel_plan import CHANNELS, channel_plan
from skysweep.plans.planning.essential_access_points import essential_access_points
from skysweep.sources.tables import read_tables
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.naive import group_by, query_rows
from tests.support.plans import equi_joins_only
from tests.support.rows import access_point, capture, sample_in_cell, non_sample_packets


@pytest.fixture(scope="module")
def campus_dir(tmp_path_factory):
    """Write a large and a small site with overlapping access points and common data issues."""
    rng = random.Random(13)
    packets = non_sample_packets("M0", "large") + [
        sample_in_cell(mac, -30, 1, 1, capture_id="large") for mac in ("m1", "X")
    ]
    access_points = [access_point(None), access_point("M0"), access_point("spare")]
    for n in range(24):
        site_id, capture_id = (1, "large") if n < 20 else (2, "small")
        access_points.append(access_point(f"m{n}", site_id))
        y, x = rng.randrange(1, 8), rng.randrange(1, 8)
        for _ in range(25):
            cell = y + rng.randrange(4), x + rng.randrange(4)
            khz = rng.choice([2412000.0, 2462000.0, 2437000.0, 5180000.0])
            packets.append(
                sample_in_cell(
                    f"M{n}",
                    rng.randrange(-78, -55),
                    *cell,
                    capture_id=capture_id,
                    frequency=khz,
                )
            )
    captures = [capture("large", 1), capture("small", 2)]
    data_dir = tmp_path_factory.mktemp("campus")
    return write_tables(
        data_dir, packets=packets, captures=captures, access_points=access_points
    )


@pytest.fixture(
    params=[("awkward_dir", TASK_ROWS), ("campus_dir", TASK_ROWS), ("campus_dir", 100)]
)
def case(request):
    """Return a data directory and the row limit for solving a site within a single task."""
    fixture_name, task_rows = request.param
    return request.getfixturevalue(fixture_name), task_rows


def get_covered_cells(data_dir: str, condition: str) -> dict[int, dict[str, set]]:
    registered_sql = (
        "SELECT * FROM site_samples SEMI JOIN register USING (site_id, sourcemac)"
    )
    samples = query_rows(data_dir, f"{registered_sql} WHERE {condition}")
    return {
        site_id: {
            mac: set(group_by(mac_samples, "cell_y", "cell_x"))
            for mac, mac_samples in group_by(site_samples, "sourcemac").items()
        }
        for site_id, site_samples in group_by(samples, "site_id").items()
    }


def test_channel_plan_is_locally_optimal(spark, case):
    data_dir, task_rows = case
    tables = read_tables(spark, data_dir, "packets", "captures", "access_points")
    with equi_joins_only(spark):
        assignments = channel_plan(*tables, task_rows).collect()
    channel_by_ap = {(row.site_id, row.sourcemac): row.channel for row in assignments}
    expected = []
    for site_id, cells in get_covered_cells(
        data_dir, "band = '2.4' AND signal >= -75"
    ).items():
        for mac in cells:
            conflicts = dict.fromkeys(CHANNELS, 0)
            for other_mac in cells.keys() - {mac}:
                conflicts[channel_by_ap[site_id, other_mac]] += len(
                    cells[mac] & cells[other_mac]
                )
            channel = channel_by_ap[site_id, mac]
            assert conflicts[channel] == min(conflicts.values())
            expected.append(
                (site_id, mac, sum(conflicts.values()), channel, conflicts[channel])
            )
    assert_same_rows(assignments, expected)


def test_essential_access_points_match_greedy_set_cover(spark, case):
    data_dir, task_rows = case
    expected = []
    for site_id, cells in get_covered_cells(data_dir, "signal >= -67").items():
        covered_cells, candidates = set(), sorted(cells)
        for rank in range(1, len(cells) + 1):
            gains = [len(cells[mac] - covered_cells) for mac in candidates]
            mac = candidates.pop(gains.index(max(gains)))
            expected.append(
                (
                    site_id,
                    mac,
                    len(cells[mac]),
                    rank if max(gains) else None,
                    max(gains),
                )
            )
            covered_cells |= cells[mac]
    tables = read_tables(spark, data_dir, "packets", "captures", "access_points")
    with equi_joins_only(spark):
        assert_same_rows(essential_access_points(*tables, task_rows), expected)
