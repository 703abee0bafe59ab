import itertools
import random
from collections import Counter

import pytest

from skysweep.plans.sketches import (
    distinct_transmitters_approx,
    heavy_transmitters_approx,
)
from skysweep.plans.sketches.similar_captures_approx import (
    MACS_PER_SHARD,
    find_similar_captures,
)
from skysweep.sources.tables import read_table
from tests.support.datasets import write_tables
from tests.support.naive import group_by, query_rows
from tests.support.rows import NEW_YEAR_EPOCH_SEC, capture, packet


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a dataset with a few heavy hitters and far more one-off MACs than the sketches hold."""
    packets = [
        packet(f"m{n}", capture_id="ab"[n % 2], ts_sec=NEW_YEAR_EPOCH_SEC - n % 3)
        for n in range(60_000)
    ]
    packets += [
        packet(f"steady{n}", capture_id="a")
        for n in range(40, 200, 5)
        for _ in range(n)
    ]
    packets += [
        packet(None),
        packet("", capture_id="a", frequency=None),
        packet(capture_id="no site"),
    ]
    random.Random(14).shuffle(packets)
    captures = [capture("a", 1), capture("b", 2), capture("no site", None)]
    return write_tables(
        tmp_path_factory.mktemp("crowd"), packets=packets, captures=captures
    )


@pytest.fixture(params=["awkward_dir", "crowd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_at_every_cube_level(
    spark, any_dir, out_dir
):
    exact_counts = query_rows(
        any_dir,
        """SELECT site_id, strftime(epoch_ms(ts_sec * 1000), '%Y-%m') AS month,
                  count(*) AS packets, count(DISTINCT sourcemac) AS macs
           FROM valid_packets JOIN captures USING (capture_id)
           WHERE site_id IS NOT NULL GROUP BY CUBE (site_id, month)""",
    )
    distinct_transmitters_approx.run(spark, any_dir, out_dir)
    estimates_df = distinct_transmitters_approx.estimate_distinct_counts(
        spark.read.parquet(f"{out_dir}/sketches")
    )
    assert {row[:2]: row[2:] for row in estimates_df.collect()} == {
        (row["site_id"], row["month"]): (
            row["packets"],
            pytest.approx(row["macs"], rel=0.03),
        )
        for row in exact_counts
    }


def test_reports_all_heavy_hitters_and_excludes_infrequent_transmitters(spark, any_dir):
    packets = query_rows(
        any_dir, "SELECT band, sourcemac FROM valid_packets WHERE band IS NOT NULL"
    )
    band_totals = Counter(r["band"] for r in packets)
    counts = Counter(tuple(r.values()) for r in packets)
    heavy_hitters = heavy_transmitters_approx.run(spark, any_dir).collect()
    assert {key for key, n in counts.items() if n >= 0.002 * band_totals[key[0]]} <= {
        r[:2] for r in heavy_hitters
    }
    for band, mac, estimate, band_packets in heavy_hitters:
        assert band_packets == band_totals[band]
        assert (
            abs(estimate - counts[band, mac])
            <= 0.001 * band_packets
            <= counts[band, mac]
        )


def assert_high_pair_recall(result_rows: list, data_dir: str) -> None:
    packets = query_rows(
        data_dir, "SELECT * FROM valid_packets WHERE sourcemac <> '00:00:00:00:00:00'"
    )
    mac_sets = {
        capture_id: set(group_by(rows, "sourcemac"))
        for capture_id, rows in group_by(packets, "capture_id").items()
    }
    pairs = {
        (
            a,
            b,
            len(mac_sets[a] & mac_sets[b]),
            len(mac_sets[a] & mac_sets[b]) / len(mac_sets[a] | mac_sets[b]),
        )
        for a, b in itertools.combinations(sorted(mac_sets), 2)
    }
    expected = {pair for pair in pairs if pair[3] >= 0.5}
    actual = set(map(tuple, result_rows))
    assert {pair for pair in expected if pair[3] == 1} <= actual <= expected
    assert len(result_rows) == len(actual) >= 0.99 * len(expected) > 0


def test_similar_captures_recall_on_edge_case_dataset(spark, awkward_dir):
    result_rows = find_similar_captures(
        read_table(spark, awkward_dir, "packets")
    ).collect()
    assert_high_pair_recall(result_rows, awkward_dir)


@pytest.mark.parametrize("shard_macs", [MACS_PER_SHARD, 4])
def test_similar_captures_recall_across_capture_sizes(spark, tmp_path, shard_macs):
    rng = random.Random(15)
    packets = [
        packet("00:00:00:00:00:00", capture_id=capture_id)
        for capture_id in ("empty", "also empty")
    ]
    for n in range(80):
        macs = [m for m in range(1 + n // 2) if m == 0 or rng.random() < 0.85]
        packets += [packet(f"m{m}", capture_id=f"c{n}") for m in macs * 2]
    data_dir = write_tables(tmp_path, packets=packets)
    pairs_df = find_similar_captures(
        read_table(spark, data_dir, "packets"), shard_macs=shard_macs
    )
    assert_high_pair_recall(pairs_df.collect(), data_dir)
