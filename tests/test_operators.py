import itertools
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from skysweep.operators import ordered, quantiles
from skysweep.operators.components import connected_components
from skysweep.operators.joins import lookup, salted_join
from skysweep.operators.polygons import (
    rasterize_sites,
    join_containing_sites,
    with_inside,
)
from skysweep.operators.smoothing import add_moving_average
from skysweep.operators.spells import sessionize
from tests.support.compare import assert_same_rows
from tests.support.plans import executed_plan, planned, settings
from tests.support.rows import site


def sparse_block_id(row_index: int, block_rows: int) -> int:
    """Return a block ID, spaced so that each region contains only three or four blocks."""
    return row_index // block_rows * 20_000


def test_scan_with_sparse_seq_limits_per_capture_window_to_regions(spark):
    df = spark.range(20_000).selectExpr(
        "'run' || id div 99999 AS capture_id", "id << 20 AS seq"
    )
    df = df.withColumn("block", ordered.seq_block())
    numbered_df = ordered.scan(
        df, ["capture_id"], ["seq"], number=ordered.running_count()
    )
    assert numbered_df.where("number - 1 != seq >> 20").isEmpty()
    capture_window_pattern = r"windowspecdefinition\(capture_id#\d+, (\w+)#\w+ ASC"
    order_columns = re.findall(capture_window_pattern, planned(numbered_df))
    assert order_columns == ["_region"]


@pytest.mark.parametrize(
    "block_rows, order", [(1, "n"), (7, "n"), (1000, "n"), (2, "seq")]
)
def test_scan_is_independent_of_block_size(spark, block_rows, order):
    rng = random.Random(1)
    series = {
        key: [rng.choice([None, None, rng.randrange(50)]) for _ in range(60)]
        for key in "ab"
    }
    series["silent"] = [None] * 5
    rows = [
        (key, n, sparse_block_id(n, block_rows), v)
        for key, values in series.items()
        for n, v in enumerate(values)
    ]
    result_df = ordered.scan(
        spark.createDataFrame(rows, f"key string, {order} long, block long, v long"),
        ["key"],
        [order],
        latest=ordered.last_non_null("v"),
        previous=ordered.previous("v"),
        following=ordered.following("v"),
        earlier_max=ordered.earlier_max("v"),
        earlier_sum=ordered.earlier_sum("v"),
        large=ordered.running_count(col("v") > 25),
        total=ordered.total_count(),
    )

    def build_expected_row(key, n, block, v):
        preceding, up_to_current, following = (
            [x for x in window if x is not None]
            for window in (series[key][:n], series[key][: n + 1], series[key][n + 1 :])
        )
        nearest = [
            (non_null or [None])[0]
            for non_null in (up_to_current[::-1], preceding[::-1], following)
        ]
        counts = sum(x > 25 for x in up_to_current), len(series[key])
        return (
            key,
            block,
            n,
            v,
            *nearest,
            max(preceding, default=None),
            sum(preceding),
            *counts,
        )

    assert_same_rows(result_df, itertools.starmap(build_expected_row, rows))


@pytest.mark.parametrize(
    "block_rows, alpha", [(1, 0.25), (40, 0.25), (40, 0.01), (10_000, 0.9)]
)
def test_moving_average_matches_sequential_ewma(spark, block_rows, alpha):
    rng = random.Random(2)
    values = [rng.choice([0.0, rng.uniform(0, 20)]) for _ in range(500)]
    rows = [
        ("run", sparse_block_id(n, block_rows), n, value)
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows, "capture_id string, block long, seq long, v double"
    )
    averages = itertools.accumulate(
        values, lambda acc, x: alpha * x + (1 - alpha) * acc, initial=0
    )
    result_df = add_moving_average(df, "v", "average", alpha).select("seq", "average")
    assert_same_rows(result_df, enumerate(list(averages)[1:]))


@pytest.mark.parametrize("block_rows", [1, 4, 25, 1000])
def test_sessionize_merges_sessions_across_blocks(spark, block_rows):
    rng = random.Random(3)
    states = [
        state for _ in range(40) for state in rng.choice("ab") * rng.randrange(1, 9)
    ]
    recv_ms = list(
        itertools.accumulate(rng.choices([10, -5, 101], [20, 1, 1], k=len(states)))
    )
    rows = [
        ("run", sparse_block_id(n, block_rows), n, recv_ms[n], s, n % 7)
        for n, s in enumerate(states)
    ]
    df = spark.createDataFrame(
        rows, "id string, block long, seq long, recv_ms long, s string, v long"
    )
    session_starts = [0] + [
        n
        for n in range(1, len(rows))
        if states[n] != states[n - 1] or recv_ms[n] - recv_ms[n - 1] > 100
    ]
    expected = [
        (
            "run",
            states[a],
            a,
            b - 1,
            recv_ms[a],
            recv_ms[b - 1],
            b - a,
            sum(n % 7 for n in range(a, b)),
        )
        for a, b in itertools.pairwise([*session_starts, len(rows)])
    ]
    assert_same_rows(
        sessionize(df, ["id"], "s", {"v": F.sum}, max_gap_ms=100), expected
    )


def test_quantiles_of_histograms(spark):
    groups = {
        "even": [1, 1, 4, 9],
        "odd": [3, 5, 5, 5, 8],
        "one": [7],
        "ten": list(range(10)),
    }
    rows = [(key, v) for key, values in groups.items() for v in [*values, None]]
    histogram_df = (
        spark.createDataFrame(rows, "key string, v long")
        .groupBy("key", "v")
        .agg(count("*").alias("n"))
    )
    grouped = quantiles.rank_histogram(histogram_df, ["key"], "v").groupBy("key")
    assert_same_rows(
        grouped.agg(quantiles.median("v"), quantiles.percentile("v", 90)),
        [
            (k, float(statistics.median(v)), v[(9 * len(v) - 1) // 10])
            for k, v in groups.items()
        ],
    )


def test_salted_join_returns_each_pair_once(spark):
    left = [("hot", n) for n in range(40)] + [("cold", 1), ("alone", 1), (None, 1)]
    right = [("hot", n) for n in range(50)] + [("cold", 2), (None, 2)]
    dfs = spark.createDataFrame(left, "k string, a long"), spark.createDataFrame(
        right, "k string, b long"
    )
    expected = [
        (k, a, b) for k, a in left for right_key, b in right if k and k == right_key
    ]
    assert_same_rows(salted_join(*dfs, ["k"], slice_rows=(16, 8)), expected)


def test_lookup_supports_aqe_skew_join(spark):
    df = spark.range(0, 100_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(F.min("id").alias("least"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup(df, lookup_df, ["key"]).groupBy("key").agg(expr("sum(id - least)"))
        )
        assert "skew=true" in executed_plan(totals_df)


def test_connected_components_merge_chain_across_all_tile_sizes(spark):
    path_cells = [
        (y, x if y % 4 else 19 - x) for y in range(-20, 20, 2) for x in range(20)
    ]
    rng = random.Random(4)
    node_ids = dict(zip(path_cells, rng.sample(range(10_000), len(path_cells))))
    chains_by_graph = {1: [path_cells], 2: [path_cells[:150], path_cells[150:]]}
    edges = [
        (graph, node_ids[src], node_ids[dst], list(src), list(dst))
        for graph, chains in chains_by_graph.items()
        for chain in chains
        for src, dst in itertools.pairwise(chain)
    ]
    edges_df = spark.createDataFrame(
        edges, "g long, src long, dst long, src_at array<long>, dst_at array<long>"
    )
    expected = [
        (graph, node, nodes[0])
        for graph, chains in chains_by_graph.items()
        for nodes in (sorted(map(node_ids.get, chain)) for chain in chains)
        for node in nodes[1:]
    ]
    assert_same_rows(
        connected_components(edges_df, ["g"], tile_bits=(2, 4, 24)), expected
    )


class TestPolygons:
    NOTCHED = [(0, 0), (0, 4), (4, 4), (2, 2), (4, 0)]
    INSIDE = [(1, 1), (0, 0), (0, 2), (2, 2), (3, 3), (2, 1), (4, 4)]
    OUTSIDE = [(3, 2), (4, 2), (-1, 2), (2, -1), (2, 5), (0, -1)]

    @pytest.fixture
    def sites(self, make):
        reversed_closed_ring = [*self.NOTCHED, self.NOTCHED[0]][::-1]
        invalid_polygons = [
            None,
            [(0, 0), (9, 9)],
            [(0, 0), (0, 9), None, (9, 9)],
            [(0, 0), (0, 9), (9, None)],
        ]
        tiny_triangle = [(0.999, 0.999), (0.999, 1.001), (1.001, 1)]
        polygons = [
            self.NOTCHED,
            reversed_closed_ring,
            tiny_triangle,
            *invalid_polygons,
        ]
        return make.sites(
            [site(site_id, polygon) for site_id, polygon in enumerate(polygons)]
        )

    @pytest.fixture
    def points(self, spark):
        rows = [(float(lat), float(lon)) for lat, lon in self.INSIDE + self.OUTSIDE]
        return spark.createDataFrame(rows, "lat double, lon double")

    def test_points_join_to_all_containing_sites(self, points, sites):
        expected = [
            (float(y), float(x), site_id) for y, x in self.INSIDE for site_id in (0, 1)
        ]
        assert_same_rows(
            join_containing_sites(points, sites), [*expected, (1.0, 1.0, 2)]
        )

    def test_inside_is_null_for_invalid_or_missing_boundaries(self, points, sites):
        result_df = with_inside(
            points.withColumn("site_id", explode(lit([0, 3, 4, 5, 6, 99]))), sites
        )
        counts_df = result_df.groupBy("site_id").agg(
            count("inside"), count_if("inside")
        )
        invalid_site_counts = [(site_id, 0, 0) for site_id in (3, 4, 5, 6, 99)]
        assert_same_rows(
            counts_df, [(0, points.count(), len(self.INSIDE)), *invalid_site_counts]
        )

    def test_rasterize_includes_boundary_cells(self, make):
        square = [(y / 4000, x / 4000) for y, x in [(-1, -1), (-1, 2), (1, 2), (1, -1)]]
        expected = itertools.product([1], range(-1, 2), range(-1, 3))
        assert_same_rows(rasterize_sites(make.sites([site(1, square)])), expected)
