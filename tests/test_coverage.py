from pathlib import Path

from skysweep.plans.coverage import coverage_tile_pyramid
from skysweep.plans.coverage.coverage_holes import coverage_holes
from skysweep.plans.coverage.survey_completeness import survey_completeness
from skysweep.plans.spectrum.signal_fades import signal_fades
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    access_point,
    capture,
    sample_in_cell,
    packet,
    site,
    non_sample_packets,
)


def test_coverage_hole_can_span_multiple_tiles(make):
    corridor = [
        sample_in_cell("OWN", -67 if x == 700 else -68, 3, x) for x in range(-9000, 900)
    ]
    diagonal_sample = sample_in_cell("stranger", -30, 4, 900)
    holes = coverage_holes(
        make.packets([*corridor, diagonal_sample, *non_sample_packets("OWN")]),
        make.captures([capture()]),
        make.access_points([access_point("own")]),
    )
    hole_sizes = holes.groupBy("hole_y", "hole_x", "hole_cells").count()
    assert_same_rows(
        hole_sizes, [(3, -9000, 9700, 9700), (3, 701, 199, 199), (4, 900, 1, 1)]
    )


def test_unsurveyed_cells_are_listed(spark, make, out_dir):
    strip_boundary = [
        (y / 4000, x / 4000)
        for y, x in [(0.6, 0.5), (0.6, 3.5), (1.4, 3.5), (1.4, 0.5)]
    ]
    sub_cell_boundary = [(0.0001, 0.0001), (0.0001, 0.0002), (0.0002, 0.0001)]
    samples = [
        sample_in_cell("AA", -50, 1, x, capture_id=c)
        for c, x in [("a", 1), ("b", 1), ("b", 2)]
    ]
    result = survey_completeness(
        make.sites(
            [site(1, strip_boundary), site(2, sub_cell_boundary), site(3, None)]
        ),
        make.captures([capture("a"), capture("b")]),
        make.packets(samples),
        out_dir,
    )
    assert_same_rows(result, [(1, 3, 2, 1, 2 / 3), (2, 0, 0, 0, None)])
    assert_same_rows(spark.read.parquet(f"{out_dir}/unsurveyed_cells"), [(1, 1, 3)])


def test_tiles_are_partitioned_by_zoom_level(spark, tiny_dir, out_dir):
    tiles = coverage_tile_pyramid.run(spark, tiny_dir, out_dir)
    assert len(list(Path(out_dir, "tiles").glob("zoom=*"))) == 21
    [root_tile] = spark.read.parquet(f"{out_dir}/tiles/zoom=0").collect()
    assert {total for _, total in tiles.groupBy("zoom").sum("samples").collect()} == {
        root_tile.samples
    }


def test_fade_baseline_window_crosses_hour_boundary(make):
    peaks = {3589: -90, 3597: -50, 3598: -53, 3599: -40, 3600: -60, 3601: -61}
    fades = signal_fades(
        make.packets([packet(signal=s, ts_sec=t) for t, s in peaks.items()])
    )
    assert_same_rows(fades.select("ts_sec", "baseline", "history"), [(3600, -50.0, 3)])
