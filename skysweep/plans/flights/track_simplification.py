"""Simplify each flight's track for display on a map (Douglas and Peucker, 1973).

The algorithm keeps the point farthest from the line between a segment's endpoints, then processes
the two halves independently. A flight that is too large for one task is split this way until each
segment fits and can be simplified within a task. The farthest point lies on the convex hull, so
splitting needs only the hull of each chunk of fixes, and continues until a split point falls
inside a chunk that was reduced to its hull.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from skysweep.model.telemetry import (
    FLIGHT_KEYS,
    get_fixes_with_duplicates,
    deduplicate_messages,
    usable,
    with_flights,
)
from skysweep.operators.groups import (
    TASK_ROWS,
    find_oversized_groups,
    repartition_across_cluster,
)
from skysweep.operators.joins import lookup
from skysweep.operators.solve import solve_in_tasks
from skysweep.sources.tables import read_table
from skysweep.workspace import materialize

_MAP_METRES_PER_DEGREE = 111_195
_OUTPUT_COLUMNS = ("capture_id", "seq", "flight_no", "lat", "lon")
_SEGMENT_KEYS = (*FLIGHT_KEYS, "stretch")
_SEGMENT_SCHEMA = (
    "a_no long, a_x double, a_y double, b_no long, b_x double, b_y double, bent boolean"
)
# Number of consecutive fixes that share a join key in the range join of points to segments.
_JOINED_FIXES = 1024
# Search directions for convex hull vertices, and the margin for treating a point as interior.
_HULL_ROTATIONS = np.exp(-2j * np.pi * np.arange(32) / 32)
_HULL_MARGIN_M = 1e-6


def track_simplification(
    telemetry: DataFrame, tolerance_m: float = 2, task_rows: int = TASK_ROWS
) -> DataFrame:
    fixes = with_flights(
        deduplicate_messages(
            usable(get_fixes_with_duplicates(telemetry)), "recv_ms", "lat", "lon"
        )
    )
    points = materialize(
        fixes.selectExpr(
            *_OUTPUT_COLUMNS,
            "fix_no",
            f"{_MAP_METRES_PER_DEGREE} * lat AS y",
            f"{_MAP_METRES_PER_DEGREE} * lon * cos(radians(origin.lat)) AS x",
        )
    )
    if find_oversized_groups(points, FLIGHT_KEYS, task_rows).isEmpty():
        return _simplify_segments(points, FLIGHT_KEYS, tolerance_m)
    segments = _split_into_task_segments(points, tolerance_m, task_rows)
    segment_points = _members(points, segments).where(
        "bent OR fix_no IN (a.fix_no, b.fix_no)"
    )
    # Deduplicate the split points, which are kept by both adjacent segments.
    return _simplify_segments(
        segment_points.select(*points.columns, "stretch"), _SEGMENT_KEYS, tolerance_m
    ).distinct()


def _split_into_task_segments(
    points: DataFrame, tolerance_m: float, task_rows: int
) -> DataFrame:
    """Split flights until each segment fits in a task or is within tolerance (not ``bent``).

    ``a`` and ``b`` are the retained fixes at the ends of each segment.
    """
    point = struct("fix_no", "x", "y")
    flights = points.groupBy(*FLIGHT_KEYS).agg(
        F.min(point).alias("a"), F.max(point).alias("b")
    )
    needs_split = expr(f"bent AND b.fix_no - a.fix_no >= {task_rows}")
    endpoint_exprs = (
        f"struct({end}_no AS fix_no, {end}_x AS x, {end}_y AS y) AS {end}"
        for end in "ab"
    )
    columns = [*FLIGHT_KEYS, *endpoint_exprs, "bent"]
    segments = materialize(flights.withColumn("bent", lit(True)))
    while not segments.where(needs_split).isEmpty():
        segment_points = _members(points, segments.where(needs_split)).selectExpr(
            *_SEGMENT_KEYS,
            f"fix_no div {task_rows} AS chunk",
            "fix_no",
            "x",
            "y",
            "a",
            "b",
        )
        schema = (
            segment_points.drop("a", "b").schema.toNullable().add("outlined", "boolean")
        )
        chunks = repartition_across_cluster(
            segment_points, *_SEGMENT_KEYS, "chunk"
        ).groupBy(*_SEGMENT_KEYS, "chunk")
        candidates = chunks.applyInArrow(
            lambda chunk: _select_split_candidates(chunk, task_rows), schema
        )
        subsegments = solve_in_tasks(
            candidates,
            _SEGMENT_KEYS,
            _SEGMENT_SCHEMA,
            lambda c: _split_segment(c, tolerance_m, task_rows),
        )
        segments = materialize(
            segments.where(~needs_split).unionByName(subsegments.selectExpr(*columns))
        )
    return segments


def _members(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign points to segments (``stretch``) with an equi-join on buckets of consecutive fixes."""
    buckets = expr(
        f"explode(sequence(a.fix_no div {_JOINED_FIXES}, b.fix_no div {_JOINED_FIXES}))"
    )
    bucketed_points = points.withColumn("run", expr(f"fix_no div {_JOINED_FIXES}"))
    joined = lookup(
        bucketed_points, segments.withColumn("run", buckets), [*FLIGHT_KEYS, "run"]
    )
    segment_points = joined.where("fix_no BETWEEN a.fix_no AND b.fix_no")
    return segment_points.withColumn("stretch", col("a.fix_no"))


class _Track:
    """Track points in flight order, stored as complex numbers."""

    def __init__(self, points: pa.Table):
        self.places = points["x"].to_numpy() + 1j * points["y"].to_numpy()
        order = np.argsort(self.places, kind="stable")
        is_duplicate = self.places[order[1:]] == self.places[order[:-1]]
        self._last_visit = np.full(len(order), -1)
        self._last_visit[order[1:][is_duplicate]] = order[:-1][is_duplicate]

    def farthest(
        self, start: int, stop: int, a: complex, b: complex
    ) -> tuple[int, float]:
        """Return the index and distance of the point in [start, stop) farthest from segment a-b."""
        # Ties go to the first point, so skip duplicate positions; repeated laps then cost no more than one.
        indices = start + np.flatnonzero(self._last_visit[start:stop] < start)
        offsets = self.places[indices] - a
        dx = (b - a).real
        dy = (b - a).imag
        t = ((offsets.real * dx + offsets.imag * dy) / (dx * dx + dy * dy or 1)).clip(
            0, 1
        )
        distances = np.sqrt((offsets.real - t * dx) ** 2 + (offsets.imag - t * dy) ** 2)
        return indices[distances.argmax()], distances.max()

    def outline(self) -> np.ndarray:
        """Return the first index of every position on the convex hull, and of some near it."""
        indices = np.flatnonzero(self._last_visit < 0)
        positions = self.places[indices] - self.places[0]
        vertices = positions[
            [(positions * rotation).real.argmax() for rotation in _HULL_ROTATIONS]
        ]
        edges = np.roll(vertices, -1) - vertices
        is_interior = np.full(len(indices), edges.any())
        for vertex, edge in zip(vertices[edges != 0], edges[edges != 0]):
            is_interior &= (
                (positions - vertex) * edge.conjugate()
            ).imag > _HULL_MARGIN_M * abs(edge)
        return indices[~is_interior]


def _select_split_candidates(chunk: pa.Table, task_rows: int) -> pa.Table:
    """Return all points of a segment's first or last chunk, or the hull points of any other chunk.

    If the hull exceeds the chunk's share of ``task_rows``, ``outlined`` is false and only the
    chunk's candidate for the first split is returned.
    """
    a, b = (chunk[end][0].as_py() for end in "ab")
    first_chunk, last_chunk = (end["fix_no"] // task_rows for end in (a, b))
    chunk, has_full_hull = chunk.drop_columns(["a", "b"]).sort_by("fix_no"), True
    if first_chunk < chunk["chunk"][0].as_py() < last_chunk:
        track = _Track(chunk)
        indices = track.outline()
        if len(indices) * (last_chunk - first_chunk) > task_rows:
            endpoints = (complex(end["x"], end["y"]) for end in (a, b))
            indices = [track.farthest(0, len(chunk), *endpoints)[0]]
            has_full_hull = False
        chunk = chunk.take(indices)
    return chunk.append_column("outlined", pa.repeat(has_full_hull, len(chunk)))


def _split_segment(
    candidates: pa.Table, tolerance_m: float, task_rows: int
) -> Iterator[tuple]:
    """Split a segment repeatedly while the candidates are guaranteed to contain the farthest point."""
    candidates = candidates.sort_by("fix_no")
    fix_no, chunk, x, y = (
        candidates[name].to_numpy() for name in ("fix_no", "chunk", "x", "y")
    )
    is_safe_endpoint = (
        np.isin(chunk, chunk[[0, -1]]) & candidates["outlined"].to_numpy().all()
    )
    track = _Track(candidates)
    full_span = (0, len(candidates) - 1)
    pending_spans = [full_span]
    while pending_spans:
        a, b = span = pending_spans.pop()
        max_distance = np.inf
        if fix_no[b] - fix_no[a] >= task_rows and (
            span == full_span or is_safe_endpoint[[a, b]].all()
        ):
            split_idx, max_distance = track.farthest(a, b, *track.places[[a, b]])
            if max_distance > tolerance_m:
                pending_spans += [(a, split_idx), (split_idx, b)]
                continue
        yield fix_no[a], x[a], y[a], fix_no[b], x[b], y[b], max_distance > tolerance_m


def _simplify_segments(
    points: DataFrame, segment_keys: Sequence[str], tolerance_m: float
) -> DataFrame:
    groups = repartition_across_cluster(points, *segment_keys).groupBy(*segment_keys)
    simplified = groups.applyInArrow(
        lambda segment: _simplify_segment(segment, tolerance_m), points.schema
    )
    return simplified.select(*_OUTPUT_COLUMNS)


def _simplify_segment(segment: pa.Table, tolerance_m: float) -> pa.Table:
    segment = segment.sort_by("seq")
    track = _Track(segment)
    keep_mask = np.zeros(len(segment), bool)
    keep_mask[[0, -1]] = True
    pending_spans = [(0, len(segment) - 1)]
    while pending_spans:
        a, b = pending_spans.pop()
        if b - a < 2:
            continue
        split_idx, max_distance = track.farthest(a, b, *track.places[[a, b]])
        if max_distance > tolerance_m:
            keep_mask[split_idx] = True
            pending_spans += [(a, split_idx), (split_idx, b)]
    return segment.filter(keep_mask)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_simplification(read_table(spark, data_dir, "telemetry"))
