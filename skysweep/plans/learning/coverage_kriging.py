"""Estimate each site's coverage and its uncertainty, to choose where to fly next.

A cell's coverage is the mean signal of its strongest transmitter. A variogram, which models how
spatial correlation decays with distance, is fitted per site from pairs of measured cells. Simple
kriging then gives a prediction and standard deviation for every cell inside the boundary, using
nearby measured cells and a few more distant landmark cells. Sites with few or no measurements
rely on a fleet-wide prior.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from skysweep.functions.geo import CELLS_PER_DEGREE, METRES_PER_DEGREE
from skysweep.model.packets import CELL_KEYS, filter_known_senders
from skysweep.model.sites import SITE_CELL_KEYS, aggregate_cell_signals
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup
from skysweep.operators.polygons import rasterize_sites
from skysweep.operators.proximity import explode_to_nearby_cells
from skysweep.sinks.tables import write_table
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path

# Every measured cell within this radius is used. Beyond it, lags are sampled at increasing steps in
# four directions, and one landmark cell is sampled per patch at each patch size.
_NEIGHBOUR_RADIUS_CELLS = 3
_LONG_LAGS = [
    [step * dy, step * dx]
    for step in (4, 6, 8, 11, 16, 23, 32, 45, 64, 90, 128, 181, 256)
    for dy, dx in ((0, 1), (1, 0), (1, 1), (1, -1))
]
_PATCH_SIZES_CELLS = [7, 21, 63]
_CELL_SIZE_M = METRES_PER_DEGREE / CELLS_PER_DEGREE
_LAG_BINS_PER_OCTAVE = 8
# Search grid for the exponential variogram; the sill is then fitted by least squares.
_CANDIDATE_RANGES_M = [20 * 2 ** (step / 3) for step in range(28)]
_NUGGET_RATIOS = [0.05, 0.15, 0.3, 0.5, 0.8]
# Weight of the fleet-wide prior at each lag of a site, as a pseudo-count of cell pairs.
_FLEET_PRIOR_PAIRS = 5
_MIN_SILL = 1.0
_CELLS_PER_SOLVE = 512
_MAP_SCHEMA = (
    "site_id long, cell_y long, cell_x long, measured_dbm double, predicted_dbm double, "
    "uncertainty_db double"
)


def coverage_kriging(
    packets: DataFrame,
    captures: DataFrame,
    sites: DataFrame,
    out_dir: str,
    num_waypoints: int = 10,
) -> DataFrame:
    """Write the ``variograms``, ``map`` and ``waypoints`` (well-spaced, high-uncertainty cells) tables."""
    measured_cells = materialize(
        aggregate_cell_signals(filter_known_senders(packets), captures)
        .groupBy(*SITE_CELL_KEYS)
        .agg(F.max("mean_dbm").alias("dbm"))
    )
    neighbours = explode_to_nearby_cells(
        measured_cells, ["site_id"], _NEIGHBOUR_RADIUS_CELLS
    )
    variograms = write_table(
        _fit_variograms(measured_cells, neighbours, sites), out_dir, "variograms"
    )
    neighbourhoods = neighbours.groupBy(*SITE_CELL_KEYS).agg(
        collect_list(struct("dy", "dx", "dbm")).alias("neighbours"),
        expr("max(dbm) FILTER (WHERE dy = 0 AND dx = 0)").alias("measured_dbm"),
    )
    cells = lookup(
        _with_patch_samples(rasterize_sites(sites), measured_cells),
        variograms,
        ["site_id"],
    )
    cells = cells.join(neighbourhoods, list(SITE_CELL_KEYS), "left").withColumn(
        "neighbours", array_union(coalesce("neighbours", "landmarks"), "landmarks")
    )
    predictions = repartition_across_cluster(
        cells.drop("landmarks"), *SITE_CELL_KEYS
    ).mapInArrow(_krige_batches, _MAP_SCHEMA)
    coverage_map = write_table(predictions, out_dir, "map")
    write_table(
        _select_waypoints(coverage_map, variograms, num_waypoints), out_dir, "waypoints"
    )
    return coverage_map


def _with_patch_samples(cells: DataFrame, measured_cells: DataFrame) -> DataFrame:
    """Add ``landmarks``: one measured cell sampled from each surrounding patch, at every patch size."""
    patch_keys = ("site_id", "size", *CELL_KEYS)

    def assign_patches(df: DataFrame) -> DataFrame:
        with_size = df.withColumn("size", explode(lit(_PATCH_SIZES_CELLS)))
        patch_coords = {axis: floor(col(axis) / col("size")) for axis in CELL_KEYS}
        return with_size.withColumns(
            {"y": col("cell_y"), "x": col("cell_x")} | patch_coords
        )

    landmark = min_by(struct("y", "x", "dbm"), xxhash64("y", "x")).alias("landmark")
    patch_samples = assign_patches(measured_cells).groupBy(*patch_keys).agg(landmark)
    nearby_samples = explode_to_nearby_cells(
        patch_samples, ["site_id", "size"], 1
    ).groupBy(*patch_keys)
    nearby_samples = nearby_samples.agg(collect_list("landmark").alias("seen"))
    offsets = expr(
        "transform(seen, at -> struct(y - at.y AS dy, x - at.x AS dx, at.dbm AS dbm))"
    )
    return (
        lookup(assign_patches(cells), nearby_samples, patch_keys, "left")
        .groupBy("site_id", col("y").alias("cell_y"), col("x").alias("cell_x"))
        .agg(flatten(collect_list(offsets)).alias("landmarks"))
    )


def _select_waypoints(
    coverage_map: DataFrame, variograms: DataFrame, num_waypoints: int
) -> DataFrame:
    """Greedily select each site's most uncertain cells a minimum spacing apart, ranked by ``priority``.

    The spacing is the variogram range, within which measurements are correlated. It is reduced on
    sites that would otherwise be too small to fit ``num_waypoints`` waypoints.
    """
    spacing_expr = f"greatest(2, floor(least(range_m / {_CELL_SIZE_M}D, sqrt(count / {num_waypoints}) / 2)))"
    site_stats = coverage_map.groupBy("site_id").count().join(variograms, "site_id")
    patch_coords = (floor(col(axis) / col("spacing")) for axis in CELL_KEYS)
    uncertainty_desc = struct(
        (-col("uncertainty_db")).alias("order"), *CELL_KEYS, "uncertainty_db"
    )
    # Each waypoint excludes the top cells of at most nine patches, which bounds the candidates needed.
    candidates = (
        lookup(
            coverage_map,
            site_stats.selectExpr("site_id", f"{spacing_expr} AS spacing"),
            ["site_id"],
        )
        .groupBy("site_id", "spacing", *patch_coords)
        .agg(F.min(uncertainty_desc).alias("cell"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("site_id").orderBy("cell"))
        )
        .where(col("rank") <= 9 * num_waypoints)
        .groupBy("site_id", "spacing")
        .agg(sort_array(collect_list("cell")).alias("cells"))
    )
    selection_expr = """aggregate(cells, slice(cells, 1, 1), (taken, c) -> if(
        exists(taken, t -> greatest(abs(t.cell_y - c.cell_y), abs(t.cell_x - c.cell_x)) < spacing),
        taken, concat(taken, array(c))))"""
    return candidates.selectExpr(
        "site_id", f"posexplode(slice({selection_expr}, 1, {num_waypoints}))"
    ).selectExpr(
        "site_id",
        "col.cell_y",
        "col.cell_x",
        "col.uncertainty_db",
        "pos + 1 AS priority",
    )


def _fit_variograms(
    measured_cells: DataFrame, neighbours: DataFrame, sites: DataFrame
) -> DataFrame:
    """Fit each site's ``mean_dbm``, ``sill`` (total variance), ``range_m`` and ``noise_share`` (nugget ratio)."""
    distance_expr = (
        f"{_CELL_SIZE_M}D * hypot(dy, dx * cos(radians(cell_y / {CELLS_PER_DEGREE})))"
    )
    lag_bin_expr = f"pow(2, rint(log2(greatest({distance_expr}, 1)) * {_LAG_BINS_PER_OCTAVE}) / {_LAG_BINS_PER_OCTAVE})"
    distant_neighbours = (
        measured_cells.withColumn("lag", explode(lit(_LONG_LAGS)))
        .selectExpr("*", "lag[0] AS dy", "lag[1] AS dx")
        .selectExpr(
            "site_id",
            "cell_y + dy AS cell_y",
            "cell_x + dx AS cell_x",
            "dbm",
            "dy",
            "dx",
        )
    )
    semivariances = materialize(
        neighbours.where("dy > 0 OR dy = 0 AND dx > 0")
        .unionByName(distant_neighbours)
        .join(measured_cells.withColumnRenamed("dbm", "other"), list(SITE_CELL_KEYS))
        .groupBy("site_id", expr(lag_bin_expr).alias("lag_m"))
        .agg(
            F.count("*").alias("pairs"),
            expr("avg(pow(dbm - other, 2)) / 2").alias("gamma"),
        )
    )
    # Safe to collect: one row per lag bin from 1 m to the longest lag, about a hundred at most.
    fleet_semivariances = (
        semivariances.groupBy("lag_m")
        .agg(expr("sum(pairs * gamma) / sum(pairs)"))
        .collect()
    )
    fleet_mean = measured_cells.agg(avg("dbm")).first()[0]
    prior = (
        expr(
            f"struct({lag_m}D AS lag_m, {_FLEET_PRIOR_PAIRS}L AS pairs, {gamma}D AS gamma)"
        )
        for lag_m, gamma in fleet_semivariances or [(_CELL_SIZE_M, _MIN_SILL)]
    )
    unit_variogram_expr = (
        "noise_share + (1 - noise_share) * (1 - exp(-lag_m / range_m))"
    )
    best_fits = (
        semivariances.unionByName(sites.select("site_id", inline(array(*prior))))
        .withColumn("range_m", explode(lit(_CANDIDATE_RANGES_M)))
        .withColumn("noise_share", explode(lit(_NUGGET_RATIOS)))
        .withColumn("rise", expr(unit_variogram_expr))
        .groupBy("site_id", "range_m", "noise_share")
        .agg(
            expr("sum(pairs * gamma * rise) AS along"),
            expr("sum(pairs * rise * rise) AS norm"),
        )
        .withColumn("sill", expr(f"greatest(along / norm, {_MIN_SILL})"))
        .groupBy("site_id")
        .agg(
            expr(
                "max(struct(along * along / norm, sill, range_m, noise_share)) AS best"
            )
        )
    )
    site_means = measured_cells.groupBy("site_id").agg(avg("dbm").alias("mean_dbm"))
    return (
        best_fits.join(site_means, "site_id", "left")
        .withColumn("mean_dbm", coalesce("mean_dbm", lit(fleet_mean)))
        .select("site_id", "mean_dbm", "best.sill", "best.range_m", "best.noise_share")
        .dropna()
    )


def _krige_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Krige each batch, grouping cells by neighbour count to vectorize the linear solves."""
    for batch in batches:
        neighbour_counts = batch["neighbours"].value_lengths().fill_null(0).to_numpy()
        for count in np.unique(neighbour_counts):
            group = batch.filter(neighbour_counts == count)
            for start in range(0, len(group), _CELLS_PER_SOLVE):
                yield _solve_kriging_systems(
                    group.slice(start, _CELLS_PER_SOLVE), count
                )


def _solve_kriging_systems(
    cells: pa.RecordBatch, num_neighbours: int
) -> pa.RecordBatch:
    mean, sill, range_m, nugget_ratio, cell_y = (
        cells[name].to_numpy()[:, None]
        for name in ("mean_dbm", "sill", "range_m", "noise_share", "cell_y")
    )
    dy, dx, dbm = (
        values.to_numpy().reshape(len(cells), num_neighbours)
        for values in cells["neighbours"].flatten().flatten()
    )
    offsets = (
        (dy + 1j * dx * np.cos(np.radians(cell_y / CELLS_PER_DEGREE)))
        * _CELL_SIZE_M
        / range_m
    )
    target_corr = (1 - nugget_ratio) * np.exp(-np.abs(offsets))
    neighbour_corr = (1 - nugget_ratio[..., None]) * np.exp(
        -np.abs(offsets[:, :, None] - offsets[:, None, :])
    )
    neighbour_corr += nugget_ratio[..., None] * np.eye(num_neighbours)
    weights = np.linalg.solve(neighbour_corr, target_corr[..., None])[..., 0]
    predicted = mean + (weights * (dbm - mean)).sum(axis=1, keepdims=True)
    variance = sill * (
        1 - nugget_ratio - (weights * target_corr).sum(axis=1, keepdims=True)
    )
    return (
        cells.select([*SITE_CELL_KEYS, "measured_dbm"])
        .append_column("predicted_dbm", pa.array(predicted.ravel()))
        .append_column("uncertainty_db", pa.array(np.sqrt(variance).ravel()))
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir, "packets", "captures", "sites")
    return coverage_kriging(*tables, out_dir or new_scratch_path(spark, "kriging"))
