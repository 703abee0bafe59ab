"""Assign channels 1, 6 and 11 to registered 2.4 GHz access points to reduce co-channel overlap.

This is a local search: access points switch to their least congested channel until none can
improve. Every switch lowers the site's total conflict, so the search converges. No pairwise join
is needed: an access point's conflict on a channel is the number of other access points on that
channel, summed over its cells.

Access points are optimized in groups that each fit in one task; only very large sites need more
than one group. Where groups share a cell, only one of them may switch channels per iteration,
preferably one that can improve there, so all groups converge in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    floor,
    least,
    lit,
    pmod,
    struct,
)

from skysweep.functions.radio import wifi_band
from skysweep.model.packets import CELL_KEYS
from skysweep.model.sites import INTERFERENCE_DBM, SITE_CELL_KEYS, SITE_MAC_KEYS
from skysweep.operators.components import grid_id
from skysweep.operators.joins import lookup
from skysweep.operators.ordered import earlier_sum, scan
from skysweep.operators.solve import solve_in_tasks, select_uncontested_claimants
from skysweep.plans.planning.footprints import get_covered_cells
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

# The non-overlapping 2.4 GHz channels.
CHANNELS = (1, 6, 11)
# Approximate limit on the total cells covered by a group. Each takes 20 bytes of task memory.
MAX_CELLS_PER_GROUP = 3_000_000

_GROUP_KEYS = ("site_id", "rank")
_CHANNEL_COUNT_COLUMNS = [f"on_{channel}" for channel in CHANNELS]


def channel_plan(
    packets: DataFrame,
    captures: DataFrame,
    access_points: DataFrame,
    max_cells_per_group: int = MAX_CELLS_PER_GROUP,
) -> DataFrame:
    in_band_packets = packets.where(wifi_band("frequency") == "2.4")
    coverage = materialize(
        get_covered_cells(in_band_packets, captures, access_points, INTERFERENCE_DBM)
    )
    initial_channel = lit(list(CHANNELS))[pmod(F.hash("sourcemac"), len(CHANNELS))]
    assignments = lookup(
        coverage, _assign_groups(coverage, max_cells_per_group), SITE_MAC_KEYS
    ).withColumn("channel", initial_channel)
    while True:
        channel_counts = assignments.groupBy(*SITE_CELL_KEYS).agg(
            *(expr(f"int(count_if(channel = {c})) AS on_{c}") for c in CHANNELS)
        )
        assignments = materialize(lookup(assignments, channel_counts, SITE_CELL_KEYS))
        scores = materialize(_score_conflicts(assignments))
        if scores.where("would_gain").isEmpty():
            return scores.select(*SITE_MAC_KEYS, "total_overlap", "channel", "conflict")
        assignments = lookup(
            assignments,
            materialize(_compute_channel_changes(assignments, scores)),
            SITE_MAC_KEYS,
            "left",
        )
        assignments = assignments.selectExpr(
            *coverage.columns, "rank", "coalesce(new, channel) AS channel"
        )


def _assign_groups(coverage: DataFrame, max_cells_per_group: int) -> DataFrame:
    """Return each access point's group as ``rank``. Groups are strips of a site, south to north."""
    cell_counts = coverage.groupBy(*SITE_MAC_KEYS).agg(
        count("*").alias("cells"), floor(avg("cell_y")).alias("block")
    )
    running_totals = scan(
        cell_counts, ["site_id"], ["block", "sourcemac"], before=earlier_sum("cells")
    )
    return running_totals.selectExpr(
        *SITE_MAC_KEYS, f"before div {max_cells_per_group} AS rank"
    )


def _score_conflicts(assignments: DataFrame) -> DataFrame:
    """Compute each access point's conflict and whether switching only its channel would lower it."""
    conflicts = [f"sum(on_{c} - int(channel = {c}))" for c in CHANNELS]
    when_clauses = " ".join(
        f"WHEN {c} THEN {conflict}" for c, conflict in zip(CHANNELS, conflicts)
    )
    return (
        assignments.groupBy(*SITE_MAC_KEYS, "rank", "channel")
        .agg(
            expr(" + ".join(conflicts)).alias("total_overlap"),
            expr(f"CASE channel {when_clauses} END").alias("conflict"),
            least(*map(expr, conflicts)).alias("least_conflict"),
        )
        .withColumn("would_gain", expr("least_conflict < conflict"))
    )


def _compute_channel_changes(assignments: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the ``new`` channel of each access point allowed to switch, in unconverged groups."""
    unconverged_scores = lookup(
        scores,
        scores.where("would_gain").select(*_GROUP_KEYS).distinct(),
        _GROUP_KEYS,
        "semi",
    )
    claims = lookup(
        assignments,
        unconverged_scores.selectExpr(*SITE_MAC_KEYS, "NOT would_gain AS content"),
        SITE_MAC_KEYS,
    )
    uncontested = select_uncontested_claimants(
        claims, SITE_MAC_KEYS, SITE_CELL_KEYS, ["content"]
    )
    candidates = (
        lookup(assignments, uncontested.select(*SITE_MAC_KEYS), SITE_MAC_KEYS, "semi")
        .groupBy(*_GROUP_KEYS, "sourcemac", "channel")
        .agg(
            collect_list(struct(grid_id(*CELL_KEYS), *_CHANNEL_COUNT_COLUMNS)).alias(
                "cells"
            )
        )
    )
    return solve_in_tasks(
        candidates, _GROUP_KEYS, "sourcemac string, new int", _optimize_group_channels
    ).drop("rank")


def _optimize_group_channels(team: pa.Table) -> list[tuple]:
    """Reassign one access point at a time, largest footprint first, holding the others fixed."""
    macs = team["sourcemac"].to_pylist()
    footprints = team["cells"].combine_chunks()
    cell_ids, *count_columns = footprints.flatten().flatten()
    _, first_indices, cell_indices = np.unique(
        cell_ids, return_index=True, return_inverse=True
    )
    channel_counts = np.column_stack(count_columns)[first_indices]
    cells_by_ap = np.split(cell_indices, np.cumsum(footprints.value_lengths())[:-1])
    channel_indices = [
        CHANNELS.index(channel) for channel in team["channel"].to_pylist()
    ]

    largest_first = sorted(
        range(len(macs)), key=lambda i: (-len(cells_by_ap[i]), macs[i])
    )
    converged = False
    while not converged:
        converged = True
        for ap_index in largest_first:
            cells = cells_by_ap[ap_index]
            current = channel_indices[ap_index]
            conflicts = channel_counts[cells].sum(axis=0)
            conflicts[current] -= len(cells)
            if conflicts[best := conflicts.argmin()] < conflicts[current]:
                channel_counts[cells, current] -= 1
                channel_counts[cells, best] += 1
                channel_indices[ap_index], converged = best, False
    return [(mac, CHANNELS[index]) for mac, index in zip(macs, channel_indices)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_plan(
        *read_tables(spark, data_dir, "packets", "captures", "access_points")
    )
