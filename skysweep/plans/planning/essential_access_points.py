"""Rank a site's registered access points by added coverage; unselected ones could be turned off.

This is greedy set cover: repeatedly select the access point that covers the most uncovered cells,
breaking ties by lowest MAC address.
"""

import heapq
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from skysweep.model.sites import SERVICE_DBM, SITE_CELL_KEYS, SITE_MAC_KEYS
from skysweep.operators.groups import TASK_ROWS, find_oversized_groups
from skysweep.operators.joins import lookup
from skysweep.operators.ordered import running_count, scan
from skysweep.operators.solve import (
    solve_in_tasks,
    solve_groups,
    select_uncontested_claimants,
)
from skysweep.plans.planning.footprints import get_covered_cells, index_cells
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

_RANKING_SCHEMA = "sourcemac string, cells long, pick int, added long"


def essential_access_points(
    packets: DataFrame,
    captures: DataFrame,
    access_points: DataFrame,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    covers = get_covered_cells(packets, captures, access_points, SERVICE_DBM)
    cluster_solver = partial(_greedy_cover_on_cluster, task_rows=task_rows)
    return solve_groups(
        covers,
        ["site_id"],
        _RANKING_SCHEMA,
        _greedy_cover_in_task,
        cluster_solver,
        task_rows,
    )


def _greedy_cover_in_task(covers: pa.Table) -> list[tuple]:
    """Run lazy greedy set cover for one site in memory.

    Gains never increase, so a popped access point whose queued gain is still current is the best.
    """
    cells_by_mac, cell_indices = index_cells(covers)
    uncovered = np.ones(cell_indices.max() + 1, bool)
    queue = sorted((-len(cells), mac) for mac, cells in cells_by_mac.items())
    selected = {}
    while queue:
        priority, mac = heapq.heappop(queue)
        gain = int(uncovered[cells_by_mac[mac]].sum())
        if gain == -priority:
            selected[mac] = len(selected) + 1, gain
            uncovered[cells_by_mac[mac]] = False
        elif gain:
            heapq.heappush(queue, (-gain, mac))
    return [
        (mac, len(cells), *selected.get(mac, (None, 0)))
        for mac, cells in cells_by_mac.items()
    ]


def _greedy_cover_on_cluster(covers: DataFrame, task_rows: int) -> DataFrame:
    """Run distributed greedy set cover for sites too large for a single task.

    An access point that outranks every other sharing an uncovered cell with it would be selected
    before any of them, with exactly its current gain, so each pass selects all such access points.
    Early selections cover most cells, and once the remaining rows fit in one task, that task
    finishes the site. A final sort by gain restores the selection order.
    """
    uncovered, batches = covers, []
    while not find_oversized_groups(uncovered, ["site_id"], task_rows).isEmpty():
        ranks = uncovered.groupBy(*SITE_MAC_KEYS).agg(
            expr("struct(-count(*) AS loss, sourcemac) AS rank")
        )
        selected = materialize(
            select_uncontested_claimants(
                lookup(uncovered, ranks, SITE_MAC_KEYS), SITE_MAC_KEYS, SITE_CELL_KEYS
            )
        )
        batches.append(selected.select(*SITE_MAC_KEYS, "rank.loss"))
        newly_covered = lookup(uncovered, selected, SITE_MAC_KEYS, "semi").select(
            *SITE_CELL_KEYS
        )
        uncovered = materialize(
            lookup(uncovered, newly_covered, SITE_CELL_KEYS, "anti")
        )
    final_batch = solve_in_tasks(
        uncovered, ["site_id"], _RANKING_SCHEMA, _greedy_cover_in_task
    ).where("added > 0")
    batches.append(
        materialize(final_batch.selectExpr(*SITE_MAC_KEYS, "-added AS loss"))
    )
    all_selected = reduce(DataFrame.unionByName, batches).withColumn(
        "block", expr("struct(loss, left(sourcemac, 2))")
    )
    selection_order = scan(
        all_selected, ["site_id"], ["loss", "sourcemac"], pick=running_count()
    )
    return (
        covers.groupBy(*SITE_MAC_KEYS)
        .agg(count("*").alias("cells"))
        .join(selection_order, list(SITE_MAC_KEYS), "left")
        .selectExpr(
            *SITE_MAC_KEYS, "cells", "int(pick) AS pick", "coalesce(-loss, 0) AS added"
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "packets", "captures", "access_points")
    return essential_access_points(*tables)
