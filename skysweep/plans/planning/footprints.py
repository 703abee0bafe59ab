"""Compute the grid cells covered by each of a site's registered access points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skysweep.model.packets import CELL_KEYS
from skysweep.model.sites import SITE_MAC_KEYS, aggregate_cell_signals, register
from skysweep.operators.joins import lookup


def get_covered_cells(
    packets: DataFrame, captures: DataFrame, access_points: DataFrame, min_dbm: int
) -> DataFrame:
    """Return one row per registered access point and cell where its signal is at least ``min_dbm``."""
    strong_signals = aggregate_cell_signals(
        packets.where(col("signal") >= min_dbm), captures
    )
    registered_macs = register(access_points).select(*SITE_MAC_KEYS)
    return lookup(strong_signals, registered_macs, SITE_MAC_KEYS, "semi").select(
        *SITE_MAC_KEYS, *CELL_KEYS
    )


def index_cells(coverage: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Index one site's cells from 0. Return the cell indices by MAC address and by input row."""
    pdf = coverage.to_pandas()
    cell_indices = pdf.groupby(list(CELL_KEYS)).ngroup().to_numpy()
    cells_by_mac = {
        mac: cell_indices[row_indices]
        for mac, row_indices in pdf.groupby("sourcemac").indices.items()
    }
    return cells_by_mac, cell_indices
