"""Geotag packets by interpolating between adjacent fixes, avoiding the lag of the latest fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_subtract

from skysweep.model.geotags import get_surrounding_fixes
from skysweep.model.packets import IS_VALID
from skysweep.model.report import SECOND_KEYS
from skysweep.model.telemetry import get_fixes_with_duplicates, usable
from skysweep.operators.joins import hashed_lookup
from skysweep.sources.tables import read_tables

_MID_SECOND_MS = 500
_POSITION_COLUMNS = ("lat", "lon", "alt")


def geotag_interpolated(
    packets: DataFrame, telemetry: DataFrame, max_gap_ms: int = 5000
) -> DataFrame:
    """Interpolate each valid packet's position at the midpoint of the second it was received in.

    The position is null if the surrounding fixes are more than ``max_gap_ms`` apart.
    """
    valid_packets = packets.where(IS_VALID).select(*SECOND_KEYS, "seq")
    surrounding_fixes = get_surrounding_fixes(
        valid_packets, usable(get_fixes_with_duplicates(telemetry)), _MID_SECOND_MS
    )
    elapsed_ms = f"ts_sec * 1000D + {_MID_SECOND_MS} - earlier.recv_ms"
    positions = (
        surrounding_fixes.withColumn(
            "gap_ms", try_subtract("later.recv_ms", "earlier.recv_ms")
        )
        .withColumn(
            "along", expr(f"if(gap_ms <= {max_gap_ms}, ({elapsed_ms}) / gap_ms, NULL)")
        )
        .selectExpr(
            *SECOND_KEYS,
            "gap_ms",
            *(
                f"earlier.{c} + along * (later.{c} - earlier.{c}) AS {c}"
                for c in _POSITION_COLUMNS
            ),
        )
    )
    return hashed_lookup(valid_packets, positions, SECOND_KEYS).select(
        "capture_id", "seq", "gap_ms", *_POSITION_COLUMNS
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return geotag_interpolated(*read_tables(spark, data_dir, "packets", "telemetry"))
