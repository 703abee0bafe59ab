"""Convert raw logged values to physical units."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, sqrt, when

from skysweep.functions import ColumnOrName, as_column

# Scale factors and sentinel values used by the log formats.
PACKET_DEGREE_FACTOR = 60
MESSAGE_UNITS_PER_DEGREE = 1e7
UNKNOWN_HEADING = 65535
KNOTS_PER_METRE_PER_SECOND = 1.94384


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None))


def packet_degrees(
    raw_value: ColumnOrName, factor: float = PACKET_DEGREE_FACTOR
) -> Column:
    """Convert a packet coordinate to degrees.

    Loggers misinterpret degrees as minutes, so they store 1/60 of the true value.
    """
    return as_column(raw_value) * factor


def message_degrees(raw_value: ColumnOrName) -> Column:
    return as_column(raw_value) / MESSAGE_UNITS_PER_DEGREE


def heading_degrees(hdg: ColumnOrName) -> Column:
    """Convert a message heading to degrees. Unknown headings default to 0 (north)."""
    hdg = as_column(hdg)
    return when(hdg == UNKNOWN_HEADING, 0.0).otherwise(hdg / 100)


def ground_speed(vx: ColumnOrName, vy: ColumnOrName) -> Column:
    """Compute ground speed in m/s from two velocity components in cm/s."""
    north = as_column(vx).cast("double")
    east = as_column(vy).cast("double")
    return sqrt(north * north + east * east) / 100


def to_knots(metres_per_second: ColumnOrName) -> Column:
    return as_column(metres_per_second) * KNOTS_PER_METRE_PER_SECOND
