"""Convert raw autopilot messages to position fixes and flights.

A fix is a complete position message received after its capture's first heartbeat. Messages can
be redelivered, which produces exact duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from skysweep.functions.geo import is_valid_position
from skysweep.functions.units import (
    ground_speed,
    heading_degrees,
    message_degrees,
    to_knots,
)
from skysweep.operators.joins import lookup
from skysweep.operators.ordered import (
    last_non_null,
    previous,
    running_count,
    scan,
    seq_block,
)
from skysweep.operators.smoothing import add_moving_average
from skysweep.schemas import POSITION_FIELDS

# Message types, and the smoothing factor for the exponential moving average of speed.
HEARTBEAT = "HEARTBEAT"
POSITION_MSG_TYPE = "GLOBAL_POSITION_INT"
SPEED_ALPHA = 0.25

# A gap longer than this between consecutive fixes starts a new flight.
FLIGHT_GAP_MS = 60_000

FLIGHT_KEYS = ("capture_id", "flight_no")
FIX_COLUMNS = ("recv_ms", "lat", "lon", "alt", "heading", "speed")

IS_HEARTBEAT = f"msg_type = '{HEARTBEAT}'"
IS_POSITION = f"msg_type = '{POSITION_MSG_TYPE}'"
IS_COMPLETE = " AND ".join(f"{field} IS NOT NULL" for field in POSITION_FIELDS)


def filter_after_first_heartbeat(telemetry: DataFrame) -> DataFrame:
    """Return the messages received after their capture's first heartbeat."""
    first_heartbeats = (
        telemetry.where(IS_HEARTBEAT)
        .groupBy("capture_id")
        .agg(F.min("seq").alias("gate"))
    )
    return (
        lookup(telemetry, first_heartbeats, ["capture_id"])
        .where("seq > gate")
        .drop("gate")
    )


def first_missing_field() -> Column:
    """Return the name of a position message's first null field, or null if it is complete."""
    return coalesce(*(when(isnull(field), field) for field in POSITION_FIELDS))


def malformed(messages: DataFrame) -> DataFrame:
    """Return the incomplete position messages, with the first missing field as ``bad_field``."""
    incomplete = messages.where(f"{IS_POSITION} AND NOT ({IS_COMPLETE})")
    return incomplete.withColumn("bad_field", first_missing_field())


def convert_position_messages(messages: DataFrame) -> DataFrame:
    """Return the complete position messages, converted to degrees, metres and metres per second."""
    conversions = {
        "lat": message_degrees("lat"),
        "lon": message_degrees("lon"),
        "alt": col("relative_alt") / 1000,
        "heading": heading_degrees("hdg"),
        "speed": ground_speed("vx", "vy"),
    }
    return messages.where(f"{IS_POSITION} AND {IS_COMPLETE}").withColumns(conversions)


def get_fixes_with_duplicates(telemetry: DataFrame) -> DataFrame:
    """Return the fixes without deduplicating, which is sufficient to select the first or last."""
    return convert_position_messages(filter_after_first_heartbeat(telemetry))


def usable(fixes: DataFrame) -> DataFrame:
    return fixes.where(is_valid_position("lat", "lon"))


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each distinct message, along with its ``block``.

    Downstream ordered operations reuse the partitioning by capture and block, avoiding a shuffle.
    """
    return (
        messages.select("capture_id", seq_block().alias("block"), "seq", *columns)
        .repartition("capture_id", "block")
        .distinct()
    )


def with_smoothed_speed(fixes: DataFrame, alpha: float = SPEED_ALPHA) -> DataFrame:
    """Add ``speed_ema`` and ``knots`` to deduplicated fixes. The moving average is never reset."""
    smoothed = add_moving_average(fixes, "speed", "speed_ema", alpha)
    return smoothed.withColumn("knots", to_knots("speed_ema"))


def with_flights(fixes: DataFrame) -> DataFrame:
    """Sessionize deduplicated fixes into flights.

    Adds ``fix_no`` and ``flight_no`` within the capture, the flight's first position as
    ``origin``, and the previous fix as ``before``, which is null at the start of a flight.
    """
    fix = struct("recv_ms", "lat", "lon")
    with_previous = scan(
        fixes, ["capture_id"], ["seq"], before=previous(fix)
    ).withColumn(
        "before",
        expr(f"if(double(recv_ms) - before.recv_ms <= {FLIGHT_GAP_MS}, before, NULL)"),
    )
    is_flight_start = isnull("before")
    return scan(
        with_previous,
        ["capture_id"],
        ["seq"],
        fix_no=running_count(),
        flight_no=running_count(is_flight_start),
        origin=last_non_null(when(is_flight_start, struct("lat", "lon"))),
    ).withColumn("flight_no", col("flight_no").cast("int"))
