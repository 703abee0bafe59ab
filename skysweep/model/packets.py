"""Validate raw packets and convert them to geolocated signal samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, struct

from skysweep.functions.geo import cell_index, is_valid_position
from skysweep.functions.radio import UNKNOWN_MAC, wifi_band, wifi_channel
from skysweep.functions.units import nan_to_null, packet_degrees
from skysweep.operators.joins import hashed_lookup

CELL_KEYS = ("cell_y", "cell_x")

# Heights beyond this limit are treated as sensor faults.
MAX_HEIGHT_M = 10_000

IS_VALID = "ts_sec IS NOT NULL AND sourcemac IS NOT NULL"


class NoPacketsError(ValueError):
    """Raised when no packet has both a timestamp and a source MAC address."""


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def valid_packets(packets: DataFrame) -> DataFrame:
    """Return the packets that have a timestamp and a source MAC, with NaNs replaced by null."""
    return replace_nans_with_null(packets.where(IS_VALID))


def require_packets(packets: DataFrame) -> None:
    """Raise if no packet is valid, so a job does not overwrite its output with an empty report."""
    if packets.where(IS_VALID).isEmpty():
        raise NoPacketsError("No packet has both a time and a sender's address.")


def filter_known_senders(packets: DataFrame) -> DataFrame:
    """Drop packets logged with the all-zero MAC address."""
    return packets.where(f"sourcemac != '{UNKNOWN_MAC}'")


def filter_measured_packets(packets: DataFrame) -> DataFrame:
    """Return the valid packets that have a real signal measurement (negative dBm)."""
    return valid_packets(packets).where("signal < 0")


def convert_to_degrees(packets: DataFrame) -> DataFrame:
    """Convert ``lat`` and ``lon`` to degrees."""
    return packets.withColumns(
        {"lat": packet_degrees("lat"), "lon": packet_degrees("lon")}
    )


def samples(packets: DataFrame) -> DataFrame:
    """Return the measured packets with a valid position, in degrees and with their grid cell."""
    return (
        convert_to_degrees(filter_measured_packets(packets))
        .where(is_valid_position("lat", "lon"))
        .withColumns({"cell_y": cell_index("lat"), "cell_x": cell_index("lon")})
    )


def with_channel(packets: DataFrame) -> DataFrame:
    """Add ``band`` and ``channel``, both null outside the Wi-Fi bands."""
    return packets.withColumns(
        {"band": wifi_band("frequency"), "channel": wifi_channel("frequency")}
    )


def get_strongest_sample(samples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sample with the strongest signal in each group, breaking ties by earliest time.

    Selecting a whole row requires a sort, so samples are first filtered to their group's peak.
    """
    columns = ("signal", "ts_sec", "capture_id", "seq", "lat", "lon", "alt")
    value_cols = [name for name in columns if name not in keys]
    inverted_signal = bitwise_not("signal").alias("weakness")
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct(*keys, "signal").alias("level")
    peaks = (
        samples_df.groupBy(*keys).agg(F.max("signal").alias("signal")).select(join_key)
    )
    peak_samples = hashed_lookup(
        samples_df.select(join_key, *value_cols[1:]), peaks, ["level"], "semi"
    )
    peak_samples = peak_samples.select("level.*", *value_cols[1:])
    strongest = peak_samples.groupBy(*keys).agg(
        F.min(struct(inverted_signal, *value_cols)).alias("best")
    )
    return strongest.select(*keys, *(f"best.{name}" for name in value_cols))
