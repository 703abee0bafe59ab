"""Column expressions for Wi-Fi bands, channels, signal power and series labels."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, floor, lit, regexp_extract, when

from skysweep.functions import ColumnOrName, as_column
from skysweep.functions.decimals import plain_decimals

# Placeholder MAC address logged when a receiver cannot identify the sender.
UNKNOWN_MAC = "00:00:00:00:00:00"

# Report placeholders for a missing name or channel, and for a missing frequency.
MISSING = "NaN"
MISSING_FREQUENCY = "nan"


class Band(NamedTuple):
    name: str
    lowest_khz: int
    highest_khz: int
    channel_zero_khz: int


# Wi-Fi band ranges (inclusive) and channel spacing.
BANDS = (
    Band("2.4", 2_412_000, 2_472_000, 2_407_000),
    Band("5", 5_180_000, 5_825_000, 5_000_000),
    Band("6", 5_955_000, 7_115_000, 5_950_000),
)
CHANNEL_SPACING_KHZ = 5000

_LABEL_PATTERN = (
    rf"(?s)\A(.*) \[(.*)\]  @ CH(?:(\d+)|{MISSING}) "
    rf"\((?:(-?\d+(?:\.\d+)?)|{MISSING_FREQUENCY})MHz\)\z"
)


def _lookup_by_band(khz: Column, getter: Callable[[Band], object]) -> Column:
    return coalesce(
        *(when(khz.between(b.lowest_khz, b.highest_khz), getter(b)) for b in BANDS)
    )


def wifi_band(khz: ColumnOrName) -> Column:
    """Return the band name (``2.4``, ``5`` or ``6``), or null outside the Wi-Fi bands."""
    return _lookup_by_band(as_column(khz), lambda band: band.name)


def wifi_channel(khz: ColumnOrName) -> Column:
    """Return the channel number within its band, or null outside the Wi-Fi bands."""
    khz = as_column(khz)
    offset_khz = khz - _lookup_by_band(khz, lambda band: band.channel_zero_khz)
    return floor(offset_khz / CHANNEL_SPACING_KHZ).cast("int")


def dbm_to_milliwatts(dbm: ColumnOrName) -> Column:
    return F.pow(10.0, as_column(dbm) / 10)


def format_signal_label(
    ssid: ColumnOrName, mac: ColumnOrName, channel: ColumnOrName, mhz: ColumnOrName
) -> Column:
    """Format a signal series label, such as ``Lab [02:00:00:00:00:01]  @ CH6 (2437.0MHz)``."""
    return concat(
        ssid,
        lit(" ["),
        mac,
        lit("]  @ CH"),
        coalesce(as_column(channel).cast("string"), lit(MISSING)),
        lit(" ("),
        coalesce(plain_decimals(mhz), lit(MISSING_FREQUENCY)),
        lit("MHz)"),
    )


def parse_signal_label(label: ColumnOrName) -> dict[str, Column]:
    """Parse a label into ``ssid``, ``mac``, ``channel`` and ``mhz``; all null if malformed."""
    matches = as_column(label).rlike(_LABEL_PATTERN)
    field_types = {"ssid": "string", "mac": "string", "channel": "int", "mhz": "double"}
    return {
        name: when(matches, regexp_extract(label, _LABEL_PATTERN, group)).try_cast(
            dtype
        )
        for group, (name, dtype) in enumerate(field_types.items(), start=1)
    }
