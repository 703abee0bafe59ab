"""UTC date and time functions that use epoch arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    substring,
    unix_date,
    when,
)

from skysweep.functions import ColumnOrName, as_column

HOUR_S = 3600
DAY_S = 86_400


def utc_date(ts_sec: ColumnOrName) -> Column:
    return date_from_unix_date(floor(as_column(ts_sec) / DAY_S).try_cast("int"))


def utc_month(ts_sec: ColumnOrName) -> Column:
    """Format the UTC month as ``yyyy-MM``."""
    return substring(utc_date(ts_sec).cast("string"), 1, 7)


def utc_time(ts_sec: ColumnOrName, separator: str = ":") -> Column:
    """Format the UTC time of day as ``HH:MM:SS``."""
    second_of_day = pmod(ts_sec, lit(DAY_S))
    parts = (
        floor(second_of_day / HOUR_S),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return concat_ws(separator, *map(two_digits, parts))


def two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def to_unix_seconds(iso_date: Column, hhmmss: Column) -> Column:
    """Parse ``yyyy-mm-dd`` and ``hhmmss`` strings to Unix seconds; null unless both are valid."""
    is_well_formed = iso_date.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z") & hhmmss.rlike(
        r"\A([01]\d|2[0-3])[0-5]\d[0-5]\d\z"
    )
    hour, minute, second = (
        substring(hhmmss, pos, 2).try_cast("long") for pos in (1, 3, 5)
    )
    epoch_day = unix_date(iso_date.try_cast("date")).cast("long")
    return when(
        is_well_formed, epoch_day * DAY_S + hour * HOUR_S + minute * 60 + second
    )
