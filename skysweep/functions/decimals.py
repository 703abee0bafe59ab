"""Exact decimal string formatting for doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    signum,
    substring,
    substring_index,
    when,
)

from skysweep.functions import ColumnOrName, as_column

_SPLITTER = float(2**27 + 1)


def format_decimal(value: ColumnOrName, places: int) -> Column:
    """Format a double with one to seven decimal places, matching C's ``printf``.

    Spark's formatting functions round the shortest decimal representation, which turns 0.15
    (stored as 0.1499...) into 0.2. This rounds the binary value, half to even, by splitting the
    fraction into high and low parts whose products with the power of ten are exact (Dekker, 1971).
    """
    value, scale = as_column(value), 10**places
    magnitude = F.abs(value)
    integer_part = floor(magnitude)
    fraction = magnitude - integer_part
    split_product = fraction * _SPLITTER
    high = split_product - (split_product - fraction)
    truncated = floor(fraction * scale)
    residual = (high * scale - (truncated + 0.5)) + (fraction - high) * scale
    # The residual's sign selects the rounding direction; rint rounds exact ties to even.
    digits = rint(truncated + 0.5 + signum(residual) / 2).cast("long")
    return concat(
        when(value < 0, "-").otherwise(""),
        (integer_part + (digits == scale).cast("long")).cast("string"),
        lit("."),
        substring((digits + scale).cast("string"), 2, places),
    )


def plain_decimals(value: ColumnOrName) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no exponent."""
    value = as_column(value)
    text = value.cast("string")
    exponent = substring_index(text, "E", -1).try_cast("int")
    digits = regexp_replace(text, r"0*E.*|[-.]", "")
    small_form = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    large_form = overlay(padded, lit("."), exponent + 2, 0)
    sign = when(value < 0, "-").otherwise("")
    expanded = concat(sign, when(exponent < 0, small_form).otherwise(large_form))
    return when(text.contains("E"), expanded).otherwise(text)
