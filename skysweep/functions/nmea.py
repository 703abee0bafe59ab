"""Column expressions for formatting and validating NMEA 0183 position sentences."""

from string import Formatter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    day,
    floor,
    length,
    lit,
    lpad,
    month,
    overlay,
    pmod,
    rint,
    substring,
    upper,
    when,
    year,
)

from skysweep.functions import ColumnOrName, as_column
from skysweep.functions.clock import DAY_S, two_digits, utc_date
from skysweep.functions.units import MESSAGE_UNITS_PER_DEGREE

# Sentence body templates. Fix quality, satellite count, HDOP and geoid height are hard-coded
# because position messages do not include them.
GGA_TEMPLATE = "GPGGA,{time},{lat},{north},{lon},{east},1,08,0.9,{alt},M,0.0,M,,"
RMC_TEMPLATE = "GPRMC,{time},A,{lat},{north},{lon},{east},{knots},{heading},{date},,,A"

# The Gregorian calendar repeats every 400 years, so even out-of-range timestamps map to a date.
_CALENDAR_CYCLE_S = 146_097 * DAY_S
_SENTENCE_PATTERN = r"\A\$[ -~&&[^$*]]++\*\p{XDigit}{2}\z"


def render_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder with the string column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(col(name))
    return concat(*parts)


def _xor_of_bytes(texts: pa.Array) -> pa.Array:
    """XOR each string's bytes using one prefix XOR over the Arrow batch buffer.

    Built-in Spark functions would have to loop over individual characters.
    """
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    prefix_xor = np.insert(
        np.bitwise_xor.accumulate(np.frombuffer(data or b"", np.uint8)), 0, 0
    )
    return pa.array(prefix_xor[offsets[1:]] ^ prefix_xor[offsets[:-1]], pa.int32())


def checksum(body: ColumnOrName) -> Column:
    """Compute the XOR checksum of an ASCII string as two uppercase hex digits."""
    return lpad(F.hex(arrow_udf(_xor_of_bytes, "int")(body)), 2, "0")


def frame_sentence(body: ColumnOrName) -> Column:
    """Build the full ``$body*XX`` sentence, including the checksum."""
    return concat(lit("$"), body, lit("*"), checksum(body))


def extract_sentence_body(line: ColumnOrName) -> Column:
    """Extract the text between ``$`` and ``*`` from a framed sentence."""
    return substring(line, 2, length(line) - 4)


def classify_line(line: ColumnOrName) -> Column:
    """Classify a line as ``empty``, ``unframed``, ``bad_checksum`` or ``ok``."""
    line = as_column(line)
    return (
        when(line.isNull() | (line == ""), "empty")
        .when(~line.rlike(_SENTENCE_PATTERN), "unframed")
        .when(
            checksum(extract_sentence_body(line)) == upper(substring(line, -2, 2)), "ok"
        )
        .otherwise("bad_checksum")
    )


def hemisphere(degrees: ColumnOrName, positive: str, negative: str) -> Column:
    return when(as_column(degrees) < 0, negative).otherwise(positive)


def format_degrees_minutes(degrees: ColumnOrName, degree_digits: int) -> Column:
    """Format a coordinate's absolute value as ``ddmm.mmmmmm``, lossless for message values."""
    units = rint(F.abs(degrees) * MESSAGE_UNITS_PER_DEGREE).cast("long")
    whole_degrees = floor(units / MESSAGE_UNITS_PER_DEGREE)
    microminutes = units % int(MESSAGE_UNITS_PER_DEGREE) * 6
    return concat(
        lpad(whole_degrees.cast("string"), degree_digits, "0"),
        overlay(lpad(microminutes.cast("string"), 8, "0"), lit("."), 3, 0),
    )


def format_ddmmyy(ts_sec: ColumnOrName) -> Column:
    """Format the UTC date as ``ddmmyy``."""
    date = utc_date(pmod(ts_sec, _CALENDAR_CYCLE_S))
    return concat(*map(two_digits, (day(date), month(date), year(date) % 100)))
