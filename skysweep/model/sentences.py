"""Format fixes as NMEA sentences and write them to text files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, floor, lit, posexplode

from skysweep.functions import nmea
from skysweep.functions.clock import utc_time
from skysweep.functions.decimals import format_decimal
from skysweep.operators.ordered import seq_block
from skysweep.sinks.text_files import TextFiles

LINE_END = "\r\n"
# Approximate combined size of the two sentences for one fix.
_BYTES_PER_FIX = 140


def to_sentences(fixes: DataFrame, standard: bool = False) -> DataFrame:
    """Return two ``sentence`` rows per smoothed fix: GGA at ``pos`` 0 and RMC at ``pos`` 1.

    Coordinates default to decimal degrees, which the rigs' loggers expect but which deviates from
    the NMEA standard. Set ``standard`` to emit degrees and minutes for all other consumers.
    """

    def format_coordinate(col_name: str, degree_digits: int) -> Column:
        if standard:
            return nmea.format_degrees_minutes(col_name, degree_digits)
        return format_decimal(F.abs(col_name), 5)

    epoch_seconds = floor(col("recv_ms") / 1000)
    fields = {
        "time": utc_time(epoch_seconds, separator=""),
        "date": nmea.format_ddmmyy(epoch_seconds),
        "lat": format_coordinate("lat", 2),
        "lon": format_coordinate("lon", 3),
        "north": nmea.hemisphere("lat", "N", "S"),
        "east": nmea.hemisphere("lon", "E", "W"),
        "alt": format_decimal("alt", 1),
        "knots": format_decimal("knots", 1),
        "heading": format_decimal("heading", 1),
    }
    bodies = array(
        nmea.render_template(nmea.GGA_TEMPLATE), nmea.render_template(nmea.RMC_TEMPLATE)
    )
    return (
        fixes.withColumns(fields)
        .select("capture_id", "seq", posexplode(bodies).alias("pos", "body"))
        .select(
            "capture_id", "seq", "pos", nmea.frame_sentence("body").alias("sentence")
        )
    )


def write_sentence_files(
    sentences: DataFrame, sink: TextFiles, messages: DataFrame | None = None
) -> DataFrame:
    """Write one text file per capture, in arrival order, and return the file listing.

    Partition sizes are estimated by counting fixes, or their source ``messages`` if provided.
    """
    sizing_rows = sentences.where("pos = 0") if messages is None else messages
    size_estimates = sizing_rows.withColumns(
        {"block": seq_block(), "bytes": lit(_BYTES_PER_FIX)}
    )
    lines = sentences.withColumn("block", seq_block())
    return sink.write(
        lines, ["seq", "pos"], concat("sentence", lit(LINE_END)), size_estimates
    )
