"""Decode every valid packet's position to degrees, regardless of how its logger encoded it.

Multiplying by 60 gives wrong positions for captures beyond 100 degrees of longitude and for those
stored in plain degrees. Instead, each capture is decoded with the encoding that most often matches
its telemetry or NMEA log, which also repairs packets received while the link was down.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, struct, when

from skysweep.functions.geo import is_valid_position
from skysweep.model.packets import valid_packets
from skysweep.model.telemetry import get_fixes_with_duplicates, usable
from skysweep.operators.joins import lookup
from skysweep.plans.navigation.nmea_log_to_fixes import usable_sentence_fixes
from skysweep.plans.quality.stored_position_audit import (
    count_encoding_matches,
    get_position_decodings,
)
from skysweep.sources.tables import read_tables


def repaired_positions(
    packets: DataFrame, telemetry: DataFrame, lines: DataFrame
) -> DataFrame:
    """Decode positions, defaulting to the most common encoding if no fix has ``confirmed`` one.

    Positions that are invalid after decoding are set to null.
    """
    decoded_packets = with_decoded_position(
        valid_packets(packets), infer_position_encodings(packets, telemetry, lines)
    )
    return decoded_packets.select(
        "capture_id", "seq", "reading", "confirmed", "place.*"
    )


def infer_position_encodings(
    packets: DataFrame, telemetry: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the encoding (``reading``) that best matches each capture's telemetry and NMEA fixes."""
    packets_with_nmea = lookup(
        packets, lines.select("capture_id").distinct(), ["capture_id"], "semi"
    )
    return (
        count_encoding_matches(packets, usable(get_fixes_with_duplicates(telemetry)))
        .unionByName(
            count_encoding_matches(packets_with_nmea, usable_sentence_fixes(lines))
        )
        .where(col("reading").isin(*get_position_decodings()))
        .groupBy("capture_id", "reading")
        .agg(F.sum("packets").alias("packets"))
        .groupBy("capture_id")
        .agg(max_by("reading", struct("packets", "reading")).alias("reading"))
    )


def with_decoded_position(packets: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add the encoding (``reading``), its ``confirmed`` flag and the decoded position (``place``)."""
    decodings = get_position_decodings()
    decoded_position = coalesce(
        *(
            when(col("reading") == name, struct(lat.alias("lat"), lon.alias("lon")))
            for name, (lat, lon) in decodings.items()
        )
    )
    return (
        lookup(packets, encodings, ["capture_id"], "left")
        .withColumn("confirmed", isnotnull("reading"))
        .fillna({"reading": next(iter(decodings))})
        .withColumn("place", decoded_position)
        .withColumn(
            "place", when(is_valid_position("place.lat", "place.lon"), col("place"))
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return repaired_positions(
        *read_tables(spark, data_dir, "packets", "telemetry", "nmea_lines")
    )
