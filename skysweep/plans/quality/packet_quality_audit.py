"""Count the incomplete, invalid, duplicate and late packets in each capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from skysweep.functions.geo import is_valid_position
from skysweep.functions.radio import wifi_band
from skysweep.functions.units import packet_degrees
from skysweep.model.packets import replace_nans_with_null
from skysweep.operators.ordered import earlier_max, scan, seq_block
from skysweep.schemas import PACKET_FIELDS
from skysweep.sources.tables import read_tables


def packet_quality_audit(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per capture that has packets or is ``listed`` in the upload log."""
    counts = _count_defects(packets).join(
        _summarize_late_packets(packets), "capture_id", "left"
    )
    listed_captures = captures.select("capture_id", lit(True).alias("listed"))
    return listed_captures.join(counts, "capture_id", "full").fillna(False).fillna(0)


def _count_defects(packets: DataFrame) -> DataFrame:
    """Count failed checks per capture. Grouping identical frames first also counts duplicates."""
    validity_checks = {
        "no_time": isnotnull("ts_sec"),
        "no_mac": isnotnull("sourcemac"),
        "no_signal": col("signal") < 0,
        "no_channel": wifi_band("frequency").isNotNull(),
        "no_position": is_valid_position(packet_degrees("lat"), packet_degrees("lon")),
    }
    occurrences = col("count")
    frames = (
        replace_nans_with_null(packets).groupBy("capture_id", *PACKET_FIELDS).count()
    )
    return frames.groupBy("capture_id").agg(
        F.sum(occurrences).alias("total"),
        *(
            F.sum(when(is_valid, 0).otherwise(occurrences)).alias(name)
            for name, is_valid in validity_checks.items()
        ),
        F.sum(occurrences - 1).alias("repeated"),
    )


def _summarize_late_packets(packets: DataFrame) -> DataFrame:
    arrivals = packets.where("ts_sec IS NOT NULL").select(
        "capture_id", seq_block().alias("block"), "seq", "ts_sec"
    )
    return (
        scan(arrivals, ["capture_id"], ["seq"], clock=earlier_max("ts_sec"))
        .where("ts_sec < clock")
        .groupBy("capture_id")
        .agg(
            count("*").alias("late"),
            expr("max(try_subtract(clock, ts_sec)) AS max_delay_s"),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return packet_quality_audit(*read_tables(spark, data_dir, "packets", "captures"))
