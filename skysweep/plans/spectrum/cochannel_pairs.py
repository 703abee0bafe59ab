"""Find transmitter pairs with strong signals in the same cells on the same or overlapping channels.

The self-join is keyed on map cell and frequency bucket, so it produces very few candidate pairs
that are later filtered out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from skysweep.functions.radio import wifi_band
from skysweep.model.packets import CELL_KEYS, filter_known_senders, samples
from skysweep.model.sites import INTERFERENCE_DBM, SITE_CELL_KEYS, with_site
from skysweep.operators.joins import salted_join
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize

CHANNEL_WIDTH_KHZ = 20_000


def cochannel_pairs(packets: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per site and pair of interfering radios.

    ``worst_dbm`` is the highest signal level that both radios reach in the same cell.
    """
    strong_peaks = (
        filter_known_senders(samples(packets))
        .where((col("signal") >= INTERFERENCE_DBM) & wifi_band("frequency").isNotNull())
        .groupBy("capture_id", *CELL_KEYS, "sourcemac", "frequency")
        .agg(F.max("signal").alias("peak"))
    )
    radio_peaks = materialize(
        with_site(strong_peaks, captures)
        .groupBy(*SITE_CELL_KEYS, "sourcemac", "frequency")
        .agg(F.max("peak").alias("peak"))
    )

    def build_join_side(suffix: str) -> DataFrame:
        return radio_peaks.selectExpr(
            *SITE_CELL_KEYS,
            f"floor(frequency / {CHANNEL_WIDTH_KHZ}) AS slot",
            f"sourcemac AS mac_{suffix}",
            f"frequency AS frequency_{suffix}",
            f"peak AS peak_{suffix}",
        )

    probe_side = build_join_side("a").withColumn(
        "slot", expr("explode(array(slot - 1, slot, slot + 1))")
    )
    return (
        salted_join(probe_side, build_join_side("b"), [*SITE_CELL_KEYS, "slot"])
        .where(
            f"mac_a < mac_b AND abs(frequency_a - frequency_b) < {CHANNEL_WIDTH_KHZ}"
        )
        .groupBy("site_id", "mac_a", "frequency_a", "mac_b", "frequency_b")
        .agg(
            count("*").alias("shared_cells"),
            F.max(least("peak_a", "peak_b")).alias("worst_dbm"),
        )
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return cochannel_pairs(*read_tables(spark, data_dir, "packets", "captures"))
