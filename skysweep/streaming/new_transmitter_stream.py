"""Alert once per site on the first strong signal from each unregistered transmitter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from skysweep.model.packets import filter_known_senders, filter_measured_packets
from skysweep.model.sites import with_registered, with_site
from skysweep.sinks.store import Store, Table
from skysweep.streaming.runner import make_append_handler, for_each_batch

ALERTS = Table(
    "alerts",
    "site_id long, sourcemac string, ts_sec long, capture_id string, seq long, frequency double, "
    "signal long",
    combine=lambda sightings: _get_earliest_sightings(sightings, "site_id"),
)

_SIGHTING_COLUMNS = ("ts_sec", "capture_id", "seq", "frequency", "signal")


def start(
    packets: DataFrame,
    captures: DataFrame,
    access_points: DataFrame,
    out_dir: str,
    every: str | None = None,
    min_signal_dbm: int = -70,
) -> StreamingQuery:
    """Start the query. A late-arriving sighting replaces the stored one if it occurred earlier."""

    def find_unregistered_transmitters(batch: DataFrame) -> DataFrame:
        sightings = with_site(_get_earliest_sightings(batch, "capture_id"), captures)
        return with_registered(sightings, access_points).where("NOT registered")

    strong_packets = filter_known_senders(filter_measured_packets(packets)).where(
        col("signal") >= min_signal_dbm
    )
    stream = strong_packets.select("sourcemac", *_SIGHTING_COLUMNS)
    handler = make_append_handler(Store(packets.sparkSession, out_dir), ALERTS)
    return for_each_batch(
        stream, out_dir, every, handler, prepare=find_unregistered_transmitters
    )


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    return Store(spark, out_dir).read(ALERTS)


def _get_earliest_sightings(sightings: DataFrame, scope: str) -> DataFrame:
    sighting = struct(*(name for name in _SIGHTING_COLUMNS if name != scope))
    earliest = sightings.groupBy(scope, "sourcemac").agg(F.min(sighting).alias("first"))
    return earliest.select(scope, "sourcemac", "first.*")
