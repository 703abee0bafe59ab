"""Cluster all transmitters in the archive into dense hotspots, such as buildings."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.model.packets import filter_known_senders, samples, get_strongest_sample
from skysweep.operators.density import assign_density_clusters
from skysweep.sources.tables import read_table
from skysweep.workspace import materialize


def transmitter_hotspots(
    packets: DataFrame, radius_m: float = 30, min_neighbours: int = 3
) -> DataFrame:
    """Cluster transmitters by the location of their strongest sample.

    Each hotspot is identified by the smallest MAC address among its core points.
    """
    strongest_samples = get_strongest_sample(
        filter_known_senders(samples(packets)), ["sourcemac"]
    )
    points = materialize(
        strongest_samples.selectExpr("sourcemac AS name", "lat", "lon")
    )
    return assign_density_clusters(points, radius_m, min_neighbours).selectExpr(
        "name AS sourcemac", "lat", "lon", "role", "cluster AS hotspot"
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return transmitter_hotspots(read_table(spark, data_dir, "packets"))
