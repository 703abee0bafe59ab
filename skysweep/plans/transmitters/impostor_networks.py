"""Find unregistered devices that advertise one of a site's registered SSIDs, or a close match."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, translate, upper

from skysweep.model.devices import get_known_ssids
from skysweep.model.sites import with_registered, with_site
from skysweep.operators.joins import lookup
from skysweep.operators.similar_text import fuzzy_join
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize


def impostor_networks(
    devices: DataFrame,
    captures: DataFrame,
    access_points: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Return unregistered devices whose SSID is within ``max_edits`` of a registered one.

    ``imitates`` is the site's closest SSID by edit distance, ignoring ASCII case.
    """
    advertised_ssids = (
        with_site(get_known_ssids(devices), captures)
        .groupBy("site_id", "devmac", "ssid")
        .agg(count("*").alias("captures"))
        .withColumns({"sourcemac": upper("devmac"), "text": _ascii_lower("ssid")})
    )
    unregistered = materialize(
        with_registered(advertised_ssids, access_points).where("NOT registered")
    )
    registered_ssids = (
        access_points.where("ssid != ''")
        .groupBy("site_id", _ascii_lower("ssid").alias("model"))
        .agg(F.min("ssid").alias("imitates"))
    )
    matches = fuzzy_join(unregistered, registered_ssids, ["site_id"], max_edits)
    best_matches = (
        lookup(matches, registered_ssids, ["site_id", "model"])
        .groupBy("site_id", "text")
        .agg(F.min(struct("edits", "imitates")).alias("nearest"))
    )
    return lookup(unregistered, best_matches, ["site_id", "text"]).select(
        "site_id", "devmac", "ssid", "nearest.imitates", "nearest.edits", "captures"
    )


def _ascii_lower(column: str) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return impostor_networks(
        *read_tables(spark, data_dir, "devices", "captures", "access_points")
    )
