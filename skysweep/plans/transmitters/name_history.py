"""Build each device's SSID history across captures as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from skysweep.model.devices import get_known_ssids
from skysweep.model.sites import CAPTURE_ORDER, with_capture_columns
from skysweep.operators.ordered import (
    day_block,
    following,
    previous,
    running_count,
    scan,
    total_count,
)
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize


def name_history(devices: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per device and run of consecutive captures with the same SSID.

    Reverting to an earlier SSID starts a new version.
    """
    ssids = with_capture_columns(get_known_ssids(devices), captures, "started_at")
    observations = scan(
        materialize(ssids.withColumn("block", day_block("started_at"))),
        ["devmac"],
        CAPTURE_ORDER,
        name_before=previous("ssid"),
        number=running_count(),
        total=total_count(),
    )
    changes = materialize(observations.where("NOT ssid <=> name_before"))
    return scan(
        changes,
        ["devmac"],
        CAPTURE_ORDER,
        version=running_count(),
        next_change=following(struct("started_at", "number")),
    ).selectExpr(
        "devmac",
        "int(version) AS version",
        "ssid",
        "started_at AS valid_from",
        "next_change.started_at AS valid_to",
        "coalesce(next_change.number, total + 1) - number AS captures",
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_history(*read_tables(spark, data_dir, "devices", "captures"))
