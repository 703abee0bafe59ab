"""Extract transmitter metadata from device records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from skysweep.functions.documents import extract_string_fields
from skysweep.functions.radio import MISSING
from skysweep.operators.joins import hashed_lookup

# Maps each output column to its top-level key in the device document.
DOCUMENT_KEYS = {
    "ssid": "kismet.device.base.name",
    "device_type": "kismet.device.base.type",
    "crypt": "kismet.device.base.crypt",
}
ACCESS_POINT_TYPE = "Wi-Fi AP"


def device_records(devices: DataFrame, *fields: str) -> DataFrame:
    """Extract ``fields`` from the device document of each record that has a MAC address."""
    keys = {field: DOCUMENT_KEYS[field] for field in fields}
    return devices.where("devmac IS NOT NULL").select(
        "capture_id", "seq", "devmac", extract_string_fields("device", keys)
    )


def extract_ssids(devices: DataFrame) -> DataFrame:
    """Extract each record's ``ssid``, using ``NaN`` if it is missing or cannot be parsed."""
    return device_records(devices, "ssid").fillna({"ssid": MISSING})


def newest_names(records: DataFrame) -> DataFrame:
    """Return the latest SSID record per capture and device, even if its SSID is missing."""
    return records.groupBy("capture_id", "devmac").agg(
        max_by("ssid", "seq").alias("ssid"), F.max("seq").alias("seq")
    )


def device_names(devices: DataFrame) -> DataFrame:
    """Return the latest ``ssid`` per capture and ``devmac``."""
    return newest_names(extract_ssids(devices)).drop("seq")


def get_known_ssids(devices: DataFrame) -> DataFrame:
    """Return the latest SSID per capture and device, dropping devices where it is missing."""
    return device_names(devices).where(col("ssid") != MISSING)


def with_ssid(df: DataFrame, ssids: DataFrame) -> DataFrame:
    """Add ``ssid`` by joining on capture and ``sourcemac``. Unmatched rows get ``NaN``."""
    ssid_lookup = ssids.selectExpr("capture_id", "devmac AS sourcemac", "ssid")
    joined = hashed_lookup(df, ssid_lookup, ["capture_id", "sourcemac"], "left")
    return joined.fillna({"ssid": MISSING})
