"""Input table schemas: column names, types and units."""

from pyspark.sql import DataFrame

# A capture is one run of a rig's logger; seq is the arrival order within a capture and table.
_COMMON_FIELDS = {"capture_id": "string", "seq": "bigint"}

PACKET_FIELDS = {
    "ts_sec": "bigint",  # Unix seconds
    "sourcemac": "string",
    "frequency": "double",  # kHz
    "signal": "bigint",  # dBm; 0 means no measurement
    "lat": "double",  # degrees / 60
    "lon": "double",  # degrees / 60
    "alt": "double",  # metres above take-off
    "heading": "double",  # degrees
}

DEVICE_FIELDS = {
    "devmac": "string",
    "device": "binary",  # a UTF-8 JSON object
}

POSITION_FIELDS = {
    "lat": "bigint",  # degrees * 1e7
    "lon": "bigint",  # degrees * 1e7
    "relative_alt": "bigint",  # millimetres above take-off
    "hdg": "bigint",  # hundredths of a degree
    "vx": "bigint",  # cm/s north
    "vy": "bigint",  # cm/s east
}

TABLES = {
    "packets": _COMMON_FIELDS | PACKET_FIELDS,
    "devices": _COMMON_FIELDS | DEVICE_FIELDS,
    "telemetry": _COMMON_FIELDS
    | {"recv_ms": "bigint", "msg_type": "string"}
    | POSITION_FIELDS,
    "nmea_lines": _COMMON_FIELDS | {"line": "string"},
    "report_files": {"file_name": "string", "body": "string"},
    "captures": {
        "capture_id": "string",
        "rig_id": "bigint",
        "site_id": "bigint",
        "started_at": "timestamp_ntz",
        "uploaded_at": "timestamp_ntz",
    },
    "sites": {
        "site_id": "bigint",
        "site_name": "string",
        "ceiling_m": "double",
        "boundary": "array<struct<lat:double,lon:double>>",
    },
    "access_points": {
        "asset_id": "bigint",
        "site_id": "bigint",
        "mac": "string",
        "ssid": "string",
        "frequency": "double",  # kHz
        "lat": "double",  # degrees
        "lon": "double",  # degrees
        "height_m": "double",
    },
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order; raise if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in TABLES[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if df.columns == list(TABLES[table]) else df.select(*TABLES[table])
