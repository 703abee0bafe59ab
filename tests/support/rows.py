"""Row builders for small test tables. All names, addresses and locations are synthetic."""

import itertools
import json
from datetime import datetime
from functools import reduce
from operator import xor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skysweep.functions.geo import CELLS_PER_DEGREE
from skysweep.model.devices import DOCUMENT_KEYS
from skysweep.model.telemetry import HEARTBEAT, POSITION_MSG_TYPE
from skysweep.schemas import TABLES, to_ddl

NEW_YEAR_EPOCH_SEC = 1_704_067_200

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<lat:double,lon:double>>": pa.list_(
        pa.struct([("lat", pa.float64()), ("lon", pa.float64())])
    ),
}
_id_counter = itertools.count(1)


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    return pa.Table.from_pylist(rows, schema)


class TableFactory:
    """Build DataFrames with the declared table schemas, e.g. ``tables.packets(rows)``."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __getattr__(self, table: str):
        def build(rows: list[dict]) -> DataFrame:
            return self._spark.createDataFrame(
                arrow_table(table, rows), to_ddl(TABLES[table])
            )

        return build


def packet(mac: str | None = "AA", signal: int | None = -50, **columns) -> dict:
    """Build a packet row. ``seq`` increases with each call unless overridden."""
    defaults = {
        "capture_id": "run",
        "seq": next(_id_counter),
        "ts_sec": NEW_YEAR_EPOCH_SEC,
        "frequency": 2412000.0,
    }
    return defaults | {"sourcemac": mac, "signal": signal} | columns


def sample(mac: str, signal: int, lat: float, lon: float, **columns) -> dict:
    """Build a packet row received at a position given in degrees."""
    return packet(mac, signal, lat=lat / 60, lon=lon / 60, **columns)


def sample_in_cell(mac: str, signal: int, cell_y: int, cell_x: int, **columns) -> dict:
    lat = (cell_y + 0.1) / CELLS_PER_DEGREE
    lon = (cell_x + 0.1) / CELLS_PER_DEGREE
    return sample(mac, signal, lat, lon, **columns)


def non_sample_packets(mac: str, capture_id: str = "run") -> list[dict]:
    """Build packets that each fail sample validation for a different reason."""
    invalid_overrides = [
        {"ts_sec": None},
        {"sourcemac": None},
        {"signal": 0},
        {"signal": None},
        {"lat": None},
        {"lon": float("nan")},
        {"lat": 0.0, "lon": 0.0},
        {"lat": 2.0},
    ]
    return [
        sample(mac, -20, 1, 1, capture_id=capture_id, alt=5.0) | override
        for override in invalid_overrides
    ]


def device_document(**fields: object) -> bytes:
    return json.dumps(
        {DOCUMENT_KEYS[name]: value for name, value in fields.items()}
    ).encode()


def device(mac: str | None, body: bytes | None, **columns) -> dict:
    return {
        "capture_id": "run",
        "seq": next(_id_counter),
        "devmac": mac,
        "device": body,
    } | columns


def message(
    msg_type: str | None, recv_ms: int | None = NEW_YEAR_EPOCH_SEC * 1000, **columns
) -> dict:
    defaults = {
        "capture_id": "run",
        "seq": next(_id_counter),
        "recv_ms": recv_ms,
        "msg_type": msg_type,
    }
    return defaults | columns


def heartbeat(recv_ms: int = NEW_YEAR_EPOCH_SEC * 1000, **columns) -> dict:
    return message(HEARTBEAT, recv_ms, **columns)


def position(recv_ms: int | None = NEW_YEAR_EPOCH_SEC * 1000, **columns) -> dict:
    defaults = {
        "lat": 100_000_000,
        "lon": 200_000_000,
        "relative_alt": 30_000,
        "hdg": 0,
    }
    return message(
        POSITION_MSG_TYPE, recv_ms, **(defaults | {"vx": 0, "vy": 0} | columns)
    )


def fix_sentences(
    second: int, lat: float, lon: float, alt: float | None = None, **columns
) -> list[dict]:
    """Build NMEA rows for a fix in the first minute of 2024: RMC, plus GGA if ``alt`` is set."""
    coordinates = f"{abs(lat):.5f},{'NS'[lat < 0]},{abs(lon):.5f},{'EW'[lon < 0]}"
    bodies = [f"GPGGA,0000{second:02},{coordinates},1,08,0.9,{alt},M,0.0,M,,"] * (
        alt is not None
    )
    bodies.append(f"GPRMC,0000{second:02},A,{coordinates},0.0,90.0,010124,,,A")
    lines = (f"${body}*{reduce(xor, body.encode()):02X}" for body in bodies)
    return [
        {"capture_id": "run", "seq": next(_id_counter), "line": line} | columns
        for line in lines
    ]


def capture(
    capture_id: str = "run", site_id: int | None = 1, rig_id: int | None = 1
) -> dict:
    timestamp = datetime(2024, 1, 1)
    ids = {"capture_id": capture_id, "site_id": site_id, "rig_id": rig_id}
    return ids | {"started_at": timestamp, "uploaded_at": timestamp}


def site(
    site_id: int, vertices: list[tuple] | None, ceiling_m: float | None = None
) -> dict:
    boundary = vertices and [
        vertex and {"lat": vertex[0], "lon": vertex[1]} for vertex in vertices
    ]
    return {"site_id": site_id, "boundary": boundary, "ceiling_m": ceiling_m}


def access_point(mac: str | None, site_id: int = 1, **columns) -> dict:
    return {"asset_id": next(_id_counter), "site_id": site_id, "mac": mac} | columns
