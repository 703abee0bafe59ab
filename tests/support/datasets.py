"""Helpers for reading and writing test datasets."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from skysweep.schemas import TABLES
from tests.support.rows import arrow_table

# Scale up sequence numbers so that every capture crosses many block boundaries.
_SEQ_MULTIPLIER = 3001

# Adversarial values injected into a few rows of each column.
_EDGE_CASE_VALUES = {
    "packets": {
        "ts_sec": [None, 0, -7],
        "sourcemac": [None, "", "aa:bb", "ÄÖ \U0001f4e1", 'x,"y"\nz'],
        "frequency": [None, math.nan, -1.0, 2412000.5, 2.412e13],
        "signal": [None, 0, 17, -300],
        "lat": [None, math.nan, math.inf, 0.0, 1.5, -1.5],
        "lon": [None, math.nan, -math.inf, 0.0, 3.0, -3.0],
        "alt": [None, math.nan, 1e12, -0.0, 1e-9],
        "heading": [None, math.nan, -5.0, 720.0],
    },
    "devices": {
        "devmac": [None, "", "aa:bb"],
        "device": [
            None,
            b"",
            b"\xff\xfe",
            b"[1]",
            b"null",
            b"{}",
            b'{"a":1} x',
            b'{"a":1,"a":"b"}',
        ],
    },
    "telemetry": {
        "msg_type": [None, "", "heartbeat", "HEARTBEAT"],
        "lat": [None, 0, 900_000_000, -(2**31)],
        "lon": [None, 0, 1_800_000_000, -1_800_000_000],
        "relative_alt": [None, -49, 2000, 2**40],
        "hdg": [None, 65535, -1],
        "vx": [None, 2**33],
    },
    "nmea_lines": {"line": [None, "", "$*00", "$A*41\n", "$A*41", "$GPRMC*4b"]},
    "captures": {"rig_id": [None], "site_id": [None, 777]},
    "sites": {"ceiling_m": [None, math.nan]},
    "access_points": {
        "mac": [None, ""],
        "ssid": [None, "", "a"],
        "frequency": [math.nan],
        "lat": [math.nan, 95.0],
        "height_m": [None, math.nan],
    },
}


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_stored_rows(directory: str | Path) -> int:
    """Count the rows in all Parquet files under a directory, including stale files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows to a data directory and return its path. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def write_edge_case_copy(data_dir: str, output_dir: Path) -> str:
    """Write a shuffled copy with edge-case values, sparse sequence numbers and duplicate messages."""
    rng = random.Random(7)
    tables = {}
    for table in TABLES:
        rows = read_rows(data_dir, table)
        if "seq" in TABLES[table]:
            rows = list({(row["capture_id"], row["seq"]): row for row in rows}.values())
            for row in rows:
                row["seq"] = (row["seq"] - 50) * _SEQ_MULTIPLIER
        for column, values in _EDGE_CASE_VALUES.get(table, {}).items():
            for row in rng.sample(rows, max(len(values), len(rows) // 500)):
                row[column] = rng.choice(values)
        if table == "telemetry":
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        tables[table] = rows
    return write_tables(output_dir, **tables)
