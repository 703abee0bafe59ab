"""Read capture database files: one SQLite file per run of a rig's logger.

SQLite needs a local path, so the archive must be mounted on every executor. Files are opened
read-only and split into rowid ranges, so a large file can be read in parallel. All ranges are
validated before any is read, so a corrupt file is detected up front and yields no rows.
"""

import glob
import itertools
import os
import re
import sqlite3
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, when

from skysweep.operators.batches import from_rows, to_rows
from skysweep.operators.groups import repartition_across_cluster
from skysweep.schemas import DEVICE_FIELDS, PACKET_FIELDS, to_ddl
from skysweep.workspace import materialize

ROWS_PER_RANGE = 250_000

_TABLE_FIELDS = {"packets": PACKET_FIELDS, "devices": DEVICE_FIELDS}
_RANGE_SCHEMA = "capture_id string, path string, table string, first long, last long, problem string"

# SQLite columns are dynamically typed. Values incompatible with the declared type are read as null.
_COERCIONS = {
    "bigint": "CASE WHEN typeof({0}) IN ('integer', 'real') THEN CAST({0} AS INTEGER) END",
    "double": "CASE WHEN typeof({0}) IN ('integer', 'real') THEN CAST({0} AS REAL) END",
    "string": "CAST({0} AS TEXT)",
    "binary": "CAST({0} AS BLOB)",
}


def find_capture_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``capture_id`` and ``path`` for each file matching a glob; raise if none match.

    The id is the file's path relative to the pattern's non-wildcard base directory, with the
    extension removed and percent escapes decoded. Directories are listed on the executors.
    """
    pattern = os.path.abspath(re.sub(r"\Afile:(//)?", "", pattern))
    if not any(map(os.path.isfile, glob.iglob(pattern, recursive=True))):
        raise FileNotFoundError(f"No capture file matches {pattern}")
    folder_pattern, name_pattern = os.path.split(pattern)
    root = Path(
        *itertools.takewhile(
            lambda p: not glob.has_magic(p), Path(folder_pattern).parts
        )
    )

    def list_folder(folder: str) -> Iterator[tuple]:
        for path in filter(
            Path.is_file, Path(_require_mounted_folder(folder)).glob(name_pattern)
        ):
            yield unquote(path.relative_to(root).with_suffix("").as_posix()), str(path)

    folders = _find_matching_folders(
        spark, root, Path(folder_pattern).relative_to(root).parts
    )
    return _flat_map(folders, list_folder, "capture_id string, path string")


def _find_matching_folders(
    spark: SparkSession, root: Path, steps: tuple[str, ...]
) -> DataFrame:
    """Expand the glob segments in ``steps`` breadth-first, listing each level in parallel."""

    def expand_folder(folder: str, step_idx: int) -> Iterator[tuple]:
        if step_idx == len(steps):
            yield folder, step_idx
            return
        is_recursive = steps[step_idx] == "**"
        if is_recursive:
            yield folder, step_idx + 1
        for name in glob.iglob(
            steps[step_idx] + os.sep, root_dir=_require_mounted_folder(folder)
        ):
            yield os.path.join(folder, name), step_idx if is_recursive else step_idx + 1

    folders = spark.sql("SELECT :root AS folder, 0 AS matched", {"root": str(root)})
    while steps and not folders.where(col("matched") < len(steps)).isEmpty():
        next_level = _flat_map(
            folders, expand_folder, "folder string, matched int"
        ).distinct()
        folders = repartition_across_cluster(materialize(next_level), "folder")
    return folders.select("folder")


def _require_mounted_folder(folder: str) -> str:
    if not os.path.isdir(folder):
        raise FileNotFoundError(f"{folder} is not mounted on this executor.")
    return folder


@dataclass(frozen=True)
class CaptureArchive:
    """A set of capture files, split into rowid ranges and validated."""

    ranges: DataFrame

    @classmethod
    def open(
        cls, files: DataFrame, rows_per_range: int = ROWS_PER_RANGE
    ) -> "CaptureArchive":
        """Split and validate ``files``, a subset of the output of ``find_capture_files``."""
        planned = _flat_map(
            repartition_across_cluster(files.select("capture_id", "path"), "path"),
            lambda capture_id, path: _plan_ranges(capture_id, path, rows_per_range),
            _RANGE_SCHEMA,
        )
        validated = _flat_map(
            repartition_across_cluster(planned, "path", "first"),
            _validate_range,
            f"{_RANGE_SCHEMA}, rows long",
        )
        window = Window.partitionBy("capture_id", "table")
        has_duplicate_id = F.min("path").over(window) != F.max("path").over(window)
        problem = when(has_duplicate_id, "several files have this capture id")
        numbered = validated.withColumns(
            {
                "problem": problem.otherwise(F.min("problem").over(window)),
                "first_seq": F.sum("rows").over(window.orderBy("first"))
                - col("rows")
                + 1,
            }
        )
        return cls(materialize(numbered))

    def files(self) -> DataFrame:
        """Return each file's ``packets_problem`` and ``devices_problem``, null for valid tables."""
        problems = (
            expr(f"min(if(table = '{table}', problem, NULL)) AS {table}_problem")
            for table in _TABLE_FIELDS
        )
        return self.ranges.groupBy("capture_id").agg(
            F.min("path").alias("path"), *problems
        )

    def packets(self) -> DataFrame:
        return self._read("packets", self.ranges)

    def devices(self) -> DataFrame:
        """Return device rows from the files whose packets table is readable."""
        unreadable = self.ranges.where("table = 'packets' AND problem IS NOT NULL")
        return self._read("devices", self.ranges.join(unreadable, "capture_id", "anti"))

    @staticmethod
    def _read(table: str, ranges: DataFrame) -> DataFrame:
        """Read a table's rows, adding the row number within the file as ``seq``."""
        string_cols = [
            name for name, dtype in _TABLE_FIELDS[table].items() if dtype == "string"
        ]
        valid_ranges = ranges.where(
            f"table = '{table}' AND problem IS NULL AND rows > 0"
        ).select("capture_id", "path", "table", "first", "last", "first_seq")
        raw_schema = f"capture_id string, seq long, {_build_raw_select_list(table)}"
        df = repartition_across_cluster(valid_ranges, "path", "first").mapInArrow(
            lambda batches: (
                batch for row in to_rows(batches) for batch in _read_range(*row)
            ),
            raw_schema,
        )
        return df.withColumns(
            {c: make_valid_utf8(col(c).cast("string")) for c in string_cols}
        )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    def map_batches(batches):
        rows = itertools.chain.from_iterable(itertools.starmap(func, to_rows(batches)))
        return from_rows(rows, schema)

    return df.mapInArrow(map_batches, schema)


def _connect(path: str) -> closing:
    connection = sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True)
    connection.text_factory = bytes
    return closing(connection)


def _plan_ranges(capture_id: str, path: str, rows_per_range: int) -> Iterator[tuple]:
    for table in _TABLE_FIELDS:
        try:
            with _connect(path) as conn:
                min_rowid, max_rowid = (
                    conn.execute(f"SELECT {agg}(rowid) FROM {table}").fetchone()[0] or 0
                    for agg in ("min", "max")
                )
        except sqlite3.Error as error:
            yield capture_id, path, table, 0, 0, str(error)
            continue
        # Rowids can be sparse, so use the file size in bytes as an upper bound on the row count.
        max_rows = min(max_rowid - min_rowid + 1, os.path.getsize(path))
        step = (max_rowid - min_rowid + 1) * rows_per_range // max_rows
        for first in range(min_rowid, max_rowid + 1, step):
            yield capture_id, path, table, first, min(first + step - 1, max_rowid), None


def _validate_range(
    capture_id: str, path: str, table: str, first: int, last: int, problem: str | None
) -> Iterator[tuple]:
    """Count the rows in a range, forcing SQLite to load every value to detect corruption."""
    row_count = 0
    if problem is None:
        column_counts = ", ".join(f"count({field})" for field in _TABLE_FIELDS[table])
        query = (
            f"SELECT count(*), {column_counts} FROM {table} WHERE rowid BETWEEN ? AND ?"
        )
        try:
            with _connect(path) as conn:
                row_count = conn.execute(query, (first, last)).fetchone()[0]
        except sqlite3.Error as error:
            problem = str(error)
    yield capture_id, path, table, first, last, problem, row_count


def _build_raw_select_list(table: str) -> str:
    """Return the table's DDL schema with strings as binary, as SQLite text may be invalid UTF-8."""
    return to_ddl(
        {
            name: dtype.replace("string", "binary")
            for name, dtype in _TABLE_FIELDS[table].items()
        }
    )


def _read_range(
    capture_id: str, path: str, table: str, first: int, last: int, seq: int
) -> Iterator[pa.RecordBatch]:
    select_list = ", ".join(
        _COERCIONS[dtype].format(name) for name, dtype in _TABLE_FIELDS[table].items()
    )
    query = (
        f"SELECT {select_list} FROM {table} WHERE rowid BETWEEN ? AND ? ORDER BY rowid"
    )
    with _connect(path) as conn:
        for batch in from_rows(
            conn.execute(query, (first, last)), _build_raw_select_list(table)
        ):
            numbered = batch.add_column(
                0, "seq", pa.array(np.arange(seq, seq + len(batch)))
            )
            yield numbered.add_column(
                0, "capture_id", pa.repeat(capture_id, len(batch))
            )
            seq += len(batch)
