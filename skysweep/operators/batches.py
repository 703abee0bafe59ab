"""Convert between Arrow record batches and Python rows, for tasks that perform file I/O."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 4096
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "long": pa.int64(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}


def to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(_column_to_list, batch.columns))


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, several times faster than ``to_pylist``."""
    if not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    values = np.full(len(column), None)
    valid_mask = column.is_valid().to_numpy(zero_copy_only=False)
    values[valid_mask] = column.drop_null().to_numpy(zero_copy_only=False)
    return values.tolist()


def from_rows(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Convert rows to record batches, given a flat DDL schema like ``name string, size long``."""
    names, dtypes = zip(*(field.split() for field in schema.split(",")))
    rows = iter(rows)
    while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
        columns = [
            pa.array(values, _ARROW_TYPES[dtype])
            for values, dtype in zip(zip(*chunk), dtypes)
        ]
        yield pa.record_batch(columns, names=names)
