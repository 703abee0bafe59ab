"""Write one named text file of any size per capture or site from the executors.

Spark's built-in writers cannot set file names, and they commit per-capture directories serially.
This sink renders each file as bounded-size parts in parallel. If a file has several parts, a final
task concatenates their bytes. Every file is written under a temporary name and renamed on
completion, so task retries are idempotent.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    floor,
    octet_length,
    sort_array,
)

from skysweep.filesystem import FileSystem
from skysweep.functions import ColumnOrName, as_column
from skysweep.operators.batches import from_rows, to_rows
from skysweep.operators.groups import (
    TASK_ROWS,
    repartition_across_cluster,
    estimate_task_count,
)
from skysweep.operators.joins import hashed_lookup, lookup
from skysweep.operators.ordered import earlier_sum, region, scan, total
from skysweep.sinks.tables import archive_existing_output, write_table

PART_BYTES = 2**25
# Approximate target size of each sort partition, in bytes of output text.
SORT_PARTITION_BYTES = 2**25

_MAX_NAME_LENGTH = 180
_COPY_BUFFER_BYTES = 2**23
_PART_SCHEMA = "part long, path string, records long, bytes long"


@dataclass(frozen=True)
class TextFiles:
    """Writer for ``<out_dir>/<folder>/<owner><suffix>`` files and a manifest table of their parts.

    Unless ``adding`` is set (append mode), an existing folder is first archived to ``_replaced``,
    so stale files are preserved but cannot be mistaken for current output.
    """

    out_dir: str
    folder: str
    suffix: str
    listing: str = "files"
    owner: str = "capture_id"
    adding: bool = False

    def write(
        self,
        fragments: DataFrame,
        order_by: Sequence[str],
        text: ColumnOrName = "text",
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Write each owner's ``text`` sorted by ``block`` and ``order_by``; return the manifest.

        A fragment that ends in a line feed terminates a record, and each block's last fragment must
        do so. ``text`` is evaluated after the final sort. To avoid also evaluating it up front,
        pass ``sizes``: rows of owner, ``block`` and ``bytes`` summing to roughly each block's size.
        """
        filesystem = FileSystem(fragments.sparkSession, self.out_dir)
        folder = filesystem.qualified(f"{self.out_dir}/{self.folder}")
        staging_dir = filesystem.qualified(f"{self.out_dir}/_parts-{uuid.uuid4().hex}")
        if sizes is None:
            sizes = fragments.withColumn("bytes", octet_length(text))
        schema = f"{self.owner} string, {_PART_SCHEMA}, whole boolean"

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return from_rows(
                _write_parts(batches, folder, self.suffix, staging_dir), schema
            )

        observation = Observation()
        try:
            written_parts = (
                self._in_parts(
                    fragments, write_table(self._parts(sizes), staging_dir, "blocks")
                )
                .sortWithinPartitions(self.owner, "block", *order_by)
                .select(self.owner, "part", "whole", as_column(text).alias("text"))
                .mapInArrow(write_parts, schema)
                .observe(observation, count_if(~col("whole")).alias("loose_parts"))
            )
            if not self.adding:
                archive_existing_output(
                    fragments.sparkSession, self.out_dir, self.folder
                )
            manifest = write_table(written_parts, self.out_dir, self.listing)
            if observation.get.get("loose_parts"):
                _concatenate_parts(manifest.where("NOT whole"), staging_dir)
        finally:
            filesystem.remove(staging_dir)
        return manifest

    def _in_parts(self, fragments: DataFrame, blocks: DataFrame) -> DataFrame:
        """Repartition fragments by owner and ``part``, scaling the task count with the text size.

        Only blocks of multipart files are joined, and those usually fit in a broadcast. Larger sets
        use a hash join, since a sort-merge join would sort all fragments in a fixed number of tasks.
        """
        total_bytes, multipart_block_count = blocks.agg(
            F.sum("bytes"), count_if(~col("whole"))
        ).first()
        join = hashed_lookup if multipart_block_count > TASK_ROWS else lookup
        multipart_blocks = blocks.where("NOT whole").drop("bytes")
        assigned = join(
            fragments, multipart_blocks, [self.owner, "block"], "left"
        ).fillna({"part": 0, "whole": True})
        return repartition_across_cluster(
            assigned,
            self.owner,
            "part",
            at_least=estimate_task_count(total_bytes or 0, SORT_PARTITION_BYTES),
        )

    def _parts(self, sizes: DataFrame) -> DataFrame:
        """Return each block's ``bytes`` and ``part``, with ``whole`` set for single-part files."""
        blocks = sizes.groupBy(self.owner, col("block").alias("own")).agg(
            F.sum("bytes").alias("bytes")
        )
        sums = {"start": earlier_sum("bytes"), "length": total("bytes")}
        offsets = scan(
            blocks.withColumn("block", region("own")), [self.owner], ["own"], **sums
        )
        return offsets.select(
            self.owner,
            col("own").alias("block"),
            "bytes",
            floor(col("start") / PART_BYTES).alias("part"),
            (col("length") < PART_BYTES).alias("whole"),
        )


def read_records(manifest: DataFrame, csv_quotes: bool = True) -> DataFrame:
    """Read the records of the manifest's files, numbered from 0 per file, without the line feed.

    With ``csv_quotes``, a line break inside double quotes does not end a record. The parts of a
    file are read in parallel.
    """
    owner_col = manifest.columns[0]

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, path, size, offset, first_no in to_rows(batches):
            filesystem, fs_path = _resolve_filesystem(path)
            with filesystem.open_input_file(fs_path) as file:
                records = _split_records(file.read_at(size, offset), csv_quotes)
            columns = [
                pa.repeat(owner, len(records)),
                first_no + np.arange(len(records)),
                records,
            ]
            yield pa.record_batch(columns, [owner_col, "record_no", "text"])

    window = Window.partitionBy(owner_col).orderBy("part")
    offsets = (F.sum(name).over(window) - col(name) for name in ("bytes", "records"))
    ranges = repartition_across_cluster(
        manifest.select(owner_col, "path", "bytes", *offsets, "part"), "path", "part"
    )
    return ranges.drop("part").mapInArrow(
        read_parts, f"{owner_col} string, record_no long, text string"
    )


def file_stem(owner: str) -> str:
    """Return a relative path that is unique per owner and safe on any file system.

    Slashes in an id become directories, so the output mirrors the layout of the source archive.
    """
    *folders, name = owner.split("/")
    escaped = [quote(folder, safe="").replace(".", "%2E") or "%" for folder in folders]
    return "/".join(map(_truncate_name, [*escaped, quote(name, safe="")]))


def _truncate_name(name: str) -> str:
    if len(name) <= _MAX_NAME_LENGTH:
        return name
    digest = hashlib.sha256(name.encode()).hexdigest()
    return name[: _MAX_NAME_LENGTH - len(digest)] + digest


def _part_path(staging_dir: str, path: str, part: int) -> str:
    return f"{staging_dir}/{hashlib.sha256(path.encode()).hexdigest()}.{part}"


def _write_parts(
    batches: Iterator[pa.RecordBatch], folder: str, suffix: str, staging_dir: str
) -> Iterator[tuple]:
    def as_buffers(arrays: Iterable[pa.Array]) -> Iterator[pa.Buffer]:
        nonlocal record_count
        for texts in arrays:
            record_count += pc.ends_with(texts, "\n").true_count
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
            yield data[bounds[0] : bounds[-1]]

    for (owner, part, is_single_part), slices in itertools.groupby(
        _split_batches_by_part(batches), itemgetter(0)
    ):
        path, record_count = f"{folder}/{file_stem(owner)}{suffix}", 0
        target = path if is_single_part else _part_path(staging_dir, path, part)
        size = _publish(target, as_buffers(map(itemgetter(1), slices)))
        yield owner, part, path, record_count, size, is_single_part


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    """Split each batch at part boundaries, yielding ``((owner, part, whole), texts)`` pairs."""
    for batch in filter(len, batches):
        *keys, texts = batch.columns
        texts = texts.cast(pa.large_string())
        key_changed = pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys[:2]))
        for start, stop in itertools.pairwise(
            [0, *np.flatnonzero(key_changed) + 1, len(batch)]
        ):
            yield tuple(key[start].as_py() for key in keys), texts[start:stop]


def _concatenate_parts(parts: DataFrame, staging_dir: str) -> None:
    def read_chunks(path: str, part_nos: Iterable[int]) -> Iterator[bytes]:
        for part in part_nos:
            filesystem, fs_path = _resolve_filesystem(
                _part_path(staging_dir, path, part)
            )
            with filesystem.open_input_stream(fs_path, compression=None) as file:
                while chunk := file.read(_COPY_BUFFER_BYTES):
                    yield chunk

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = (
            (_publish(path, read_chunks(path, part_nos)),)
            for path, part_nos in to_rows(batches)
        )
        return from_rows(sizes, "bytes long")

    files = parts.groupBy("path").agg(sort_array(collect_list("part")).alias("parts"))
    repartition_across_cluster(files, "path").mapInArrow(
        concatenate, "bytes long"
    ).write.format("noop").mode("append").save()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, authority, path = re.fullmatch(r"(?s)(.+?)://([^/]*)(.*)", uri).groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{re.sub('s3[an]', 's3', scheme)}://{authority}"
    )
    return filesystem, root.rstrip("/") + path


def _publish(uri: str, chunks: Iterable[bytes | pa.Buffer]) -> int:
    """Write to a temporary file, rename it into place, then verify and return its size."""
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        size = sum(map(file.write, chunks))
    filesystem.move(temp_path, path)
    if filesystem.get_file_info(path).size != size:
        raise OSError(f"{uri} does not hold the {size} bytes just written.")
    return size


def _split_records(data: bytes, csv_quotes: bool) -> pa.Array:
    byte_values = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(byte_values == ord("\n")) + 1
    if csv_quotes:
        ends = ends[
            np.searchsorted(np.flatnonzero(byte_values == ord('"')), ends) % 2 == 0
        ]
    buffers = [None, pa.py_buffer(np.insert(ends, 0, 0)), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
    return pc.binary_slice(lines, 0, -1).cast(pa.string())
