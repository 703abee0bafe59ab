"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a single document-partitioned Parquet table: every few megabytes of text form a
*segment* with its own posting lists. As a result, building it needs no shuffle, posting list length
is bounded by the segment's word count, and all lists needed for a match are processed in one task.
A search reads only the postings of its query terms.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from skysweep.llm.common.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    ranges,
    run_offsets,
)
from skysweep.llm.common.tokens import (
    ALPHANUMERIC_TABLE,
    tokenize_texts,
    split_text_batches,
    to_utf8_buffer,
)
from skysweep.workspace import materialize, new_scratch_path

SEGMENT_BYTES = 2**22
# Bytes of query text broadcast to the executors at a time.
QUERY_BLOCK_BYTES = 2**22
# Number of candidate matches a task evaluates per batch.
_CANDIDATE_BATCH_SIZE = 2**19

# A row is either a posting list (term, gaps) or a document of the segment (id, offset, n_words).
_POSTINGS_SCHEMA = "segment long, term string, gaps binary, offset long, n_words long"


@dataclass(frozen=True)
class PositionalIndex:
    rows: DataFrame

    @classmethod
    def build(
        cls,
        texts_df: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index ``id`` and ``text`` rows into the new directory ``path``, or a scratch path."""
        spark = texts_df.sparkSession
        path = path or new_scratch_path(spark, "postings")
        schema = (
            StructType.fromDDL(_POSTINGS_SCHEMA)
            .add("id", texts_df.schema["id"].dataType)
            .toNullable()
        )
        index_df = texts_df.mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), schema
        )
        options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
        index_df.write.options(**options).parquet(path)
        return cls(spark.read.schema(schema).parquet(path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return each document's ``id`` and ``n_words``, keyed by ``segment`` and ``offset``."""
        return self.rows.where("offset IS NOT NULL").select(
            "segment", "offset", "id", "n_words"
        )

    def search(
        self,
        queries_df: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find the document spans that match a sliding window of each query ``item``'s ``text``.

        A window is ``window`` consecutive words, or the whole query if it is shorter. It matches
        when its words appear in order with at most ``slop`` intervening words in total. Each result
        row has the document key (``segment``, ``offset``), the ``item``, and the zero-based word
        range [``start``, ``stop``). Overlapping matches for the same item are merged.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "The window must be positive and the slop must not be negative."
            )
        match_dfs = (
            materialize(
                self._search_block(
                    block, queries_df.schema["item"].dataType, window, slop
                )
            )
            for block in _iter_query_blocks(queries_df, block_bytes)
        )
        return reduce(DataFrame.unionByName, match_dfs)

    def _search_block(
        self, block: list, item_type, window: int, slop: int
    ) -> DataFrame:
        spark = self.rows.sparkSession
        tokens = tokenize_texts(
            pa.array([row.text for row in block], pa.string()), ALPHANUMERIC_TABLE
        )
        windows = _build_query_windows(tokens.codes, tokens.bounds, window)
        terms = pa.table(
            {"term": tokens.vocabulary, "code": np.arange(len(tokens.vocabulary))}
        )
        terms = spark.createDataFrame(terms, "term string, code long")
        items_df = spark.createDataFrame(
            pa.table(
                {"query": np.arange(len(block)), "item": [row.item for row in block]}
            ),
            StructType.fromDDL("query long").add("item", item_type),
        )
        return (
            self.rows.join(broadcast(terms), "term")
            .select("segment", "code", "gaps")
            .groupBy("segment")
            .cogroup(
                self.documents().selectExpr("segment AS own", "`offset`").groupBy("own")
            )
            .applyInArrow(
                lambda postings, documents: _search_segment(
                    postings, documents, windows, slop
                ),
                "segment long, offset long, query long, start long, stop long",
            )
            .join(broadcast(items_df), "query")
            .drop("query")
        )


def _build_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's rows, with positions delta-encoded as uint32 so they compress well."""
    for batch_idx, batch in enumerate(split_text_batches(batches, segment_bytes)):
        segment_id = TaskContext.get().partitionId() << 32 | batch_idx
        codes, bounds, terms = tokenize_texts(batch["text"], ALPHANUMERIC_TABLE)
        # Skip one position after each document so that empty documents get a unique offset.
        positions = np.arange(len(codes)) + parent_indices(bounds)
        positions = np.sort(codes.astype(np.int64) << 32 | positions).astype("<u4")
        term_offsets = lengths_to_offsets(np.bincount(codes, minlength=len(terms)))
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
        buffers = [
            None,
            pa.py_buffer((4 * term_offsets).astype(np.int32)),
            pa.py_buffer(gaps),
        ]
        postings = {
            "term": terms.cast(pa.string()),
            "gaps": pa.Array.from_buffers(pa.binary(), len(terms), buffers),
        }
        doc_offsets = bounds[:-1] + np.arange(len(batch))
        documents = {
            "offset": doc_offsets,
            "n_words": np.diff(bounds),
            "id": batch["id"],
        }
        rows = pa.concat_tables(
            map(pa.table, (postings, documents)), promote_options="default"
        )
        yield from rows.add_column(
            0, "segment", pa.repeat(segment_id, len(rows))
        ).to_batches()


def _iter_query_blocks(queries_df: DataFrame, block_bytes: int) -> Iterator[list]:
    """Stream queries to the driver in size-bounded blocks, always yielding at least one block."""
    block, size = [], 0
    for row in queries_df.select("item", "text").where("text != ''").toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text.encode())
    yield block


class _QueryWindows(NamedTuple):
    """Distinct windows as rows of term codes, padded with -1, and the queries containing each."""

    terms: np.ndarray
    queries: np.ndarray
    query_bounds: np.ndarray


def _build_query_windows(
    codes: np.ndarray, bounds: np.ndarray, window: int
) -> _QueryWindows:
    n_words = np.diff(bounds)
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    query_ids = parent_indices(lengths_to_offsets(n_windows))
    indices = ranges(bounds[:-1], n_windows)[:, None] + np.arange(window)
    terms = np.where(
        indices < bounds[query_ids + 1, None], codes.take(indices, mode="clip"), -1
    )
    terms, window_ids = np.unique(terms, axis=0, return_inverse=True)
    window_query_keys = np.unique(window_ids.ravel() << 32 | query_ids)
    return _QueryWindows(
        terms, window_query_keys & 0xFFFFFFFF, run_offsets(window_query_keys >> 32)
    )


class _Postings:
    """A segment's posting lists as one sorted array of packed (term code, position) keys."""

    def __init__(self, rows: pa.Table, n_terms: int):
        rows = rows.sort_by("code")
        codes = np.asarray(rows["code"])
        data, bounds = to_utf8_buffer(rows["gaps"].combine_chunks())
        lengths = np.diff(bounds) // 4
        prefix_sums = lengths_to_offsets(np.frombuffer(data, "<u4"))
        keys = prefix_sums[1:] + np.repeat(
            (codes << 32) - prefix_sums[bounds[:-1] // 4], lengths
        )
        self._keys = np.append(keys, (n_terms + 1) << 32)
        self.lengths = np.zeros(n_terms, np.int64)
        self.lengths[codes] = lengths

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        starts = np.searchsorted(self._keys, terms << 32)
        return self._keys[ranges(starts, self.lengths[terms])] & 0xFFFFFFFF

    def following(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or 2^32 if there is none."""
        next_keys = self._keys[np.searchsorted(self._keys, (terms << 32) + positions)]
        return np.minimum(next_keys - (terms << 32), 2**32)


def _search_segment(
    rows: pa.Table, documents: pa.Table, windows: _QueryWindows, slop: int
) -> pa.Table:
    doc_offsets = np.sort(np.asarray(documents["offset"]))
    postings = _Postings(rows, int(windows.terms.max(initial=0)) + 1)
    spans = np.zeros((2, 0), np.int64)
    for window_ids, start, stop in _find_occurrences(postings, windows.terms, slop):
        same_doc = np.searchsorted(doc_offsets, start, "right") == np.searchsorted(
            doc_offsets, stop, "right"
        )
        window_ids = window_ids[same_doc]
        matches = np.stack([start[same_doc], stop[same_doc]])
        n_queries = np.diff(windows.query_bounds)[window_ids]
        for batch in slice_by_weight(n_queries, _CANDIDATE_BATCH_SIZE):
            query_ids = windows.queries[
                ranges(windows.query_bounds[window_ids[batch]], n_queries[batch])
            ]
            query_spans = (query_ids << 32) + np.repeat(
                matches[:, batch], n_queries[batch], axis=1
            )
            spans = _merge_spans(np.hstack([spans, query_spans]))

    query_ids, (start, stop) = spans[0] >> 32, spans & 0xFFFFFFFF
    offset = doc_offsets[np.searchsorted(doc_offsets, start, "right") - 1]
    matches = {
        "offset": offset,
        "query": query_ids,
        "start": start - offset,
        "stop": stop - offset,
    }
    return pa.table(
        {"segment": pa.repeat(documents["own"][0], len(query_ids)), **matches}
    )


def _find_occurrences(
    postings: _Postings, windows: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as (window ids, start positions, stop positions).

    Candidate starts are the positions of a window's rarest term minus its offset in the window.
    The remaining posting lists then filter the candidates, in order of increasing term frequency.
    """
    frequency = np.where(windows < 0, 2**32, postings.lengths[windows])
    candidate_ids = np.flatnonzero(frequency.min(axis=1) > 0)
    windows = windows[candidate_ids].astype(np.int64)
    frequency = frequency[candidate_ids]
    term_offsets = np.argsort(frequency, axis=1)
    terms = np.take_along_axis(windows, term_offsets, axis=1)
    min_frequency = postings.lengths[terms[:, 0]]
    n_words = (windows >= 0).sum(axis=1)

    for batch in slice_by_weight(min_frequency * (slop + 1), _CANDIDATE_BATCH_SIZE):
        row = np.repeat(np.arange(batch.start, batch.stop), min_frequency[batch])
        start = postings.positions(terms[batch, 0]) - term_offsets[row, 0]
        row = np.repeat(row, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        row, start = row[start >= 0], start[start >= 0]
        for rank in range(1, windows.shape[1]):
            expected = start + term_offsets[row, rank]
            within_slop = (
                postings.following(terms[row, rank], expected) <= expected + slop
            )
            mask = within_slop | (rank >= n_words[row])
            row, start = row[mask], start[mask]
        stop = start + n_words[row]
        if slop:
            stop = _match_window_ends(postings, windows[row], start)
            mask = postings.following(windows[row, 0], start) == start
            mask &= stop - start <= n_words[row] + slop
            row = row[mask]
            start = start[mask]
            stop = stop[mask]
        yield candidate_ids[row], start, stop


def _match_window_ends(
    postings: _Postings, windows: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return each window's exclusive end position after greedily matching its terms in order."""
    for term in windows.T:
        position = np.where(term < 0, position, postings.following(term, position) + 1)
    return position


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans. Input and output are 2 x N arrays of starts, stops."""
    starts, stops = np.sort(spans, axis=1)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > stops[:-1]
    return np.stack([starts[is_first], stops[np.roll(is_first, -1)]])
