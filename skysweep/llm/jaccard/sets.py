"""Convert texts to hashed shingle sets, fingerprints and count vectors."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skysweep.llm.common.arrays import to_list_array, parent_indices
from skysweep.llm.common.tokens import (
    WHITESPACE_TABLE,
    build_shingle_sets,
    tokenize_texts,
    split_text_batches,
)


def shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ids, flattened shingle sets and offsets for each slice of ``id``/``text`` rows."""
    for batch in split_text_batches(batches):
        tokens = tokenize_texts(batch["text"], WHITESPACE_TABLE)
        yield batch["id"], *build_shingle_sets(tokens.hashes(), tokens.bounds, width)


def compute_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's ``id`` with the ``size`` and 128-bit ``digest`` of its shingle set."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, shingles, offsets in shingle_batches(batches, width):
            digests = [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {"id": ids, "size": np.diff(offsets), "digest": digests}
            )

    return texts.mapInArrow(fingerprint_batches, "id long, size long, digest binary")


def build_count_vectors(texts: DataFrame, width: int, n_groups: int) -> DataFrame:
    """Return ``id``, ``size``, ``shingles`` and ``counts``, the number of shingles per hash group."""

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, shingles, offsets in shingle_batches(batches, width):
            flat_idx = parent_indices(offsets) * n_groups + shingles % n_groups
            counts = np.bincount(flat_idx, minlength=len(ids) * n_groups).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "id": ids,
                    "size": np.diff(offsets),
                    "shingles": to_list_array(shingles, offsets),
                    "counts": to_list_array(counts, np.arange(len(ids) + 1) * n_groups),
                }
            )

    return texts.mapInArrow(
        vectorize_batches, "id long, size long, shingles array<long>, counts array<int>"
    )
