"""Vectorized tokenization and word n-gram hashing for Arrow batches."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skysweep.llm.common.arrays import (
    lengths_to_offsets,
    list_sums,
    slice_by_weight,
    ranges,
)

# Bytes of text a task processes at a time. Working memory is about 20 times this size.
SLICE_BYTES = 2**21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where ``codes[bounds[i]:bounds[i + 1]]`` belong to text ``i``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return pd.util.hash_array(vocab_bytes, categorize=False)[self.codes]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the total ``text`` size of each. Individual texts are never split."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_weight(text_sizes, max_bytes)
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def tokenize_texts(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    data, offsets = to_utf8_buffer(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.translate(translation_table))
    normalized = pc.ascii_trim_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    has_words = pc.binary_length(normalized).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(normalized.filter(has_words))
    word_counts = np.zeros(len(texts), np.int64)
    word_counts[has_words] = word_lists.value_lengths()
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(), lengths_to_offsets(word_counts), encoded.dictionary
    )


def build_shingle_sets(
    word_hashes: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    A text shorter than ``width`` words yields a single shingle; a text with no words yields none.
    """
    n_words = np.diff(word_offsets)
    # Zero-pad each text so shingles never span two texts and short texts still fill one shingle.
    starts = word_offsets[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(word_hashes) + width * (len(n_words) + 1), np.uint64)
    padded[ranges(starts, n_words)] = word_hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[ranges(starts, n_shingles)].view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = shingles[1:] != shingles[:-1]
    is_distinct[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(list_sums(is_distinct, offsets))
