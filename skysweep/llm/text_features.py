"""Document-level text statistics for quality filtering in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skysweep.llm.common.arrays import list_sums, parent_indices
from skysweep.llm.common.tokens import (
    WHITESPACE_TABLE,
    build_shingle_sets,
    tokenize_texts,
    to_utf8_buffer,
)

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_phrases",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Empty and null texts yield all zeros."""
    data, offsets = to_utf8_buffer(texts)
    text_bytes = np.split(np.frombuffer(data, np.uint8), offsets[1:-1])
    byte_freqs = np.array(
        [np.bincount(text, minlength=256) / max(len(text), 1) for text in text_bytes]
    )
    features = {
        name: byte_freqs[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    features["byte_entropy"] = -(
        byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
    ).sum(axis=1)

    tokens = tokenize_texts(texts, WHITESPACE_TABLE)
    features["words"] = np.diff(tokens.bounds)
    token_lengths = pc.binary_length(tokens.vocabulary).to_numpy()[tokens.codes]
    text_token_keys, counts = np.unique(
        parent_indices(tokens.bounds) << 32 | tokens.codes, return_counts=True
    )
    top_token_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_token_counts, text_token_keys >> 32, counts)
    word_totals = {
        "word_length": list_sums(token_lengths, tokens.bounds),
        "short_words": list_sums(token_lengths <= 3, tokens.bounds),
        "distinct_words": np.bincount(text_token_keys >> 32, minlength=len(texts)),
        "commonest_word": top_token_counts,
    }
    features |= {
        name: total / np.maximum(features["words"], 1)
        for name, total in word_totals.items()
    }
    shingle_counts = np.diff(
        build_shingle_sets(tokens.hashes(), tokens.bounds, width=4)[1]
    )
    features["distinct_phrases"] = shingle_counts / np.maximum(features["words"] - 3, 1)
    return np.column_stack([features[name] for name in FEATURES])
