import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skysweep.llm.common import tokens
from skysweep.llm.common.arrays import slice_by_weight
from tests.llm.support import ASCII_LOWERCASE_MAP, spaced_words

TEXT_LISTS = st.lists(
    st.none() | st.text("aAbÉ9 \t\n\x00,\xa0😀", max_size=30), min_size=2, max_size=8
)
no_deadline = settings(deadline=None, database=None)


def to_word_lists(tokenized: tokens.TokenizedTexts) -> list[list[str]]:
    flat_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        flat_words[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@no_deadline
@given(TEXT_LISTS)
def test_tokenization_matches_reference_patterns(texts):
    sliced = pa.array(texts, pa.string())[1:]
    lowercased = [(t or "").translate(ASCII_LOWERCASE_MAP) for t in texts]
    whitespace_tokens = tokens.tokenize_texts(sliced, tokens.WHITESPACE_TABLE)
    assert to_word_lists(whitespace_tokens) == list(map(spaced_words, lowercased[1:]))
    alphanumeric_tokens = tokens.tokenize_texts(sliced, tokens.ALPHANUMERIC_TABLE)
    assert to_word_lists(alphanumeric_tokens) == [
        re.findall(r"[a-z0-9\x80-\U0010FFFF]+", t) for t in lowercased[1:]
    ]


@no_deadline
@given(TEXT_LISTS, st.integers(1, 5))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    tokenized = tokens.tokenize_texts(
        pa.array(texts, pa.string()), tokens.WHITESPACE_TABLE
    )
    hashes, bounds = tokens.build_shingle_sets(
        tokenized.hashes(), tokenized.bounds, width
    )
    hash_sets = np.split(hashes, bounds[1:-1])
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in to_word_lists(tokenized)
    ]
    assert [np.isin(a, b).sum() for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_slices_respect_weight_limit_unless_single_item_exceeds_it():
    slices = slice_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]
