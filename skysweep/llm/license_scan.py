"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

A *passage* is a span of whole sentences or lines, anywhere in a text, whose first and last sentence
each overlap a template bigram. Passages are normalized to lowercase ASCII letters and digits with
canonical spellings. A passage with ``n`` bigrams, counting repeats, can reach coefficient ``t``
only against templates with ``n * t / (2 - t)`` to ``n * (2 - t) / t`` bigrams, so only those are
compared. The scan is a single pass with no shuffle. Edge cases:

- A null or empty text has no matches and no license. Long texts are not truncated.
- The threshold is inclusive. Ties between templates go to the shorter one, then to the one listed
  first. Ties between overlapping passages go to the earlier one.
- Rows are scanned independently, including duplicates and rows with a null id.
- Empty input produces an empty result. Other columns are ignored, regardless of their names.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from skysweep.llm.common.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    ranges,
)
from skysweep.llm.common.columns import column
from skysweep.llm.common.tokens import (
    TokenizedTexts,
    tokenize_texts,
    split_text_batches,
    to_utf8_buffer,
    build_translation_table,
)
from skysweep.llm.licenses import TEMPLATES, LicenseTemplate
from skysweep.llm.tables import read_corpus

_TRANSLATION_TABLE = build_translation_table(rb"[^a-z0-9]")
# Maps each spelling variant to its canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}
# Prevents floating-point error from pruning a template that scores exactly at the threshold.
_EPSILON = 1e-9

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "license": pa.string(),
        "terms": pa.string(),
        "dice": pa.float64(),
        "shared_bigrams": pa.int64(),
    }
)


@dataclass(frozen=True)
class LicenseScanner:
    """Finds passages whose Dice coefficient with any of ``templates`` is at least ``threshold``."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    threshold: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, its ``matches`` with zero-based code point offsets, and the
        ``license``, ``terms`` and ``dice`` of the first match with the most shared bigrams.
        """
        matcher = _TemplateMatcher(self.templates, self.threshold)

        def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                yield pa.record_batch(
                    {"id": batch["id"], "matches": matcher.find(batch["text"])}
                )

        texts = docs.select(
            column(self.id_col).alias("id"),
            column(self.text_col).cast("string").alias("text"),
        )
        schema = StructType([texts.schema["id"]]).add(
            "matches", from_arrow_type(pa.list_(_MATCH_TYPE))
        )
        shared_counts = col("matches.shared_bigrams")
        best_match = get(
            "matches",
            (array_position(shared_counts, array_max(shared_counts)) - 1).cast("int"),
        )
        return texts.mapInArrow(scan_batches, schema.toNullable()).select(
            col("id").alias(self.id_col),
            *(best_match[field].alias(field) for field in ("license", "terms", "dice")),
            "matches",
        )


class _TemplateMatcher:
    """Matches passages against a matrix of per-template bigram counts, sorted by template size."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        tokens = _tokenize_and_normalize(
            pa.array([template.text for template in templates], pa.string())
        )
        sizes = np.diff(tokens.bounds) - 1
        if not 0 < threshold <= 1 or sizes.min(initial=len(sizes)) < 1:
            raise ValueError(
                "Give a threshold in (0, 1] and templates of at least two words."
            )
        self._threshold = threshold - _EPSILON
        self._vocabulary = tokens.vocabulary.unique()

        template_ids = parent_indices(tokens.bounds)
        same_template = template_ids[:-1] == template_ids[1:]
        self._bigrams, bigram_ids = np.unique(
            self._bigram_keys(tokens)[same_template], return_inverse=True
        )
        counts = np.zeros((len(templates), len(self._bigrams)), np.uint16)
        np.add.at(counts, (template_ids[1:][same_template], bigram_ids), 1)

        size_order = np.argsort(sizes, kind="stable")
        self._sizes = sizes[size_order]
        self._counts = counts[size_order]
        self._labels = [(templates[i].license, templates[i].terms) for i in size_order]

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the matches in each text. Overlapping passages are ranked by shared minus
        differing bigrams, so a full license takes precedence over a notice in its first line.
        """
        data, text_bounds = to_utf8_buffer(texts)
        byte_values = np.frombuffer(data, np.uint8)
        offsets = np.union1d(text_bounds, _find_sentence_ends(byte_values))
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        sentences = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        text_ids = np.searchsorted(text_bounds, offsets[:-1], "right") - 1
        continuation_offsets = np.flatnonzero(byte_values >> 6 == 2)

        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(sentences), bool)
        for _, first, stop, *match in sorted(
            self._fits(_tokenize_and_normalize(sentences), text_ids)
        ):
            if not is_matched[first:stop].any():
                is_matched[first:stop] = True
                passage = data[offsets[first] : offsets[stop]]
                start = offsets[stop] - len(passage.lstrip())
                end = offsets[first] + len(passage.rstrip())
                byte_offsets = np.array([text_bounds[text_ids[first]], start, end])
                text_start, start, end = (
                    byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
                ).tolist()
                matches[text_ids[first]].append(
                    (start - text_start, end - text_start, *match)
                )
        return pa.array(map(sorted, matches), pa.list_(_MATCH_TYPE))

    def _fits(self, sentences: TokenizedTexts, text_ids: np.ndarray) -> Iterator[tuple]:
        """Yield the sort key, sentence range, template labels and scores of matching passages."""
        keys = self._bigram_keys(sentences)
        bigram_ids = np.asarray(
            pc.index_in(keys, pa.array(self._bigrams)).fill_null(-1)
        )
        cached_best_template = functools.lru_cache(maxsize=4096)(self._best_template)
        for first, stop in self._passages(sentences.bounds, text_ids, bigram_ids >= 0):
            passage = bigram_ids[sentences.bounds[first] : sentences.bounds[stop] - 1]
            if match := cached_best_template(passage.tobytes()):
                template_idx, shared = match
                total = len(passage) + int(self._sizes[template_idx])
                dice = 2 * shared / total
                yield total - 3 * shared, first, stop, *self._labels[
                    template_idx
                ], dice, shared

    def _passages(
        self, bounds: np.ndarray, text_ids: np.ndarray, is_known: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate sentence ranges that are short enough to match the largest template and
        contain enough template bigrams, as flagged by ``is_known``."""
        min_ratio = self._threshold / (2 - self._threshold)
        max_length = self._sizes[-1] / min_ratio
        sentence_ids = parent_indices(bounds)
        known_cumsum = lengths_to_offsets(is_known)
        seeds = np.union1d(sentence_ids[:-1][is_known], sentence_ids[1:][is_known])
        seed_limits = np.minimum(
            np.searchsorted(bounds[seeds + 1] - 1, bounds[seeds] + max_length, "right"),
            np.searchsorted(text_ids[seeds], text_ids[seeds], "right"),
        )
        span_counts = np.maximum(seed_limits - np.arange(len(seeds)), 0)
        for chunk in slice_by_weight(span_counts, 2**18):
            first = np.repeat(seeds[chunk], span_counts[chunk])
            stop = (
                seeds[ranges(np.arange(chunk.start, chunk.stop), span_counts[chunk])]
                + 1
            )
            begin, end = bounds[first], bounds[stop] - 1
            is_candidate = known_cumsum[end] - known_cumsum[begin] >= min_ratio * (
                end - begin
            )
            yield from zip(first[is_candidate].tolist(), stop[is_candidate].tolist())

    def _best_template(self, passage: bytes) -> tuple[int, int] | None:
        """Return the best template's index and shared bigram count, or None if below threshold."""
        bigram_ids = np.frombuffer(passage, np.int32)
        size = len(bigram_ids)
        min_ratio = self._threshold / (2 - self._threshold)
        low, high = np.searchsorted(self._sizes, [size * min_ratio, size / min_ratio])
        if low == high:
            return None
        unique_ids, counts = np.unique(bigram_ids[bigram_ids >= 0], return_counts=True)
        shared = np.minimum(self._counts[low:high, unique_ids], counts).sum(axis=1)
        dice = 2 * shared / (size + self._sizes[low:high])
        best = dice.argmax()
        return (
            (int(low + best), int(shared[best]))
            if dice[best] >= self._threshold
            else None
        )

    def _bigram_keys(self, tokens: TokenizedTexts) -> np.ndarray:
        """Encode each bigram as an integer key. All out-of-vocabulary words share one code."""
        oov_code = len(self._vocabulary)
        codes = pc.index_in(tokens.vocabulary, self._vocabulary).fill_null(oov_code)
        codes = codes.to_numpy().astype(np.int64)[tokens.codes]
        return codes[:-1] * (oov_code + 1) + codes[1:]


def _tokenize_and_normalize(texts: pa.Array) -> TokenizedTexts:
    tokens = tokenize_texts(texts, _TRANSLATION_TABLE)
    variants, canonical = (
        pa.array(spellings, pa.large_string())
        for spellings in zip(*_SPELLING_VARIANTS.items())
    )
    replacements = canonical.take(pc.index_in(tokens.vocabulary, variants))
    return tokens._replace(vocabulary=pc.coalesce(replacements, tokens.vocabulary))


def _find_sentence_ends(byte_values: np.ndarray) -> np.ndarray:
    """Return the offsets after each newline, and after ``.``, ``!`` or ``?`` before whitespace."""
    current = byte_values[:-1]
    following = byte_values[1:]
    is_terminator = (
        (current == ord(".")) | (current == ord("!")) | (current == ord("?"))
    )
    return (
        np.flatnonzero(
            (current == ord("\n")) | (is_terminator & (following <= ord(" ")))
        )
        + 1
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license (null if none is detected) and all matching passages."""
    return LicenseScanner().scan(read_corpus(spark, data_dir, "documents"))
