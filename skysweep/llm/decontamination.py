"""Detect benchmark contamination in training documents using a positional index of the corpus.

Each sliding window of words in a benchmark item is run as a phrase query, or as a proximity query
when ``slop`` is set. A document is contaminated when matches cover a large enough fraction of its
words. The index can be persisted and reused for new benchmarks. Edge cases:

- Documents with null text or no words are clean, and such items produce no windows. An item
  shorter than the window size forms a single window. Long texts are never truncated.
- The ``hit_share`` threshold is inclusive.
- Each document row is evaluated on its own text, even if its id is duplicated or null.
- Items with the same id count as one. Items with a null id count toward ``n_hit`` but are not
  listed in ``items``.
- An empty corpus gives an empty result. With an empty benchmark, all documents are clean.
- Extra columns are ignored regardless of name, and ``decontaminate`` returns them unchanged.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    md5,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from skysweep.llm.common.columns import column
from skysweep.llm.common.frames import anti_join_keys
from skysweep.llm.positional_index import PositionalIndex
from skysweep.llm.tables import read_corpus


@dataclass(frozen=True)
class Decontaminator:
    """Flags documents in which benchmark matches cover at least ``hit_share`` of the words.

    Each query is ``window`` words long, and a match may contain up to ``slop`` inserted words.
    """

    window: int = 13
    slop: int = 0
    hit_share: float = 0.05
    id_col: str = "doc_id"
    item_col: str = "item_id"
    text_col: str = "text"

    def index(self, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Build a positional index in the new directory ``path``, or in scratch space by default."""
        return PositionalIndex.build(
            self._texts(docs, column(self.id_col).alias("id")), path
        )

    def report(self, index: PositionalIndex, benchmark: DataFrame) -> DataFrame:
        """Return each document's id, ``n_words``, ``n_hit``, ``contaminated``, the sorted ids of
        matched ``items``, and their ``matches`` as half-open ``start``/``stop`` word ranges.
        """
        queries = self._texts(benchmark, column(self.item_col).alias("item"))
        doc_matches = (
            index.search(queries, self.window, self.slop)
            .groupBy("segment", "offset")
            .agg(
                sort_array(collect_set(struct("start", "stop", "item"))).alias(
                    "matches"
                )
            )
        )
        threshold = Fraction(self.hit_share).limit_denominator(10**6)
        n_hit, n_words = col("n_hit"), col("n_words")
        is_contaminated = (n_hit > 0) & (
            n_hit * threshold.denominator >= n_words * threshold.numerator
        )
        return (
            index.documents()
            .join(doc_matches, ["segment", "offset"], "left")
            .withColumn("matches", coalesce("matches", array()))
            .withColumn("n_hit", _count_covered_words(col("matches")))
            .select(
                col("id").alias(self.id_col),
                "n_words",
                "n_hit",
                is_contaminated.alias("contaminated"),
                sort_array(array_distinct(array_compact("matches.item"))).alias(
                    "items"
                ),
                "matches",
            )
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        # Key rows by a hash of their text, since ids may be duplicated or null.
        text_hash = unhex(md5(column(self.text_col).cast("string")))
        report = self.report(
            PositionalIndex.build(self._texts(docs, text_hash.alias("id"))), benchmark
        )
        contaminated_hashes = (
            report.where("contaminated").select(column(self.id_col)).distinct()
        )
        return anti_join_keys(docs, text_hash, contaminated_hashes)

    def _texts(self, df: DataFrame, key: Column) -> DataFrame:
        return df.select(key, column(self.text_col).cast("string").alias("text"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc["stop"], span["stop"])
        n_new_words = stop - greatest(acc["stop"], span["start"])
        return struct((acc["words"] + n_new_words).alias("words"), stop.alias("stop"))

    return aggregate(spans, expr("named_struct('words', 0L, 'stop', 0L)"), merge_span)[
        "words"
    ]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark hits per document, summarizing matched items as a count and a digest."""
    decontaminator = Decontaminator()
    index = decontaminator.index(read_corpus(spark, data_dir, "documents"))
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return decontaminator.report(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
