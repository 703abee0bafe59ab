"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage is materialized as Parquet in the shared scratch directory and read by the next. Stages
preserve all input columns, regardless of name, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from skysweep.llm.decontamination import Decontaminator
from skysweep.llm.jaccard_join import JaccardJoin
from skysweep.llm.mixing import Mixer
from skysweep.llm.quality_rules import Cascade
from skysweep.llm.sharding import Sharder
from skysweep.llm.tables import read_corpus
from skysweep.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return Cascade().tuned(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of 5-word shingles.

    Rows with the same id are deduplicated. Rows with a null id or no words are always kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row in which at least 5% of the words overlap with benchmark passages."""
    return Decontaminator().decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cycling weights 5, 2 and 1, ordering the null source last.

    Each row is sampled at most twice. Copies keep their ``doc_id``; rows with no words are dropped.
    """
    return Mixer(weights=(5, 2, 1), budget=1.5, max_copies=2).mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``shard`` and ``slot`` on every row. Rows with equal or null ids share a shard."""
    return Sharder(shards=16).assign(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
