"""Jaccard similarity self-join on word n-gram shingles, using R-trees over count vectors.

Shingles are hashed into groups, and each set is represented by its vector of per-group counts.
R-trees over these vectors bound the overlap by the sum of element-wise minima, so shingle sets are
fetched and compared only for the remaining candidate pairs. The join is exact up to collisions of
64-bit shingle hashes. Identical sets are deduplicated before the join, and ``jaccard.partitioning``
distributes the vectors across many trees of bounded size.

Clusters of near-duplicates skip pairwise comparison: sets that link to the cluster's pivot are
connected through it. Jaccard distance is a metric, so sets within half the maximum distance of the
pivot also all link to each other, and those links are counted without being materialized.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Edge cases:

- A null or blank text has an empty set and no links. A text with fewer words than the shingle
  width yields a single shingle of all its words. Long texts are not truncated.
- The similarity threshold is inclusive.
- Rows with the same id are deduplicated to one document, keeping the maximum text value.
- Rows with a null id cannot be linked: they are excluded from similarity results and are never
  dropped by deduplication.
- Empty input produces an empty result. Other columns are ignored, regardless of their names.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    nvl,
    struct,
)

from skysweep.llm.common.columns import column
from skysweep.llm.common.frames import deduplicate_by_id, semi_join_keys, anti_join_keys
from skysweep.llm.jaccard import crowds, partitioning, tile_join
from skysweep.llm.jaccard.components import connected_components
from skysweep.llm.jaccard.sets import build_count_vectors, compute_fingerprints
from skysweep.llm.tables import read_corpus
from skysweep.operators.groups import repartition_across_cluster
from skysweep.operators.joins import lookup
from skysweep.workspace import materialize


class _JoinIndex(NamedTuple):
    """Each document's equivalence class, each class's pivot, and the candidates grouped by tile."""

    documents: DataFrame
    pivots: DataFrame
    tiles: GroupedData


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``groups`` is the count vector length and ``tile_shingles`` is the approximate number of
    shingles on each side of a tile. Both affect performance only. Ids must be integers.
    """

    width: int = 5
    threshold: float = 0.8
    groups: int = 128
    tile_shingles: int = partitioning.TILE_SHINGLES
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.groups, self.tile_shingles) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its
        connected component."""
        index = self._index(self._unique(docs), closeness=self._fraction())
        return self._per_document(index, _find_components(index, self._forests(index)))

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the components plus ``n_links``, the number of other documents similar to each.

        Counting links requires pairwise comparisons within loose near-duplicate clusters.
        """
        index = self._index(self._unique(docs), closeness=(1 + self._fraction()) / 2)
        forests = self._forests(index)
        link_stats = (
            forests.select("id", "linked")
            .union(_links_by_shared_pivot(index))
            .unionByName(_find_components(index, forests), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.sum("linked").alias("linked"),
                F.min("component_id").alias("component_id"),
            )
        )
        return self._per_document(
            index, link_stats, "coalesce(linked, 0) + copies - 1 AS n_links"
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs, without expanding exact duplicates.

        The first DataFrame has ``id_a`` < ``id_b`` and ``similarity`` for pairs of representatives.
        The second maps each document's id to its ``representative``, the smallest id with the same
        shingle set.
        """
        index = self._index(self._unique(docs), closeness=Fraction(1))
        threshold = self._fraction()
        pairs = index.tiles.applyInArrow(
            lambda tile: tile_join.pairs(tile, threshold),
            "id_a long, id_b long, similarity double",
        )
        return pairs, index.documents.select(
            col("id").alias(self.id_col), "representative"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the document with the smallest id in each component, with its row unchanged."""
        docs = self._unique(docs)
        index = self._index(docs, closeness=self._fraction())
        exact_duplicates = index.documents.where("id != representative").select("id")
        near_duplicates = _find_components(index, self._forests(index)).select("id")
        return anti_join_keys(
            docs, column(self.id_col), exact_duplicates.union(near_duplicates)
        )

    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _unique(self, docs: DataFrame) -> DataFrame:
        return deduplicate_by_id(docs, self.id_col, self.text_col)

    def _index(self, docs: DataFrame, closeness: Fraction) -> _JoinIndex:
        """Build the join index. Sets with similarity >= ``closeness`` to a shared pivot are not
        paired with each other."""
        threshold = self._fraction()
        texts = docs.select(
            column(self.id_col).cast("long").alias("id"),
            column(self.text_col).cast("string").alias("text"),
        ).where("id IS NOT NULL")
        fingerprints = materialize(compute_fingerprints(texts, self.width))
        documents = materialize(_with_equivalence_classes(fingerprints))
        representatives = documents.where("id = representative AND size > 0")

        total_shingles = fingerprints.agg(F.sum("size")).first()[0] or 0
        unique_counts = partitioning.count_unique_shingles(
            texts, self.width, threshold, total_shingles
        )
        linkable = representatives.join(unique_counts, "id", "left").where(
            coalesce("private", lit(0)) < partitioning.prefix_length(threshold)
        )
        texts = semi_join_keys(texts, col("id"), linkable.select("id"))
        sets = materialize(build_count_vectors(texts, self.width, self.groups))

        members = materialize(partitioning.blocks(sets, threshold))
        pivots = materialize(crowds.pivots(members, sets, closeness))
        members = lookup(members, pivots, ["id"], "left").withColumn(
            "pivot", nvl("pivot", "id")
        )
        assignments = partitioning.tiles(members, self.tile_shingles)
        candidates = _group_by_tile(
            assignments.join(sets.select("id", "counts"), "id")
        ).applyInArrow(
            lambda tile: tile_join.filter_candidate_rows(tile, threshold),
            "id long, pivot long, block long, tile long, side int",
        )
        return _JoinIndex(
            documents,
            pivots,
            _group_by_tile(_with_shingle_sets(candidates, sets, representatives)),
        )

    def _per_document(
        self, index: _JoinIndex, results: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        """Propagate each representative's ``results`` to all of its exact duplicates."""
        results = results.withColumnRenamed("id", "representative")
        return lookup(index.documents, results, ["representative"], "left").select(
            col("id").alias(self.id_col),
            col("size").alias("n_shingles"),
            coalesce("component_id", "representative").alias("component_id"),
            *map(expr, extra_exprs),
        )

    def _forests(self, index: _JoinIndex) -> DataFrame:
        threshold = self._fraction()
        schema = "id long, parent long, linked long"
        return materialize(
            index.tiles.applyInArrow(
                lambda tile: tile_join.summarize_links(tile, threshold), schema
            )
        )


def _find_components(index: _JoinIndex, forests: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for each representative connected to a smaller id."""
    pivot_edges = index.pivots.selectExpr(
        "greatest(id, pivot) AS id", "least(id, pivot) AS parent"
    )
    return connected_components(
        forests.select("id", "parent").union(pivot_edges).where("parent < id")
    )


def _links_by_shared_pivot(index: _JoinIndex) -> DataFrame:
    """Return ``id`` and ``linked``, the number of documents linked to it by a shared pivot."""
    members = index.pivots.join(index.documents.select("id", "copies"), "id")
    totals = members.groupBy("pivot").agg(F.sum("copies").alias("total"))
    return lookup(members, totals, ["pivot"]).selectExpr(
        "id", "total - copies AS linked"
    )


def _with_equivalence_classes(fingerprints: DataFrame) -> DataFrame:
    """Return ``id``, ``size``, and the ``representative`` and number of ``copies`` of each set."""
    duplicate_groups = (
        fingerprints.where("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), count("*").alias("count"))
        .where("count > 1")
    )
    return lookup(fingerprints, duplicate_groups, ["digest"], "left").selectExpr(
        "id",
        "size",
        "coalesce(first, id) AS representative",
        "coalesce(count, 1) AS copies",
    )


def _with_shingle_sets(
    assignments: DataFrame, sets: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Add to each tile assignment its set and the earlier blocks where that set has candidates."""
    earlier_blocks_expr = (
        "filter(array_distinct(places.block), other -> other < block) AS earlier_blocks"
    )
    return (
        assignments.groupBy("id")
        .agg(collect_list(struct("pivot", "block", "tile", "side")).alias("places"))
        .join(representatives.select("id", "copies"), "id")
        .join(sets, "id")
        .selectExpr("*", "inline(places)")
        .selectExpr(
            "id",
            "pivot",
            "block",
            "tile",
            "side",
            "copies",
            "counts",
            "shingles",
            earlier_blocks_expr,
        )
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    return repartition_across_cluster(df, "tile").groupBy("tile")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components of the corpus at 90% similarity on three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_corpus(spark, data_dir, "documents")
    )
