"""Extract the main text of web pages using a per-host majority vote on the container path.

Each page is parsed once into text blocks and containers, and votes for the path of its top-scoring
container. A path wins on a host if a majority of the pages containing it vote for it. Each page is
then extracted using its host's winning paths, which recovers a short article next to a long,
unlabeled comment thread. Pages with no winning path fall back to their own best path.

Character references are decoded, whitespace is collapsed, and blocks are joined in document order
with a single space. Edge cases:

- Null or empty HTML and boilerplate-only pages give an empty string. Long pages, deep nesting and
  unclosed tags are parsed in full.
- Pages without a host are excluded from voting and use their own best path.
- Score ties go to the container that closes first. If a page has several winning paths, the one
  with the highest support is used.
- Each row is extracted and votes independently, even if it is a duplicate or has a null id.
- An empty input gives an empty result. Extra columns are ignored regardless of name.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    explode,
    flatten,
    get,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from skysweep.llm.common.columns import column, let
from skysweep.llm.common.tokens import split_text_batches
from skysweep.llm.common.urls import normalize_host, url_host
from skysweep.llm.page_outline import outline
from skysweep.llm.tables import read_corpus
from skysweep.operators.joins import lookup
from skysweep.workspace import materialize

_CONTAINER_TYPE = pa.struct(
    {"path": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
)
_OUTLINE_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "containers": pa.list_(_CONTAINER_TYPE),
        "best_path": pa.string(),
    }
)


@dataclass(frozen=True)
class HtmlExtractor:
    """Extracts the main text of HTML pages using each host's winning container paths.

    A winning path needs at least ``min_votes`` votes and at least ``min_share`` of its host's
    votes, so a host has at most ``1 / min_share`` winning paths, one per common layout.
    """

    min_votes: int = 3
    min_share: float = 0.05
    id_col: str = "page_id"
    url_col: str = "url"
    html_col: str = "html"

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return each page's id, URL, extracted ``text`` and source ``container`` path."""
        outlines = self._outlines(pages)
        ranked_paths = sort_array(
            collect_list(struct("support", "votes", "path")), asc=False
        )
        host_winners = (
            self._winners(outlines)
            .groupBy("host")
            .agg(ranked_paths["path"].alias("winners"))
        )
        page_path_hashes = col("containers.path")
        matching_paths = F.filter(
            "winners", lambda path: array_contains(page_path_hashes, crc32(path))
        )
        selected_path = coalesce(get(matching_paths, 0), "best_path")
        return lookup(outlines, materialize(host_winners), ["host"], "left").select(
            col("id").alias(self.id_col),
            col("url").alias(self.url_col),
            let(crc32(selected_path), _text_at_path).alias("text"),
            selected_path.alias("container"),
        )

    def host_paths(self, pages: DataFrame) -> DataFrame:
        """Return one row per ``host`` and winning ``path``, with its ``votes`` and ``support``
        (votes divided by the number of pages containing the path)."""
        return self._winners(self._outlines(pages))

    def _outlines(self, pages: DataFrame) -> DataFrame:
        raw_df = pages.select(
            column(self.id_col).alias("id"),
            column(self.url_col).cast("string").alias("url"),
            column(self.html_col).cast("string").cast("binary").alias("text"),
        )
        schema = (
            raw_df.drop("text")
            .schema.toNullable()
            .add("outline", from_arrow_type(_OUTLINE_TYPE))
        )
        host = normalize_host(url_host(col("url"))).alias("host")
        return materialize(
            raw_df.mapInArrow(_parse_pages, schema).select(
                "id", "url", host, "outline.*"
            )
        )

    def _winners(self, outlines: DataFrame) -> DataFrame:
        eligible_pages = outlines.where("host != '' AND best_path IS NOT NULL")
        host_page_counts = eligible_pages.groupBy("host").agg(count("*").alias("pages"))
        vote_counts = (
            eligible_pages.groupBy("host", col("best_path").alias("path"))
            .agg(count("*").alias("votes"))
            .where(col("votes") >= self.min_votes)
            .withColumn("path_hash", crc32("path"))
        )
        path_page_counts = (
            eligible_pages.select(
                "host", explode(array_distinct("containers.path")).alias("path_hash")
            )
            .groupBy("host", "path_hash")
            .agg(count("*").alias("pages_with_path"))
        )
        support = col("votes") / col("pages_with_path")
        return (
            lookup(
                vote_counts.join(path_page_counts, ["host", "path_hash"]),
                host_page_counts,
                ["host"],
            )
            .where((support > 0.5) & (col("votes") >= self.min_share * col("pages")))
            .select("host", "path", "votes", support.alias("support"))
        )


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        pages = (
            (html or b"").decode(errors="replace") for html in batch["text"].to_pylist()
        )
        outlines = pa.array(map(outline, pages), _OUTLINE_TYPE)
        yield batch.drop_columns("text").append_column("outline", outlines)


def _text_at_path(path_hash: Column) -> Column:
    """Concatenate the text blocks of all containers matching ``path_hash``."""
    container_blocks = transform(
        F.filter("containers", lambda container: container["path"] == path_hash),
        lambda match: F.slice(
            "blocks", match["start"] + 1, match["stop"] - match["start"]
        ),
    )
    return array_join(flatten(container_blocks), " ")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted_df = HtmlExtractor().extract(read_corpus(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
