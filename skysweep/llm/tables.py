"""Schemas and reader for the text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from skysweep.filesystem import FileSystem
from skysweep.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A single file in this size range is read as one split but has enough text to use all cores.
_REPARTITION_BYTES_RANGE = range(2**22, 2**27)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, including any columns beyond those in ``SCHEMAS``."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and FileSystem(spark, path).size(path) in _REPARTITION_BYTES_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df
