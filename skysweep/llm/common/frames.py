"""Filter and deduplicate wide DataFrames while preserving columns and minimizing shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct

from skysweep.llm.common.columns import column
from skysweep.workspace import materialize

# Maximum number of keys to broadcast (a few tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


def semi_join_keys(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose ``join_key`` is in the single-column ``keys_df``."""
    return _filter_by_keys(df, join_key, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return rows whose ``join_key`` is null or not in the single-column ``keys_df``."""
    return _filter_by_keys(df, join_key, keys_df, "left_anti")


def deduplicate_by_id(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep the row with the maximum text value for each id. All rows with a null id are kept."""
    key = column(id_col)
    id_counts = df.where(key.isNotNull()).groupBy(key.alias("id")).count()
    duplicate_ids = id_counts.where("count > 1").select("id")
    if duplicate_ids.isEmpty():
        return df
    max_text_row = max_by(row_as_struct(df), struct(column(text_col))).alias("row")
    deduped_df = (
        semi_join_keys(df, key, duplicate_ids)
        .groupBy(key.alias("id"))
        .agg(max_text_row)
    )
    return anti_join_keys(df, key, duplicate_ids).union(deduped_df.select("row.*"))


def _filter_by_keys(
    df: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter with a broadcast join, or a shuffle join above ``MAX_BROADCAST_KEYS`` keys."""
    keys_df = materialize(keys_df.toDF("wanted"))
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    keyed_df = df.select(row_as_struct(df), join_key.alias("key"))
    return keyed_df.join(keys_df, col("key") == col("wanted"), how).select("row.*")
