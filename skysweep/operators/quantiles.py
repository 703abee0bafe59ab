"""Exact quantiles from histograms.

Signals, speeds and intervals are logged as integers, so even a very large group has few distinct
values. Counting them first, on the map side, leaves a small histogram to rank. A histogram has
one row per group and value, with the number of occurrences in ``n``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts used by the aggregates below, ignoring null values."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("n")))
    start = Window.unboundedPreceding
    return histogram.withColumns(
        {
            "_up_to": non_null_count.over(window.rowsBetween(start, Window.currentRow)),
            "_total": non_null_count.over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative count is at least ``percent`` of the total."""
    return F.min(when(expr(f"_up_to * 100 >= _total * {percent}"), col(value_col)))


def median(value_col: str) -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    upper_median = F.min(when(expr("_up_to * 2 > _total"), col(value_col)))
    return (percentile(value_col, 50).cast("double") + upper_median) / 2
