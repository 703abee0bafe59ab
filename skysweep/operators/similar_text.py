"""Fuzzy string join on edit distance, without a cross join.

If a string is split into k + 1 segments, at least one segment is unchanged after k edits and stays
near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). An equi-join on segments
therefore generates candidate pairs, and the edit distance is computed only for those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein

from skysweep.operators.joins import salted_join


def fuzzy_join(
    texts: DataFrame, references: DataFrame, on: Sequence[str], max_edits: int
) -> DataFrame:
    """Match ``text`` to ``model`` within ``max_edits`` for equal ``on`` keys, adding ``edits``."""
    num_segments = max_edits + 1

    def explode_segments(df: DataFrame, column: str, tolerance: int) -> DataFrame:
        """Generate candidate segments, varying reference length and offset by ``tolerance``."""
        start, end = (
            f"size * {n} div {num_segments}" for n in ("piece_no", "(piece_no + 1)")
        )
        return (
            df.select(*on, column)
            .distinct()
            .withColumn("growth", expr(f"explode(sequence(-{tolerance}, {tolerance}))"))
            .withColumn("piece_no", expr(f"explode(sequence(0, {max_edits}))"))
            .withColumn("shift", expr(f"explode(sequence(-{tolerance}, {tolerance}))"))
            .withColumn("size", length(column) - col("growth"))
            .where(
                f"abs(shift) <= piece_no AND abs(growth - shift) <= {max_edits} - piece_no"
            )
            .where(f"size >= 0 AND {start} + shift >= 0")
            .withColumn(
                "piece", expr(f"substr({column}, {start} + shift + 1, {end} - {start})")
            )
            .drop("growth", "shift")
        )

    join_keys = [*on, "size", "piece_no", "piece"]
    return (
        salted_join(
            explode_segments(texts, "text", max_edits),
            explode_segments(references, "model", 0),
            join_keys,
        )
        .select(
            *on, "text", "model", levenshtein("text", "model", max_edits).alias("edits")
        )
        .where("edits >= 0")
        .distinct()
    )
