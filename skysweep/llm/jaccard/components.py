"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from skysweep.operators.joins import lookup
from skysweep.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to ``component_id``, the minimum id in its component. Roots are omitted.

    Each row of ``edges`` links an ``id`` to a smaller ``parent``. The number of iterations is
    logarithmic in the component size. Neighbors are aggregated rather than collected, so nodes of
    any degree fit in memory.
    """
    while True:
        reversed_edges = edges.select(
            col("parent").alias("id"), col("id").alias("parent")
        )
        nodes = materialize(
            edges.unionByName(reversed_edges)
            .groupBy("id")
            .agg(F.min("parent").alias("low"), F.max("parent").alias("high"))
        )
        # Converged once the graph is a star forest: a node with a smaller neighbor has no others.
        if nodes.where("low < id AND low != high").isEmpty():
            return nodes.where("low < id").select(
                "id", col("low").alias("component_id")
            )
        large_star_edges = lookup(reversed_edges, nodes, ["id"]).select(
            col("parent").alias("id"), least("id", "low").alias("parent")
        )
        edges = materialize(_small_star_step(large_star_edges.distinct()))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    min_parents = edges.groupBy("id").agg(F.min("parent").alias("low"))
    child_id = when(col("parent") == col("low"), col("id")).otherwise(col("parent"))
    return lookup(edges, min_parents, ["id"]).select(
        child_id.alias("id"), col("low").alias("parent")
    )
