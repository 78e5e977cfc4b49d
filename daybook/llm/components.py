"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.tables import stored


def _follow(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their parents."""
    up = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    joined = rows.join(up, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b``.

    In each round every node points to its smallest neighbour, or to itself;
    the chains of pointers are then halved until each leads straight to its
    end, and the links are redrawn between those ends.  A round leaves at most
    half of the nodes, so the rounds grow with the logarithm of the graph.
    """
    # Both directions come from one pass: the links may differ if they are computed again.
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = links.select(F.inline(F.array(F.struct("a", "b"), turned)))
    both = stored(both.where("a != b").distinct(), "links")
    labels = None
    while True:
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        parents = stored(nearest.withColumn("parent", F.least("node", "parent")), "parents")
        while True:
            shorter = stored(_follow(parents.withColumn("was", F.col("parent")), "parent", parents), "parents")
            parents = shorter.select("node", "parent")
            if shorter.where("parent != was").isEmpty():
                break
        named = parents.withColumnRenamed("parent", "component")
        labels = named if labels is None else stored(_follow(labels, "component", parents), "labels")
        both = _follow(_follow(both, "a", parents), "b", parents).where("a != b").distinct()
        both = stored(both, "links")
        if both.isEmpty():
            return labels
