"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links``: columns node and component.

    ``links`` has two columns a and b. Every round points each node at the
    first of its neighbours and itself in a random order and contracts the
    graph along these pointers, so chains shorten by a constant factor however
    their ids run. A component is named after its smallest node.
    """
    checkpoint_root(links.sparkSession)

    def ordered(node: str):
        return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))

    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where("a <> b").distinct().checkpoint()
    nodes = both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        pointers = (
            edges.groupBy("a")
            .agg(F.min(ordered("b")).alias("first"))
            .select(F.col("a").alias("from"), F.least(ordered("a"), F.col("first"))["node"].alias("to"))
            .checkpoint()
        )
        nodes = (
            nodes.join(pointers, F.col("root") == F.col("from"), "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        edges = (
            edges.join(pointers, F.col("a") == F.col("from"))
            .select(F.col("to").alias("a"), "b")
            .join(pointers, F.col("b") == F.col("from"))
            .select("a", F.col("to").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    names = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(names, "root").select("node", "component")
