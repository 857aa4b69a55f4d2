"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm.common import stored


def _towards_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node next to it.

    With ``only_larger`` each node moves its larger neighbours; otherwise links are
    first turned so that each node moves its smaller neighbours and itself.
    """
    if only_larger:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    else:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    smallest = near.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    moved = near.join(smallest, "node")
    if only_larger:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("node", "least")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every linked node; the root is the component's smallest node.

    ``links`` has two columns of one comparable type.  Alternating star contraction
    needs about log(n) rounds, whatever the length of chains; a hub's links are split
    by the adaptive join and pre-aggregated, and every round is written to the shared
    folder.  Null ends are ignored; an empty table gives an empty result.
    """
    links = links.toDF("a", "b").where("a != b")
    links = stored(links.distinct(), "components")
    before = None
    while True:
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "components")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = seen
