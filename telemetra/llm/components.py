"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from every linked member.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; order, repeats, NULLs
    and links to oneself don't matter.  Returns ``member`` and ``component``
    for all members that have a link to another one.

    Each round hooks every node's neighbours to its smallest neighbour, then
    lets parents point to their own parents, until all members point straight
    to the smallest.  No step gathers a node's neighbours, so a node may have
    any number of them.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        parents = edges.groupBy("a").agg(F.min("b").alias("parent"))
        hooked = (
            edges.join(parents, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("parent").alias("b"))
            .where("a <> b")
        )
        # Stored, so that the join below reads plain tables and Spark can split a hot ``b``.
        above = stored(hooked.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("parent")))
        edges = stored(
            hooked.join(above, "b", "left")
            .groupBy("a", F.coalesce("parent", "b").alias("b"))
            .agg(F.max(F.col("parent").isNotNull()).alias("moved"))
        )
        state = edges.agg(F.max("moved").alias("moved"), F.count("*").alias("rows"), F.countDistinct("a").alias("members")).first()
        if not state.moved and state.rows == state.members:
            firsts = edges.select(F.col("b").alias("member"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("member"), F.col("b").alias("component")).union(firsts)
