"""Connected components of a link table, as Spark jobs only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.session import keep


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them.

    With ``larger`` only neighbours above the node move, else those below it.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    lowest = keep(lowest, "lowest")  # a join of two plain tables can split a node with very many links
    if larger:
        moved = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (near.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of ``links`` (columns a, b);
    the component is its smallest node.

    Alternates two steps that hang neighbours on ever smaller nodes until each
    component is a star around its smallest node.  A step keeps at most as
    many links as there are, and the number of steps grows with the logarithm
    of the component size.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = keep(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links, before = keep(_hang(_hang(links, larger=True), larger=False), "links"), state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
