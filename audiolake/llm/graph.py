"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.session import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    With ``larger``, only neighbours above the node move; otherwise the node
    and its neighbours below it do.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.filter("b < a")
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if larger:
        moved = near.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links(a, b)``; a component is named by its smallest node.

    Each round writes the links anew in the checkpoint folder; rounds grow
    with the logarithm of the longest chain. Self-links and repeated links
    change nothing; without links the result is empty.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct())
    state = None
    while True:
        links = materialize(_stars(_stars(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
