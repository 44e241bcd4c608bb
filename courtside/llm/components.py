"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of every vertex to the smallest of them (or to the vertex, if it is smaller).

    With ``larger``, the neighbours above the vertex move; otherwise those below it and the vertex itself.
    """
    if larger:
        near = _both_ways(links)
        lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = near.groupBy("a").agg(F.min("b").alias("low"))
        moved = near.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every linked vertex that is not the smallest of its component.

    ``links`` has the long columns ``a`` and ``b``. Large-star and small-star
    steps alternate until no link changes, a logarithmic number of rounds.
    Each round is written to the shared folder, which keeps the plan short
    and survives lost executors; only a row count and a checksum reach the
    driver.
    """
    links, before = stored(links.where("a <> b").distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        before = now
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
