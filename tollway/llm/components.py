"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, for each linked id.

    ``links`` has ``a`` and ``b``; repeated links, both directions and links
    of an id with itself are fine, links with a null are ignored. Each round
    links every id with the least of its neighbours, first the larger and then
    the smaller ones, which leaves stars around the components' least ids after
    a number of rounds that grows with the logarithm of the longest path.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = _smaller(_larger(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _larger(links: DataFrame) -> DataFrame:
    """Link each id's larger neighbours with the least of itself and all."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    found = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return found.distinct()


def _smaller(links: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours with the least of those."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    found = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return found.where("a <> b").distinct()
