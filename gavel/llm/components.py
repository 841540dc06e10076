"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every node in ``links`` (``a``, ``b`` BIGINT).

    Returns ``node``, ``component``, one row for each node that is not the
    smallest of its component. Links may repeat, point either way or join a
    node to itself; null ends are ignored.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each step hangs neighbours under their common smallest neighbour, so links
    never outnumber the input and the rounds grow with the logarithm of the
    size. A hub is aggregated before its links are joined to it.
    """
    links = staged(_downward(links.select("a", "b")), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = staged(_small_star(_large_star(links)), "links")


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("hub"), F.least("a", "least").alias("least")
    )
    return links.join(least, links.b == least.hub).select(F.col("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    links = links.distinct()
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "hub")
    joined = links.join(least, links.a == least.hub)
    return _downward(
        joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    )
