"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import saved


def connected(links: DataFrame) -> DataFrame:
    """One row per linked node: id and component, the smallest id it is linked with.

    ``links`` has columns a and b. Every round hangs the larger neighbours of each node
    under its smallest neighbour, then does the same with the smaller ones, until all
    links lead to the smallest node; the number of rounds grows with the logarithm of the
    longest path.
    """
    links = saved(towards_smaller(links), "links")
    before = None
    while (state := fingerprint(links)) != before:
        before = state
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = hung(around.groupBy("a").agg(F.least("a", F.min("b")).alias("least")),
                     around.where("b > a"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(towards_smaller(hung(least, links).unionByName(
            least.select("a", F.col("least").alias("b")))), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def hung(least: DataFrame, links: DataFrame) -> DataFrame:
    """Each link's b under the least node around its a."""
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def towards_smaller(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
