"""Connected components of a graph that is a table of links.

Alternating star operations: each round points every node's neighbours at the smallest node
in sight, so components shrink to stars in a number of rounds that grows with the logarithm
of their size. The number of links never grows, and no node's neighbours are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.session import checkpointed

MAX_ROUNDS = 60


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``a``, ``b``) for links with a > b, as (``node``, ``root``): every node that is
    linked, except the roots themselves, with the smallest node of its component.

    An empty table gives an empty result. Repeated links do no harm.
    """
    spark = links.sparkSession
    links = checkpointed(spark, links.distinct())
    for _ in range(MAX_ROUNDS):
        if _is_forest_of_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = checkpointed(spark, _small_star(_large_star(links)))
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
