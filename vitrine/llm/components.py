"""Connected components of a link table, by alternating stars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.staging import Staging


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    roots = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    return (
        both.join(roots, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    roots = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(roots, "high").where(F.col("low") != F.col("root"))
    return (
        moved.select(F.col("low").alias("high"), F.col("root").alias("low"))
        .unionByName(roots.select("high", F.col("root").alias("low")))
        .distinct()
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """True when every node has one root and no root has a root itself."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("as_leaf"), F.lit(0).alias("as_root"))
    roots = links.select(F.col("low").alias("node"), F.lit(0).alias("as_leaf"), F.lit(1).alias("as_root"))
    seen = ends.unionByName(roots).groupBy("node").agg(F.sum("as_leaf").alias("leaf"), F.max("as_root").alias("root"))
    return seen.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("root") > 0))).isEmpty()


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """Columns `node` and `component` (the smallest node reachable) of every linked node.

    `links` has two comparable columns `a` and `b`; direction, repetition,
    self-links and links with a null end change nothing. Roots are left out:
    a node without a row is its own component. Each round shuffles the links
    only, and the number of rounds grows with the logarithm of the longest path.
    """
    stars = staging.save(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_forest_of_stars(stars):
        closer = staging.save(_small_star(_large_star(stars)))
        staging.drop(stars)
        stars = closer
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
