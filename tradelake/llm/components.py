"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text import save


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every node of ``links``, whose two columns are long ids.

    Each round hangs all larger neighbours of a node on its smallest one, then
    does the same among its smaller neighbours, until every component is a
    star. Rounds grow with the logarithm of the longest path. A node with very
    many neighbours is only ever a join key, which Spark can split, and each
    round is written to the shared folder. Links of a node to itself and
    repeated links change nothing; no links give no rows.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars, state = save(pairs.filter("high > low").distinct(), "links"), None
    while state != (state := stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()):
        stars = save(_lower_side(_upper_side(stars)), "links")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        stars.select("low", "low").distinct())


def _upper_side(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest of the node and its neighbours."""
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(links.select("low", "high"))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("least").alias("low")).distinct()


def _lower_side(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    ends = F.explode(F.array("high", "low")).alias("high")
    return links.join(least, "high").select(ends, F.col("least").alias("low")).filter("high > low").distinct()
