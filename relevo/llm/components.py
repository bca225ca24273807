"""Connected components of a graph of links, by rounds of star contraction.

Each round points neighbours at the smallest node they know of, first from the
larger neighbours and then from the smaller ones, until every component is one
star around its smallest node.  Links stay in Spark tables throughout; each
round is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.session import shared_dir


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Add to each (node, other) the smallest of node and its neighbours."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = (
        _towards_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    ).distinct()
    small = _towards_smallest(large)
    kept = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return kept.where("node > other").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link, where component is the
    smallest node that can be reached.  links: columns node and other."""
    shared_dir(links.sparkSession)
    ordered = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    current, before = ordered.where("node > other").distinct().checkpoint(), None
    state = F.struct(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
    while (now := current.agg(state).first()[0]) != before:
        before, current = now, _round(current).checkpoint()
    roots = current.select(F.col("other").alias("node")).distinct()
    return current.select("node", F.col("other").alias("component")).union(roots.select("node", "node"))
