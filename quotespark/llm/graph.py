"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of nodes; NULLs and links to oneself are ignored.
    Each round ties the larger neighbours of every node, then the smaller, to
    the smallest of them, until nothing moves. The rounds grow with the
    logarithm of the longest path, and no node's neighbours meet in one row.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    edges = links.dropna().filter(F.col(a) != F.col(b)).select(low, high).distinct().checkpoint()
    trace = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("low", "high") % 1_000_003)).first()
    before, now = None, trace(edges)
    while now != before:
        before = now
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        edges = both.join(least, "node").filter("other > node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        tied = edges.join(least, "high").select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        edges = tied.filter("low < high").distinct().checkpoint()
        now = trace(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
