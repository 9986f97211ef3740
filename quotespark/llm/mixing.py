"""Mixing documents of several sources to target weights by fitting word budgets.

Each source gets a target number of words. What a source gives beyond whole
repeats of itself is a subset-sum problem over its document sizes: documents
are counted by exact size, most of the budget is spent evenly over the sizes,
and a bounded-knapsack dynamic programme closes the rest. Only the counts by
size meet in one task; the documents are then picked by seeded rank within
their size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotespark.llm.text import WORD_PATTERN
from quotespark.session import shared_dir

# Documents of one source and size are ranked in this many hashed buckets, so equal sizes never form one large group.
RANK_BUCKETS = 1024
# Words left for the dynamic programme; its table has this many cells plus the longest document.
RESERVE_WORDS = 8192


def share_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Share all words by weight; a source stops at ``max_repeats`` times its size, the excess is reshared."""
    targets = np.zeros(len(sizes))
    caps = np.array(sizes, float) * max_repeats
    weights = np.array(weights, float)
    free = caps > 0
    left = float(sum(sizes))
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        free &= ~over
    return targets.tolist()


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, reserve: int = RESERVE_WORDS) -> np.ndarray:
    """How many documents of each size to take so that their words come as near below ``budget`` as possible.

    ``sizes`` are distinct and positive. The even share is exact integer
    arithmetic; the knapsack table covers at most ``reserve`` words plus the
    longest size.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(n) * max(0, budget - reserve) // total for n in counts], dtype=np.int64)
    gap = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes):
        more = min(int(counts[i] - taken[i]), max(0, gap - reserve) // int(sizes[i]))
        taken[i] += more
        gap -= more * int(sizes[i])
    # Bounded knapsack: copies of a size come as bundles of 1, 2, 4, ... documents. made_by[w] is the bundle that first reached w words.
    bundles: list[tuple[int, int]] = []
    made_by = np.full(gap + 1, -1, dtype=np.int64)
    reached = np.zeros(gap + 1, dtype=bool)
    reached[0] = True
    for i in np.argsort(sizes):
        left, bundle = min(int(counts[i] - taken[i]), gap // int(sizes[i])), 1
        while left > 0 and not reached[gap]:
            bundle = min(bundle, left)
            words = bundle * int(sizes[i])
            new = np.flatnonzero(reached[: gap + 1 - words] & ~reached[words:]) + words
            made_by[new] = len(bundles)
            reached[new] = True
            bundles.append((int(i), bundle))
            left -= bundle
            bundle *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, bundle = bundles[made_by[at]]
        taken[i] += bundle
        at -= bundle * int(sizes[i])
    return taken


def _plan_source(group: pd.DataFrame) -> pd.DataFrame:
    """One source's counts by size to the number of documents that get one repeat more than the others."""
    group = group.sort_values("size")
    total = int((group["size"] * group["n"]).sum())
    whole = int(group["target"].iloc[0] // total)
    budget = int(round(group["target"].iloc[0])) - whole * total
    extra = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), max(0, budget))
    return pd.DataFrame({"source_no": group["source_no"], "size": group["size"], "whole": whole, "extra": extra})


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document enters a mix in which sources weigh ``weights``.

    Sources in code-point order (NULL last) take the weights in turn and share
    the words of all documents; none is repeated more than ``max_repeats``
    times. Returns one row per input row: ``id_col``, ``size`` (words, 0 for
    NULL), ``source_size``, ``target`` (both of its source), ``repeats`` and
    ``taken`` (words taken). Documents without words are taken never. The choice
    depends on the seed, the ids and the sizes only, so reruns agree; rows that
    repeat an id count each. Totals per source (one row each) pass the driver.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select(
        F.col(id_col), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = share_targets([r["source_size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], max_repeats)
    sources = spark.createDataFrame(
        [(i, r["source"], r["source_size"], t) for i, (r, t) in enumerate(zip(totals, targets))],
        "source_no int, source string, source_size long, target double",
    )
    rank_key = F.xxhash64(F.lit(seed), F.col(id_col))
    tagged = (
        sized.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .select(id_col, "source_no", "size", "source_size", "target", rank_key.alias("rank_key"))
        .withColumn("bucket", F.pmod("rank_key", F.lit(RANK_BUCKETS)))
    )
    cells = tagged.groupBy("source_no", "size", "bucket").agg(F.count("*").alias("n"), F.first("target").alias("target"))
    earlier = Window.partitionBy("source_no", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        cells.filter("size > 0").groupBy("source_no", "size").agg(F.sum("n").alias("n"), F.first("target").alias("target"))
        .groupBy("source_no").applyInPandas(_plan_source, "source_no int, size long, whole int, extra long")
    )
    quotas = (
        cells.select("source_no", "size", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        .join(plan, ["source_no", "size"])
        .select("source_no", "size", "bucket", "whole", (F.col("extra") - F.col("before")).alias("quota"))
    )
    place = F.row_number().over(Window.partitionBy("source_no", "size", "bucket").orderBy("rank_key", id_col))
    repeats = F.coalesce(F.col("whole") + (F.col("place") <= F.col("quota")).cast("int"), F.lit(0))
    return (
        tagged.withColumn("place", place).join(quotas, ["source_no", "size", "bucket"], "left")
        .select(id_col, "size", "source_size", "target", repeats.alias("repeats"))
        .withColumn("taken", F.col("size") * F.col("repeats"))
    )
