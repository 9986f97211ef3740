"""Per-run load accounting for both feeds.

A run is the UTC hour of a landing's ``fetched_at``; runs apply in time order
onto the stored tables. For every feed and run the report counts distinct
landings read and rejected, and the distinct keys the accepted rows write,
split into inserted keys (in neither the stored table nor an earlier run) and
updated ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.functions.bartime import utc_hour


def run_report(
    feed: str,
    reasoned: DataFrame,
    written_keys: DataFrame,
    stored_keys: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """feed, run_hour and the five counts for one feed.

    ``reasoned`` holds every landing with ``seq``, ``fetched_at`` and
    ``reason``; ``written_keys`` holds ``run_hour`` plus ``key`` for every
    accepted row (copies allowed); ``stored_keys`` the keys of the stored table.
    All counts come from aggregations; first runs per key come from a
    group-by, not from ordering whole series.
    """
    key = list(key)
    reads = (
        reasoned.select("seq", utc_hour("fetched_at").alias("run_hour"), F.col("reason").isNotNull().alias("_rej"))
        .groupBy("run_hour")
        .agg(
            F.countDistinct("seq").alias("rows_in"),
            F.countDistinct(F.when(F.col("_rej"), F.col("seq"))).alias("rows_rejected"),
        )
    )
    per_run = written_keys.select("run_hour", *key).distinct()
    first = per_run.groupBy(*key).agg(F.min("run_hour").alias("_first"))
    fresh = first.join(stored_keys.select(*key).distinct(), key, "left_anti")
    written = per_run.join(fresh, key, "left").groupBy("run_hour").agg(
        F.count(F.lit(1)).alias("keys_written"),
        F.count(F.when(F.col("_first") == F.col("run_hour"), 1)).alias("keys_inserted"),
    )
    return (
        reads.join(written, "run_hour", "left")
        .select(
            F.lit(feed).alias("feed"),
            "run_hour",
            F.col("rows_in").cast("bigint").alias("rows_in"),
            F.col("rows_rejected").cast("bigint").alias("rows_rejected"),
            F.coalesce("keys_written", F.lit(0)).cast("bigint").alias("keys_written"),
            F.coalesce("keys_inserted", F.lit(0)).cast("bigint").alias("keys_inserted"),
            (F.coalesce("keys_written", F.lit(0)) - F.coalesce("keys_inserted", F.lit(0))).cast("bigint").alias("keys_updated"),
        )
    )
