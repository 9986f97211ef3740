"""The asset universe: which landed rows belong to it, how the snapshot feed
is requested, and which assets no usable data covers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.functions.bartime import parse_bar_start
from quotespark.functions.numeric import nan_to_null
from quotespark.operators.ingest import (
    BAR_DOUBLES,
    distinct_landings,
    flatten_entries,
    latest_per_key,
    universe_ids,
    with_snapshot_reason,
)

# The snapshot provider takes at most this many coin ids per request.
REQUEST_BATCH_SIZE = 30


def universe_filter(landings: DataFrame, universe: DataFrame) -> DataFrame:
    """seq, ticker, fetched_at of each distinct landing whose ticker is exactly a bar-feed asset id."""
    known = universe_ids(universe, "bars").withColumnRenamed("asset_id", "ticker")
    rows = distinct_landings(landings.select("seq", "ticker", "fetched_at"))
    return rows.join(known, "ticker", "left_semi").select("seq", "ticker", "fetched_at")


def request_batches(universe: DataFrame, batch_size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """Snapshot-feed ids grouped by floor(position / batch_size), joined by ',' in position order.

    A batch holds at most ``batch_size`` ids, so collecting one batch's ids is
    bounded whatever the universe's size.
    """
    coins = universe.filter(F.col("feed") == "snapshots").select(
        "asset_id", "position", F.floor(F.col("position") / F.lit(batch_size)).cast("bigint").alias("batch_no")
    )
    grouped = coins.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "asset_id"))).alias("_ids"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    return grouped.select(
        "batch_no",
        F.array_join(F.transform("_ids", lambda x: x["asset_id"]), ",").alias("ids"),
        F.size("_ids").cast("int").alias("n_ids"),
        "first_position",
        "last_position",
    )


def bar_source(landings: DataFrame, universe: DataFrame, as_of: dt.datetime, lookback_days: int = 7) -> DataFrame:
    """The trailing ``lookback_days`` of bars per universe ticker as a fetch at ``as_of`` returns them.

    Landings fetched at or before ``as_of`` whose instant lies in
    (as_of - lookback, as_of]; per (ticker, instant) the latest landing wins.
    The fetch-time and instant bounds are plain column predicates, so the
    ``fetched_at`` bound reaches the Parquet scan.
    """
    start = as_of - dt.timedelta(days=lookback_days)
    known = universe_ids(universe, "bars").withColumnRenamed("asset_id", "ticker")
    rows = (
        landings.filter(F.col("fetched_at") <= F.lit(as_of))
        .join(known, "ticker", "left_semi")
        .withColumn("datetime", parse_bar_start("bar_start"))
        .filter((F.col("datetime") > F.lit(start)) & (F.col("datetime") <= F.lit(as_of)))
    )
    cols = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "capital_gains", "seq"]
    shaped = rows.select(
        "ticker", "datetime", *[nan_to_null(c).alias(c) if c in BAR_DOUBLES else F.col(c) for c in cols]
    )
    return latest_per_key(shaped, ["ticker", "datetime"], cols)


def missing_assets(universe: DataFrame, landings: DataFrame, responses: DataFrame) -> DataFrame:
    """feed, asset_id of universe assets that no accepted landing covers.

    Bars: no landing has exactly this ticker and a parseable bar start.
    Snapshots: the id is a key of no accepted response body (an entry ``{}`` covers it).
    """
    bar_ids = universe_ids(universe, "bars")
    covered_bars = (
        landings.filter(F.col("ticker").isNotNull() & parse_bar_start("bar_start").isNotNull())
        .select(F.col("ticker").alias("asset_id"))
        .distinct()
    )
    coin_ids = universe_ids(universe, "snapshots")
    covered_coins = flatten_entries(with_snapshot_reason(responses)).select(F.col("coin_id").alias("asset_id")).distinct()
    bars = bar_ids.join(covered_bars, "asset_id", "left_anti").select(F.lit("bars").alias("feed"), "asset_id")
    coins = coin_ids.join(covered_coins, "asset_id", "left_anti").select(F.lit("snapshots").alias("feed"), "asset_id")
    return bars.unionByName(coins)
