"""Versions, daily roll-ups, gaps and long-run figures of stored quotes."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotespark import schemas
from quotespark.functions.numeric import exact_decimal, finite, with_percent
from quotespark.functions.bartime import utc_hour

DAYS_BACK = (1, 7, 30)


def bar_history(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every version of each bar with the time it was valid; a landing that changes no measure starts none.

    ``accepted`` are landings in stored shape with ``seq`` and ``fetched_at``; the stored row comes first.
    """
    columns = [*schemas.BAR_KEY, *schemas.BAR_MEASURES]
    first = stored.select(*columns, F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("fetched_at"))
    states = first.unionByName(accepted.dropDuplicates(["seq"]).select(*columns, "seq", "fetched_at"))
    by_seq = Window.partitionBy(*schemas.BAR_KEY).orderBy(F.col("seq").asc_nulls_first())
    same = reduce(and_, (F.col(m).eqNullSafe(F.lag(m).over(by_seq)) for m in schemas.BAR_MEASURES))
    starts = states.withColumn("starts", (F.row_number().over(by_seq) == 1) | ~same).filter("starts")
    return starts.select(
        *schemas.BAR_KEY, F.row_number().over(by_seq).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_seq).alias("valid_to"), *schemas.BAR_MEASURES,
    )


def daily_bars(bars: DataFrame, short_days: int = 7, long_days: int = 30) -> DataFrame:
    """One row per ticker and UTC day with bars, and its close against the day before and trailing means.

    Averages count days that have a row; a day without any close takes its slot.
    """
    prices = bars.select("ticker", "datetime", "volume", *[exact_decimal(c).alias(c) for c in ("open", "high", "low", "close")])
    at = lambda price: F.when(F.col(price).isNotNull(), F.col("datetime"))
    days = prices.groupBy("ticker", F.to_date("datetime").alias("day")).agg(
        F.min_by("open", at("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", at("close")).alias("close"), F.sum("volume").alias("volume"),
    )
    by_day = Window.partitionBy("ticker").orderBy("day")
    mean = lambda n: F.avg("close").over(by_day.rowsBetween(1 - n, 0)).cast("double")
    framed = days.select("*", F.lag("close").over(by_day).alias("before"), mean(short_days).alias("ma_7d"), mean(long_days).alias("ma_30d"))
    changed = with_percent(framed, "var_vs_yesterday", "close - before", "before")
    return changed.select("ticker", "day", "open", "high", "low", "close", "volume", "var_vs_yesterday", "ma_7d", "ma_30d")


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """The unbroken runs of hours without a snapshot between each coin's first and last covered hour."""
    hours = snapshots.select("coin_id", utc_hour("datetime").alias("hour")).distinct()
    gaps = hours.withColumn("before", F.lag("hour").over(Window.partitionBy("coin_id").orderBy("hour")))
    apart = F.expr("(unix_seconds(hour) - unix_seconds(before)) div 3600")
    return gaps.withColumn("n_hours", apart - 1).filter("n_hours > 0").select(
        "coin_id", F.expr("before + INTERVAL 1 HOUR").alias("first_hour"), F.expr("hour - INTERVAL 1 HOUR").alias("last_hour"), "n_hours"
    )


def usable(price: str) -> Column:
    """True for a price that is a positive number."""
    return finite(price) & (F.col(price) > 0)


def drawdowns(bars: DataFrame) -> DataFrame:
    """Each ticker's deepest fall of the close below an earlier peak, and when the price was back.

    A peak is the highest close of the days before or of the day so far, so no task holds more than
    one ticker's day. Falls are compared by the digits of close / peak, 30 places long.
    """
    closes = bars.filter(usable("close")).select("ticker", "datetime", F.to_date("datetime").alias("day"), exact_decimal("close").alias("close"))
    closes = closes.filter("close > 0")
    # The greatest is the highest close, of equal ones the earliest.
    top = F.struct("close", (-F.unix_micros("datetime")).alias("early"))
    days = closes.groupBy("ticker", "day").agg(F.max(top).alias("top"))
    earlier = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ticker", "day", F.max("top").over(earlier).alias("earlier"))
    so_far = Window.partitionBy("ticker", "day").orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    peaks = closes.withColumn("top", F.max(top).over(so_far)).join(days, ["ticker", "day"]).withColumn("peak", F.greatest("top", "earlier"))
    digits = peaks.filter("close < peak.close").withColumn("unit", F.expr("cast(peak.close * 1000000000000000000 as decimal(28,0))"))
    digits = digits.withColumn("rest", F.expr("cast(close * 1000000000000000000 as decimal(28,0))"))
    for place in ("a", "b", "c"):
        digits = digits.withColumn("ten", F.expr("cast(rest as decimal(28,0)) * cast(10000000000 as decimal(11,0))"))
        digits = digits.withColumn(place, F.expr("ten div unit")).withColumn("rest", F.expr("cast(ten % unit as decimal(28,0))"))
    deepest = digits.groupBy("ticker").agg(F.min_by(F.struct("datetime", "close", "peak"), F.struct("a", "b", "c", "datetime")).alias("t"))
    troughs = deepest.select(
        "ticker", F.expr("timestamp_micros(-t.peak.early)").alias("peak_at"), F.col("t.peak.close").alias("peak_close"),
        F.col("t.datetime").alias("trough_at"), F.col("t.close").alias("trough_close"),
    )
    back = closes.join(troughs, "ticker").filter("datetime > trough_at AND close >= peak_close").groupBy("ticker").agg(F.min("datetime").alias("recovered_at"))
    found = with_percent(troughs, "drawdown_pct", "trough_close - peak_close", "peak_close").join(back, "ticker", "left")
    return found.select("ticker", "peak_at", "peak_close", "trough_at", "trough_close", "drawdown_pct", "recovered_at")


def asset_prices(universe: DataFrame, bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``asset_id``, ``feed``, ``datetime`` and ``price`` of the universe's assets, each from its own feed."""
    prices = bars.select(F.col("ticker").alias("asset_id"), F.lit("bars").alias("feed"), "datetime", F.col("close").alias("price"))
    prices = prices.unionByName(snapshots.select(F.col("coin_id").alias("asset_id"), F.lit("snapshots").alias("feed"), "datetime", F.col("price_usd").alias("price")))
    return prices.filter(usable("price")).join(universe.select("asset_id", "feed").distinct(), ["asset_id", "feed"], "left_semi")


def market_index(universe: DataFrame, bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """A daily index per market in which every asset weighs the same, with how many rose and fell."""
    days = asset_prices(universe, bars, snapshots).groupBy("asset_id", "feed", F.to_date("datetime").alias("day")).agg(F.max_by("price", "datetime").alias("price"))
    days = days.withColumn("before", F.lag("price").over(Window.partitionBy("asset_id", "feed").orderBy("day"))).filter("before IS NOT NULL")
    grown = days.join(universe.select("asset_id", "feed", "market"), ["asset_id", "feed"]).groupBy("market", "day").agg(
        F.count("*").alias("n_assets"), F.count(F.when(F.col("price") > F.col("before"), 1)).alias("n_up"),
        F.count(F.when(F.col("price") < F.col("before"), 1)).alias("n_down"), F.avg(F.col("price") / F.col("before")).alias("mean_growth"),
    )
    return grown.withColumn("index_level", 100 * F.product("mean_growth").over(Window.partitionBy("market").orderBy("day")))


def market_overview(universe: DataFrame, bars: DataFrame, snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every asset's latest price up to ``as_of`` and its change over 1, 7 and 30 days."""
    prices = asset_prices(universe, bars, snapshots).withColumn("price", exact_decimal("price")).filter("price > 0")
    at = lambda days: F.when(F.col("datetime") <= F.lit(as_of - dt.timedelta(days=days)), F.col("datetime"))
    latest = prices.groupBy("asset_id", "feed").agg(
        F.max_by("price", at(0)).alias("price"), F.max(at(0)).alias("priced_at"), *[F.max_by("price", at(n)).alias(f"price_{n}d") for n in DAYS_BACK]
    )
    for n in DAYS_BACK:
        latest = with_percent(latest, f"change_{n}d", f"price - price_{n}d", f"price_{n}d")
    return universe.join(latest, ["asset_id", "feed"], "left").select("asset_id", "market", "currency", "price", "priced_at", *[f"change_{n}d" for n in DAYS_BACK])
