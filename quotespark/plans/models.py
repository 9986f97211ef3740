"""The models and reports over the stored tables in a folder.

Every function takes a session and the folder holding the quote tables as
``<name>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotespark.operators import marts, reports, staging
from quotespark.sources import tables


def stg_stock_prices(spark: SparkSession, root: str) -> DataFrame:
    df = staging.stg_stock_prices(tables.stored_bars(spark, root))
    df.createOrReplaceTempView("stg_stock_prices")
    return df


def stg_crypto_prices(spark: SparkSession, root: str) -> DataFrame:
    df = staging.stg_crypto_prices(tables.stored_snapshots(spark, root))
    df.createOrReplaceTempView("stg_crypto_prices")
    return df


def int_asset_prices(spark: SparkSession, root: str) -> DataFrame:
    df = staging.int_asset_prices(stg_stock_prices(spark, root), stg_crypto_prices(spark, root))
    df.createOrReplaceTempView("int_asset_prices")
    return df


def mart_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    df = marts.mart_daily_performance(stg_stock_prices(spark, root))
    df.createOrReplaceTempView("mart_daily_performance")
    return df


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    return marts.bar_changes(stg_stock_prices(spark, root)).select("ticker", "datetime", "pct_change")


def day_type(spark: SparkSession, root: str) -> DataFrame:
    return marts.bar_changes(stg_stock_prices(spark, root)).select("ticker", "datetime", "day_type")


def previous_bar_return(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_daily_performance(stg_stock_prices(spark, root)).select(
        "ticker", "datetime", "var_vs_yesterday"
    )


def moving_average_7(spark: SparkSession, root: str) -> DataFrame:
    t = marts.trailing_closes(stg_stock_prices(spark, root), short_rows=7, long_rows=7)
    return t.select("ticker", "datetime", F.col("ma_short").cast("double").alias("ma_7d"))


def moving_average_30(spark: SparkSession, root: str) -> DataFrame:
    t = marts.trailing_closes(stg_stock_prices(spark, root), short_rows=30, long_rows=30)
    return t.select("ticker", "datetime", F.col("ma_long").cast("double").alias("ma_30d"))


def mart_volatility(spark: SparkSession, root: str) -> DataFrame:
    df = marts.mart_volatility(stg_stock_prices(spark, root))
    df.createOrReplaceTempView("mart_volatility")
    return df


def volatility_ranking(spark: SparkSession, root: str) -> DataFrame:
    return marts.volatility_ranking(marts.mart_volatility(stg_stock_prices(spark, root)))


PRICE_EVOLUTION_AS_OF = dt.date(2024, 2, 29)


def price_evolution(spark: SparkSession, root: str, as_of: dt.date = PRICE_EVOLUTION_AS_OF, days: int = 30) -> DataFrame:
    return reports.price_evolution(stg_stock_prices(spark, root), as_of, days)


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_change(stg_stock_prices(spark, root))


def moving_average_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.moving_average_comparison(marts.trailing_closes(stg_stock_prices(spark, root)))


def refreshed_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """The performance mart after the bar ingest, recomputing only the tickers the load wrote.

    Rows of tickers the load did not touch come from the mart over the stored
    bars unchanged; touched tickers are recomputed over their whole refreshed
    history, so every window sees the full series.
    """
    from quotespark.operators import ingest as ingest_ops
    from quotespark.plans import ingest as ingest_plans

    stored = tables.stored_bars(spark, root)
    landed = tables.bar_landings(spark, root)
    accepted = ingest_ops.accepted_bars(ingest_ops.with_bar_reason(landed, tables.asset_universe(spark, root)))
    refreshed = ingest_plans.refreshed_bars(spark, root)
    touched = accepted.select("ticker").distinct()
    # No mart was published before this load, so the previous mart is computed here, and
    # only for the untouched tickers: each ticker's mart rows depend on its own bars alone.
    previous = marts.mart_daily_performance(staging.stg_stock_prices(stored.join(touched, "ticker", "left_anti")))
    return marts.refresh_mart(previous, refreshed, touched)


def refreshed_volatility(spark: SparkSession, root: str) -> DataFrame:
    from quotespark.plans import ingest as ingest_plans

    return marts.mart_volatility(staging.stg_stock_prices(ingest_plans.refreshed_bars(spark, root)))


def refreshed_asset_prices(spark: SparkSession, root: str) -> DataFrame:
    from quotespark.plans import ingest as ingest_plans

    return staging.int_asset_prices(
        staging.stg_stock_prices(ingest_plans.refreshed_bars(spark, root)),
        staging.stg_crypto_prices(ingest_plans.refreshed_snapshots(spark, root)),
    )
