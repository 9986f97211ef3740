"""Typed staging views and the combined price series.

The stored tables keep the providers' doubles. Staging restates them as exact
decimals (15 significant digits, then 18 places) so that later rounding is
decided on the digits a person would read, and keeps every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.functions.numeric import AMOUNT, PRICE, exact_decimal

BAR_PRICES = ["open", "high", "low", "close", "dividends", "stock_splits", "capital_gains"]


def stg_stock_prices(stored_bars: DataFrame) -> DataFrame:
    """One row per stored bar, with prices and corporate actions as PRICE decimals."""
    return stored_bars.select(
        F.col("datetime").cast("timestamp").alias("datetime"),
        exact_decimal("open").alias("open"),
        exact_decimal("high").alias("high"),
        exact_decimal("low").alias("low"),
        exact_decimal("close").alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
        exact_decimal("dividends").alias("dividends"),
        exact_decimal("stock_splits").alias("stock_splits"),
        F.col("ticker").cast("string").alias("ticker"),
        exact_decimal("capital_gains").alias("capital_gains"),
    )


def stg_crypto_prices(stored_snapshots: DataFrame) -> DataFrame:
    """One row per stored snapshot; price as PRICE, market cap and volume as AMOUNT."""
    return stored_snapshots.select(
        F.col("coin_id").cast("string").alias("coin_id"),
        F.col("datetime").cast("timestamp").alias("datetime"),
        exact_decimal("price_usd", PRICE).alias("price_usd"),
        exact_decimal("market_cap_usd", AMOUNT).alias("market_cap_usd"),
        exact_decimal("vol_24h_usd", AMOUNT).alias("vol_24h_usd"),
    )


def int_asset_prices(stg_stock: DataFrame, stg_crypto: DataFrame) -> DataFrame:
    """Bag union of bar closes ('Stock') and snapshot prices ('Crypto').

    Pairs from the bar feed such as '...-USD' stay 'Stock': the type names the
    feed, not the asset class. Closes are in the asset's own currency.
    """
    stocks = stg_stock.select(
        F.col("ticker").alias("asset_id"),
        "datetime",
        F.col("close").alias("price_usd"),
        F.lit("Stock").alias("asset_type"),
    )
    coins = stg_crypto.select(
        F.col("coin_id").alias("asset_id"),
        "datetime",
        F.col("price_usd"),
        F.lit("Crypto").alias("asset_type"),
    )
    return stocks.unionByName(coins)
