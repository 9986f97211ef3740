"""Explicit schemas for every table the jobs read or write.

Landed data is read with these schemas rather than inferred, so a provider
that adds, drops or retypes a field cannot silently change a table.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw hourly bars, one row per bar per fetch.
BAR_LANDING = StructType(
    [
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("ticker", StringType()),
        StructField("bar_start", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
        StructField("capital_gains", DoubleType()),
    ]
)

# A bar as the provider answers with it.
FETCHED_BAR = StructType(BAR_LANDING.fields[3:])

# Answers of the bar provider, one row per request, keyed on (ticker, run_at).
BAR_ANSWER = StructType(
    [
        StructField("ticker", StringType()),
        StructField("run_at", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("error", StringType()),
        StructField("bars", ArrayType(FETCHED_BAR)),
    ]
)

# The stored bar table, keyed on (ticker, datetime).
STORED_BAR = StructType(
    [
        StructField("datetime", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
        StructField("ticker", StringType()),
        StructField("capital_gains", DoubleType()),
    ]
)

BAR_MEASURES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "capital_gains"]
BAR_KEY = ["ticker", "datetime"]

# Landed snapshot-provider responses, one row per request.
SNAPSHOT_RESPONSE = StructType(
    [
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
        StructField("request_ids", StringType()),
    ]
)

# The stored snapshot table, keyed on (coin_id, datetime).
STORED_SNAPSHOT = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("datetime", TimestampType()),
        StructField("price_usd", DoubleType()),
        StructField("market_cap_usd", DoubleType()),
        StructField("vol_24h_usd", DoubleType()),
    ]
)

SNAPSHOT_MEASURES = ["price_usd", "market_cap_usd", "vol_24h_usd"]
SNAPSHOT_KEY = ["coin_id", "datetime"]

# Assets to collect.
ASSET_UNIVERSE = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("feed", StringType()),
        StructField("position", LongType()),
        StructField("market", StringType()),
        StructField("currency", StringType()),
    ]
)
