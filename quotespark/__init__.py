"""quotespark: market-quote ingest and analytics on Spark.

Hourly price bars and JSON price snapshots are landed, validated, upserted on
(asset, time) into partitioned Parquet tables, and turned into typed staging
views, a per-bar performance mart, a volatility ranking, dashboard datasets and
data-quality reports. Everything is a DataFrame transformation, so Catalyst
plans it and the work spreads across the cluster.
"""

__version__ = "0.1.0"
