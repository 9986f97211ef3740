"""Streaming ingest queries over a folder of quote tables.

Each runs the stream over the landed file until all available input is
consumed, into new table folders under the session's shared folder, and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotespark.operators import marts, staging
from quotespark.sources import tables
from quotespark.sources.quote_tables import bar_table, new_table_dir, snapshot_table
from quotespark.streaming.ingest import MartTable, start_bar_ingest, start_snapshot_ingest


def landed_files(root: str, name: str) -> str:
    """A glob matching the landed table ``<root>/<name>.parquet``, whether file or folder."""
    return tables.table_path(root, name)[:-1] + "[t]"


def incremental_ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    base = new_table_dir(spark, "bar-stream")
    table = bar_table(f"{base}/table")
    table.create(spark, tables.stored_bars(spark, root))
    query = start_bar_ingest(
        spark,
        landed_files(root, "bar_landings"),
        tables.asset_universe(spark, root),
        table,
        f"{base}/quarantine",
        f"{base}/progress",
    )
    query.awaitTermination()
    return table.read_public(spark)


def incremental_ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    base = new_table_dir(spark, "snapshot-stream")
    table = snapshot_table(f"{base}/table")
    table.create(spark, tables.stored_snapshots(spark, root))
    query = start_snapshot_ingest(
        spark, landed_files(root, "snapshot_responses"), table, f"{base}/quarantine", f"{base}/progress"
    )
    query.awaitTermination()
    return table.read_public(spark)


def incremental_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    base = new_table_dir(spark, "mart-stream")
    table = bar_table(f"{base}/table")
    stored = tables.stored_bars(spark, root)
    table.create(spark, stored)
    mart = MartTable(f"{base}/mart")
    mart.create(marts.mart_daily_performance(staging.stg_stock_prices(stored)))
    query = start_bar_ingest(
        spark,
        landed_files(root, "bar_landings"),
        tables.asset_universe(spark, root),
        table,
        f"{base}/quarantine",
        f"{base}/progress",
        mart=mart,
    )
    query.awaitTermination()
    return mart.read(spark)
