"""Audits and long-run figures over a folder of quote tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotespark import schemas
from quotespark.operators import history, ingest
from quotespark.plans import ingest as ingest_plans
from quotespark.session import run_dir
from quotespark.sources import tables
from quotespark.sources.progress import written_once
from quotespark.sources.quote_tables import DATE, QuoteTable, bar_table

OVERVIEW_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def accepted_landings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.accepted_bars(ingest.with_bar_reason(tables.bar_landings(spark, root), tables.asset_universe(spark, root)))


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that the bar ingest gave each stored bar."""
    return history.bar_history(tables.stored_bars(spark, root), accepted_landings(spark, root))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return history.daily_bars(tables.stored_bars(spark, root))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours that the snapshot collection missed, after all responses were loaded."""
    return history.snapshot_gaps(ingest_plans.refreshed_snapshots(spark, root))


def drawdowns(spark: SparkSession, root: str) -> DataFrame:
    return history.drawdowns(tables.stored_bars(spark, root))


def market_index(spark: SparkSession, root: str) -> DataFrame:
    return history.market_index(tables.asset_universe(spark, root), tables.stored_bars(spark, root), tables.stored_snapshots(spark, root))


def market_overview(spark: SparkSession, root: str, as_of: dt.datetime = OVERVIEW_AS_OF) -> DataFrame:
    """The monitored assets' latest prices and changes after a refresh of both feeds."""
    return history.market_overview(
        tables.asset_universe(spark, root), ingest_plans.refreshed_bars(spark, root), ingest_plans.refreshed_snapshots(spark, root), as_of
    )


def partition_files(spark: SparkSession, table: QuoteTable) -> DataFrame:
    """The rows and the data files of each date partition."""
    files = table.read(spark).select(F.col(DATE).alias("day"), F.col("_metadata.file_path").alias("file")).groupBy("day", "file").agg(F.count("*").alias("n"))
    return files.groupBy("day").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("file")).alias("files"))


def bars_partition_touch(spark: SparkSession, root: str) -> DataFrame:
    """Load all bar landings and report, for each date partition, the keys written and whether its files changed."""
    out = run_dir(spark, "touch")
    table = bar_table(f"{out}/bars")
    table.create(spark, tables.stored_bars(spark, root))
    before = written_once(partition_files(spark, table), f"{out}/before")
    ingest_plans.run_bar_ingest(spark, root, table.path, f"{out}/quarantine")
    after = partition_files(spark, table)
    stored = tables.stored_bars(spark, root).select(*schemas.BAR_KEY, F.lit(True).alias("stored"))
    keys = accepted_landings(spark, root).select(schemas.BAR_KEY).distinct().join(stored, schemas.BAR_KEY, "left")
    written = keys.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.when(F.col("stored").isNull(), 1)).alias("inserted"), F.count("stored").alias("updated")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    joined = after.select("day", F.col("n").alias("rows_after"), F.col("files").alias("new")).join(before, "day", "left").join(written, "day", "left")
    return joined.select(
        "day", count("n").alias("rows_before"), count("inserted").alias("keys_inserted"), count("updated").alias("keys_updated"),
        "rows_after", (~F.col("new").eqNullSafe(F.col("files"))).alias("rewritten"),
    )
