"""Ingest jobs and the ingest-side queries over a folder of quote tables.

Query functions take a session and the folder holding ``<name>.parquet``
tables and return lazy DataFrames. The ``load_*`` jobs validate landings,
quarantine rejects, merge the rest into a partitioned quote table and
return load counts. ``python -m quotespark.plans.ingest bars <tables> <out>``
(or ``snapshots``) runs one of them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotespark import schemas
from quotespark.operators import ingest, loads, universe
from quotespark.session import configure
from quotespark.sources import landings as landing_sources
from quotespark.sources import tables
from quotespark.sources.quote_tables import QuoteTable, bar_table, new_table_dir, snapshot_table, write_quarantine

UTC = dt.timezone.utc
BAR_SOURCE_AS_OF = dt.datetime(2024, 3, 20, tzinfo=UTC)
AS_OF_LOAD = dt.datetime(2024, 3, 10, 12, tzinfo=UTC)


@dataclass(frozen=True)
class LoadResult:
    feed: str
    rows_read: int
    rows_rejected: int
    keys_written: int

    def summary(self) -> str:
        return f"{self.feed}: read {self.rows_read}, rejected {self.rows_rejected}, keys written {self.keys_written}"


def load_bars(
    spark: SparkSession,
    landed: DataFrame,
    assets: DataFrame,
    table: QuoteTable,
    quarantine: str,
    batch: str | None = None,
) -> LoadResult:
    """Validate landed bars, quarantine rejects, upsert the rest into ``table``."""
    reasoned = ingest.with_bar_reason(landed, assets).persist()
    try:
        return load_validated_bars(spark, reasoned, table, quarantine, batch)
    finally:
        reasoned.unpersist()


def load_validated_bars(
    spark: SparkSession, reasoned: DataFrame, table: QuoteTable, quarantine: str, batch: str | None = None
) -> LoadResult:
    """Load bars that already carry their reject ``reason`` (see ``with_bar_reason``)."""
    write_quarantine(ingest.bar_rejects(reasoned), quarantine, batch)
    written = table.merge(spark, ingest.accepted_bars(reasoned).drop("fetched_at"))
    counts = reasoned.agg(
        F.countDistinct("seq").alias("read"),
        F.countDistinct(F.when(F.col("reason").isNotNull(), F.col("seq"))).alias("rejected"),
    ).first()
    return LoadResult("bars", counts["read"], counts["rejected"], written)


def load_snapshots(
    spark: SparkSession,
    responses: DataFrame,
    table: QuoteTable,
    quarantine: str,
    batch: str | None = None,
) -> LoadResult:
    """Validate landed responses, quarantine rejects, flatten and upsert the rest into ``table``."""
    reasoned = ingest.with_snapshot_reason(responses).persist()
    try:
        write_quarantine(ingest.snapshot_rejects(reasoned), quarantine, batch)
        written = table.merge(spark, ingest.flatten_entries(reasoned))
        counts = reasoned.agg(
            F.countDistinct("seq").alias("read"),
            F.countDistinct(F.when(F.col("reason").isNotNull(), F.col("seq"))).alias("rejected"),
        ).first()
        return LoadResult("snapshots", counts["read"], counts["rejected"], written)
    finally:
        reasoned.unpersist()


def run_bar_ingest(spark: SparkSession, root: str, table_path: str, quarantine: str) -> LoadResult:
    """The bar ingest job: create the table from the stored bars if absent, then load the landings."""
    table = bar_table(table_path)
    table.create(spark, tables.stored_bars(spark, root))
    return load_bars(spark, tables.bar_landings(spark, root), tables.asset_universe(spark, root), table, quarantine)


def run_snapshot_ingest(spark: SparkSession, root: str, table_path: str, quarantine: str) -> LoadResult:
    """The snapshot ingest job: create the table from the stored snapshots if absent, then load."""
    table = snapshot_table(table_path)
    table.create(spark, tables.stored_snapshots(spark, root))
    return load_snapshots(spark, tables.snapshot_responses(spark, root), table, quarantine)


# Queries.


def universe_filter(spark: SparkSession, root: str) -> DataFrame:
    return universe.universe_filter(tables.bar_landings(spark, root), tables.asset_universe(spark, root))


def bar_source(spark: SparkSession, root: str, as_of: dt.datetime = BAR_SOURCE_AS_OF) -> DataFrame:
    return universe.bar_source(tables.bar_landings(spark, root), tables.asset_universe(spark, root), as_of)


def request_batches(spark: SparkSession, root: str) -> DataFrame:
    return universe.request_batches(tables.asset_universe(spark, root))


def snapshot_source(spark: SparkSession, root: str) -> DataFrame:
    return landing_sources.snapshot_source(tables.snapshot_responses(spark, root))


def concat_batches(spark: SparkSession, root: str) -> DataFrame:
    return landing_sources.concat_batches([tables.bar_landings(spark, root)])


def hourly_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return landing_sources.hourly_snapshot(tables.snapshot_responses(spark, root))


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_bars(tables.bar_landings(spark, root))


def flatten_snapshots(spark: SparkSession, root: str) -> DataFrame:
    responses = ingest.distinct_landings(tables.snapshot_responses(spark, root))
    return ingest.flatten_entries(ingest.with_snapshot_reason(responses))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    bars = ingest.bar_rejects(ingest.with_bar_reason(tables.bar_landings(spark, root), tables.asset_universe(spark, root)))
    snaps = ingest.snapshot_rejects(ingest.with_snapshot_reason(tables.snapshot_responses(spark, root)))
    return bars.unionByName(snaps)


def upsert_bars(spark: SparkSession, root: str) -> DataFrame:
    merged = ingest.upsert_bars(tables.stored_bars(spark, root), tables.bar_landings(spark, root))
    return ingest.stored_bar_shape(merged)


def upsert_snapshots(spark: SparkSession, root: str) -> DataFrame:
    merged = ingest.upsert_snapshots(tables.stored_snapshots(spark, root), tables.snapshot_responses(spark, root))
    return ingest.stored_snapshot_shape(merged)


def refreshed_bars(spark: SparkSession, root: str, until: dt.datetime | None = None) -> DataFrame:
    """The bar table as the bar ingest leaves it, optionally loading only landings up to ``until``."""
    landed = tables.bar_landings(spark, root)
    if until is not None:
        landed = landed.filter(F.col("fetched_at") <= F.lit(until))
    merged = ingest.upsert_bars(tables.stored_bars(spark, root), landed, tables.asset_universe(spark, root))
    return ingest.stored_bar_shape(merged)


def refreshed_snapshots(spark: SparkSession, root: str, until: dt.datetime | None = None) -> DataFrame:
    """The snapshot table as the snapshot ingest leaves it, optionally up to ``until``."""
    responses = tables.snapshot_responses(spark, root)
    if until is not None:
        responses = responses.filter(F.col("fetched_at") <= F.lit(until))
    merged = ingest.upsert_snapshots(tables.stored_snapshots(spark, root), responses)
    return ingest.stored_snapshot_shape(merged)


def bars_as_of(spark: SparkSession, root: str, until: dt.datetime = AS_OF_LOAD) -> DataFrame:
    return refreshed_bars(spark, root, until)


def snapshots_as_of(spark: SparkSession, root: str, until: dt.datetime = AS_OF_LOAD) -> DataFrame:
    return refreshed_snapshots(spark, root, until)


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Run the bar ingest job into a new table folder and return the table after the load."""
    path = new_table_dir(spark, "bars")
    run_bar_ingest(spark, root, f"{path}/table", f"{path}/quarantine")
    return bar_table(f"{path}/table").read_public(spark)


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Run the snapshot ingest job into a new table folder and return the table after the load."""
    path = new_table_dir(spark, "snapshots")
    run_snapshot_ingest(spark, root, f"{path}/table", f"{path}/quarantine")
    return snapshot_table(f"{path}/table").read_public(spark)


def missing_assets(spark: SparkSession, root: str) -> DataFrame:
    return universe.missing_assets(
        tables.asset_universe(spark, root), tables.bar_landings(spark, root), tables.snapshot_responses(spark, root)
    )


def load_report(spark: SparkSession, root: str) -> DataFrame:
    assets = tables.asset_universe(spark, root)
    bars = ingest.with_bar_reason(tables.bar_landings(spark, root), assets)
    bar_keys = bars.filter(F.col("reason").isNull()).select(
        F.date_trunc("hour", "fetched_at").alias("run_hour"), *schemas.BAR_KEY
    )
    bar_report = loads.run_report("bars", bars, bar_keys, tables.stored_bars(spark, root), schemas.BAR_KEY)
    snaps = ingest.with_snapshot_reason(tables.snapshot_responses(spark, root))
    snap_keys = ingest.flatten_entries(snaps).select(F.col("datetime").alias("run_hour"), *schemas.SNAPSHOT_KEY)
    snap_report = loads.run_report(
        "snapshots", snaps, snap_keys, tables.stored_snapshots(spark, root), schemas.SNAPSHOT_KEY
    )
    return bar_report.unionByName(snap_report)


def jdbc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The stored bars written to a JDBC table and read back in parallel ranges."""
    from quotespark.sources.jdbc import bars_roundtrip

    return bars_roundtrip(spark, tables.stored_bars(spark, root))


def ingest_ops_dates(landed: DataFrame, assets: DataFrame) -> DataFrame:
    """The UTC dates whose partitions a load of ``landed`` rewrites."""
    accepted = ingest.accepted_bars(ingest.with_bar_reason(landed, assets))
    return accepted.select(F.to_date("datetime").alias("date")).distinct()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Load one feed's landings into its table.")
    parser.add_argument("feed", choices=["bars", "snapshots"])
    parser.add_argument("tables", help="folder holding the landed and stored quote tables as <name>.parquet")
    parser.add_argument("out", help="folder for the feed's table and quarantine, the same as for the hourly refresh")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"quote-ingest-{args.feed}").getOrCreate())
    run = run_bar_ingest if args.feed == "bars" else run_snapshot_ingest
    print(run(spark, args.tables, f"{args.out}/{args.feed}", f"{args.out}/quarantine/{args.feed}").summary())
    return 0


if __name__ == "__main__":
    sys.exit(main())
