"""The hourly refresh: ingest both feeds, publish the models, check, report.

The two ingests are independent; the models read both refreshed tables and
are published only after both loads finish; the checks read the published
models. Run it as ``python -m quotespark.plans.refresh <tables> <out>``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from quotespark.operators import marts, quality, staging
from quotespark.plans import ingest as ingest_plans
from quotespark.plans.quality import print_report
from quotespark.session import configure, run_dir
from quotespark.sources.quote_tables import bar_table, snapshot_table

MODELS = ("stg_stock_prices", "stg_crypto_prices", "int_asset_prices", "mart_daily_performance", "mart_volatility")


def publish_models(bars: DataFrame, snapshots: DataFrame) -> dict[str, DataFrame]:
    """Build the five models over the given tables and publish each by name as a view."""
    stg_stock = staging.stg_stock_prices(bars)
    stg_crypto = staging.stg_crypto_prices(snapshots)
    models = {
        "stg_stock_prices": stg_stock,
        "stg_crypto_prices": stg_crypto,
        "int_asset_prices": staging.int_asset_prices(stg_stock, stg_crypto),
        "mart_daily_performance": marts.mart_daily_performance(stg_stock),
        "mart_volatility": marts.mart_volatility(stg_stock),
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def run_refresh(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, list[ingest_plans.LoadResult]]:
    """Run the whole refresh into ``out`` and return the check report and the load counts."""
    configure(spark)
    bars_path, snaps_path = f"{out}/bars", f"{out}/snapshots"
    results = [
        ingest_plans.run_bar_ingest(spark, root, bars_path, f"{out}/quarantine/bars"),
        ingest_plans.run_snapshot_ingest(spark, root, snaps_path, f"{out}/quarantine/snapshots"),
    ]
    bars = bar_table(bars_path).read_public(spark)
    models = publish_models(bars, snapshot_table(snaps_path).read_public(spark))
    report = quality.check_report(bars, models["mart_daily_performance"])
    return report, results


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The refresh into a new folder under the shared folder; returns the check report."""
    report, _ = run_refresh(spark, root, run_dir(spark, "refresh"))
    return report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Ingest both quote feeds, publish the models and run the checks.")
    parser.add_argument("tables", help="folder holding the landed and stored quote tables as <name>.parquet")
    parser.add_argument("out", help="folder for the refreshed tables and quarantine")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("quote-refresh").getOrCreate())
    report, results = run_refresh(spark, args.tables, args.out)
    for r in results:
        print(r.summary())
    return print_report(report)


if __name__ == "__main__":
    sys.exit(main())
