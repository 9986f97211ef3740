"""Data-check queries and the check report over a folder of quote tables.

``python -m quotespark.plans.quality <tables>`` prints the report and exits
with 1 when a check fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from quotespark.operators import marts, quality, staging
from quotespark.plans import ingest as ingest_plans
from quotespark.session import configure
from quotespark.sources import tables


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_null_bar_keys(tables.bar_landings(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    mart = marts.bar_changes(staging.stg_stock_prices(tables.stored_bars(spark, root)))
    return quality.find_unaccepted_day_types(mart)


def check_price_positive(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_non_positive_closes(tables.stored_bars(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_violations(
        ingest_plans.refreshed_bars(spark, root), ingest_plans.refreshed_snapshots(spark, root)
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The four checks over the stored bars; ``quality.raise_on_failure`` signals failures."""
    bars = tables.stored_bars(spark, root)
    return quality.check_report(bars, marts.bar_changes(staging.stg_stock_prices(bars)))


def print_report(report: DataFrame) -> int:
    """Print one line per check; the exit code, 1 when a check failed."""
    rows = report.collect()
    for r in rows:
        print(f"{r['check']}: {r['failures']} failures")
    return 0 if all(r["passed"] for r in rows) else 1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Check the stored bars.")
    parser.add_argument("tables", help="folder holding the stored quote tables as <name>.parquet")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("quote-checks").getOrCreate())
    return print_report(quality_report(spark, args.tables))


if __name__ == "__main__":
    sys.exit(main())
