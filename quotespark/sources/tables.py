"""Read the quote tables from a folder of Parquet files with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotespark import schemas
from quotespark.session import configure

TABLES: dict[str, StructType] = {
    "bar_landings": schemas.BAR_LANDING,
    "stored_bars": schemas.STORED_BAR,
    "snapshot_responses": schemas.SNAPSHOT_RESPONSE,
    "stored_snapshots": schemas.STORED_SNAPSHOT,
    "asset_universe": schemas.ASSET_UNIVERSE,
    "recorded_fetches": schemas.BAR_ANSWER,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; missing columns read as NULL."""
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named quote tables stored as ``<root>/<name>.parquet``."""
    configure(spark)
    return read_parquet(spark, table_path(root, name), TABLES[name])


def bar_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_landings")


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_bars")


def snapshot_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_responses")


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_snapshots")


def asset_universe(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_universe")


def recorded_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recorded_fetches")
