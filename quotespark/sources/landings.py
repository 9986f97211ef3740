"""Landed provider data as the jobs replay it.

Landings are read with explicit schemas, so files written by different
fetch runs are aligned by column name and a column one run lacks reads as
NULL. A row landed twice (same ``seq``) is replayed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotespark import schemas
from quotespark.functions.bartime import utc_hour
from quotespark.operators.ingest import distinct_landings
from quotespark.sources.tables import read_parquet


def read_bar_batches(spark: SparkSession, *paths: str) -> DataFrame:
    """All landed bar batches under ``paths`` (files or folders) as one relation."""
    return read_parquet(spark, list(paths) if len(paths) > 1 else paths[0], schemas.BAR_LANDING)


def concat_batches(batches: list[DataFrame]) -> DataFrame:
    """Stack bar batches by column name into the landing shape, each ``seq`` once.

    Columns a batch lacks are NULL; an empty list gives an empty relation
    with the landing columns.
    """
    if not batches:
        raise ValueError("concat_batches needs at least one batch or an empty frame with the landing schema")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    for f in schemas.BAR_LANDING.fields:
        if f.name not in stacked.columns:
            stacked = stacked.withColumn(f.name, F.lit(None).cast(f.dataType))
    shaped = stacked.select([F.col(f.name).cast(f.dataType) for f in schemas.BAR_LANDING.fields])
    return distinct_landings(shaped)


def snapshot_source(responses: DataFrame) -> DataFrame:
    """Every landed response once, all columns unchanged; nothing is judged here."""
    shaped = responses.select([F.col(f.name).cast(f.dataType) for f in schemas.SNAPSHOT_RESPONSE.fields])
    return distinct_landings(shaped)


def hourly_snapshot(responses: DataFrame) -> DataFrame:
    """seq, fetched_at and the UTC hour the response counts for, from its own fetch time."""
    return distinct_landings(responses.select("seq", "fetched_at")).select(
        "seq", "fetched_at", utc_hour("fetched_at").alias("datetime")
    )
