"""Block windows and the rank without a single-task window, on small rows built here."""

from __future__ import annotations

from quotespark.operators import marts, staging


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_block_size_does_not_change_the_mart(spark, sf01):
    from quotespark.sources import tables

    stg = staging.stg_stock_prices(tables.stored_bars(spark, sf01)).persist()
    assert stg.groupBy("ticker").count().filter("count > 80").count()  # some series span several blocks
    whole = rows(marts.mart_daily_performance(stg))
    assert rows(marts.mart_daily_performance(stg, block_rows=40)) == whole
    assert rows(marts.mart_daily_performance(stg, block_rows=29)) == whole


def test_rank_counts_strictly_greater_indexes(spark):
    # Made up for the test: two ties.
    found = spark.createDataFrame([("a", 3.0), ("b", 5.0), ("c", 3.0), ("d", 1.0), ("e", 5.0)], "ticker string, volatility_index double")
    ranked = {r["ticker"]: r["rank"] for r in marts.volatility_ranking(found).collect()}
    assert ranked == {"b": 1, "e": 1, "a": 3, "c": 3, "d": 5}
