"""Versions, daily bars, gaps, drawdowns and market figures: against SQL, and on invented rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from quotespark import schemas
from quotespark.operators import history
from quotespark.plans import history as queries

UTC = dt.timezone.utc
QUERIES = ["bar_history", "daily_bars", "snapshot_gaps", "drawdowns", "market_index", "market_overview", "bars_partition_touch"]


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def bars(spark, rows):
    """Stored bars from (ticker, time, open, close)."""
    return spark.createDataFrame([(t, o, None if c is None else c + 1.0, c, c, 5, 0.0, 0.0, k, None) for k, t, o, c in rows], schemas.STORED_BAR)


def plain(value):
    return value.astimezone(UTC) if isinstance(value, dt.datetime) else value


def test_versions_start_only_where_a_measure_changes(spark):
    stored = bars(spark, [("A", at(1), 1.0, 1.0)])
    parts = [
        bars(spark, [(ticker, at(1), 1.0, close)]).selectExpr("*", f"{n}L AS seq", f"timestamp_seconds({int(at(2, n).timestamp())}) AS fetched_at")
        for n, (ticker, close) in enumerate([("A", 1.0), ("A", 2.0), ("A", 2.0), ("A", 1.0), ("B", None)])
    ]
    landed = reduce(DataFrame.union, parts)
    got = [(r["ticker"], r["version"], plain(r["valid_from"]), plain(r["valid_to"]), r["close"]) for r in history.bar_history(stored, landed).orderBy("ticker", "version").collect()]
    assert got == [("A", 1, None, at(2, 1), 1.0), ("A", 2, at(2, 1), at(2, 3), 2.0), ("A", 3, at(2, 3), None, 1.0), ("B", 1, at(2, 4), None, None)]


def test_daily_bars_skip_missing_prices_but_keep_their_day(spark):
    rows = [("A", at(1, 9), None, 1.0), ("A", at(1, 10), 3.0, 2.0), ("A", at(1, 11), 4.0, None), ("A", at(2, 9), 5.0, None), ("A", at(5, 9), 6.0, 3.0), ("A", at(6, 9), 6.0, 1.5)]
    got = {r["day"].day: r for r in history.daily_bars(bars(spark, rows), 2, 3).collect()}
    assert [(d, r["open"], r["close"], r["var_vs_yesterday"], r["ma_7d"], r["ma_30d"]) for d, r in sorted(got.items())] == [
        (1, 3, 2, None, 2.0, 2.0), (2, 5, None, None, 2.0, 2.0), (5, 6, 3, None, 3.0, 2.5), (6, 6, Decimal("1.5"), Decimal(-50), 2.25, 2.25),
    ]
    assert got[1]["volume"] == 15 and got[1]["high"] == 3


def test_gaps_and_covered_hours_fill_the_span(spark):
    rows = [("a", at(1, 0), None, None, None), ("a", at(1, 1), 1.0, None, None), ("a", at(1, 3), 1.0, None, None), ("a", at(2, 0), 1.0, None, None), ("b", at(1, 0), 1.0, None, None)]
    got = history.snapshot_gaps(spark.createDataFrame(rows, schemas.STORED_SNAPSHOT)).orderBy("first_hour").collect()
    assert [(r["coin_id"], plain(r["first_hour"]), plain(r["last_hour"]), r["n_hours"]) for r in got] == [("a", at(1, 2), at(1, 2), 1), ("a", at(1, 4), at(1, 23), 20)]


def test_deepest_fall_with_equal_ones_and_recovery(spark):
    # Both falls halve the price; the first counts. B never falls, C never recovers.
    closes = {"A": [10.0, 5.0, 10.0, 20.0, 10.0, 21.0], "B": [1.0, 1.0, 2.0], "C": [3.0, None, 3.0, 1.0, 2.0]}
    rows = [(k, at(1 + i // 2, i), 1.0, c) for k, all_ in closes.items() for i, c in enumerate(all_)]
    got = history.drawdowns(bars(spark, rows)).orderBy("ticker").collect()
    assert [(r["ticker"], plain(r["peak_at"]), plain(r["trough_at"]), r["drawdown_pct"], plain(r["recovered_at"])) for r in got] == [
        ("A", at(1, 0), at(1, 1), Decimal(-50), at(2, 2)), ("C", at(1, 0), at(2, 3), Decimal("-66.67"), None),
    ]
