"""The per-bar performance mart and the volatility mart.

Both read the staged bars. "Daily", "yesterday", "7d" and "30d" are the
historical names of these columns: every frame counts bar rows (hourly bars),
never calendar days, and nothing fills gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotespark.functions.labels import day_type
from quotespark.functions.numeric import with_percent
from quotespark.operators.ordered import DEFAULT_BLOCK_ROWS, blocked_series, block_window, finish, trailing

SHORT_ROWS = 7
LONG_ROWS = 30


def with_pct_change(stg: DataFrame, on_zero: str = "error") -> DataFrame:
    """Add ``pct_change``: round((close - open) / open * 100, 2), exact."""
    return with_percent(stg, "pct_change", "close - open", "open", on_zero)


def bar_changes(stg: DataFrame, on_zero: str = "error") -> DataFrame:
    """ticker, datetime, pct_change and day_type per staged bar; no shuffle."""
    changes = with_pct_change(stg.select("ticker", "datetime", "open", "close"), on_zero)
    return changes.select("ticker", "datetime", "pct_change", day_type("pct_change").alias("day_type"))


def trailing_closes(
    stg: DataFrame,
    short_rows: int = SHORT_ROWS,
    long_rows: int = LONG_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Per bar: the previous bar's close and the trailing mean closes, as decimals.

    Adds ``prev_close``, ``ma_short`` and ``ma_long``. A NULL close takes its
    slot in a frame but is not averaged; short frames at a series' start count.
    """
    lookback = max(short_rows, long_rows, 2) - 1
    base = stg.select("ticker", "datetime", "open", "close")
    blocked = blocked_series(base, "ticker", "datetime", lookback, block_rows)
    with_windows = blocked.select(
        "*",
        F.lag("close").over(block_window("ticker")).alias("prev_close"),
        trailing(F.avg("close"), "ticker", short_rows - 1).alias("ma_short"),
        trailing(F.avg("close"), "ticker", long_rows - 1).alias("ma_long"),
    )
    return finish(with_windows)


def mart_daily_performance(
    stg: DataFrame,
    short_rows: int = SHORT_ROWS,
    long_rows: int = LONG_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    on_zero: str = "error",
) -> DataFrame:
    """One row per staged bar with its change, label, previous-bar return and moving averages."""
    t = trailing_closes(stg, short_rows, long_rows, block_rows)
    t = with_percent(t, "pct_change", "close - open", "open", on_zero)
    t = with_percent(t, "var_vs_yesterday", "close - prev_close", "prev_close", on_zero)
    return t.select(
        "ticker",
        "datetime",
        "open",
        "close",
        "pct_change",
        day_type("pct_change").alias("day_type"),
        "var_vs_yesterday",
        F.col("ma_short").cast("double").alias("ma_7d"),
        F.col("ma_long").cast("double").alias("ma_30d"),
    )


def mart_volatility(stg: DataFrame, min_rows: int = 2, on_zero: str = "error") -> DataFrame:
    """Sample standard deviation of each ticker's rounded changes, most volatile first.

    Only bars with both open and close count. The deviation is computed from
    exact integer sums of hundredths, so the result does not depend on how
    rows are split across tasks; partial sums are combined map-side, so a
    ticker with a huge history is no hotter than any other.
    """
    both = stg.select("ticker", "open", "close").filter(F.col("open").isNotNull() & F.col("close").isNotNull())
    cents = with_percent(both, "p", "close - open", "open", on_zero).select(
        "ticker", (F.col("p") * 100).cast("bigint").alias("c")
    )
    sums = cents.groupBy("ticker").agg(
        F.count("c").alias("n"),
        F.sum(F.col("c").cast("decimal(38,0)")).alias("s1"),
        F.sum((F.col("c").cast("decimal(38,0)") * F.col("c"))).alias("s2"),
    )
    variance = F.expr("CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1)) / 10000.0")
    return (
        sums.filter(F.col("n") >= min_rows)
        .select("ticker", F.round(F.sqrt(variance), 4).alias("volatility_index"))
        .orderBy(F.desc("volatility_index"), "ticker")
    )


def volatility_ranking(volatility: DataFrame) -> DataFrame:
    """Rank = 1 + the number of tickers with a strictly greater index.

    Tickers are counted per index first, so the one ordered window runs over
    the distinct (rounded) indexes, not over all tickers.
    """
    counts = volatility.groupBy(F.col("volatility_index").alias("index")).agg(F.count(F.lit(1)).alias("n"))
    greater = Window.orderBy(F.desc("index")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("index", (F.coalesce(F.sum("n").over(greater), F.lit(0)) + 1).cast("int").alias("rank"))
    return (
        volatility.join(ranks, F.col("volatility_index").eqNullSafe(F.col("index")))
        .select("ticker", "volatility_index", "rank")
        .orderBy("rank", "ticker")
    )


def refresh_mart(previous: DataFrame, bars: DataFrame, touched_tickers: DataFrame) -> DataFrame:
    """The mart after a load: previous rows of untouched tickers, recomputed rows of touched ones.

    ``bars`` is the bar table after the load and ``touched_tickers`` the
    distinct tickers the load wrote. Recomputation covers each touched
    ticker's whole history, so a late or corrected bar also updates the
    previous-bar returns and averages of the bars after it.
    """
    from quotespark.operators.staging import stg_stock_prices

    kept = previous.join(touched_tickers, "ticker", "left_anti")
    redone = mart_daily_performance(stg_stock_prices(bars.join(touched_tickers, "ticker", "left_semi")))
    return kept.unionByName(redone)
