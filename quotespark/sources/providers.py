"""Distributed fetch steps that land raw provider data for the ingest jobs.

The provider calls themselves are injected: ``fetch_bars`` takes a function
returning one ticker's bars as a pandas frame, ``fetch_snapshots`` a function
answering one request of comma-joined coin ids. Each runs inside Spark tasks
with ``mapInPandas`` over the universe (or its request batches), so fetches
spread over executors; a failing or empty symbol yields one row with its
``error`` and the rest of the run lands. ``land_bars`` and ``land_responses``
append the results to a landing folder, which the batch and streaming ingests
read, and number them: every landed row gets its own ``seq``, greater than all
that the folder held before. One landing at a time may write to a folder.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotespark import schemas
from quotespark.session import run_dir
from quotespark.sources.quote_tables import hadoop_path

# Provider bar fields and the landing columns they become.
BAR_FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
    "Capital Gains": "capital_gains",
}

BarFetcher = Callable[[str], pd.DataFrame]
SnapshotFetcher = Callable[[str], tuple[int | None, str | None, str | None]]

# Fetched rows as the tasks return them; landing them adds ``seq``.
BAR_OR_ERROR = StructType([*schemas.BAR_LANDING.fields[1:], StructField("error", StringType())])
FETCHED_RESPONSE = StructType(schemas.SNAPSHOT_RESPONSE.fields[1:])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _timestamp(t: dt.datetime) -> pd.Timestamp:
    return pd.Timestamp(t).tz_convert("UTC").tz_localize(None)


def _shaped(rows: pd.DataFrame, schema: StructType) -> pd.DataFrame:
    """The columns of ``schema``, text as plain objects: Spark takes no chunked string columns."""
    return rows[schema.names].astype({f.name: object for f in schema if isinstance(f.dataType, StringType)})


def bar_start_text(index: pd.Index) -> pd.Series:
    """Bar starts as 'YYYY-MM-DD HH:MM:SS+HH:MM' local time with offset; naive times count as UTC."""
    idx = pd.DatetimeIndex(index)
    if idx.tz is None:
        idx = idx.tz_localize("UTC")
    text = idx.strftime("%Y-%m-%d %H:%M:%S%z")
    return pd.Series([t[:-2] + ":" + t[-2:] for t in text])


def _bar_rows(ticker: str, frame: pd.DataFrame, fetched_at: dt.datetime) -> pd.DataFrame:
    out = pd.DataFrame({"bar_start": bar_start_text(frame.index)})
    for src, dst in BAR_FIELDS.items():
        values = frame[src].to_numpy() if src in frame.columns else None
        out[dst] = pd.to_numeric(pd.Series(values, out.index), errors="coerce").astype("float64")
    out["volume"] = out["volume"].astype("Int64")
    return _shaped(out.assign(ticker=ticker, fetched_at=_timestamp(fetched_at), error=None), BAR_OR_ERROR)


def _failed_bar(ticker: str, error: str, fetched_at: dt.datetime) -> pd.DataFrame:
    row = {"ticker": ticker, "fetched_at": _timestamp(fetched_at), "error": error}
    return _shaped(pd.DataFrame([row], columns=BAR_OR_ERROR.names), BAR_OR_ERROR)


def fetch_bars(universe: DataFrame, fetch: BarFetcher, tasks: int | None = None) -> DataFrame:
    """Call ``fetch`` for every bar-feed ticker in parallel tasks (default: one per core).

    Returns the fetched bars; a ticker that fails or has no bars gives one row
    without a bar, whose ``error`` says why.
    """
    tickers = universe.filter(F.col("feed") == "bars").select("asset_id")
    tickers = tickers.repartition(tasks or universe.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ticker in batch["asset_id"]:
                fetched_at = _now()
                try:
                    frame = fetch(ticker)
                except Exception as exc:  # the rest of the run lands
                    yield _failed_bar(ticker, str(exc) or type(exc).__name__, fetched_at)
                    continue
                if frame is None or len(frame) == 0:
                    yield _failed_bar(ticker, "no bars", fetched_at)
                else:
                    yield _bar_rows(ticker, frame, fetched_at)

    return tickers.mapInPandas(run, BAR_OR_ERROR)


def live_answers(requests: DataFrame, fetch: BarFetcher, tasks: int | None = None) -> DataFrame:
    """Send each request (``ticker``, ``run_at``) to a provider, in parallel tasks, and return its answers.

    The answers have the shape of recorded ones, so either can feed a run. A failed
    request has its ``error``, one without bars an empty list.
    """
    requests = requests.select("ticker", "run_at").repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism)
    fields = schemas.FETCHED_BAR.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ticker, run_at in zip(batch["ticker"], batch["run_at"]):
                fetched_at, error, bars = _now(), None, []
                try:
                    frame = fetch(ticker)
                    if frame is not None and len(frame):
                        rows = _bar_rows(ticker, frame, fetched_at)[fields]
                        bars = rows.astype(object).where(rows.notna(), None).to_dict("records")
                except Exception as exc:  # the other requests go on
                    error = str(exc) or type(exc).__name__
                yield pd.DataFrame({"ticker": [ticker], "run_at": [run_at], "fetched_at": [_timestamp(fetched_at)], "error": [error], "bars": [bars]}, dtype=object).astype(
                    {"run_at": "datetime64[ns]", "fetched_at": "datetime64[ns]"})

    return requests.mapInPandas(run, schemas.BAR_ANSWER)


def fetch_snapshots(
    batches: DataFrame, fetch: SnapshotFetcher, pause_seconds: float = 2.0, tasks: int | None = None
) -> DataFrame:
    """Send one request per request batch (``ids`` column) and return every response, failed or not.

    ``fetch(ids)`` returns (HTTP status or None, body text, error text). All
    tasks together (default: one per core) send at most one request per
    ``pause_seconds`` on average, as the provider's rate limit asks: they
    start one pause apart, and each then waits one pause per task.
    """
    tasks = tasks or batches.sparkSession.sparkContext.defaultParallelism
    requests = batches.select("ids").repartition(tasks)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wait = pause_seconds * TaskContext.get().partitionId()
        for part in parts:
            for ids in part["ids"]:
                time.sleep(wait)
                wait = pause_seconds * tasks
                try:
                    status, body, error = fetch(ids)
                except Exception as exc:  # transport failure: landed with its error text
                    status, body, error = None, None, str(exc)
                row = (_timestamp(_now()), status, body, error, ids)
                response = pd.DataFrame([row], columns=FETCHED_RESPONSE.names).astype({"status": "Int32"})
                yield _shaped(response, FETCHED_RESPONSE)

    return requests.mapInPandas(run, FETCHED_RESPONSE)


def _fetched_once(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that no later step fetches again."""
    spark = rows.sparkSession
    path = run_dir(spark, "fetched")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _append(rows: DataFrame, folder: str, schema: StructType) -> None:
    spark = rows.sparkSession
    fs, path = hadoop_path(spark, folder)
    last = spark.read.schema(schema).parquet(folder).agg(F.max("seq")).first()[0] if fs.exists(path) else None
    numbered = rows.withColumn("seq", F.monotonically_increasing_id() + F.lit((last or 0) + 1))
    numbered.select(schema.names).write.mode("append").parquet(folder)


def land_bars(fetched: DataFrame, folder: str, failures: str) -> None:
    """Append fetched bars to the landing ``folder`` and the tickers without bars, with their error, to ``failures``."""
    rows = _fetched_once(fetched)
    _append(rows.filter(F.col("error").isNull()), folder, schemas.BAR_LANDING)
    failed = rows.filter(F.col("error").isNotNull()).select("ticker", "fetched_at", "error")
    failed.write.mode("append").parquet(failures)


def land_responses(fetched: DataFrame, folder: str) -> None:
    """Append fetched snapshot responses, failed ones included, to the landing ``folder``."""
    _append(_fetched_once(fetched), folder, schemas.SNAPSHOT_RESPONSE)
