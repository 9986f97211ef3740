"""Fetch steps with injected fake providers; landed rows feed the ingest unchanged."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd

from quotespark.operators import ingest, universe as universe_ops
from quotespark.sources import providers
from quotespark.sources.landings import read_bar_batches


def fake_bars(ticker: str) -> pd.DataFrame:
    # Invented bars for the test; one ticker fails and one returns nothing.
    if ticker == "BAD":
        raise RuntimeError("provider error")
    if ticker == "EMPTY":
        return pd.DataFrame()
    idx = pd.date_range("2024-03-01 09:30", periods=3, freq="h", tz="America/New_York")
    return pd.DataFrame(
        {"Open": [1.0, 2.0, float("nan")], "High": [1.5, 2.5, 3.5], "Low": [0.5, 1.5, 2.5],
         "Close": [1.2, 2.2, 3.2], "Volume": [10, 20, 30], "Dividends": [0.0, 0.0, 0.0],
         "Stock Splits": [0.0, 0.0, 0.0]},
        index=idx,
    )


def test_fetch_bars_lands_parseable_rows(spark):
    universe = spark.createDataFrame(
        [("AAA", "bars", 0, "us_equity", "USD"), ("BAD", "bars", 1, "us_equity", "USD"),
         ("EMPTY", "bars", 2, "us_equity", "USD"), ("coin", "snapshots", 0, "coin", "USD")],
        "asset_id string, feed string, position bigint, market string, currency string",
    )
    out = tempfile.mkdtemp(prefix="landing-")
    folder, failures = os.path.join(out, "bars"), os.path.join(out, "failures")
    providers.land_bars(providers.fetch_bars(universe, fake_bars, tasks=2), folder, failures)
    landed = read_bar_batches(spark, folder)
    assert {r["ticker"]: r["error"] for r in spark.read.parquet(failures).collect()} == {
        "BAD": "provider error", "EMPTY": "no bars",
    }
    assert landed.count() == 3
    reasoned = ingest.with_bar_reason(landed, universe)
    assert reasoned.filter("reason is not null").count() == 0
    starts = sorted(r["datetime"].hour for r in reasoned.collect())
    assert starts == [14, 15, 16]  # 09:30 New York is 14:30 UTC in early March
    assert landed.filter("capital_gains is not null").count() == 0


def test_fetch_snapshots_lands_every_response(spark):
    coins = spark.createDataFrame(
        [(f"c{i}", "snapshots", i, "coin", "USD") for i in range(65)],
        "asset_id string, feed string, position bigint, market string, currency string",
    )
    batches = universe_ops.request_batches(coins)

    def fake(ids: str):
        # Invented responses for the test: the second batch is rate limited.
        names = ids.split(",")
        if names[0] == "c30":
            return 429, '{"status":{"error_code":429}}', None
        return 200, json.dumps({n: {"usd": 1.0} for n in names}), None

    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "responses")
    providers.land_responses(providers.fetch_snapshots(batches, fake, pause_seconds=0), folder)
    responses = spark.read.parquet(folder)
    assert responses.count() == 3
    flat = ingest.flatten_entries(ingest.with_snapshot_reason(responses))
    assert flat.count() == 35


def test_every_landed_row_has_its_own_growing_seq(spark):
    universe = spark.createDataFrame([(f"T{i}", "bars") for i in range(40)], "asset_id string, feed string")
    out = tempfile.mkdtemp(prefix="landing-")
    folder, failures = os.path.join(out, "bars"), os.path.join(out, "failures")
    last = 0
    for run in (1, 2):
        providers.land_bars(providers.fetch_bars(universe, fake_bars), folder, failures)
        landed = read_bar_batches(spark, folder)
        assert landed.count() == landed.select("seq").distinct().count() == 120 * run
        assert landed.filter(landed.seq > last).count() == 120
        last = landed.agg({"seq": "max"}).first()[0]
