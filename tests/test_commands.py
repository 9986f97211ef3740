"""The command-line entry points: what they write, print and return."""

from __future__ import annotations

import datetime as dt

import pytest

from quotespark import schemas
from quotespark.plans import quality


@pytest.mark.parametrize(("close", "code"), [(1.5, 0), (-1.5, 1)])
def test_check_command_signals_failure(spark, tmp_path, capsys, close, code):
    # One invented bar; a negative close must fail the price check.
    bar = {"ticker": "AAA", "datetime": dt.datetime(2024, 3, 1, 15), "open": 1.0, "close": close}
    spark.createDataFrame([bar], schemas.STORED_BAR).write.parquet(f"{tmp_path}/stored_bars.parquet")
    assert quality.main([str(tmp_path)]) == code
    assert "failures" in capsys.readouterr().out
