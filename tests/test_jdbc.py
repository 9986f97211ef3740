"""The JDBC round trip returns exactly the stored bars."""

from __future__ import annotations

from quotespark.plans import ingest
from tests.compare import assert_same_rows, duck


def test_roundtrip_returns_every_row_once(spark, sf01):
    back = ingest.jdbc_roundtrip(spark, sf01)
    assert back.rdd.getNumPartitions() > 1
    assert_same_rows(back, duck(sf01, "SELECT * FROM stored_bars"))


def test_roundtrip_on_odd_tables(spark, odd):
    assert_same_rows(ingest.jdbc_roundtrip(spark, odd), duck(odd, "SELECT * FROM stored_bars"))
