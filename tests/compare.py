"""Row-multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["bar_landings", "stored_bars", "snapshot_responses", "stored_snapshots", "asset_universe", "recorded_fetches"]


class Rows:
    """Result rows of a DuckDB statement with their exact Python values."""

    def __init__(self, columns: list[str], records: list[dict]):
        self.columns = columns
        self.records = records


def duck(root: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return Rows(table.column_names, table.to_pylist())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if isinstance(v, float) or v is None else (1, str(v)) for v in row)


def assert_same_rows(actual_df, expected: Rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """The Spark DataFrame holds the same rows as ``expected`` (doubles within a tolerance)."""
    columns = list(actual_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = sorted(_rows([r.asDict() for r in actual_df.collect()], columns), key=_key)
    want = sorted(_rows(expected.records, columns), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, w)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            elif isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
                assert (a is None and b is None) or decimal.Decimal(str(a)) == decimal.Decimal(str(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
