"""Column functions against exact Python arithmetic and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import math
import struct
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotespark.functions.bartime import parse_bar_start
from quotespark.functions.numeric import exact_decimal, with_percent
from quotespark.functions.payload import body_entries, entries_are_objects, entry_measures


def expected_decimal(x: float | None) -> Decimal | None:
    """15 significant digits, then 18 places, both halves away from zero, from the exact binary value."""
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    d = Decimal(x)
    if d == 0:
        return Decimal(0)
    exp = d.adjusted() - 14
    d = d.quantize(Decimal(1).scaleb(exp), rounding=ROUND_HALF_UP)
    return d.quantize(Decimal(1).scaleb(-18), rounding=ROUND_HALF_UP)


def as_float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


FIXED = [
    189.83999633789062,
    0.009995698928833008,
    40.45953369140625,  # exact value ends on a tie at the 16th digit
    -40.45953369140625,
    0.5,
    1e-19,
    2.5e-18,
    -2.5e-18,
    1.2345678901234567e-5,
    1234567890.1234567,
    0.0,
    -0.0,
    float("nan"),
    float("inf"),
    None,
]


def run_decimals(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    rows = df.select("i", exact_decimal("x").alias("d")).collect()
    return {r["i"]: r["d"] for r in rows}


def test_exact_decimal_fixed_cases(spark):
    got = run_decimals(spark, FIXED)
    for i, x in enumerate(FIXED):
        assert got[i] == expected_decimal(x), (x, got[i], expected_decimal(x))


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
            st.floats(min_value=1e-3, max_value=1e5).map(as_float32),
        ),
        min_size=50,
        max_size=200,
    )
)
def test_exact_decimal_matches_python(spark, values):
    got = run_decimals(spark, values)
    for i, x in enumerate(values):
        assert got[i] == expected_decimal(x), (x, got[i], expected_decimal(x))


def test_percent_is_exact_and_rounds_half_away(spark):
    pairs = [("1.00005", "100"), ("-1.00005", "100"), ("0.004999", "100"), ("1", "3"), ("2", "3"), ("-2", "3"),
             ("189.839996337891", "190.5"), ("0", "7"), (None, "1")]
    df = spark.createDataFrame(pairs, "n string, d string").select(
        F.col("n").cast("decimal(28,18)").alias("n"), F.col("d").cast("decimal(28,18)").alias("d")
    )
    got = with_percent(df, "p", "n", "d").collect()
    for r, (n, d) in zip(got, pairs):
        want = None if n is None else (Decimal(n) / Decimal(d) * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if n is not None:
            exact = Decimal(n) * 100 / Decimal(d)
            want = exact.copy_abs().quantize(Decimal("0.01"), ROUND_HALF_UP).copy_sign(exact) if exact else Decimal("0.00")
        assert r["p"] == want, (n, d, r["p"], want)


def test_zero_denominator_is_an_error(spark):
    import pytest

    df = spark.createDataFrame([("1", "0")], "n string, d string").select(
        F.col("n").cast("decimal(28,18)").alias("n"), F.col("d").cast("decimal(28,18)").alias("d")
    )
    with pytest.raises(Exception, match="zero denominator"):
        with_percent(df, "p", "n", "d").collect()
    assert with_percent(df, "p", "n", "d", on_zero="null").first()["p"] is None


def test_bar_start_parsing(spark):
    texts = [
        ("2024-03-01 09:30:00-05:00", dt.datetime(2024, 3, 1, 14, 30)),
        ("2024-03-01 14:30:00+00:00", dt.datetime(2024, 3, 1, 14, 30)),
        ("2024-03-11 09:30:00-04:00", dt.datetime(2024, 3, 11, 13, 30)),
        ("2024-03-01 11:00:00-03:00", dt.datetime(2024, 3, 1, 14, 0)),
        ("NaT", None),
        ("", None),
        (None, None),
        ("2024-13-01 00:00:00+00:00", None),
        ("2024-03-01T14:30:00+00:00", None),
        ("2024-03-01 14:30:00+0000", None),
        ("2024-03-01 14:30:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "b string")
    got = [r[0] for r in df.select(parse_bar_start("b")).collect()]
    assert got == [w for _, w in texts]


def test_snapshot_bodies(spark):
    # Bodies made up for the test: provider-like shapes, valid and broken.
    bodies = [
        ('{}', True, {}),
        ('{"a":{}}', True, {"a": (None, None, None)}),
        ('{"a":{"usd":1.5},"b":{"usd":2,"usd_market_cap":3,"usd_24h_vol":4},"a":{"usd":2.5}}', True,
         {"a": (2.5, None, None), "b": (2.0, 3.0, 4.0)}),
        ('[1]', False, None),
        ('{"id":5}', False, None),
        ('{"id":null}', False, None),
        ('{"a":{"usd":1', False, None),
        ('<html>502</html>', False, None),
        (None, False, None),
        ('null', False, None),
        ('{"a":"{x"}', False, None),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(bodies)], "i int, body string")
    parsed = df.withColumn("m", body_entries("body")).withColumn("ok", entries_are_objects("m"))
    oks = {r["i"]: r["ok"] for r in parsed.select("i", "ok").collect()}
    rows = parsed.filter("ok").select("i", F.explode("m").alias("k", "v")).select(
        "i", "k", entry_measures("v").alias("x")
    ).collect()
    for i, (_, ok, entries) in enumerate(bodies):
        assert oks[i] is ok, bodies[i]
        if ok:
            got = {r["k"]: tuple(r["x"]) for r in rows if r["i"] == i}
            assert got == entries, (bodies[i], got)


def test_prices_just_below_a_power_of_ten_keep_their_digits(spark):
    values = [9999999.99999999, 99.9999999999999, 0.00999999999999999, 1000.0]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(exact_decimal("x").alias("d")).collect()
    assert [float(r["d"]) for r in got] == [9999999.99999999, 99.9999999999999, 0.00999999999999999, 1000.0]


def test_only_one_whole_object_of_objects_is_a_body(spark):
    # Bodies made up for the test: text values, trailing text, two objects, single quotes, then two good ones.
    from quotespark.functions.payload import body_entries

    bodies = ['{"a":"{\\"usd\\":1}"}', '{"a":{"usd":1}} trailing', '{"a":{}}{"b":{}}', "{'a':{'usd':1}}", '{"a":{"usd":1}}', "{}"]
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select(body_entries("body").isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in got] == [False] * 4 + [True] * 2
