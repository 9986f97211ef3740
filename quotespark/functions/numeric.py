"""Exact decimal handling of provider prices.

Providers send binary doubles. The models work on decimals so that rounding a
change to two places gives the same answer as on paper:

* ``exact_decimal`` turns a double into its value at 15 significant digits
  (halves away from zero), then at 18 decimal places. NaN and infinities are
  not prices and become NULL.
* ``with_percent`` divides two such decimals and rounds the percentage with
  integer arithmetic, so no intermediate rounding can flip a half.

Both stay JVM-side expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Staged price type: up to 10 integer digits and 18 decimal places.
PRICE = DecimalType(28, 18)
# Staged amount type (market cap, 24-hour volume): up to 20 integer digits.
AMOUNT = DecimalType(38, 18)
# Rounded percentage type.
PERCENT = DecimalType(20, 2)

_SCALE_UNITS = 10**18  # one unit of the 18th decimal place


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """True when the double is a number: not NULL, NaN or infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exact_decimal(c: str | Column, dtype: DecimalType = PRICE) -> Column:
    """The double's exact value at 15 significant digits, then at 18 decimal places.

    Both roundings take halves away from zero. ``format_number`` rounds the
    exact binary value correctly but sends exact ties to the even digit, so a
    double whose exact value has at most 16 significant digits (the only kind
    that can sit on a tie) is printed with ``%.14e`` instead: its shortest
    digits are then its exact digits, and ``%.14e`` rounds them half up. The
    cast to ``dtype`` rounds to its scale, half up. NULL, NaN and infinities
    give NULL.
    """
    c = _col(c)
    # log10 rounds up just below a power of ten; comparing with that power settles the exponent.
    rough = F.floor(F.log10(F.abs(c)))
    magnitude = F.when(F.abs(c) < F.pow(F.lit(10.0), rough), rough - 1).otherwise(rough)
    places = (F.lit(14) - magnitude).cast("int")  # decimal places of the 15th digit
    scaled = c * F.pow(F.lit(2.0), places + 1)  # exact: a power-of-two scaling
    short_exact = (c == 0) | (places < 0) | (scaled == F.floor(scaled))
    text = F.when(short_exact, F.format_string("%.14e", c)).otherwise(
        F.regexp_replace(F.call_function("format_number", c, places), ",", "")
    )
    return F.when(finite(c), text.cast(dtype))


def with_percent(df: DataFrame, out: str, numerator: str, denominator: str, on_zero: str = "error") -> DataFrame:
    """Add ``out``, the exact percentage of two SQL expressions, each evaluated once per row.

    The operands are scaled to whole units in their own columns first. The
    rounding refers to each several times, and the optimizer does not inline
    a computed column that is referenced more than once, so neither operand
    (nor the decimals it is built from) is re-evaluated per reference.
    """
    n, d = f"_{out}_units_n", f"_{out}_units_d"
    scaled = df.withColumn(n, F.expr(f"CAST(({numerator}) * {_SCALE_UNITS} AS DECIMAL(38,0))")).withColumn(
        d, F.expr(f"CAST(({denominator}) * {_SCALE_UNITS} AS DECIMAL(38,0))")
    )
    return scaled.withColumn(out, F.expr(_percent_of_units_sql(n, d, on_zero))).drop(n, d)


def _percent_of_units_sql(n: str, d: str, on_zero: str) -> str:
    rounded = (
        f"CAST(CAST(sign({n}) * sign({d}) AS BIGINT)"
        f" * ((20000 * abs({n}) + abs({d})) div (2 * abs({d}))) * 0.01 AS DECIMAL(20,2))"
    )
    return f"CASE WHEN {d} = 0 THEN {_on_zero_sql(on_zero)} ELSE {rounded} END"


def _on_zero_sql(on_zero: str) -> str:
    if on_zero == "null":
        return "NULL"
    if on_zero == "error":
        return "raise_error('division by zero: a price ratio has a zero denominator')"
    raise ValueError(f"on_zero must be 'error' or 'null', not {on_zero!r}")


def mean_rounded_sql(total_hundredths: str, count: str) -> str:
    """SQL for an exact mean of hundredths, rounded to 2 places halves away from zero.

    ``total_hundredths`` is the integer sum of values in units of 0.01 and
    ``count`` the number of values; NULL when ``count`` is 0.
    """
    return (
        f"CASE WHEN ({count}) = 0 THEN NULL ELSE CAST(CAST(sign({total_hundredths}) AS BIGINT)"
        f" * ((2 * abs({total_hundredths}) + ({count})) div (2 * ({count}))) * 0.01 AS DECIMAL(20,2)) END"
    )
