"""Validation and flattening of snapshot-provider response bodies.

An accepted body is a complete JSON object whose every value is a JSON object,
``{"coin": {"usd": 1.0, "usd_market_cap": 2.0, "usd_24h_vol": 3.0}, ...}``.
``{}`` and entries ``{}`` are accepted. Truncated text, arrays, numbers and
NULL values are not. When a body repeats a coin, its later entry counts; this
relies on the session's map key policy ``LAST_WIN`` (set by
``quotespark.session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

# A body as a map from coin id to the raw JSON text of its entry.
BODY_MAP = MapType(StringType(), StringType())

# A body between brackets: one object of objects, and nothing after it.
STRICT_BODY = "array<map<string,map<string,string>>>"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The measures of one entry, under the provider's field names.
ENTRY = StructType(
    [
        StructField("usd", DoubleType()),
        StructField("usd_market_cap", DoubleType()),
        StructField("usd_24h_vol", DoubleType()),
    ]
)


def body_entries(body: str | Column) -> Column:
    """The body as map<coin id, entry JSON text>; NULL unless the body is one complete JSON object of objects.

    The parser keeps every entry of a repeated coin; rebuilding the map from
    its entries applies the ``LAST_WIN`` policy, so the later entry remains.
    """
    body = F.col(body) if isinstance(body, str) else body
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), STRICT_BODY, STRICT)
    objects = (F.size(whole) == 1) & F.forall(F.map_values(F.get(whole, F.lit(0))), lambda v: v.isNotNull())
    return F.when(objects, F.map_from_entries(F.map_entries(F.from_json(body, BODY_MAP, STRICT))))


def entries_are_objects(entries: str | Column) -> Column:
    """True when the map is not NULL and every entry's text is a JSON object."""
    entries = F.col(entries) if isinstance(entries, str) else entries
    return entries.isNotNull() & F.forall(
        F.map_values(entries),
        lambda v: v.isNotNull() & F.trim(v).startswith("{") & F.from_json(v, BODY_MAP).isNotNull(),
    )


def entry_measures(entry_json: str | Column) -> Column:
    """The entry's usd, usd_market_cap and usd_24h_vol as a struct of doubles."""
    entry_json = F.col(entry_json) if isinstance(entry_json, str) else entry_json
    return F.from_json(entry_json, ENTRY)
