"""Validation, normalisation and keyed merging of landed quotes.

Landed rows carry a landing sequence ``seq``; the same ``seq`` always means
the same row landed more than once. A key's latest version is the one with
the greatest ``seq``. Rows already in a stored table predate sequence
tracking and rank below every landing.

Everything here is a plain DataFrame transformation: per-key winners come
from one hash aggregation (partially combined map-side), and the universe is
applied with an ordinary join that adaptive execution turns into a broadcast
when the universe is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotespark import schemas
from quotespark.functions.bartime import parse_bar_start, utc_hour
from quotespark.functions.numeric import nan_to_null
from quotespark.functions.payload import body_entries, entries_are_objects, entry_measures

# Reject reasons, bars first rule that applies.
NULL_TICKER = "null_ticker"
BAD_DATETIME = "bad_datetime"
UNKNOWN_ASSET = "unknown_asset"
# Reject reasons, snapshots.
TRANSPORT = "transport"
HTTP_STATUS = "http_status"
BAD_PAYLOAD = "bad_payload"

BAR_DOUBLES = ["open", "high", "low", "close", "dividends", "stock_splits", "capital_gains"]
# Ranks stored rows (no landing sequence) below every landing.
UNSEQUENCED = -(2**63)


def distinct_landings(landings: DataFrame) -> DataFrame:
    """One row per landing sequence; rows landed twice are identical copies."""
    return landings.dropDuplicates(["seq"])


def universe_ids(universe: DataFrame, feed: str) -> DataFrame:
    """The asset ids of one feed of the asset universe, as ``asset_id``."""
    return universe.filter(F.col("feed") == F.lit(feed)).select("asset_id").distinct()


def with_bar_time(landings: DataFrame) -> DataFrame:
    """Add ``datetime``, the parsed instant of ``bar_start`` (NULL if it does not parse)."""
    return landings.withColumn("datetime", parse_bar_start("bar_start"))


def with_bar_reason(landings: DataFrame, universe: DataFrame) -> DataFrame:
    """Add ``datetime`` and ``reason`` (NULL for an accepted row) to landed bars.

    Rules, first that applies: NULL ticker, unparseable bar start, ticker not
    exactly an asset id of the universe's bar feed.
    """
    known = universe_ids(universe, "bars").select(
        F.col("asset_id").alias("ticker"), F.lit(True).alias("_known")
    )
    timed = with_bar_time(landings).join(known, "ticker", "left")
    reason = (
        F.when(F.col("ticker").isNull(), F.lit(NULL_TICKER))
        .when(F.col("datetime").isNull(), F.lit(BAD_DATETIME))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_ASSET))
    )
    return timed.withColumn("reason", reason).drop("_known")


def bar_rejects(reasoned: DataFrame) -> DataFrame:
    """feed, seq, reason for every rejected distinct landing."""
    return (
        reasoned.filter(F.col("reason").isNotNull())
        .select(F.lit("bars").alias("feed"), "seq", "reason")
        .dropDuplicates(["seq"])
    )


def normalized_bar_columns(df: DataFrame) -> list[Column]:
    """Landed bar columns in stored shape: NaN as NULL, ``datetime`` the instant."""
    return [
        F.col("seq"),
        F.col("fetched_at"),
        F.col("ticker"),
        F.col("datetime"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        F.col("volume"),
        *[nan_to_null(c).alias(c) for c in ["dividends", "stock_splits", "capital_gains"]],
    ]


def normalize_bars(landings: DataFrame) -> DataFrame:
    """Every distinct landing with a ticker and a parseable bar start, in stored shape.

    No universe is applied and no key deduplication is done: every version stays.
    """
    timed = with_bar_time(distinct_landings(landings))
    kept = timed.filter(F.col("ticker").isNotNull() & F.col("datetime").isNotNull())
    return kept.select(normalized_bar_columns(kept))


def accepted_bars(reasoned: DataFrame) -> DataFrame:
    """Accepted landings in stored shape plus ``seq`` (copies may remain; merging absorbs them)."""
    ok = reasoned.filter(F.col("reason").isNull())
    return ok.select(normalized_bar_columns(ok))


def latest_per_key(rows: DataFrame, key: Sequence[str], columns: Sequence[str], seq: str = "seq") -> DataFrame:
    """One row per key: the version with the greatest ``seq`` (NULL ranks lowest).

    ``columns`` are the non-key columns kept, ``seq`` included. A single hash
    aggregation; partial aggregation combines versions before the shuffle, and
    a key is one (asset, instant) pair, so no key is hot.
    """
    rank = F.coalesce(F.col(seq), F.lit(UNSEQUENCED))
    packed = F.max_by(F.struct(*[F.col(c) for c in columns]), rank).alias("_v")
    return rows.groupBy(*key).agg(packed).select(*key, *[F.col(f"_v.{c}").alias(c) for c in columns])


def merge_latest(
    current: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    seq: str = "seq",
) -> DataFrame:
    """Upsert: per key the row with the greatest ``seq`` across both sides.

    A winning row replaces the whole stored row, NULL measures included.
    ``current`` rows without a ``seq`` column count as older than any landing:
    then the winners come from ``incoming`` alone and stored rows of other keys
    pass through an anti-join, so the stored table is not shuffled when the
    winners' keys are small enough to broadcast (adaptive execution checks
    their size at run time). With a ``seq`` on both sides, both are ranked
    together, so merging the same landings again changes nothing and a late
    landing with a lower ``seq`` never replaces a newer one.
    """
    cols = [*key, *columns]
    if seq not in current.columns:
        winners = latest_per_key(incoming.select(*cols), key, columns, seq)
        kept = current.join(winners.select(*key), list(key), "left_anti")
        return kept.withColumn(seq, F.lit(None).cast("bigint")).select(*cols).unionByName(winners.select(*cols))
    both = current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(both, key, columns, seq)


def upsert_bars(stored: DataFrame, landings: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """The bar table after merging landings, with ``seq`` of the winning landing.

    With a universe, rows of unknown tickers are rejected first, as the ingest
    job does; without one, every landing with a ticker and a parseable start
    counts.
    """
    if universe is None:
        accepted = with_bar_time(landings).filter(F.col("ticker").isNotNull() & F.col("datetime").isNotNull())
        accepted = accepted.select(normalized_bar_columns(accepted))
    else:
        accepted = accepted_bars(with_bar_reason(landings, universe))
    measures = [c for c in schemas.BAR_MEASURES]
    return merge_latest(stored, accepted, schemas.BAR_KEY, [*measures, "seq"])


def stored_bar_shape(table: DataFrame) -> DataFrame:
    """The bar table's public columns, in stored order."""
    return table.select([F.col(f.name).cast(f.dataType) for f in schemas.STORED_BAR.fields])


# Snapshots.


def with_snapshot_reason(responses: DataFrame) -> DataFrame:
    """Add ``entries`` (map coin id -> entry JSON) and ``reason`` (NULL when accepted)."""
    parsed = responses.withColumn("entries", body_entries("body"))
    reason = (
        F.when(F.col("status").isNull(), F.lit(TRANSPORT))
        .when(F.col("status") != 200, F.lit(HTTP_STATUS))
        .when(~entries_are_objects("entries"), F.lit(BAD_PAYLOAD))
    )
    return parsed.withColumn("reason", reason)


def snapshot_rejects(reasoned: DataFrame) -> DataFrame:
    """feed, seq, reason for every rejected distinct response."""
    return (
        reasoned.filter(F.col("reason").isNotNull())
        .select(F.lit("snapshots").alias("feed"), "seq", "reason")
        .dropDuplicates(["seq"])
    )


def flatten_entries(reasoned: DataFrame) -> DataFrame:
    """One row per coin of each accepted response: seq, coin_id, datetime and measures.

    ``datetime`` is the UTC hour of the response's own ``fetched_at``, so a
    replay gives the same hours. An entry ``{}`` gives NULL measures.
    """
    ok = reasoned.filter(F.col("reason").isNull())
    exploded = ok.select(
        "seq",
        utc_hour("fetched_at").alias("datetime"),
        F.explode("entries").alias("coin_id", "_entry"),
    )
    m = entry_measures("_entry")
    return exploded.select(
        "seq",
        "coin_id",
        "datetime",
        m["usd"].alias("price_usd"),
        m["usd_market_cap"].alias("market_cap_usd"),
        m["usd_24h_vol"].alias("vol_24h_usd"),
    )


def upsert_snapshots(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """The snapshot table after merging accepted responses, with ``seq`` of the winner."""
    incoming = flatten_entries(with_snapshot_reason(responses))
    return merge_latest(stored, incoming, schemas.SNAPSHOT_KEY, [*schemas.SNAPSHOT_MEASURES, "seq"])


def stored_snapshot_shape(table: DataFrame) -> DataFrame:
    """The snapshot table's public columns, in stored order."""
    return table.select([F.col(f.name).cast(f.dataType) for f in schemas.STORED_SNAPSHOT.fields])
