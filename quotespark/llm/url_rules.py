"""URL filtering by host and path rules, matched through hashed expressions.

A URL is expanded into expressions: every suffix of its host at a label
boundary joined with prefixes of its path. Rules are keyed by the same
expression, so finding the rules of a URL is an equi-join, first on a short
prefix of the digest, then confirmed on the whole digest. Work is proportional
to URLs plus rules; URLs are never compared with rules pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY_HEX_DIGITS = 8


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (after the first ``://``, ASCII lower case) and path; both empty without ``://`` or for NULL."""
    text = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, F.substring(text, at + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge every URL of ``pages`` by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path. The longest fitting rule (host and path characters, then
    host characters) decides; of equal rules with different verdicts the
    alphabetically last verdict wins, so ``block`` beats ``allow``. Returns one
    row per input row: ``id_col``, ``host``, ``path``, ``rule`` (host and path
    joined, NULL if none fits) and ``verdict`` (``default`` if none fits).
    NULL URLs and URLs without ``://`` have an empty host and path. Rules with a
    NULL host or path fit nothing. Other columns of ``pages`` are not used.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    # One number per distinct shape of rule: bounded by the longest rule, not by the number of rules.
    shapes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    host, path = host_and_path(url_col)
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if not shapes["labels"]:
        return urls.select(id_col, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in sorted(shapes["labels"])]))
    prefixes = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in sorted(shapes["lengths"])]))
    expressions = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .withColumn("key", F.substring("digest", 1, KEY_HEX_DIGITS))
    )
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
    ).withColumn("key", F.substring("rule_digest", 1, KEY_HEX_DIGITS))
    best = F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule"))
    judged = (
        expressions.join(keyed, "key").filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path").agg(best.alias("best"))
    )
    return urls.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
