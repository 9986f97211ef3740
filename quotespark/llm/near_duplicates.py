"""Finding near-duplicate texts: a Jaccard join on word shingles over token-combination prefixes.

Shingles ("tokens" of a text's set) have one global order, rare ones first.
Two sets that are similar enough must share tokens in a short prefix of that
order. Rare tokens are indexed singly. Tokens that many texts have would pair
up unrelated texts, so they are indexed only where the rare ones of a text do
not suffice, and then as combinations of two from the same class, for which
the prefix is extended just as far as keeps every similar pair. Candidates
are verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotespark.llm.graph import connected_components
from quotespark.llm.text import slices, with_bytes
from quotespark.session import shared_dir

# How many tokens count as frequent at most, and from how many texts on. Only speed depends on them.
FREQUENT_TOKENS = 1 << 17
FREQUENT_TEXTS = 16
COUNTED_TOKENS = 4_000_000
# Bits that mark which texts a verification needs: a fixed size, whatever the number of texts.
MARK_BITS = 1 << 24
SKETCH = ["s0", "s1", "s2", "s3"]
# Sets of up to this many tokens are told apart by the 256 bits that every set has.
SMALL_SET = 400
# How many of its signatures a text brings along to tell where it has met another before. Only speed depends on it.
MEETING_PLACES = 16
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _stir(key: np.ndarray) -> np.ndarray:
    key = (key ^ (key >> np.uint64(32))) * PRIME
    return key ^ (key >> np.uint64(29))


def shingle_sets(bodies: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` lower-cased words as sorted 64-bit hashes; a shorter text is one shingle."""
    texts = [b.lower().split() for b in bodies]
    words = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64)
    keys = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        keys = _stir(keys * PRIME + words[i : i + len(keys)])
    sets, start = [], 0
    for text in texts:
        if len(text) >= width:
            sets.append(np.unique(keys[start : start + len(text) - width + 1]))
        elif text:
            key = np.full(1, len(text), np.uint64)
            for word in words[start : start + len(text)]:
                key = _stir(key * PRIME + word)
            sets.append(key)
        else:
            sets.append(np.zeros(0, np.uint64))
        start += len(text)
    return sets


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed by. Sets with a similarity of ``percent`` or more share a signature.

    A similar set can lack at most ``spare`` of the tokens, so the prefix must
    hold enough rare tokens and combinations to survive the loss of any
    ``spare`` tokens. A class of frequent tokens survives the loss of all but two.
    """
    n = len(tokens)
    spare = n - -(-percent * n // 100)
    known = np.searchsorted(frequent, tokens)
    common = (frequent[np.minimum(known, len(frequent) - 1)] == tokens) if len(frequent) else np.zeros(n, bool)
    rare, often = tokens[~common], tokens[common]
    if len(rare) > spare:
        return rare[: spare + 1]
    if n == 1:
        return tokens
    needed = spare + 1 - len(rare)
    found = [rare]
    # Similar sets differ by less than one level of size, so they meet on one of two levels.
    step = np.log(100 / percent) * 1.01
    level = int(np.log(n) / step)
    for at in (level, level + 1):
        smallest = np.exp((at - 1) * step)
        classes = max(1, int(smallest * (100 - percent) / 200))
        kind = _stir(often) % np.uint64(classes)
        _, first = np.unique(kind, return_index=True)
        gain = np.ones(len(often), int)
        gain[first] = 0
        end = int(np.searchsorted(np.cumsum(gain), needed)) + 1
        order = np.argsort(kind[:end], kind="stable")
        kind, prefix = kind[order], often[order]
        for apart in range(1, end):
            same = kind[apart:] == kind[:-apart]
            if not same.any():
                break
            found.append(_stir(_stir(prefix[:-apart][same] + np.uint64(at)) + prefix[apart:][same]))
    return np.concatenate(found)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """256 bits, each telling whether an odd number of tokens falls on it. Sets differ in at least as many tokens as their sketches in bits."""
    odd = np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_sketch(tokens: np.ndarray) -> np.ndarray:
    """A sketch with about as many bits as the set has tokens, none for small sets, for which ``sketch`` tells enough.

    A sketch of half the bits is the exclusive or of its halves, so sets of unlike size can be compared.
    """
    if len(tokens) <= SMALL_SET:
        return np.zeros(0, np.int64)
    bits = 1 << (len(tokens) - 1).bit_length()
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_apart(a: str, b: str) -> Column:
    """In how many bits two wide sketches differ, the longer one folded; 0 where a set has none."""
    folded = "transform(slice({0}, 1, size({0}) div 2), (x, i) -> x ^ {0}[int(i + size({0}) div 2)])"
    x, y = f"{a}.wide", f"{b}.wide"
    bits = "aggregate(zip_with({0}, {1}, (p, q) -> bit_count(p ^ q)), 0, (n, m) -> n + m)"
    return F.expr(
        f"CASE WHEN size({x}) = 0 OR size({y}) = 0 THEN 0 WHEN size({x}) = size({y}) THEN {bits.format(x, y)}"
        f" WHEN size({x}) = 2 * size({y}) THEN {bits.format(folded.format(x), y)} WHEN size({y}) = 2 * size({x}) THEN {bits.format(x, folded.format(y))} ELSE 0 END"
    )


def plausible(a: str, b: str, percent: int) -> Column:
    """Whether two sets, by their sizes and short sketches, can be similar; never false for those that are."""
    size_a, size_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
    near_in_size = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return near_in_size & (apart * (100 + percent) <= (size_a + size_b) * (100 - percent))


def wide_plausible(pairs: DataFrame, wide: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``low``, ``high``) without those that differ too much by their wide sketches, where both have one."""
    near = wide_apart("a", "b") * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)
    return (
        pairs.join(wide.alias("a"), F.col("low") == F.col("a.node"), "left").join(wide.alias("b"), F.col("high") == F.col("b.node"), "left")
        .filter(F.coalesce(near, F.lit(True))).select("low", "high")
    )


def meetings(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (``low``, ``high``) of ``members`` that share a signature but no component, and can be similar.

    Texts may share a hundred signatures. They meet at the smallest one, which is known where both
    have it among their first ``MEETING_PLACES``; only other pairs are returned more than once.
    """
    places = members.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("signature")), 1, MEETING_PLACES).alias("places"))
    known = members.join(places.join(sketches, "node"), "node")
    met_before = F.array_min(F.array_intersect("a.places", "b.places")) < F.col("a.signature")
    meet = (
        (F.col("a.signature") == F.col("b.signature")) & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.component") != F.col("b.component")) & plausible("a", "b", percent) & ~F.coalesce(met_before, F.lit(False))
    )
    return known.alias("a").join(known.alias("b"), meet).select(F.col("a.node").alias("low"), F.col("b.node").alias("high"))


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64)))


def frequent_tokens(rows: DataFrame, width: int) -> np.ndarray:
    """The tokens found in most texts, sorted, from counts over all texts. Tokens that a task meets once are not passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emit() -> pa.RecordBatch:
            token, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            return pa.record_batch([pa.array(token[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

        for part in slices(batches):
            held += shingle_sets(part.column("body").to_pylist(), width)
            size = sum(map(len, held))
            if size > COUNTED_TOKENS:
                yield emit()
                held = []
        yield emit()

    counts = rows.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") >= FREQUENT_TEXTS).orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).collect()
    return np.sort(np.array([r["token"] for r in top], np.int64).view(np.uint64))


def telling_signatures(entries: DataFrame) -> DataFrame:
    """One ``signature`` for each set of texts that share any, with the smallest of them as ``leader``.

    Copies share a hundred signatures or more; one of them tells as much as all.
    Sets are told apart by size, ends and the sum of their members' 64-bit
    hashes, in halves so that no sum overflows.
    """
    mix = F.xxhash64("node")
    members = entries.groupBy("signature").agg(
        F.min("node").alias("leader"), F.max("node").alias("last"), F.count("*").alias("size"),
        F.sum(F.shiftright(mix, 32)).alias("upper"), F.sum(mix.bitwiseAND(F.lit(0xFFFFFFFF))).alias("lower"),
    )
    return members.filter("leader < last").groupBy("leader", "last", "size", "upper", "lower").agg(F.min("signature").alias("signature")).select("signature", "leader")


def verified(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``low``, ``high``) whose whole sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("low", "high")).alias("id")).distinct()
    slot = F.pmod(F.xxhash64("id"), F.lit(MARK_BITS))
    words = (
        wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits")).toPandas()
    )
    marks = np.zeros(MARK_BITS // 8, np.uint8)
    marks[words["byte"].to_numpy(np.int64)] = words["bits"].to_numpy(np.uint8)
    marks = rows.sparkSession.sparkContext.broadcast(marks)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            marked = (marks.value[slots >> 3] >> (slots & 7) & 1).astype(bool)
            yield batch.select(["id", "body"]).filter(pa.array(marked))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "low_body"):
            keep = []
            sets = (shingle_sets(part.column(c).to_pylist(), width) for c in ("low_body", "high_body"))
            for a, b in zip(*sets):
                shared = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield part.select(["low", "high"]).filter(pa.array(keep))

    # Texts are read again where they lie and only marked ones travel; as text they are smaller than as sets.
    kind = rows.schema["id"].dataType.simpleString()
    marked = rows.withColumn("slot", slot).mapInArrow(pick, f"id {kind}, body binary")
    marked = marked.join(wanted, "id", "left_semi").dropDuplicates(["id"])
    joined = (
        pairs.join(marked.select(F.col("id").alias("low"), F.col("body").alias("low_body")), "low")
        .join(marked.select(F.col("id").alias("high"), F.col("body").alias("high_body")), "high")
        .select("low", "high", "low_body", "high_body")
    )
    return joined.mapInArrow(compare, f"low {kind}, high {kind}").checkpoint()


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are linked, directly or through others, by similar sets of word shingles.

    Two texts are linked when their sets' Jaccard similarity is at least
    ``percent`` in a hundred. Returns one row per input row: ``id_col``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links. NULL
    and empty texts have no shingles and no links. Rows that repeat an id are
    one node. Groups of copies cost no more than their size: each text is first
    compared with one other per shared signature, and only texts still in
    different groups are compared further.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = with_bytes(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    frequent = spark.sparkContext.broadcast(frequent_tokens(rows, width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, object] = {}  # texts with equal sets follow the first that this task met
        for part in slices(batches):
            ids, sizes, heads, found, bits, wide = part.column("id").to_pylist(), [], [], [], [], []
            for i, tokens in zip(ids, shingle_sets(part.column("body").to_pylist(), width)):
                key = xxh3_64_intdigest(tokens.tobytes()).to_bytes(8, "big") + len(tokens).to_bytes(8, "big") + tokens[:1].tobytes()
                head = first.setdefault(key, i) if len(tokens) else i
                sizes.append(len(tokens))
                heads.append(head)
                bits.append(sketch(tokens))
                wide.append(wide_sketch(tokens))
                found.append(signatures(tokens, frequent.value, percent) if head == i and len(tokens) else np.zeros(0, np.uint64))
            yield pa.record_batch(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(heads, part.column("id").type), lists(found), *map(pa.array, np.stack(bits, 1)), lists(wide)],
                ["id", "n", "head", "signatures", *SKETCH, "wide"],
            )

    indexed = rows.mapInArrow(index, f"id {kind}, n long, head {kind}, signatures array<long>, {', '.join(f'{s} long' for s in SKETCH)}, wide array<long>").checkpoint()
    # One sketch for each node, also where rows repeat an id.
    sketches = indexed.select(F.col("id").alias("node"), "n", *SKETCH).dropDuplicates(["node"])
    wide = indexed.filter("size(wide) > 0").select(F.col("id").alias("node"), "n", "wide").dropDuplicates(["node"])
    entries = indexed.select(F.explode("signatures").alias("signature"), F.col("id").alias("node"))
    shared = entries.join(telling_signatures(entries), "signature").checkpoint()
    tried = shared.filter("leader < node").select(F.col("leader").alias("low"), F.col("node").alias("high")).distinct()
    tried = (
        tried.join(sketches.alias("a"), F.col("low") == F.col("a.node")).join(sketches.alias("b"), F.col("high") == F.col("b.node"))
        .filter(plausible("a", "b", percent)).select("low", "high")
    )
    tried = wide_plausible(tried, wide, percent).checkpoint()
    copies = indexed.filter("id != head").select(F.col("head").alias("low"), F.col("id").alias("high"))
    links = verified(tried, rows, width, percent).union(copies)

    # Texts that share a signature but no group yet may still be linked to others than the leader.
    groups = connected_components(links)
    placed = shared.join(groups, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    unsettled = placed.join(mixed.select("signature"), "signature").checkpoint()
    rest = meetings(unsettled, sketches, percent).distinct().join(tried, ["low", "high"], "left_anti")
    rest = wide_plausible(rest, wide, percent).checkpoint()
    groups = connected_components(links.union(verified(rest, rows, width, percent)))
    return indexed.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
