"""Removing passages that stand in an earlier document, with a distributed suffix array.

Only suffixes that begin at anchors are sorted: positions chosen by their
content so that every passage of full length holds at least one, the same one
wherever the passage stands. Splitters drawn from a sample range-partition the
suffixes by their leading bytes, and each bucket sorts its own. Anchors whose
leading bytes occur in several documents, a part of the text, then send their
surroundings to the same buckets, where every full-length string around them
is compared byte range by byte range with those of smaller document ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.llm.text import slices, with_bytes
from quotespark.session import shared_dir

LEAD = 16  # leading bytes by which suffixes are sorted
PASSAGE_BYTES = 50
BUCKET_ANCHORS = 150_000  # for passages of ``PASSAGE_BYTES``; longer ones have fewer anchors, each with more passages
SAMPLE_BYTES = 16 << 20  # text from which the splitters are drawn, about
HELD_ANCHORS = 1_500_000  # what a task gathers before it deals it out
HELD_BYTES = 24 << 20  # text around anchors, likewise
PRIME = np.uint64(0x9E3779B97F4A7C15)

Columns = dict[str, np.ndarray]


def pack(columns: Columns) -> bytes:
    """Columns as one compressed value. Numbers are split into byte planes, which are alike in sorted ones; text stays whole."""
    planes = [c.tobytes() if c.ndim > 1 else np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns.values()]
    return zstandard.ZstdCompressor(level=5).compress(b"".join(planes))


def unpack(packed: list[bytes], kinds: dict[str, np.dtype]) -> Columns:
    width = sum(k.itemsize for k in kinds.values())
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
    for value in packed:
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(value), np.uint8)
        n, at = len(data) // width, 0
        for name, kind in kinds.items():
            plane = data[at : at + n * kind.itemsize]
            if kind.kind != "V":
                plane = np.ascontiguousarray(plane.reshape(kind.itemsize, n).T)
            found[name].append(plane.view(kind).ravel())
            at += n * kind.itemsize
    return {name: np.concatenate(c) for name, c in found.items()}


SUFFIX = {"first": np.dtype(np.uint64), "second": np.dtype(np.uint64), "doc": np.dtype(np.int64), "at": np.dtype(np.int32)}


def reach(length: int) -> int:
    """Positions in a passage of ``length`` bytes where its anchor can lie."""
    return length - LEAD + 1


def around(length: int) -> int:
    """Bytes that all passages around an anchor span."""
    return length + reach(length) - 1


def passages(length: int) -> dict[str, np.dtype]:
    return {"text": np.dtype(f"V{around(length)}"), "n": np.dtype(np.uint16), "doc": np.dtype(np.int64), "at": np.dtype(np.int32)}


def words_at(data: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` positions on, as a number."""
    return np.ndarray((n,), "<u8", data, strides=(1,))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    step, out = 1, values
    while 2 * step <= width:
        out = pick(out[:-step], out[step:])
        step *= 2
    n = len(values) - width + 1
    return pick(out[:n], out[width - step : width - step + n])


def anchors(bodies: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, their ends, the anchors and the anchors' marks.

    A position is an anchor if it has the smallest mark of some ``reach(length)``
    neighbours that belong to one passage of full length within its text.
    """
    data = np.frombuffer(b"".join(bodies) + bytes(around(length) + reach(length)), np.uint8)
    ends = np.cumsum([len(b) for b in bodies])
    n = int(ends[-1])
    eight = words_at(data, n + reach(length) + 8)
    key = (eight[:-8] * PRIME ^ eight[8:]) * PRIME
    marks = (key >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _slide(marks, reach(length), np.minimum)[:n]
    for end, size in zip(ends, map(len, bodies)):
        least[end - min(size, length - 1) : end] = 0
    most = _slide(np.concatenate([np.zeros(reach(length) - 1, np.uint32), least]), reach(length), np.maximum)
    found = np.flatnonzero(marks[:n] == most)
    return data, ends, found, marks[found]


def suffixes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading bytes from each position on as two numbers that sort like the bytes."""
    eight = words_at(data, len(data) - 7)
    return eight[at].byteswap(), eight[at + 8].byteswap()


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Multikey quicksort: sort by the first key, then only rows equal so far by the next."""
    order = np.argsort(keys[0])
    group = np.zeros(len(order), np.int64)
    for before, key in zip(keys, keys[1:]):
        values = before[order]
        group += np.concatenate([[0], np.cumsum(values[1:] != values[:-1])]) if len(values) else 0
        equal = np.zeros(len(order), bool)
        equal[1:] = group[1:] == group[:-1]
        equal[:-1] |= equal[1:]
        rows = np.flatnonzero(equal)
        order[rows] = order[rows][np.lexsort((key[order[rows]], group[rows]))]
    return order


def spans_of(first: np.ndarray, second: np.ndarray, splitters: Columns) -> tuple[np.ndarray, np.ndarray]:
    """The first and last bucket of each key. Only a key that fills whole buckets spans several."""
    low = np.searchsorted(splitters["first"], first, "left")
    high = np.searchsorted(splitters["first"], first, "right")
    # Splitters equal in the first number are settled by the second, one at a time.
    low_end, high_end = low.copy(), low.copy()
    for i in range(int((high - low).max(initial=0))):
        open_rows = np.flatnonzero(low + i < high)
        other = splitters["second"][low[open_rows] + i]
        low_end[open_rows] += other < second[open_rows]
        high_end[open_rows] += other <= second[open_rows]
    return low_end, high_end


def deal(columns: Columns, bucket: np.ndarray) -> pa.RecordBatch:
    """One packed row for each bucket that gets any rows; ``columns`` stay in order."""
    order = np.argsort(bucket, kind="stable")
    buckets, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(buckets) else []
    return pa.record_batch(
        [pa.array(buckets.astype(np.int32)), pa.array([pack({k: c[p] for k, c in columns.items()}) for p in parts], pa.binary())],
        ["bucket", "packed"],
    )


def draw_splitters(rows: DataFrame, total: int, length: int) -> Columns:
    """Keys that cut all anchors into buckets of about equal size, from a sample of whole texts."""
    buckets = 1 + int(total * 2 / (reach(min(length, PASSAGE_BYTES)) + 1) / BUCKET_ANCHORS)
    if buckets == 1:
        return {"first": np.zeros(0, np.uint64), "second": np.zeros(0, np.uint64)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, _, at, _ = anchors(part.column("body").to_pylist(), length)
            first, second = suffixes(data, at[::8])
            yield pa.record_batch([pa.array(first.view(np.int64)), pa.array(second.view(np.int64))], ["first", "second"])

    share = F.lit(min(1.0, SAMPLE_BYTES / total) * 1_000_000)
    sample = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) < share)
    found = sample.mapInArrow(run, "first long, second long").toPandas()
    first, second = (found[c].to_numpy().view(np.uint64) for c in ("first", "second"))
    order = multikey_order(first, second)
    chosen = order[np.arange(1, buckets) * len(order) // buckets] if len(order) else order
    return {"first": first[chosen], "second": second[chosen]}


def shared_anchors(rows: DataFrame, splitters: Columns, length: int) -> DataFrame:
    """Anchors whose leading bytes occur in several documents: ``id``, ``anchors`` (positions).

    A key that spans buckets is taken as shared, so no bucket needs its neighbour's rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Columns] = []
        for part in slices(batches):
            data, ends, at, _ = anchors(part.column("body").to_pylist(), length)
            first, second = suffixes(data, at)
            row = np.searchsorted(ends, at, "right")
            starts = np.concatenate([[0], ends[:-1]])
            held.append({"first": first, "second": second, "doc": part.column("id").to_numpy()[row], "at": (at - starts[row]).astype(np.int32)})
            if sum(len(h["at"]) for h in held) > HELD_ANCHORS:
                yield sorted_out(held)
                held = []
        if held:
            yield sorted_out(held)

    def sorted_out(held: list[Columns]) -> pa.RecordBatch:
        columns = {k: np.concatenate([h[k] for h in held]) for k in SUFFIX}
        order = multikey_order(columns["first"], columns["second"])
        columns = {k: c[order] for k, c in columns.items()}
        low, high = spans_of(columns["first"], columns["second"], shared.value)
        return deal(columns, low + columns["doc"] % (high - low + 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = unpack([v for b in batches for v in b.column("packed").to_pylist()], SUFFIX)
        if not len(c["at"]):
            return
        order = multikey_order(c["first"], c["second"])
        c = {k: v[order] for k, v in c.items()}
        new = np.concatenate([[True], (c["first"][1:] != c["first"][:-1]) | (c["second"][1:] != c["second"][:-1])])
        starts = np.flatnonzero(new)
        several = np.minimum.reduceat(c["doc"], starts) < np.maximum.reduceat(c["doc"], starts)
        low, high = spans_of(c["first"][starts], c["second"][starts], shared.value)
        keep = (several | (low < high))[np.cumsum(new) - 1]
        yield pa.record_batch([pa.array(c["doc"][keep]), pa.array(c["at"][keep])], ["id", "at"])

    dealt = rows.mapInArrow(emit, "bucket int, packed binary").repartitionById(len(splitters["first"]) + 1, F.col("bucket"))
    return dealt.mapInArrow(compare, "id long, at int").groupBy("id").agg(F.collect_list("at").alias("anchors")).checkpoint()


def passages_of(at: np.ndarray, marks: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First passage start and number of passages that belong to each anchor: those in which its mark is the leftmost smallest."""
    row = np.searchsorted(ends, at, "right")
    low = np.maximum(at - reach(length) + 1, np.concatenate([[0], ends[:-1]])[row])
    high = np.minimum(at, ends[row] - length)
    for apart in range(1, reach(length)):
        near = at[apart:] - at[:-apart] < reach(length)
        if not near.any():
            break
        left, right = np.flatnonzero(near), np.flatnonzero(near) + apart
        wins = marks[left] <= marks[right]
        low[right[wins]] = np.maximum(low[right[wins]], at[left[wins]] + 1)
        high[left[~wins]] = np.minimum(high[left[~wins]], at[right[~wins]] - reach(length))
    return low, np.maximum(high - low + 1, 0)


def passage_keys(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    eight, key = words_at(data, len(data) - 7), np.zeros(len(at), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        key = (key ^ eight[at + offset]) * PRIME
        key ^= key >> np.uint64(29)
    return key


def repeated_spans(rows: DataFrame, candidates: DataFrame, splitters: Columns, length: int) -> DataFrame:
    """Byte ranges that stand in a document with a smaller id: ``id``, ``spans`` (start and end in one number)."""
    span, kinds = around(length), passages(length)
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed_only = (b.filter(b.column("anchors").is_valid()) for b in batches)
        held: list[Columns] = []
        for part in slices(listed_only):
            data, ends, at, marks = anchors(part.column("body").to_pylist(), length)
            starts = np.concatenate([[0], ends[:-1]])
            listed = part.column("anchors")
            wanted = listed.flatten().to_numpy() + np.repeat(starts, listed.value_lengths().to_numpy())
            low, n = passages_of(at, marks, ends, length)
            keep = np.isin(at, wanted) & (n > 0)
            at, low, n = at[keep], low[keep], n[keep]
            first, second = suffixes(data, at)
            bucket, last = spans_of(first, second, shared.value)
            # Passages around a key that fills whole buckets go their own ways, by their content.
            several = last > bucket
            each = np.where(several, n, 1)
            row = np.repeat(np.arange(len(at)), each)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
            low, n, bucket, spread = low[row] + nth, np.where(several, 1, n)[row], bucket[row], (last - bucket + 1)[row]
            bucket = bucket + (passage_keys(data, low, length) % spread.astype(np.uint64)).astype(np.int64)
            text = np.lib.stride_tricks.sliding_window_view(data, span)[low]
            text[np.arange(span) >= (n + length - 1)[:, None]] = 0
            doc = np.searchsorted(ends, low, "right")
            held.append({
                "text": text, "n": n.astype(np.uint16), "doc": part.column("id").to_numpy()[doc], "at": (low - starts[doc]).astype(np.int32),
                "first": first[row], "second": second[row], "bucket": bucket,
            })
            if sum(h["text"].nbytes for h in held) > HELD_BYTES:
                yield sorted_out(held)
                held = []
        if held:
            yield sorted_out(held)

    def sorted_out(held: list[Columns]) -> pa.RecordBatch:
        columns = {k: np.concatenate([h[k] for h in held]) for k in held[0]}
        order = multikey_order(columns["first"], columns["second"])
        return deal({k: columns[k][order] for k in kinds}, columns["bucket"][order])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = unpack([v for b in batches for v in b.column("packed").to_pylist()], kinds)
        if not len(c["at"]):
            return
        n = c["n"].astype(np.int64)
        row = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        keys = passage_keys(c["text"].view(np.uint8), row * span + nth, length)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
        doc = c["doc"][row]
        earliest = np.empty(len(row), np.int64)
        earliest[order] = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(order))))
        hit = np.flatnonzero(earliest < doc)
        # Neighbouring repeated passages of one anchor are one span.
        opens = np.ones(len(hit), bool)
        opens[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
        first, last = hit[opens], hit[np.append(opens[1:], True)] if len(hit) else hit
        start = c["at"][row[first]] + nth[first]
        end = c["at"][row[last]] + nth[last] + length
        yield pa.record_batch([pa.array(doc[first]), pa.array((start << 32) | end)], ["id", "span"])

    # An outer join, as when the spans are cut out, so that both read the texts from one shuffle.
    dealt = (
        rows.join(candidates, "id", "left").mapInArrow(emit, "bucket int, packed binary")
        .repartitionById(len(splitters["first"]) + 1, F.col("bucket"))
    )
    return dealt.mapInArrow(compare, "id long, span long").groupBy("id").agg(F.collect_list("span").alias("spans"))


def cut(body: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """A text without its spans, the bytes removed and the number of separate runs removed."""
    change = np.zeros(len(body) + 1, np.int32)
    np.add.at(change, np.minimum(spans >> 32, len(body)), 1)
    np.add.at(change, np.minimum(spans & 0xFFFFFFFF, len(body)), -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(body, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Strings are compared as UTF-8 bytes, on the texts as given. Returns one row
    per input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate runs
    removed) and ``kept`` (the remaining bytes, which may cut a character).
    NULL texts count as empty. Ids are whole numbers; a row without an id
    keeps its text, and rows that repeat an id are cut by each other's spans.
    ``length`` is at least 16.
    """
    if length < LEAD:
        raise ValueError(f"A passage has at least {LEAD} bytes, not {length}.")
    shared_dir(docs.sparkSession)
    rows = with_bytes(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    known = rows.filter(F.col("id").isNotNull())
    total = known.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    splitters = draw_splitters(known, total, length)
    spans = repeated_spans(rows, shared_anchors(known, splitters, length), splitters, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            done = []
            for body, found in zip(part.column("body").to_pylist(), part.column("spans")):
                done.append(cut(body, found.values.to_numpy()) if found.is_valid else (body, 0, 0))
            kept, removed, runs = zip(*done)
            sizes = [len(b) + r for b, r in zip(kept, removed)]
            yield pa.record_batch(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows.join(spans, "id", "left").mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
