"""Finding stretches of text that repeat themselves word by word, by catching squares with dyadic blocks.

A square is a sequence of words followed by itself. Any ``q`` neighbouring words
hold a whole block of ``s`` words that starts at a multiple of ``s``, for the power of
two ``s`` with ``2s - 1 <= q < 4s - 1``. So every completed block gets a catcher: for
each word appended while the distance is in that range, it compares itself with the
last ``s`` words. Where they are equal, the match is extended both ways; if it is as
long as the distance, it is a new square, and overlapping squares of one period merge
into a run. A text's catchers do not depend on each other, so their comparisons are
made for many appended words, and many texts, at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotespark.llm.text import slices, with_bytes

COMPARED = 1 << 21  # comparisons made at once, about
PRIME = np.uint64(0x9E3779B97F4A7C15)
RUN = "struct<start: long, length: long, period: long>"


def suffix_keys(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, a hash of that many words from every position on."""
    levels, size = [words], 1
    while 2 * size <= min(longest, len(words)):
        key = (levels[-1][:-size] * PRIME) ^ levels[-1][size:]
        key = (key ^ (key >> np.uint64(32))) * PRIME
        levels.append(key ^ (key >> np.uint64(29)))
        size *= 2
    return levels


def caught(levels: list[np.ndarray], level: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of one size meet equal words, and at what distance; of neighbouring blocks that do at one distance, the first."""
    size, keys = 1 << level, levels[level]
    near, far = 2 * size - 1, 4 * size - 1
    padded = np.concatenate([keys, np.zeros(far, np.uint64)])
    appended = np.lib.stride_tricks.sliding_window_view(padded, far - near)
    step = max(1, COMPARED // (far - near))
    at, apart = [], []
    before, last = np.zeros(far - near, bool), -1
    for start in range(0, len(blocks), step):
        some = blocks[start : start + step]
        equal = appended[some + near] == keys[some][:, None]
        follows = np.diff(some, prepend=last) == size
        known = np.concatenate([before[None], equal[:-1]]) & follows[:, None]
        row, column = np.nonzero(equal & ~known)
        at.append(some[row])
        apart.append(column + near)
        before, last = equal[-1], some[-1]
    return np.concatenate(at or [blocks]), np.concatenate(apart or [blocks])


def extended(levels: list[np.ndarray], at: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one position around ``at`` up to which words equal those ``apart`` further on."""
    low, high = at.copy(), at.copy()
    for level in range(len(levels) - 1, -1, -1):
        keys, size = levels[level], 1 << level
        end = high + apart
        fits = end < len(keys)
        high += size * (fits & (keys[np.where(fits, high, 0)] == keys[np.where(fits, end, 0)]))
        start = low - size
        fits = start >= 0
        low -= size * (fits & (keys[np.where(fits, start, 0)] == keys[np.where(fits, start + apart, 0)]))
    return low, high


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts of ``sizes`` hashed words each, one after the other.

    A run has at least ``least`` words and two whole periods, its period is the
    smallest one, and no neighbouring word extends it. Sorted by start, then period.
    """
    # Between two texts stands a word that occurs nowhere else, so nothing matches across.
    ends = np.cumsum(sizes)
    gaps = np.array([xxh3_64_intdigest(b"\0gap %d" % i) for i in range(len(sizes))], np.uint64)
    joined = np.insert(words, ends, gaps)
    first = ends - sizes + np.arange(len(sizes))
    longest = int(sizes.max(initial=0))
    levels = suffix_keys(joined, longest)
    found = [np.zeros((3, 0), np.int64)]
    for level in range(len(levels)):
        size = 1 << level
        if 2 * (2 * size - 1) > longest:
            break
        blocks = np.arange(0, len(levels[level]), size)
        room = sizes[np.minimum(np.searchsorted(first, blocks, "right") - 1, len(sizes) - 1)]
        at, apart = caught(levels, level, blocks[room >= 2 * (2 * size - 1)])
        low, high = extended(levels, at, apart)
        square = (high - low >= apart) & (high - low + apart >= least)
        found.append(np.stack([low, high + apart, apart])[:, square])
    low, end, period = np.concatenate(found, 1)
    # Multiples of a run's period span the same words; the smallest counts.
    order = np.lexsort((period, end, low))
    low, end, period = low[order], end[order], period[order]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (end[1:] != end[:-1])
    low, end, period = low[new], end[new], period[new]
    order = np.lexsort((period, low))
    low, end, period = low[order], end[order], period[order]
    return low - (np.searchsorted(first, low, "right") - 1), end - low, period


def runs_of_texts(texts: list[list[bytes]], least: int) -> list[np.ndarray]:
    """The runs of each text: an array of start, length and period rows."""
    sizes = np.array([len(t) for t in texts], np.int64)
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    # Texts of similar length go together, so that short ones are not searched for long periods.
    kinds = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for kind in np.unique(kinds[sizes >= max(2, least)]):
        group = np.flatnonzero((kinds == kind) & (sizes >= max(2, least)))
        words = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(texts[i] for i in group)), np.uint64)
        start, length, period = find_runs(words, sizes[group], least)
        ends = np.cumsum(sizes[group])
        owner = np.searchsorted(ends, start, "right")
        rows = np.stack([start - (ends - sizes[group])[owner], length, period], 1)
        cuts = np.searchsorted(owner, np.arange(len(group) + 1))
        for i, low, high in zip(group, cuts, cuts[1:]):
            found[i] = rows[low:high]
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that only repeat the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every text's periodic runs and reduce each to its first period.

    Words are separated by ASCII blanks. Returns one row per input row:
    ``id_col``, ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``, the remaining words joined by one space. A run has
    ``least`` words or more. NULL and empty texts have no words and no runs; rows
    that repeat an id are handled one by one. No row is shuffled, and the work on a
    text of n words grows with n log n however periodic it is.
    """
    rows = with_bytes(docs, id_col, text_col)
    fields = [pa.field(f, pa.int64()) for f in ("start", "length", "period")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [b.split() for b in part.column("body").to_pylist()]
            found = runs_of_texts(texts, least)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            columns = [pa.array(c) for c in np.ascontiguousarray(np.concatenate(found).T)]
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=fields))
            collapsed = pa.array(list(map(without_repeats, texts, found)), pa.binary())
            yield pa.record_batch([part.column("id"), runs, collapsed], ["id", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    collapsed = rows.mapInArrow(run, f"id {kind}, runs array<{RUN}>, collapsed binary")
    return collapsed.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))
