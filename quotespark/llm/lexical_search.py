"""Ranked search for the terms of texts, over K2-treaps of terms and documents.

Documents are taken in blocks. A block's grid has a row for each term that is asked
for and a column for each document; a cell holds the impact of the term on the
document. The grid is kept as a quadtree without its empty quadrants, each node with
the greatest impact inside. The terms of an item descend together: a range of
documents is worth at most the sum of its terms' greatest impacts, and the most
promising ranges are halved first, until no range left can reach the best documents
found. Counts over all documents come first, since they weigh the terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotespark.llm.text import offsets, slices, with_bytes

# A term is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
BLOCK_CELLS = 2_000_000  # cells in a block, about
STATES = 1 << 17  # node pointers that one step of the search follows, about
ITEM_BYTES = 32 << 20  # text of the items that are searched for at once


def terms_of(body: bytes) -> list[bytes]:
    return body.translate(LETTERS).split()


def occurrences(bodies: list[bytes], asked: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and for each text and term asked for that it holds: the text's place, the term's, how often."""
    texts = pa.array([b.translate(LETTERS) for b in bodies], pa.binary()).view(pa.string())
    split = pc.ascii_split_whitespace(texts)
    terms, row = split.flatten(), np.repeat(np.arange(len(bodies)), np.diff(offsets(split)))
    size = np.bincount(row[pc.binary_length(terms).to_numpy() > 0], minlength=len(bodies))
    found = pc.index_in(terms, value_set=asked).fill_null(-1).to_numpy()
    held = found >= 0
    cell, times = np.unique(row[held] * len(asked) + found[held], return_counts=True)
    return size, cell // max(1, len(asked)), cell % max(1, len(asked)), times


def interleaved(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The path to each cell from the root: two bits a level, the half of the rows and that of the columns."""

    def spread(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.uint64)
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            x = (x | (x << np.uint64(shift))) & np.uint64(mask)
        return x

    return (spread(rows) << np.uint64(1)) | spread(columns)


class Treap:
    """A quadtree of non-empty quadrants: which of its four children each node has, where they start, and the greatest value below it."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        path = interleaved(rows, columns)
        order = np.argsort(path)
        path, best = path[order], values[order]
        levels = [(best, np.zeros(len(best), np.uint8), np.zeros(len(best), np.int64))]
        for _ in range(self.height):
            parent = path >> np.uint64(2)
            start = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
            children = np.bitwise_or.reduceat(np.left_shift(1, (path & np.uint64(3)).astype(np.uint8)).astype(np.uint8), start)
            best = np.maximum.reduceat(best, start)
            path = parent[start]
            levels.append((best, children, start))
        levels.reverse()
        sizes = np.cumsum([len(level[0]) for level in levels])
        self.best = np.concatenate([level[0] for level in levels])
        self.children = np.concatenate([level[1] for level in levels])
        self.first = np.concatenate([level[2] + size for level, size in zip(levels, sizes)])

    def child(self, nodes: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """The given quadrant of each node, -1 where it is empty."""
        held = self.children[nodes]
        there = (nodes >= 0) & ((held >> quadrant) & 1 > 0)
        return np.where(there, self.first[nodes] + np.bitwise_count(held & ((1 << quadrant) - 1).astype(np.uint8)), -1)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` columns of each item, of equal ones the first: item, column, score.

        ``terms`` and ``weights`` have one row for each item, filled up with weight 0. Only
        scores of at least the item's floor are looked for.
        """
        count, width = terms.shape
        at_once = max(1, STATES // (2 * width * count))
        item, column, level = np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.int64)
        nodes = np.where((weights > 0) & (terms >> self.height == 0), 0, -1)
        bound = (np.where(nodes >= 0, self.best[nodes], 0) * weights).sum(1)
        done = [np.zeros((3, 0), np.int64)]
        while len(item):
            # The most promising ranges of every item, as many as one step takes.
            order = np.lexsort((column, -bound, item))
            nth = np.arange(len(order)) - np.searchsorted(item[order], item[order])
            taken = np.zeros(len(order), bool)
            taken[order[nth < at_once]] = True
            at, up, below = item[taken], level[taken], nodes[taken]
            row = (terms[at] >> (self.height - 1 - up)[:, None]) & 1
            halves = [self.child(below, 2 * row + half) for half in (0, 1)]
            new_nodes = np.concatenate(halves)
            new_item, new_level = np.tile(at, 2), np.tile(up + 1, 2)
            new_column = np.concatenate([2 * column[taken], 2 * column[taken] + 1])
            new_bound = (np.where(new_nodes >= 0, self.best[new_nodes], 0) * weights[new_item]).sum(1)
            leaf = (new_level == self.height) & (new_bound >= floors[new_item])
            if leaf.any():
                done.append(np.stack([new_item[leaf], new_column[leaf], new_bound[leaf]]))
                found, floors = best_of(np.concatenate(done, 1), k, floors)
                done = [found]
            left, new = ~taken & (bound >= floors[item]), (new_level < self.height) & (new_bound >= floors[new_item])
            item, column, level, bound = (np.concatenate([a[left], b[new]]) for a, b in (
                (item, new_item), (column, new_column), (level, new_level), (bound, new_bound)))
            nodes = np.concatenate([nodes[left], new_nodes[new]])
        return tuple(np.concatenate(done, 1))


def best_of(found: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows (item, document, score) of each item, of equal ones those with smaller documents, and the scores to reach now."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    nth = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    last, floors = nth == k - 1, floors.copy()
    floors[found[0][last]] = found[2][last]
    return found[:, nth < k], floors


def weigh(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def in_batches(items: DataFrame) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each item, so many items at a time that their texts stay within ``ITEM_BYTES``, long ones alone."""
    held: dict[object, set[bytes]] = {}
    size = 0
    for item, body in items.orderBy("id").toLocalIterator():
        if item not in held and size > ITEM_BYTES:
            yield held
            held, size = {}, 0
        held.setdefault(item, set()).update(terms_of(body))
        size += len(body)
    yield held


def count_terms(rows: DataFrame, asked: pa.Array) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have together, and how many documents have each term asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(asked) + 2, np.int64)
        for part in slices(batches):
            size, _, term, _ = occurrences(part.column("body").to_pylist(), asked)
            counts += np.bincount(term, minlength=len(counts))
            counts[-2:] += (size > 0).sum(), size.sum()
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held), pa.array(counts[held])], ["term", "n"])

    found = rows.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).toPandas().to_numpy(np.int64)
    counts = np.zeros(len(asked) + 2, np.int64)
    counts[found[:, 0]] = found[:, 1]
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match the terms of each item best: ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    A document's score sums, over the item's distinct terms, the term's weight times
    an impact that grows with its occurrences and falls with the document's length.
    Only scores above 0 count, so an item can have fewer documents or none; equal scores
    go by the smaller id. NULL texts have no terms. Rows that repeat an item's id are one
    item with the terms of all; documents are whole rows, also where ids repeat, and ids
    are whole numbers, of which a missing one is left out. Every document is searched.
    """
    rows = with_bytes(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    wanted = with_bytes(items, item_col, text_col)
    found = None
    for batch in in_batches(wanted):
        some = search_batch(rows, batch, k, wanted)
        found = some if found is None else found.union(some)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def search_batch(rows: DataFrame, items: dict[object, set[bytes]], k: int, wanted: DataFrame) -> DataFrame:
    """The best documents of each block of ``rows`` for each item: ``item``, ``id``, ``score``."""
    terms = sorted(set(chain.from_iterable(items.values())))
    asked = {t: i for i, t in enumerate(terms)}
    listed = pa.array(terms, pa.binary()).view(pa.string())
    documents, total, holding = count_terms(rows, listed)
    item_type, kind = wanted.schema["id"].dataType.simpleString(), wanted.limit(0).toArrow().schema.field("id").type
    # Terms of like frequency are neighbours, so that rare ones leave large quadrants empty.
    place = np.empty(len(asked), np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(asked))
    weight = [weigh(documents, int(n)) for n in holding]
    names = [i for i, terms in items.items() if terms]
    # Items of like length share a table.
    names.sort(key=lambda i: len(items[i]))
    tables = []
    while names:
        width = len(items[names[0]])
        some = [i for i in names if len(items[i]) <= width * 3 // 2 + 4]
        names = names[len(some) :]
        width = len(items[some[-1]])
        terms, weights = np.zeros((len(some), width), np.int64), np.zeros((len(some), width), np.int64)
        for row, item in enumerate(some):
            known = [asked[t] for t in items[item]]
            terms[row, : len(known)] = place[known]
            weights[row, : len(known)] = [weight[t] for t in known]
        tables.append((some, terms, weights))
    shared = rows.sparkSession.sparkContext.broadcast((listed, place, tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, place, tables = shared.value
        best = [(np.zeros((3, 0), np.int64), np.ones(len(names), np.int64)) for names, _, _ in tables]

        def finish(held: list[tuple[np.ndarray, ...]]) -> None:
            ids, sizes, term, impact = map(np.concatenate, zip(*held))
            # Columns in the order of ids, so that of equal documents the smaller id comes first.
            order = np.argsort(ids, kind="stable")
            column = np.repeat(np.argsort(order), sizes)
            sorted_ids = ids[order]
            treap = Treap(term, column, impact)
            # A small block has few ranges for an item, so it takes more items at a time.
            ranges = min(1024, 8 + len(ids) // 16)
            for n, (_, terms, weights) in enumerate(tables):
                held, floors = best[n]
                step = max(1, STATES // (2 * terms.shape[1] * ranges))
                for start in range(0, len(terms), step):
                    some = slice(start, start + step)
                    item, column, score = treap.search(terms[some], weights[some], k, floors[some])
                    held = np.concatenate([held, np.stack([item + start, sorted_ids[column], score])], 1)
                best[n] = best_of(held, k, floors)

        held, size = [], 0
        for part in slices(b.filter(b.column("id").is_valid()) for b in batches):
            lengths, row, term, times = occurrences(part.column("body").to_pylist(), listed)
            # Python's numbers, since the product can exceed 64 bits.
            norm = np.array([100 - 50 + 50 * n * documents // max(1, total) for n in lengths.tolist()])
            impact = 1_000_000_000 * times // (1000 * times + 20 * norm[row])
            held.append((part.column("id").to_numpy(), np.bincount(row, minlength=len(norm)), place[term], impact))
            size += len(term)
            if size > BLOCK_CELLS:
                finish(held)
                held, size = [], 0
        if size:
            finish(held)
        for (names, _, _), (found, _) in zip(tables, best):
            yield pa.record_batch([pa.array([names[i] for i in found[0].tolist()], kind), pa.array(found[1]), pa.array(found[2])], ["item", "id", "score"])

    return rows.mapInArrow(run, f"item {item_type}, id long, score long")
