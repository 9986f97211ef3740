"""Lexical search, packing and periodic runs on small rows made up for the tests, against plain Python versions of what they state."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest

from quotespark.llm import lexical_search, packing, periodic_runs

WORDS = ["kan", "lo", "mira", "Ru", "te,", "zu", "x2y", "éa", "no-go"]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = [None, "", " \n\t", "...", "kan", prose(1, 40), prose(1, 40), prose(1, 40), "rare " + prose(2, 9), prose(3, 5000), "lo " * 300, "日本語 " + prose(4, 30), "<|endoftext|> it's 12½"]
SCHEMA = "doc_id long, text string, id long, length string, score string, row string, term string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "l", "s", "r", "t") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def brute_search(items: dict, k: int) -> set:
    terms = {i: lexical_search.terms_of((t or "").encode()) for i, t in enumerate(TEXTS)}
    documents, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holding = Counter(t for found in terms.values() for t in set(found))
    rows = set()
    for item, text in items.items():
        scores = {}
        for i, found in terms.items():
            norm, times = 50 + 50 * len(found) * documents // total, Counter(found)
            scores[i] = sum(
                floor(1000 * log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 20 * norm))
                for t in set(lexical_search.terms_of((text or "").encode())) if times[t]
            )
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i))[:k]
        rows |= {(item, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("cells, states, item_bytes", [(2_000_000, 1 << 17, 1 << 20), (10, 8, 1)])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, cells, states, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "STATES", states)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", cells)
    items = {"a": "KAN zu rare", "b": prose(9, 30), "c": None, "d": "absent", "e": "日本語 2 no"}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = lexical_search.search(docs, table, 4).select("item_id", "rank", "doc_id", "score").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_search(items, 4)


def test_treap_finds_the_best_columns():
    random = np.random.default_rng(5)
    for _ in range(30):
        rows, columns = int(random.integers(1, 40)), int(random.integers(1, 200))
        grid = random.integers(0, 9, (rows, columns)) * (random.random((rows, columns)) < 0.3)
        row, column = np.nonzero(grid)
        if not len(row):
            continue
        treap = lexical_search.Treap(row, column, grid[row, column])
        terms, weights = np.arange(rows)[None], random.integers(0, 5, (1, rows))
        item, found, score = treap.search(terms, weights, 7, np.ones(1, np.int64))
        totals = weights[0] @ grid
        want = [c for c in np.lexsort((np.arange(columns), -totals)) if totals[c] > 0][:7]
        assert found.tolist() == want and score.tolist() == totals[want].tolist()


def test_packing_holds_every_token_once(docs):
    library = packing.WordEncoder(open(packing.default_vocabulary(), encoding="utf-8").read()).library
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack(packing.tokenize(docs, 64), 64).collect():
        assert len(r["ids"]) == 4 * r["length"] and r["start"] == 64 * r["piece"]
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[i])), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(len(p) == 4 * 64 for _, p in sorted(pieces[i])[:-1])
    for held in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 64


def test_packing_uses_few_sequences():
    random = np.random.default_rng(1)
    for trial in range(60):
        capacity = int(random.choice([10, 37, 100]))
        counts = np.bincount(random.integers(1, capacity // (1 + trial % 2) + 1, int(random.integers(0, 200))), minlength=capacity + 1)
        left, found = counts.copy(), packing.complete_bins(counts)
        for filling, times in found:
            assert times > 0 and sum(n * each for n, each in filling) <= capacity
            for n, each in filling:
                left[n] -= each * times
        used = sum(times for _, times in found)
        assert not left.any() and packing.least_sequences(counts) <= used <= sum(t for _, t in packing.best_fit(counts))
    # Best fit pairs 5 with 4 and then needs a third sequence; 5 + 3 + 2 and 4 + 4 + 2 fill two.
    assert sum(t for _, t in packing.complete_bins(np.array([0, 0, 2, 1, 2, 1, 0, 0, 0, 0, 0]))) == 2


def test_rows_too_long_for_a_sequence_are_refused(spark):
    with pytest.raises(ValueError, match="length 9"):
        packing.pack(spark.createDataFrame([(1, 9)], "doc_id long, length int"), 8)


def brute_runs(words: list, least: int) -> list:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    random = np.random.default_rng(2)
    for _ in range(150):
        texts = []
        for n in random.choice([0, 1, 12, 13, 40, 100, 257], 4):
            words = [b"w%d" % w for w in random.integers(0, random.choice([1, 2, 3, 30]), n)]
            if n and random.random() < 0.5:
                period, start = int(random.integers(1, n + 1)), int(random.integers(0, n))
                words = [words[i] if i < start else words[start + (i - start) % period] if start + (i - start) % period < n else words[i] for i in range(n)]
            texts.append(words)
        for words, runs in zip(texts, periodic_runs.runs_of_texts(texts, 12)):
            assert sorted(map(tuple, runs.tolist())) == brute_runs(words, 12)


def test_runs_collapse_to_their_first_period(spark, docs):
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(TEXTS)
    assert [tuple(r) for r in got[10]["runs"]] == [(0, 300, 1)] and got[10]["collapsed"] == "lo"
    assert got[0]["runs"] == [] and got[0]["collapsed"] == "" and got[5]["collapsed"] == " ".join(TEXTS[5].split())
    rows = spark.createDataFrame([(1, "start " + "a b c " * 5 + "end")], "doc_id long, text string")
    row = periodic_runs.collapse_runs(rows).first()
    assert [tuple(r) for r in row["runs"]] == [(1, 15, 3)] and row["collapsed"] == "start a b c end"


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([("a", "kan")], "item_id string, text string")
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
    assert packing.pack(packing.tokenize(none)).count() == periodic_runs.collapse_runs(none).count() == 0
