"""Scoring texts with a hashed maximum-entropy language model.

Words fall into classes: each of the most frequent words is one, all others
share classes by their spelling. The chance of a word is the chance of its
class after the two words before, times its chance within the class. The
first is a softmax over hashed n-gram and skip features of the classes. The
second is a softmax over the word itself, the word with the one before, and the
word with both before, each hashed; with a Dirichlet prior centred on the
shorter history its weights have a closed form, the smoothed counts.

The gradient of the first depends on the corpus only through counts of (class
two back, class before, class), so those are counted over every training token
and the gradient steps run, distributed, on the counts. The features of the
second grow with the corpus: they are counted over every training token in
buckets by history, where the tokens to score meet them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotespark.llm.repeated_passages import PRIME, deal, pack, unpack
from quotespark.llm.text import WORDS_SLICE_BYTES, slices, with_bytes
from quotespark.llm.training import State, shards, work_on_shards
from quotespark.session import shared_dir

END = b""  # the token after the last word; also what stands before the first
CLASSES = 128
OWN_CLASS = 96  # the end and the most frequent words
# Words whose counts every task holds, at most; those of all others are joined.
HELD_WORDS = 1 << 17
HASH_ROWS = 1 << 13
ROUNDS = 12
EVENT_SHARDS = 2  # for at most CLASSES**3 counts
SMOOTHING = 1.0
# Distinct words a task counts before it passes them on.
MAX_COUNTED = 400_000
# How many tokens' worth of evidence the shorter history is, against the counts after the longer one.
PRIOR = 30.0
WORD_BITS = np.uint64(28)  # of a feature's hash; the bits above are those of the word before and the class
RARE = np.uint64(1 << 27)  # marks the hash of a word that is not held; a held word stands there by its place
BUCKET_BYTES = 24 << 20  # text whose tokens one bucket gets, about
BUCKET_PARTS = 12  # in which a task works on its bucket, one after the other
HELD_FEATURES = 1_500_000  # what a task gathers before it deals it out

COUNTED = {"near": np.dtype(np.uint64), "far": np.dtype(np.uint32), "n": np.dtype(np.int32)}
ASKED = {"near": np.dtype(np.uint64), "far": np.dtype(np.uint32), "doc": np.dtype(np.int32)}


def spelled_class(word: bytes) -> int:
    """The class of a word that has none of its own: by its first two bytes and its last."""
    return OWN_CLASS + crc32(word[:2] + word[-1:]) % (CLASSES - OWN_CLASS)


class Held(dict):
    """Places of held words; any other word gives -1 minus its class."""

    def __missing__(self, word: bytes) -> int:
        return -1 - spelled_class(word)


def tokens(bodies: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All tokens of the texts, each text closed by an end, and the number of tokens of each."""
    texts = [b.lower().split() for b in bodies]
    for words in texts:
        words.append(END)
    return list(chain.from_iterable(texts)), np.fromiter(map(len, texts), np.int64, len(texts))


def word_counts(rows: DataFrame) -> DataFrame:
    """Occurrences of every token in the ``body`` of all rows: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        emit = lambda: pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for part in slices(batches, limit=WORDS_SLICE_BYTES):
            counts.update(tokens(part.column("body").to_pylist())[0])
            if len(counts) > MAX_COUNTED:
                yield emit()
                counts.clear()
        yield emit()

    return rows.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, at most ``HELD_WORDS``; words of about equal count stay or go together."""
    level = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > HELD_WORDS:
            break
        least = r["level"]
    if least is None:
        return []
    found = counts.filter(level >= least).toArrow()
    return sorted(zip(found.column("word").to_pylist(), found.column("n").to_pylist()), key=lambda w: (-w[1], w[0]))


def class_sizes(counts: DataFrame, own: dict[bytes, int]) -> np.ndarray:
    """Per class, its tokens plus its distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES)
        for batch in batches:
            words = batch.column("word").to_pylist()
            classes = np.fromiter((own[w] if w in own else spelled_class(w) for w in words), np.int64, len(words))
            sums += np.bincount(classes, batch.column("n").to_numpy() + 1, CLASSES)
        yield pa.record_batch([pa.array(np.arange(CLASSES)), pa.array(sums)], ["class", "size"])

    sizes = np.zeros(CLASSES)
    for r in counts.mapInArrow(run, "class long, size double").groupBy("class").agg(F.sum("size").alias("size")).collect():
        sizes[r["class"]] = r["size"]
    return sizes


def preceding(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the values of the token before and of the one two back; before a text stand ends, whose value is 0."""
    before, two_back = np.zeros_like(values), np.zeros_like(values)
    before[1:], two_back[2:] = values[:-1], values[:-2]
    starts = np.cumsum(lengths) - lengths
    before[starts] = two_back[starts] = 0
    second = starts[lengths > 1] + 1
    two_back[second] = 0
    return before, two_back


def histories(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each token, the classes of the two tokens before it as one number."""
    before, two_back = preceding(classes, lengths)
    return two_back * CLASSES + before


def mixed(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of several columns."""
    key = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        key = (key ^ part.astype(np.uint64)) * PRIME
        key ^= key >> np.uint64(29)
    return key


def word_features(words: list[bytes], lengths: np.ndarray, found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens that share a class, each with the hash of its class and the word before, closed by the word itself, and that of the word two back."""
    # Spark starts all Python workers with the same hash seed.
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    own[np.cumsum(lengths) - 1] = 0
    at = np.flatnonzero(found["class"] >= OWN_CLASS)
    before, two_back = (v[at] for v in preceding(own, lengths))
    place = found["place"][at]
    word = np.where(place >= 0, place.view(np.uint64), mixed(own[at]) >> np.uint64(65) - WORD_BITS | RARE)
    near = mixed(before, found["class"][at]) >> WORD_BITS << WORD_BITS | word
    return at, near, (mixed(two_back) >> np.uint64(40)).astype(np.uint32)


def word_of(near: np.ndarray) -> np.ndarray:
    """The place of each feature's word among the held ones; ``RARE`` or more for any other word."""
    return near & (np.uint64(1) << WORD_BITS) - np.uint64(1)


def bucket_of(near: np.ndarray, buckets: int) -> np.ndarray:
    """Features after the same word and of the same class share a bucket."""
    return ((near >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def totals(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each row, the sum of ``n`` over all rows with its key."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)])
    sums = np.empty(len(keys))
    sums[order] = np.repeat(np.add.reduceat(n[order], starts), np.diff(np.append(starts, len(keys))))
    return sums


def word_chances(counted: dict[str, np.ndarray], near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances within the class as ``a + b * share``, with the share that a word has in its class whatever stands before it."""
    near, far = np.concatenate([near, counted["near"]]), np.concatenate([far, counted["far"]])
    asked, history = len(near) - len(counted["n"]), near >> WORD_BITS
    n = np.concatenate([np.zeros(asked), counted["n"]])
    a, b = np.zeros(asked), np.ones(asked)
    for word, all_words in ((near, history), (mixed(near, far), mixed(history, far))):
        seen, total = totals(word, n)[:asked], totals(all_words, n)[:asked] + PRIOR
        a, b = (seen + PRIOR * a) / total, PRIOR * b / total
    return a, b


def bucket_chances(counted: dict[str, np.ndarray], near: np.ndarray, far: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``word_chances`` of one of the ``buckets``, worked out in parts to save memory."""
    a, b = np.empty(len(near)), np.empty(len(near))
    asked_part, counted_part = ((bucket_of(n, buckets * BUCKET_PARTS) % BUCKET_PARTS).astype(np.uint8) for n in (near, counted["near"]))
    for part in range(BUCKET_PARTS):
        mine, theirs = asked_part == part, counted_part == part
        a[mine], b[mine] = word_chances({k: v[theirs] for k, v in counted.items()}, near[mine], far[mine])
    return a, b


def feature_rows(history: np.ndarray) -> np.ndarray:
    """Hashed rows of the weight table that are active after each history: none, word before, skip, both."""
    two_back, before = np.divmod(history.astype(np.uint64), np.uint64(CLASSES))
    keys = np.stack([np.zeros_like(before), 1 + before, 1 + CLASSES + two_back, 1 + 2 * CLASSES + history.astype(np.uint64)])
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13)).astype(np.int64)


def log_chances(weights: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Natural log of each class's chance after each history."""
    logits = weights[feature_rows(history)].sum(0)
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def activity(state: State, rows: pa.Table) -> State:
    """How often each weight is active over one shard's histories: as the model expects, or as seen where there are no weights yet."""
    history, row = np.unique(rows.column("history").to_numpy(), return_inverse=True)
    times = np.zeros((len(history), CLASSES))
    np.add.at(times, (row, rows.column("class").to_numpy()), rows.column("n").to_numpy())
    if "weights" in state:
        times = np.exp(log_chances(state["weights"], history)) * times.sum(1, keepdims=True)
    sums = np.zeros((HASH_ROWS, CLASSES))
    for active in feature_rows(history):
        np.add.at(sums, active, times)
    return {"sums": sums.astype(np.float32)}


def learn_classes(events: DataFrame) -> np.ndarray:
    """Weights of the class features, by gradient steps over counted ``events``. A table of fixed size per shard passes the driver."""
    weights = np.zeros((HASH_ROWS, CLASSES), np.float32)
    total = lambda state: sum(s["sums"] for s, _ in work_on_shards(events, state, activity))
    seen = total({})
    for _ in range(ROUNDS):
        expected = total({"weights": weights})
        # Four weights are active at a time; each takes a part of the step its own curvature allows.
        weights += np.clip((seen - expected) / (expected + np.float32(SMOOTHING)), -2, 4) / 4
    return weights


def fit(train: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Learn a model from every whole text of ``train``; NULL texts count as empty.

    The model holds ``counts`` (a table of all distinct tokens, kept in the
    shared folder), ``rows`` (the texts, whose word features are counted when
    texts are scored), the totals and parameters of a fixed size.
    """
    shared_dir(train.sparkSession)
    rows = with_bytes(train, id_col, text_col)
    counts = word_counts(rows).checkpoint()
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    held = frequent_words(counts)
    own = {END: 0} | {w: i + 1 for i, w in enumerate([w for w, _ in held if w != END][: OWN_CLASS - 1])}
    classes = np.array([own[w] if w in own else spelled_class(w) for w, _ in held], np.int64)
    model = {
        "counts": counts, "rows": rows, "tokens": totals["n"] or 0, "types": totals["v"], "sizes": class_sizes(counts, own),
        "places": {w: i for i, (w, _) in enumerate(held)}, "classes": classes,
        "seen": np.array([n for _, n in held], np.int64),
    }
    shared = train.sparkSession.sparkContext.broadcast((model["places"], classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, classes = Held(shared.value[0]), shared.value[1]
        events = np.zeros(CLASSES**3, np.int64)
        for part in slices(batches, limit=WORDS_SLICE_BYTES):
            _, lengths, found = locate(part.column("body").to_pylist(), places, classes)
            np.add.at(events, histories(found["class"], lengths) * CLASSES + found["class"], 1)
        hit = np.flatnonzero(events)
        yield pa.record_batch([pa.array(hit // CLASSES), pa.array(hit % CLASSES), pa.array(events[hit])], ["history", "class", "n"])

    events = rows.mapInArrow(run, "history long, class long, n long").groupBy("history", "class").agg(F.sum("n").alias("n"))
    model["weights"] = learn_classes(shards(events, "history", n=EVENT_SHARDS))
    shared.destroy()
    # Both counts are checkpointed; Spark deletes their shuffle files once the JVM has collected what refers to them.
    train.sparkSession.sparkContext._jvm.System.gc()
    return model


def locate(bodies: list[bytes], places: Held, classes: np.ndarray) -> tuple[list[bytes], np.ndarray, dict[str, np.ndarray]]:
    """Tokens of the texts with their place among the held words (negative: none) and their class."""
    words, lengths = tokens(bodies)
    place = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
    kind = -1 - place
    kind[place >= 0] = classes[place[place >= 0]]
    return words, lengths, {"place": place, "class": kind}


def counted_features(rows: DataFrame, places: Broadcast, buckets: int) -> DataFrame:
    """How often each word feature occurs in the ``body`` of all rows, added up within a task: ``bucket``, ``packed``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        known = Held(places.value["places"])
        for part in slices(batches, limit=WORDS_SLICE_BYTES):
            words, lengths, found = locate(part.column("body").to_pylist(), known, places.value["classes"])
            held.append(word_features(words, lengths, found)[1:])
            if sum(len(near) for near, _ in held) > HELD_FEATURES:
                yield added_up(held)
                held = []
        if held:
            yield added_up(held)

    def added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        near, far = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((far, near))
        near, far = near[order], far[order]
        starts = np.flatnonzero(np.concatenate([[True], (near[1:] != near[:-1]) | (far[1:] != far[:-1])])[: len(near)])
        n = np.diff(np.append(starts, len(near))).astype(np.int32)
        return deal({"near": near[starts], "far": far[starts], "n": n}, bucket_of(near[starts], buckets))

    return rows.mapInArrow(run, "bucket int, packed binary")


def score(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text; one row per distinct id (rows that repeat an id are added up).

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (log10 probability by add-one word frequencies) and
    ``score`` (log10 probability by the model). NULL and empty texts are an end
    alone. Word features and the counts of rare words are joined, not broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast({k: v for k, v in model.items() if k not in ("counts", "rows")})
    base = float(np.log10(model["tokens"] + model["types"] + 1))
    rows = with_bytes(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    size = lambda texts: texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = 1 + max(size(rows), size(model["rows"])) // BUCKET_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        places = Held(m["places"])
        chances = (log_chances(m["weights"], np.arange(CLASSES**2)) / np.log(10)).ravel()
        log_seen = np.log10(m["seen"] + 1)
        for part in slices(batches, limit=WORDS_SLICE_BYTES):
            words, lengths, found = locate(part.column("body").to_pylist(), places, m["classes"])
            doc = np.repeat(np.arange(len(lengths)), lengths)
            held = found["place"] >= 0
            logs = np.zeros(len(words))
            logs[held] = log_seen[found["place"][held]]
            scores = chances[histories(found["class"], lengths) * CLASSES + found["class"]]
            sums = np.stack([lengths, *(np.bincount(doc, v, len(lengths)) for v in (held, logs, scores))])
            at, near, far = word_features(words, lengths, found)
            # Sorted features take less room, and buckets are ranges of them.
            order = np.argsort(near)
            for b, rows in enumerate(np.split(order, np.searchsorted(bucket_of(near[order], buckets), np.arange(1, buckets)))):
                # What needs no word features goes to one of the buckets.
                whole = b == len(words) % buckets
                if not whole and not len(rows):
                    continue
                asked = {"near": near[rows], "far": far[rows], "doc": doc[at[rows]].astype(np.int32)}
                rare = [words[i] for i in at[rows][~held[at[rows]]]]
                ids = pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), part.column("id"))
                yield pa.record_batch(
                    [pa.array([b], pa.int32()), pa.array([pack(asked) if len(rows) else b""], pa.binary()), ids, pa.array([rare], pa.list_(pa.binary())), pa.array([sums.tobytes() if whole else b""], pa.binary())],
                    ["bucket", "packed", "ids", "rare", "sums"],
                )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        questions, asked, counts = [], [], []
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            packed = row.column("packed")[0].as_py()
            if row.column("ids").null_count:
                counts.append(packed)
            else:
                asked.append(unpack([packed] if packed else [], ASKED))
                # A copy, so that the batch and its packed features are not held on to.
                questions.append(row.select(["ids", "rare", "sums"]).take(pa.array([0])))
        if not asked:
            return
        ends = np.cumsum([len(q["doc"]) for q in asked])[:-1]
        near, far = (np.concatenate([q.pop(k) for q in asked]) for k in ("near", "far"))
        a, b = bucket_chances(unpack(counts, COUNTED), near, far, buckets)
        del counts, far
        for question, q, near, a, b in zip(questions, asked, np.split(near, ends), np.split(a, ends), np.split(b, ends)):
            ids, sums = question.column("ids").flatten(), np.frombuffer(question.column("sums")[0].as_py())
            sums = sums.reshape(4, -1) if len(sums) else np.zeros((4, len(ids)))
            word, rare = word_of(near), question.column("rare")[0].as_py()
            held = word < RARE
            place = word[held].astype(np.int64)
            logs = np.log10(a[held] + b[held] * (m["seen"][place] + 1) / (m["sizes"][m["classes"][place]] + 1))
            scores = sums[3] + np.bincount(q["doc"][held], logs, len(ids))
            # A row for each text, under a key that no word equals, and one for each rare word.
            texts = np.flatnonzero((scores != 0) | (sums[0] > 0))
            keys = [b" %d" % i for i in texts] + rare
            a, b, of_class = a[~held], b[~held], m["sizes"][np.fromiter(map(spelled_class, rare), np.int64, len(rare))] + 1
            rest = np.zeros(len(a))
            column = lambda of_text, of_word: pa.array(np.concatenate([of_text, of_word]))
            yield pa.record_batch([
                ids.take(column(texts, q["doc"][~held])), pa.array(keys, pa.binary()),
                column(sums[0][texts], rest).cast(pa.int64()), column(sums[1][texts], rest).cast(pa.int64()),
                column(sums[2][texts], rest), column(scores[texts], np.log10(b / of_class)), column(np.zeros(len(texts)), a * of_class / b),
            ], ["id", "word", "n_tokens", "n_known", "logs", "scores", "after"])

    dealt = (
        rows.mapInArrow(ask, f"bucket int, packed binary, ids array<{kind}>, rare array<binary>, sums binary")
        .unionByName(counted_features(model["rows"], shared, buckets), allowMissingColumns=True)
        .repartitionById(buckets, F.col("bucket"))
    )
    parts = dealt.mapInArrow(answer, f"id {kind}, word binary, n_tokens long, n_known long, logs double, scores double, after double")
    count: Column = F.coalesce("n", F.lit(0)) + 1
    return (
        parts.join(model["counts"], "word", "left").groupBy("id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.col("n").isNotNull().cast("long")).alias("n_known"),
            # A rare word counts for as much more as it was seen after the words before it.
            F.sum(F.col("logs") + F.log10(count)).alias("logs"), F.sum(F.col("scores") + F.log10(count + F.col("after"))).alias("score"),
        )
        .select(F.col("id").alias(id_col), "n_tokens", "n_known", (F.col("logs") - F.col("n_tokens") * base).alias("base_score"), "score")
    )
