"""Grading documents by ordinal regression on hashed words.

One weight per hashed word feature gives a document a single latent quality;
ordered thresholds on it separate the grades. The model learns from graded
documents and returns the expected grade and the chance of the top grade,
by which documents are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quotespark.llm.text import slices, with_bytes
from quotespark.llm.training import State, bounded_texts, shards, train

BUCKETS = 1 << 19
# Graded documents to learn from, for each grade.
SAMPLE_PER_GRADE = 4000
ROUNDS, EPOCHS, BATCH, RATE, DECAY = 6, 3, 32, 0.2, 1e-4
# Features in a smaller share of the sample carry no weight: what a few documents hold can only be learned by heart.
LEAST_SHARE = 0.002
LETTERS = re.compile(rb"[a-z\x80-\xff]+")
MARKS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())


def features(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text: which words occur, and how common stuttered words, capitals, digits and each mark are."""
    spoken = LETTERS.findall(body.lower())
    words = {crc32(w) % BUCKETS for w in set(spoken)}
    stutter = sum(map(eq, spoken, spoken[1:])) / max(1, len(spoken))
    counts = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
    n = max(1, len(body) - counts[9:14].sum() - counts[32])
    shares = np.array([stutter * n, counts[65:91].sum(), counts[48:58].sum(), *counts[list(MARKS)]]) / n
    slots = [crc32(b"share %d" % i) % BUCKETS for i in range(len(shares))]
    ids = np.fromiter((*words, *slots), np.int64, len(words) + len(slots))
    # A share of a few percent is already telling; the root spreads the small ones.
    return ids, np.concatenate([np.ones(len(words)), 4 * np.sqrt(shares)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def shares(state: State, rows: pa.Table) -> State:
    """In what share of a shard's documents each feature occurs, and the weighted share of each grade."""
    ids = [features(b)[0] for b in rows.column("body").to_pylist()]
    grades = np.bincount(rows.column("grade").to_numpy(), rows.column("weight").to_numpy(), minlength=len(state["grades"]))
    return {"used": np.bincount(np.concatenate(ids), minlength=BUCKETS) / len(ids), "grades": grades / len(ids)}


def learn(used: np.ndarray, state: State, rows: pa.Table) -> State:
    """Stochastic gradient steps with per-weight rates on one shard. Only the ``used`` features, sorted, have weights."""
    grades, counts_for = rows.column("grade").to_numpy(), rows.column("weight").to_numpy()
    texts = []
    for ids, values in map(features, rows.column("body").to_pylist()):
        place = np.searchsorted(used, ids)
        kept = np.append(used, -1)[place] == ids
        texts.append((place[kept], values[kept]))
    weights, cuts = state["weights"], state["cuts"]
    speed, cut_speed = state["speed"], state["cut_speed"]
    random = np.random.default_rng(len(texts))
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            picked = order[start : start + BATCH]
            ids = np.concatenate([texts[i][0] for i in picked])
            values = np.concatenate([texts[i][1] for i in picked])
            owner = np.repeat(np.arange(len(picked)), [len(texts[i][0]) for i in picked])
            latent = np.bincount(owner, weights[ids] * values, len(picked))
            y, weight = grades[picked], counts_for[picked]
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            above, below = _sigmoid(edges[y + 1] - latent), _sigmoid(edges[y] - latent)
            below[y == 0], above[y == len(cuts)] = 0.0, 1.0
            mass = np.maximum(above - below, 1e-9)
            grad = np.bincount(ids, (weight * (1 - above - below))[owner] * values, len(used)) / len(picked)
            touched = np.flatnonzero(grad)
            step = grad[touched] + DECAY * weights[touched]
            speed[touched] += step**2
            # Features only count against a text; else a long text could outweigh its faults with common words.
            weights[touched] = np.minimum(weights[touched] - RATE * step / np.sqrt(speed[touched] + 1e-8), 0)
            cut_grad = np.zeros(len(cuts) + 2)
            np.add.at(cut_grad, y + 1, -weight * above * (1 - above) / mass)
            np.add.at(cut_grad, y, weight * below * (1 - below) / mass)
            cut_step = cut_grad[1:-1] / len(picked)
            cut_speed += cut_step**2
            cuts = np.sort(cuts - RATE * cut_step / np.sqrt(cut_speed + 1e-8))
    return state | {"weights": weights, "cuts": cuts, "speed": speed, "cut_speed": cut_speed}


def fit(graded: DataFrame, grades: int, id_col: str = "doc_id", text_col: str = "text", texts: DataFrame | None = None) -> State:
    """Learn from ``graded`` documents (``grade`` from 0 to ``grades`` - 1; rows with a NULL grade are left out).

    At most about ``SAMPLE_PER_GRADE`` documents of each grade are used, weighted
    so that each grade counts for its share of all graded documents. With
    no graded document every text gets the same, middling grade. ``texts`` holds the
    texts where ``graded`` has only ids.
    """
    rows = graded.filter(F.col("grade").isNotNull())
    rows = shards(bounded_texts(rows, "grade", SAMPLE_PER_GRADE, id_col, text_col, texts))
    seen = train(rows, {"used": np.zeros(BUCKETS), "grades": np.full(grades, 1 / grades)}, shares, 1)
    # Without evidence from its words a document gets each grade as often as the graded ones do.
    below = np.clip(np.cumsum(seen["grades"] / seen["grades"].sum())[:-1], 0.01, 0.99)
    used = np.flatnonzero(seen["used"] >= LEAST_SHARE)
    start = {
        "weights": np.zeros(len(used), np.float32), "speed": np.full(len(used), 0.01, np.float32),
        "cuts": np.log(below / (1 - below)), "cut_speed": np.full(grades - 1, 0.01),
    }
    learned = train(rows, start, partial(learn, used), ROUNDS)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = learned["weights"]
    return learned | {"weights": weights}


def grade(docs: DataFrame, model: State, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Grade every whole text; one row per input row.

    Returns ``id_col``, ``expected_grade``, ``top_probability`` (of the highest
    grade) and ``selected`` (the top grade is more likely than all others
    together). NULL texts count as empty. The model has a fixed size.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model["weights"].astype(np.float32), model["cuts"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = shared.value
        for part in slices(batches):
            latent = np.array([weights[ids] @ values for ids, values in map(features, part.column("body").to_pylist())])
            # The chance to pass each threshold; their sum is the expected grade.
            passed = _sigmoid(latent[:, None] - cuts[None, :])
            yield pa.record_batch([part.column("id"), pa.array(passed.sum(1)), pa.array(passed[:, -1])], ["id", "expected_grade", "top_probability"])

    rows = with_bytes(docs, id_col, text_col)
    doubles = [StructField(name, DoubleType()) for name in ("expected_grade", "top_probability")]
    return (
        rows.mapInArrow(run, StructType([rows.schema["id"], *doubles]))
        .withColumn("selected", F.col("top_probability") > 0.5).withColumnRenamed("id", id_col)
    )
