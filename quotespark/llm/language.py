"""Language identification by sparse multinomial regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. The weights are
trained with the follow-the-regularised-leader rule under an elastic-net
penalty, which leaves most of them at zero, and a temperature fitted on
documents left out of training makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.llm.text import slices
from quotespark.llm.training import State, bounded_sample, crc_mod, shards, train

BUCKETS = 1 << 15
LONGEST_GRAM = 3
# Labelled documents to learn from, for each language.
SAMPLE_PER_LANGUAGE = 1500
ROUNDS, BATCH = 3, 32
ALPHA, BETA, L1, L2 = 0.5, 1.0, 2e-3, 1e-3
TEMPERATURES = np.geomspace(0.05, 5, 60)
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 characters occurs in the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    grams = [chars * np.uint32(2654435761)]
    for n in range(1, min(LONGEST_GRAM, len(chars))):
        grams.append((grams[-1][:-1] ^ chars[n:]) * np.uint32(2654435761) + np.uint32(n))
    return np.bincount(np.concatenate(grams) >> np.uint32(17), minlength=BUCKETS)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors, one row per text; a text without characters is all zeros."""
    x = np.stack([gram_counts(t) for t in texts]).astype(np.float32)
    np.log1p(x, out=x)
    x *= idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def weights_of(state: State) -> np.ndarray:
    """Weights from the accumulated gradients ``z`` and their squares ``n``: zero wherever ``z`` stays within the L1 bound."""
    z, n = state["z"], state["n"]
    return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many documents each n-gram bucket occurs, over all rows, and the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for part in slices(batches, "body"):
            for body in part.column("body").to_pylist():
                seen += gram_counts(body.decode("utf-8", "replace")) > 0
                rows += 1
        hit = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(np.append(hit, -1)), pa.array(np.append(seen[hit], rows))], ["gram", "n"])

    bodies = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))
    counts = bodies.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(BUCKETS)
    total = 0
    for r in counts:
        if r["gram"] < 0:
            total = r["n"]
        else:
            found[r["gram"]] = r["n"]
    return found, total


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict:
    """Learn languages from the rows of ``labelled`` that have a text and a language.

    Document frequencies come from all of them, the weights from at most about
    ``SAMPLE_PER_LANGUAGE`` of each language, a tenth of which only fits the
    temperature.
    """
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    found, total = document_frequencies(rows, text_col)
    idf = np.log((1 + total) / (1 + found)).astype(np.float32) + 1
    sample = shards(bounded_sample(rows, lang_col, SAMPLE_PER_LANGUAGE, id_col).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), (crc_mod(id_col, 10) == 3).alias("held")))
    langs = sorted(r[0] for r in sample.select("lang").distinct().collect())
    if not langs:
        return {"langs": [], "idf": idf, "weights": np.zeros((BUCKETS, 0), np.float32), "temperature": 1.0}
    place = {lang: i for i, lang in enumerate(langs)}

    def learn(state: State, table: pa.Table) -> State:
        texts = table.column("text").to_pylist()
        truth = np.eye(len(langs), dtype=np.float32)[[place[x] for x in table.column("lang").to_pylist()]]
        order = np.random.default_rng(len(texts)).permutation(len(texts))
        for start in range(0, len(order), BATCH):
            picked = order[start : start + BATCH]
            x = vectors([texts[i] for i in picked], idf)
            w = weights_of(state)
            grad = x.T @ (_softmax(x @ w) - truth[picked])
            root = np.sqrt(state["n"])
            state["n"] = state["n"] + grad**2
            state["z"] = state["z"] + grad - (np.sqrt(state["n"]) - root) / ALPHA * w
        return state

    start = {"z": np.zeros((BUCKETS, len(langs)), np.float32), "n": np.zeros((BUCKETS, len(langs)), np.float32)}
    weights = weights_of(train(sample.filter(~F.col("held")), start, learn, ROUNDS)).astype(np.float32)

    def losses(state: State, table: pa.Table) -> State:
        logits = vectors(table.column("text").to_pylist(), idf) @ weights
        truth = [place[x] for x in table.column("lang").to_pylist()]
        chance = [_softmax(logits / t)[np.arange(len(truth)), truth] for t in TEMPERATURES]
        return {"loss": -np.log(np.maximum(chance, 1e-12)).mean(1)}

    loss = train(sample.filter("held"), {"loss": np.zeros(len(TEMPERATURES))}, losses, 1)["loss"]
    temperature = float(TEMPERATURES[loss.argmin()]) if loss.any() else 1.0
    return {"langs": langs, "idf": idf, "weights": weights, "temperature": temperature}


def identify(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the language of every whole text; one row per input row.

    Returns ``id_col``, ``lang_pred`` and ``score``, the calibrated probability of
    that language. A text that is NULL or has no letter is ``und`` with score 0,
    as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part in slices(batches, "body", 1 << 19):
            bodies = part.column("body").to_pylist()
            known = [i for i, b in enumerate(bodies) if b is not None and m["langs"]]
            names, scores = np.full(len(bodies), UNDETERMINED, object), np.zeros(len(bodies))
            for start in range(0, len(known), 64):
                at = known[start : start + 64]
                chance = _softmax(vectors([bodies[i].decode("utf-8", "replace") for i in at], m["idf"]) @ m["weights"] / m["temperature"])
                names[at] = np.array(m["langs"], object)[chance.argmax(1)]
                scores[at] = chance.max(1)
            yield pa.record_batch([part.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    body = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col).cast("binary"))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
