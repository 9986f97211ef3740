"""Judging documents line by line with a linear-chain conditional random field.

Every line gets simple measures (length, capitals, marks, repetition). A
two-state chain learned from rated documents labels the lines of a text as
content or boilerplate, the most likely sequence found by Viterbi decoding,
and a document is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.llm.text import slices, with_bytes
from quotespark.llm.training import State, bounded_texts, shards, train

# Rated documents to learn from, for each rating.
SAMPLE_PER_RATING = 3000
ROUNDS, EPOCHS, BATCH, RATE = 5, 3, 64, 0.1
MIN_WORDS = 50
LEAST_CONTENT = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
N_FEATURES = 10


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[list(characters)] = 1
    return table


BLANK = _bytes_in(b" \t\n\x0b\x0c\r")
SYMBOL = _bytes_in(b"#*$%&|<>")
MARK = _bytes_in(b"!\"#$%&'()*+/:<=>?@[\\]^_`{|}~")
CAPITAL = _bytes_in(bytes(range(65, 91)))
DIGIT = _bytes_in(bytes(range(48, 58)))
CHARACTER_IN_WORD = 1 - np.maximum(BLANK, _bytes_in(bytes(range(0x80, 0xC0))))


def _mix(*parts: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row of several integer columns."""
    key = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        key = (key ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, several = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    several[order] = np.append(same, False)
    return several | later, later


def measure(bodies: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts of each text, features of every line, and the number of lines of each text."""
    joined = b"\n".join(bodies) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    doc_start = np.concatenate([[0], np.cumsum([len(b) + 1 for b in bodies])])
    line_start = np.concatenate([[0], np.flatnonzero(data == 10)[:-1] + 1])
    doc_of_line = np.searchsorted(doc_start, line_start, "right") - 1
    n_docs, n_lines = len(bodies), len(line_start)
    per_line = lambda table: np.add.reduceat(table[data], line_start)

    blank = BLANK[data].astype(bool)
    word_start = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    words = np.fromiter(map(hash, joined.split()), np.int64, len(word_start))
    line_of_word = np.searchsorted(line_start, word_start, "right") - 1
    doc_of_word = doc_of_line[line_of_word]
    line_words = np.bincount(line_of_word, minlength=n_lines)

    lines = np.fromiter(map(hash, joined[:-1].split(b"\n")), np.int64, n_lines)
    repeated_line = _repeats(_mix(lines, doc_of_line))[1] & (line_words > 0)
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = np.flatnonzero(doc_of_word[2:] == doc_of_word[:-2])
        found = whole[_repeats(_mix(words[whole], words[whole + 1], words[whole + 2], doc_of_word[whole]))[0]]
        for i in range(3):
            covered[found + i] = True
    stutter = np.zeros(len(words), bool)
    stutter[1:] = words[1:] == words[:-1]

    symbols, characters = per_line(SYMBOL), per_line(CHARACTER_IN_WORD)
    per_doc = lambda values: np.bincount(doc_of_line, values, n_docs).astype(np.int64)
    counts = {
        "n_words": per_doc(line_words), "word_chars": per_doc(characters), "n_symbols": per_doc(symbols),
        "n_dup_lines": per_doc(repeated_line), "n_repeat_words": np.bincount(doc_of_word, covered, n_docs).astype(np.int64),
    }
    size = np.maximum(characters, 1)
    features = np.stack([
        np.ones(n_lines), line_words == 0, np.log1p(line_words), np.sqrt(per_line(MARK) / size), np.sqrt(per_line(CAPITAL) / size),
        np.sqrt(per_line(DIGIT) / size), repeated_line, np.bincount(line_of_word, stutter, n_lines) / np.maximum(line_words, 1),
        np.log1p(characters / np.maximum(line_words, 1)), np.sqrt(symbols / size),
    ], axis=1)
    return counts | {"line_words": line_words}, features, np.bincount(doc_of_line, minlength=n_docs)


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each position in a text, the rows of the lines at that position, longest texts first."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, falling = starts[order], -lengths[order]
    for at in range(int(lengths.max(initial=0))):
        yield starts[: np.searchsorted(falling, -at, "left")] + at


def decode(scores: np.ndarray, change: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest label of every line: Viterbi decoding of all texts at once, position by position."""
    steps = list(_steps(lengths))
    best, back = scores.copy(), np.zeros(scores.shape, np.int64)
    for rows in steps[1:]:
        paths = best[rows - 1][:, :, None] + change[None]
        back[rows] = paths.argmax(1)
        best[rows] += paths.max(1)
    labels = best.argmax(1)
    for rows in reversed(steps[1:]):
        labels[rows - 1] = back[rows, labels[rows]]
    return labels


def expected(scores: np.ndarray, change: np.ndarray, lengths: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label on every line and the expected number of each change of label, by the lines' weights (forward-backward sums)."""
    steps = list(_steps(lengths))
    ahead, after = scores.copy(), np.zeros(scores.shape)
    for rows in steps[1:]:
        ahead[rows] += np.logaddexp.reduce(ahead[rows - 1][:, :, None] + change[None], axis=1)
    changes = np.zeros((2, 2))
    for rows in reversed(steps[1:]):
        later = (scores[rows] + after[rows])[:, None, :] + change[None]
        after[rows - 1] = np.logaddexp.reduce(later, axis=2)
        pair = ahead[rows - 1][:, :, None] + later
        pair = np.exp(pair - pair.max((1, 2), keepdims=True))
        changes += (pair / pair.sum((1, 2), keepdims=True) * weight[rows, None, None]).sum(0)
    both = ahead + after
    chance = np.exp(both - both.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True), changes


def learn(state: State, rows: pa.Table) -> State:
    """Gradient steps on one shard. A line counts as content if its document is rated good and the line repeats no other."""
    bodies, good, counts_for = rows.column("body").to_pylist(), rows.column("good").to_numpy(), rows.column("weight").to_numpy()
    random = np.random.default_rng(len(bodies))
    for _ in range(EPOCHS):
        order = random.permutation(len(bodies))
        for start in range(0, len(order), BATCH):
            picked = order[start : start + BATCH]
            _, features, lengths = measure([bodies[i] for i in picked])
            truth = (np.repeat(good[picked], lengths) * (features[:, 6] == 0)).astype(int)
            weight = np.repeat(counts_for[picked], lengths)
            chance, changes = expected(features @ state["weights"], state["change"], lengths, weight)
            inner = np.ones(len(truth), bool)
            inner[np.cumsum(lengths) - lengths] = False
            at = np.flatnonzero(inner)
            np.add.at(changes, (truth[at - 1], truth[at]), -weight[at])
            steps = {"weights": features.T @ (weight[:, None] * (chance - np.eye(2)[truth])) / len(truth), "change": changes / len(truth)}
            for k, step in steps.items():
                state[f"{k}_speed"] = state[f"{k}_speed"] + step**2
                state[k] = state[k] - RATE * step / np.sqrt(state[f"{k}_speed"])
    return state


def fit(rated: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: DataFrame | None = None) -> State:
    """Learn from ``rated`` documents (``good`` 0 or 1; NULL is left out), at most about ``SAMPLE_PER_RATING`` of each rating, weighted to their shares.

    ``texts`` holds the texts where ``rated`` has only ids.
    """
    sample = bounded_texts(rated.filter(F.col("good").isNotNull()), "good", SAMPLE_PER_RATING, id_col, text_col, texts)
    shapes = {"weights": (N_FEATURES, 2), "change": (2, 2)}
    start = {k: np.zeros(s) for k, s in shapes.items()} | {f"{k}_speed": np.full(s, 1e-4) for k, s in shapes.items()}
    # Without any rated document every line is content.
    start["weights"][0, 1] = 0.01
    return train(shards(sample), start, learn, ROUNDS)


def judge(docs: DataFrame, model: State, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words, symbols and repetition in every whole text and decide whether to keep it; one row per input row.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in
    repeated three-word windows), ``content_share`` (words in lines labelled as
    content) and ``kept``. NULL and empty texts have no words and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, change = shared.value["weights"], shared.value["change"]
        for part in slices(batches):
            counts, features, lengths = measure(part.column("body").to_pylist())
            content = decode(features @ weights, change, lengths) * counts["line_words"]
            content = np.bincount(np.repeat(np.arange(len(lengths)), lengths), content, len(lengths))
            share = content / np.maximum(counts["n_words"], 1)
            yield pa.record_batch([part.column("id"), *(pa.array(counts[c]) for c in COUNTS), pa.array(share)], ["id", *COUNTS, "content_share"])

    rows = with_bytes(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, content_share double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        rows.mapInArrow(run, schema).withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= LEAST_CONTENT)).withColumnRenamed("id", id_col)
    )
