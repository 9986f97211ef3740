"""Packing tokenised documents into sequences of a fixed length, by bin completion.

Documents of equal length are interchangeable, so the search works on counts by
length, at most one per token of the sequence length, whatever the number of
documents. Around the longest document left, it lists fillings that no other
filling dominates, fullest first, and uses one for as many sequences as the counts
allow. A branch ends when it wastes more tokens than the best packing known allows;
best-fit decreasing gives the first one. The fillings then turn into places: the
documents of each length are numbered, and every filling takes a range of numbers.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotespark.llm.text import offsets, slices, with_bytes
from quotespark.session import shared_dir

# How vocabularies with word ends publish their split of lower-cased text, and the same within Latin-1.
PIECES = "'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{blanks}{letters}{numbers}]+"
LATIN = re.compile("[\0-\xff]*")
LATIN_PIECES = re.compile(PIECES.format(blanks="\t-\r \x85\xa0", letters="a-zªµºß-öø-ÿ", numbers="0-9²³¹¼-¾"))
# The letters that the merges know bytes by: a printable byte is itself, the others follow from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
END = np.array([1], "<u4").tobytes()
# What a worker keeps of encoded words before it starts afresh; only speed depends on it.
KEPT_WORDS, KEPT_BYTES = 800_000, 64 << 20
# Steps of the search after which the best packing so far stands, and fillings listed at each.
MAX_STEPS, MAX_FILLINGS = 60_000, 12

Filling = list[tuple[int, int]]  # lengths, longest first, and how many documents of each
Packing = list[tuple[Filling, int]]  # fillings and the number of sequences that use each

_LOADED: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts by a vocabulary in which no token spans an ASCII blank, so that distinct words are encoded once.

    Words of Latin-1 letters are cut here as the vocabulary file says, and distinct
    pieces go straight to its merges. All others take the library's whole way.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        cutters = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.cuts_known = cutters[0].get("pattern") == {"Regex": PIECES.format(blanks=r"\s", letters=r"\p{L}", numbers=r"\p{N}")}
        self.merge = self.library.model.tokenize
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        self.size = 0

    def _whole_way(self, words: list[str]) -> None:
        found = self.library.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, owner = np.array(found.ids, "<u4").tobytes(), np.array(found.word_ids, np.int64)
        ends = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        self.words.update(zip(words, (ids[a:b] for a, b in zip(ends, ends[1:]))))

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self.pieces[piece] = array("I", [t.id for t in self.merge(spelled)]).tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        joined = " ".join(words)
        self.size += len(joined)
        if not self.cuts_known or any(s in joined for s in self.special):
            self._whole_way(words)
            return
        if not LATIN.fullmatch(joined):
            latin = [LATIN.fullmatch(w) is not None for w in words]
            self._whole_way([w for w, plain in zip(words, latin) if not plain])
            words = [w for w, plain in zip(words, latin) if plain]
        known, learn = self.pieces.get, self._piece
        for word in words:
            self.words[word] = b"".join([known(p) or learn(p) for p in LATIN_PIECES.findall(word.lower())])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > KEPT_WORDS or self.size > KEPT_BYTES:
            self.words, self.pieces, self.size = {"": b""}, {}, 0
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        held = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in held if w not in self.words])
        found = [self.words[w] for w in held]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.array([len(f) // 4 for f in found], np.int64)
        # Put the ids of every word in the place of its number.
        word = coded.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        shift = (np.cumsum(sizes) - sizes)[word] - (ends - sizes[word])
        data = ids[np.arange(len(ids) and ends[-1]) + np.repeat(shift, sizes[word])].tobytes() if len(word) else b""
        cuts = np.concatenate([[0], ends])[offsets(split) - offsets(split)[0]] * 4
        return [data[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(docs: DataFrame, capacity: int = 4096, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with token 1 and cut those longer than ``capacity``.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids``, little-endian unsigned 32-bit integers.
    All pieces but a document's last have ``capacity`` tokens. NULL and empty texts
    are one piece with the end token alone.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    # Bytes that are no UTF-8 become U+FFFD.
    rows = with_bytes(docs, id_col, text_col).select("id", F.make_valid_utf8(F.col("body").cast("string")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _LOADED:
            _LOADED.clear()
            _LOADED[shared.value] = WordEncoder(shared.value)
        for part in slices(batches, "text"):
            texts = [ids + END for ids in _LOADED[shared.value].encode(part.column("text"))]
            row, start, pieces = [], [], []
            for i, ids in enumerate(texts):
                for at in range(0, len(ids), 4 * capacity):
                    row.append(i)
                    start.append(at // 4)
                    pieces.append(ids[at : at + 4 * capacity])
            starts = np.array(start, np.int64)
            lengths = np.array([len(p) // 4 for p in pieces], np.int32)
            columns = [part.column("id").take(pa.array(row)), pa.array((starts // capacity).astype(np.int32)), pa.array(starts), pa.array(lengths), pa.array(pieces, pa.binary())]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length int, ids binary").withColumnRenamed("id", id_col)


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below. ``counts[n]`` documents have length ``n``; the last is a full sequence."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    best = -(-int(total[-1]) // capacity)
    # Documents over half a sequence never share one; those under ``small`` are left out, so the longest stay alone.
    for small in range(1, half + 1):
        alone = number[capacity] - number[capacity - small]
        large, size = number[capacity - small] - number[half], total[capacity - small] - total[half]
        rest = total[half] - total[small - 1] - (large * capacity - size)
        best = max(best, int(alone + large + max(0, -(-rest // capacity))))
    return best


def best_fit(counts: np.ndarray) -> Packing:
    """Best-fit decreasing: each document, longest first, goes where the least room is left that holds it."""
    capacity = len(counts) - 1
    room: dict[int, list[tuple[tuple, int]]] = {}  # sequences by the room left, as linked fillings
    spaces = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            fits = np.flatnonzero(spaces[length:])
            space = length + int(fits[0]) if len(fits) else capacity
            filling, times = room[space].pop() if len(fits) else ((), left)
            each = min(space // length, left)
            used = min(times, left // each)
            if used < times and len(fits):
                room[space].append((filling, times - used))
            if space in room and not room[space]:
                spaces[space] = False
            after = space - each * length
            room.setdefault(after, []).append((((length, each), filling), used))
            spaces[after] = after > 0
            left -= used * each
    packing = []
    for filling, times in (f for some in room.values() for f in some):
        parts = []
        while filling:
            parts.append(filling[0])
            filling = filling[1]
        packing.append((parts[::-1], times))
    return packing


def fillings(counts: np.ndarray, fitting: np.ndarray, space: int, waste: int) -> list[tuple[int, Filling]]:
    """Ways to fill ``space`` that waste at most ``waste`` tokens and that no other dominates, each with its waste, the fullest first.

    ``fitting[n]`` is the longest length left of at most ``n``. One document that
    fits exactly dominates all other fillings: whatever they use is as useful later.
    """
    if fitting[space] == space:
        return [(0, [(space, 1)] if space else [])]
    found: list[tuple[int, Filling]] = []
    steps = 0

    def fill(rest: int, longest: int, filling: Filling) -> None:
        nonlocal steps
        steps += 1
        length = int(fitting[min(rest, longest)])
        if not length:
            if rest <= waste:
                found.append((rest, filling))
            return
        tried = 0
        while length and len(found) < MAX_FILLINGS and steps < 20 * MAX_FILLINGS and tried < 4:
            most = min(rest // length, int(counts[length]))
            fill(rest - most * length, length - 1, [*filling, (length, most)])
            if found and found[-1][0] == 0:
                return
            length = int(fitting[length - 1])
            tried += 1

    fill(space, space, [])
    return sorted(found, key=lambda f: (f[0], len(f[1])))


def complete_bins(counts: np.ndarray) -> Packing:
    """Pack all documents into few sequences; ``counts[n]`` have length ``n``, of which the greatest is a sequence's.

    Stops at a packing that is proven to be smallest, or at the best one found in ``MAX_STEPS``.
    """
    capacity = len(counts) - 1
    best = best_fit(counts)
    bound, used = least_sequences(counts), sum(times for _, times in best)
    total = int((counts * np.arange(capacity + 1)).sum())
    left, steps = counts.copy(), 0
    # Each entry: the filling taken, how often, the waste before it, and the fillings not tried yet.
    path: list[tuple[Filling, int, int, list]] = []
    wasted, choices = 0, None
    while used > bound and steps < MAX_STEPS:
        steps += 1
        if choices is None:
            held = np.flatnonzero(left)
            if not len(held):
                best = [(filling, times) for filling, times, _, _ in path]
                used = sum(times for _, times in best)
                choices = []
                continue
            longest = int(held[-1])
            left[longest] -= 1
            fitting = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
            allowed = (used - 1) * capacity - total - wasted
            choices = [(waste, merged(longest, rest)) for waste, rest in fillings(left, fitting, capacity - longest, allowed)][::-1]
            left[longest] += 1
        if choices:
            waste, filling = choices.pop()
            times = min(int(left[length]) // each for length, each in filling)
            if waste:
                times = min(times, max(1, ((used - 1) * capacity - total - wasted) // waste))
            for length, each in filling:
                left[length] -= times * each
            path.append((filling, times, wasted, choices))
            wasted, choices = wasted + waste * times, None
        elif path:
            filling, times, wasted, choices = path.pop()
            for length, each in filling:
                left[length] += times * each
        else:
            break
    return best


def merged(longest: int, rest: Filling) -> Filling:
    """A filling together with the document it completes."""
    if rest and rest[0][0] == longest:
        return [(longest, rest[0][1] + 1), *rest[1:]]
    return [(longest, 1), *rest]


def places(packing: Packing, capacity: int) -> dict[str, np.ndarray]:
    """Ranges of numbered documents: from document ``first`` of ``length`` on, ``each`` go to one sequence after another from ``sequence`` on, at ``offset``."""
    rows, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for filling, times in packing:
        offset = 0
        for length, each in filling:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "first", "each", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every row a place in a sequence of ``capacity`` tokens, using as few sequences as the search finds.

    Rows have a ``length`` from 1 to ``capacity``. Returns them with ``sequence_id`` and
    ``offset``; the rows of a sequence lie one after the other from 0 on. A row's other
    columns travel with it, so drop large ones that are not needed. Only counts by length
    pass the driver. Documents of one length are numbered within the partitions they
    come from, so one that a third of all have is no single group.
    """
    shared_dir(pieces.sparkSession)
    names = pieces.columns
    rows = pieces.select(F.struct(*names).alias("row"), F.col("length").cast("long").alias("length")).checkpoint()
    rows = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    found = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    found = found.select("length", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in found.groupBy("length").agg(F.sum("n")).collect():
        if not 0 < length <= capacity:
            raise ValueError(f"A row of length {length} does not fit into {capacity} tokens.")
        counts[length] = n
    shared = pieces.sparkSession.sparkContext.broadcast(places(complete_bins(counts), capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        key = (p["length"] << 48) + p["first"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            place = np.searchsorted(key, (length << 48) + number, "right") - 1
            nth = number - p["first"][place]
            sequence = p["sequence"][place] + nth // p["each"][place]
            offset = p["offset"][place] + nth % p["each"][place] * length
            yield pa.record_batch([batch.column("row"), pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"])

    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("at")) - 1
    numbered = rows.withColumn("nth", nth).join(found, ["length", "part"]).select("row", "length", (F.col("before") + F.col("nth")).alias("number"))
    kind = numbered.schema["row"].dataType.simpleString()
    placed = numbered.mapInArrow(run, f"row {kind}, sequence_id long, offset long")
    kept = [n for n in names if n not in ("sequence_id", "offset")]
    return placed.select(*(F.col("row")[n].alias(n) for n in kept), "sequence_id", "offset")
