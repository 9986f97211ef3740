"""Byte-level BPE encoding by a walk over the trie of distinct words, and decoding.

The encoding of a word's prefix is known from its last token alone: drop that
token and the rest is the encoding of a shorter prefix. So each trie node
carries one state, the last token of the prefix it spells, and a child's state
follows from its ancestors' states. Words that share a prefix share the nodes,
and the work, of that prefix. Merges are never replayed on a word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotespark.llm.text import WORDS_SLICE_BYTES, slices, with_bytes

def split_pattern(letters: str, numbers: str, blanks: str) -> str:
    """The published split pattern of byte-level BPE vocabularies, for the given classes of characters."""
    other = f"[^{blanks}{letters}{numbers}]"
    return (f" ?[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{numbers}]+| ?{other}+"
            f"|[{blanks}]+(?![^{blanks}])|[{blanks}]+")


ANY_TEXT = regex.compile(split_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
# The same classes within Latin-1, where most texts stay; the plain engine is faster.
LATIN_TEXT = re.compile(split_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"))


def split_text(text: str) -> list[str]:
    """Cut a text into the words that are encoded on their own."""
    try:
        text.encode("latin-1")
        return LATIN_TEXT.findall(text)
    except UnicodeEncodeError:
        return ANY_TEXT.findall(text)


ID_TYPE = np.dtype("<u4")
# Entries a worker keeps at most before it starts afresh; only speed and memory depend on them.
MAX_WORDS = 400_000
MAX_PAIRS = 250_000

_LOADED: dict[str, "ByteBpe"] = {}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {i: bytes(letters[c] for c in word) for word, i in ids.items() if word not in special}
        self.token_bytes = [b""] * (max([*spelled, *special.values()]) + 1)
        for i, word in [*spelled.items(), *((i, word.encode()) for word, i in special.items())]:
            self.token_bytes[i] = word
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(merges)}
        # Tokens that merges can build; single bytes always are.
        self.token = {word: i for i, word in spelled.items() if i in self.parts or len(word) == 1}
        self.packed = [np.array([i], ID_TYPE).tobytes() for i in range(len(self.token_bytes))]
        self.special = {word: self.packed[i] for word, i in special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = dict(self.special)
        self.pairs: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one edge of a token while it is built, each with the rank of the merge that ends it."""
        pieces, until = [], float("inf")
        while True:
            pieces.append((token, until))
            if token not in self.parts:
                return pieces
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def stands(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens stay apart: no merge across their border comes before those inside them.

        Of merges of equal rank the leftmost goes first, so one inside the
        left token wins against the border and the border against the right.
        """
        ends = self._edge(right, 0)
        apart = not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1) for b, b_until in ends
        )
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = apart
        return apart

    def encode_words(self, words: Iterable[str]) -> None:
        """Encode distinct words: sorted, they are the trie of the words in depth-first order."""
        token, pairs, stands, packed = self.token, self.pairs, self.stands, self.packed
        lasts: list[int] = [-1]  # the state of each node on the path from the root
        starts: list[int] = [0]  # where that last token begins
        path = b""
        for text in sorted(words):
            word = text.encode()
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end
                while start:
                    start -= 1
                    last = token.get(word[start:end])
                    if last is not None:
                        before = lasts[start]
                        apart = pairs.get((before, last)) if start else True
                        if apart or apart is None and stands(before, last):
                            break
                lasts.append(last)
                starts.append(start)
            path, at, ids = word, len(word), []
            while at:
                ids.append(packed[lasts[at]])
                at = starts[at]
            self.words[text] = b"".join(reversed(ids))

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = []
        for text in texts:
            if self.special_split and any(s in text for s in self.special):
                pieces.append([w for part in self.special_split.split(text) for w in ([part] if part in self.special else split_text(part))])
            else:
                pieces.append(split_text(text))
        words = set().union(*pieces)
        new = words.difference(self.words)
        if len(self.words) + len(new) > MAX_WORDS:
            self.words = dict(self.special)
            new = words.difference(self.words)
        self.encode_words(new)
        return [b"".join(map(self.words.__getitem__, p)) for p in pieces]

    def decode_ids(self, ids: bytes) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, ID_TYPE).tolist())).decode("utf-8", "replace")


def load(definition: str) -> ByteBpe:
    """The vocabulary, built once in each worker process."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = ByteBpe(definition)
    return _LOADED[definition]


def _definition(docs: DataFrame, vocabulary: str | None):
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a byte-level BPE vocabulary file.

    Returns one row per input row: ``id_col`` and ``ids``, the token ids as
    little-endian unsigned 32-bit integers. A special token's string in a text
    becomes that token. NULL and empty texts have no ids. Only the vocabulary,
    of fixed size, is broadcast; no row is shuffled.
    """
    shared = _definition(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for part in slices(batches, limit=WORDS_SLICE_BYTES):
            texts = [b.decode("utf-8", "replace") for b in part.column("body").to_pylist()]
            yield pa.record_batch([part.column("id"), pa.array(bpe.encode_texts(texts), pa.binary())], ["id", "ids"])

    rows = with_bytes(docs, id_col, text_col)
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Add ``text``, the decoded ids, to ``id_col`` and ``ids``; NULL ids decode to the empty text."""
    shared = _definition(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for part in slices(batches, "ids"):
            texts = [bpe.decode_ids(b) for b in part.column("ids").to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce("ids", F.lit(b"")).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary, text string").withColumnRenamed("id", id_col)
