"""Reading texts in Arrow batches: shared by the operators that work on bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII blanks, which is what bytes.split() cuts at.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
# Where each word becomes an object of its own, which takes about ten times its bytes, slices are smaller.
WORDS_SLICE_BYTES = 1 << 20

# Spark hands texts to Python in batches of at most this many bytes (a longer text alone), held on both sides.
BATCH_BYTES = 8 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty where it is NULL."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def with_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``body`` (bytes) only, so that no other column of ``docs`` is read or can clash.

    Lowers the session's limit for a batch to ``BATCH_BYTES`` where it is higher.
    """
    conf = docs.sparkSession.conf
    limit = conf.get(BATCH_CONF).removesuffix("b")
    if not limit.isdigit() or not 0 < int(limit) <= BATCH_BYTES:
        conf.set(BATCH_CONF, str(BATCH_BYTES))
    return docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("body"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "body", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + limit, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def lengths(array: pa.Array) -> np.ndarray:
    """Bytes in each value of a binary array without nulls."""
    return np.diff(offsets(array))


def offsets(array: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    raw = np.frombuffer(array.buffers()[1], kind)
    return raw[array.offset : array.offset + len(array) + 1].astype(np.int64)


def values(array: pa.Array) -> list[bytes]:
    return array.to_pylist()
