"""Training small models on Spark: shards learn from shared weights, the driver averages them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotespark.llm.text import text_bytes
from quotespark.session import shared_dir

State = dict[str, np.ndarray]
SHARDS = 6


def crc_mod(id_col: str, n: int) -> Column:
    """``crc32`` of the id written as text, modulo ``n``: a split that never depends on row order."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(n))


def bounded_sample(rows: DataFrame, strata: str, per_stratum: int, id_col: str) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``strata``, chosen by a hash of the id.

    A value with fewer rows keeps them all. The sample does not grow with the
    table; one count per value passes the driver. ``weight`` is how many rows of
    the table each one stands for, divided by its mean: weighted by it, the
    sample has the table's shares.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(strata).count().collect() if r[0] is not None}
    mean = sum(counts.values()) / max(1, sum(min(n, per_stratum) for n in counts.values()))
    share, weight = F.lit(0.0), F.lit(0.0)
    for value, n in sorted(counts.items(), reverse=True):
        share = F.when(F.col(strata) == F.lit(value), F.lit(per_stratum / n)).otherwise(share)
        weight = F.when(F.col(strata) == F.lit(value), F.lit(max(1.0, n / per_stratum) / mean)).otherwise(weight)
    sample = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < share * 1_000_000)
    return sample.withColumn("weight", weight)


def bounded_texts(rated: DataFrame, strata: str, per_stratum: int, id_col: str, text_col: str, texts: DataFrame | None) -> DataFrame:
    """``body``, ``strata`` and ``weight`` of a bounded sample of ``rated`` rows.

    Where ``rated`` holds no texts itself, those of the sampled ids come from ``texts``. The
    sample is small whatever the tables' size, so it is broadcast and no text is shuffled.
    """
    sample = bounded_sample(rated, strata, per_stratum, id_col)
    if texts is not None:
        chosen = sample.select(F.col(id_col).alias("id"), strata, "weight")
        sample = texts.select(F.col(id_col).alias("id"), text_col).join(F.broadcast(chosen), "id")
    return sample.select(text_bytes(text_col).alias("body"), F.col(strata).cast("int").alias(strata), "weight")


def shards(sample: DataFrame, *by: str, n: int = SHARDS) -> DataFrame:
    """The training rows in a fixed number of partitions (rows equal in ``by`` together), kept in the shared folder so that no round computes them again."""
    shared_dir(sample.sparkSession)
    return sample.repartition(n, *by).checkpoint()


def work_on_shards(rows: DataFrame, state: State, work: Callable[[State, pa.Table], State]) -> list[tuple[State, int]]:
    """Run ``work`` on every shard that has rows; its results with the shard's number of rows.

    A lost executor only repeats its own shard. The driver holds one result
    per shard, and results have a fixed size.
    """
    shared = rows.sparkSession.sparkContext.broadcast(pickle.dumps(state))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            done = pickle.dumps(work(pickle.loads(shared.value), table))
            yield pa.record_batch([pa.array([done], pa.binary()), pa.array([len(table)])], ["state", "n"])

    done = [(pickle.loads(r["state"]), r["n"]) for r in rows.mapInArrow(run, "state binary, n long").collect()]
    shared.destroy()
    return done


def train(rows: DataFrame, state: State, learn: Callable[[State, pa.Table], State], rounds: int) -> State:
    """Let every shard learn from the same state and average what they learned by rows, ``rounds`` times."""
    for _ in range(rounds):
        learned = work_on_shards(rows, state, learn)
        if not learned:
            return state
        total = sum(n for _, n in learned)
        state = {k: sum(s[k] * (n / total) for s, n in learned) for k in state}
    return state
