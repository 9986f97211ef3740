"""Nearest-neighbour search by inner product over learned partitions.

A sample of the vectors is linked into a neighbour graph, the graph is cut
into parts of equal size that keep neighbours together, and a small softmax
classifier learns in which parts the neighbours of a vector lie. It then
places every vector in its likeliest part and sends every query to as many
likely parts as it takes, where candidates are ranked by their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotespark.llm.training import State, shards, train, work_on_shards
from quotespark.session import shared_dir

# Vectors the partitions are learned from, at most (about).
SAMPLE = 16_384
GRAPH_DEGREE = 16
# Parts are as many as give each about this many vectors, but no more than the sample can tell apart.
PART_ROWS = 2048
MAX_PARTS = 256
# A query visits its likeliest parts until their chances add up to this.
COVERED = 0.97
# Vectors that meet in one row of the join.
BLOCK_ROWS = 2048
# Rows of results that a task holds before it passes some on.
HELD_ROWS = 1_000_000
ROUNDS, EPOCHS, BATCH, RATE = 4, 5, 128, 0.3
POWER_STEPS = 30


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def halve(nodes: np.ndarray, links: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Split a graph's nodes into two equal halves with few links between them.

    Repeated averaging over neighbours leaves a value that changes slowly
    along the graph; the halves lie on either side of its median.
    """
    place = np.full(links.max(initial=0) + 1, -1)
    place[nodes] = np.arange(len(nodes))
    a, b = place[links[:, 0]], place[links[:, 1]]
    inside = (a >= 0) & (b >= 0)
    a, b = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
    degree = np.bincount(a, minlength=len(nodes)) + 1.0
    x = random.standard_normal(len(nodes))
    for _ in range(POWER_STEPS):
        x = (x + np.bincount(a, x[b], len(nodes))) / degree
        x -= (x * degree).sum() / degree.sum()
        x /= np.linalg.norm(x) + 1e-12
    order = np.argsort(x, kind="stable")
    return nodes[order[: len(nodes) // 2]], nodes[order[len(nodes) // 2 :]]


def cut_graph(n: int, links: np.ndarray, parts: int) -> np.ndarray:
    """Balanced parts (a power of two) of a graph of ``n`` nodes, by repeated halving."""
    random, groups = np.random.default_rng(1), [np.arange(n)]
    links = np.concatenate([links, np.stack([np.arange(n)] * 2, 1)])
    while len(groups) < parts:
        groups = [half for g in groups for half in halve(g, links, random)]
    part = np.zeros(n, np.int64)
    for i, group in enumerate(groups):
        part[group] = i
    return part


def chances(model: State, vectors: np.ndarray) -> np.ndarray:
    """The chance of each part to hold the neighbours of each vector."""
    logits = unit(vectors) @ model["weights"] + model["bias"]
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def learn(state: State, rows: pa.Table) -> State:
    vectors = np.stack(rows.column("vector").to_numpy()).astype(np.float64)
    truth = np.stack(rows.column("near").to_numpy())
    random = np.random.default_rng(len(vectors))
    for _ in range(EPOCHS):
        order = random.permutation(len(vectors))
        for start in range(0, len(order), BATCH):
            picked = order[start : start + BATCH]
            error = (chances(state, vectors[picked]) - truth[picked]) / len(picked)
            for k, step in (("weights", unit(vectors[picked]).T @ error), ("bias", error.sum(0))):
                state[f"{k}_speed"] = state[f"{k}_speed"] + step**2
                state[k] = state[k] - RATE * step / np.sqrt(state[f"{k}_speed"])
    return state


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared: no NULL, no non-finite component, not all zero."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))).select(F.col(id_col).alias("id"), v.alias("vector"))


def fit(rows: DataFrame, n: int) -> State:
    """Learn parts and their classifier from about ``SAMPLE`` of the ``n`` usable ``rows``."""
    share = F.lit(min(1.0, SAMPLE / max(n, 1)) * 1_000_000)
    sample = shards(rows.filter(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) < share))
    taken = sample.orderBy("id").collect()
    vectors = np.array([r["vector"] for r in taken])
    parts = min(MAX_PARTS, 1 << max(0, round(np.log2(max(n, 1) / PART_ROWS))))
    if parts == 1:
        return {"weights": np.zeros((vectors.shape[1] if n else 1, 1)), "bias": np.zeros(1)}

    def nearest(state: State, table: pa.Table) -> State:
        """The neighbours in the sample of one shard's vectors."""
        own = np.stack(table.column("vector").to_numpy())
        near = [np.argpartition(-(own[i : i + 512] @ state["vectors"].T), GRAPH_DEGREE, axis=1)[:, : GRAPH_DEGREE + 1] for i in range(0, len(own), 512)]
        return {"id": table.column("id").to_numpy(), "near": np.concatenate(near)}

    found = [s for s, _ in work_on_shards(sample, {"vectors": vectors}, nearest)]
    ids = np.array([r["id"] for r in taken])
    node = np.searchsorted(ids, np.concatenate([s["id"] for s in found]))
    near = np.zeros((len(ids), GRAPH_DEGREE + 1), np.int64)
    near[node] = np.concatenate([s["near"] for s in found])
    part = cut_graph(len(ids), np.stack([np.repeat(np.arange(len(ids)), near.shape[1]), near.ravel()], 1), parts)
    truth = np.stack([(part[near] == p).mean(1) for p in range(parts)], 1)
    spark = rows.sparkSession
    labelled = spark.createDataFrame(
        pa.table({"vector": pa.array(list(vectors)), "near": pa.array(list(truth))})
    )
    sizes = {"weights": (vectors.shape[1], parts), "bias": (parts,)}
    start = {k: np.zeros(s) for k, s in sizes.items()} | {f"{k}_speed": np.full(s, 1e-6) for k, s in sizes.items()}
    state = train(shards(labelled), start, learn, ROUNDS)
    return {"weights": state["weights"], "bias": state["bias"]}


def search(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, itself (the same id) left out.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the inner product
    in double precision; equal scores go by the smaller id. A query gets fewer
    than ``k`` rows only if there are fewer candidates. Vectors that are NULL, all
    zero or hold a NULL or non-finite component take no part, neither as query
    nor as candidate; nor do those of another length than most vectors have. A
    repeated id counts as often as it stands in the table.
    """
    context = vectors.sparkSession.sparkContext
    shared_dir(vectors.sparkSession)
    rows = usable(vectors, id_col, vector_col)
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first() or {"length": 0, "count": 0}
    of_usual_length = F.size("vector") == usual["length"]
    rows = rows.filter(of_usual_length)
    model = fit(rows, usual["count"])
    shared = context.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = chances(shared.value, np.stack(batch.column("vector").to_numpy(zero_copy_only=False))).argmax(1)
                yield pa.record_batch([pa.array(part), *batch.columns], ["part", "id", "vector"])

    id_type = rows.schema["id"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"part long, id {id_type}, vector array<double>").checkpoint()
    size = np.zeros(len(model["bias"]), np.int64)
    for r in placed.groupBy("part").count().collect():
        size[r["part"]] = r["count"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            chance = chances(shared.value, np.stack(batch.column("vector").to_numpy(zero_copy_only=False)))
            order = np.argsort(-chance, axis=1, kind="stable")
            before = lambda values: np.cumsum(values, axis=1) - values
            # On until the chances suffice and the parts hold k candidates besides the query.
            visited = (before(np.take_along_axis(chance, order, 1)) < COVERED) | (before(size[order]) <= k)
            row, at = np.nonzero(visited)
            yield pa.record_batch([pa.array(order[row, at]), *(c.take(pa.array(row)) for c in batch.columns)], ["part", "id", "vector"])

    def blocks(frame: DataFrame, prefix: str, sizes: np.ndarray) -> DataFrame:
        """Up to about ``BLOCK_ROWS`` vectors of a part in one row, however large the part is."""
        slots = F.element_at(F.array(*[F.lit(int(-(-s // BLOCK_ROWS)) or 1) for s in sizes]), (F.col("part") + 1).cast("int"))
        slot = F.pmod(F.xxhash64("id"), slots)
        grouped = frame.groupBy("part", slot.alias("slot")).agg(F.collect_list(F.struct("id", "vector")).alias("held"))
        return grouped.select("part", F.col("held.id").alias(f"{prefix}_ids"), F.col("held.vector").alias(f"{prefix}_vectors"))

    routed = usable(queries, id_col, vector_col).filter(of_usual_length).mapInArrow(route, f"part long, id {id_type}, vector array<double>")
    pairs = blocks(placed, "own", size).join(blocks(routed, "query", size), "part")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's ``k`` best of all blocks that this task meets, passed on early only where memory would not hold them."""
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                ids, query_ids = (batch.column(c)[i].values.to_numpy() for c in ("own_ids", "query_ids"))
                own, query = (np.stack(batch.column(c)[i].values.to_numpy(zero_copy_only=False)) for c in ("own_vectors", "query_vectors"))
                for at in range(0, len(query), 256):
                    held.append(best(ids, own, query_ids[at : at + 256], query[at : at + 256]))
                    size += len(held[-1][0])
                    if size > HELD_ROWS:
                        held = [foremost(*map(np.concatenate, zip(*held)))]
                        size = len(held[0][0])
                        if size > HELD_ROWS // 2:
                            yield pa.record_batch([*map(pa.array, held[0])], ["query_id", "id", "score"])
                            held, size = [], 0
        if held:
            yield pa.record_batch([*map(pa.array, foremost(*map(np.concatenate, zip(*held))))], ["query_id", "id", "score"])

    def foremost(query_id: np.ndarray, ids: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query; equal scores go by the smaller id."""
        order = np.lexsort((ids, -score, query_id))
        query_id = query_id[order]
        keep = np.arange(len(order)) - np.searchsorted(query_id, query_id) < k
        return query_id[keep], ids[order[keep]], score[order[keep]]

    def best(ids: np.ndarray, own: np.ndarray, query_ids: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rough = query @ own.T
        rough[query_ids[:, None] == ids[None, :]] = -np.inf
        depth = min(k, len(ids))
        bar = np.partition(rough, len(ids) - depth, axis=1)[:, len(ids) - depth]
        # Sums may differ in their last bits by position; all within that reach are scored again, alike.
        slack = 1e-12 * np.linalg.norm(query, axis=1) * np.linalg.norm(own, axis=1).max()
        row, col = np.nonzero((rough >= (bar - slack)[:, None]) & (rough > -np.inf))
        return foremost(query_ids[row], ids[col], (query[row] * own[col]).sum(1))

    found = pairs.mapInArrow(rank, f"query_id {id_type}, id {id_type}, score double")
    place_in_query = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        found.withColumn("rank", place_in_query).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
