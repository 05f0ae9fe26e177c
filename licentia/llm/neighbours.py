"""Nearest vectors by learned partitions.

A sample of the vectors is joined to its nearest neighbours, and that graph is
cut into parts of equal size so that few neighbours are separated. A small
softmax classifier learns which part a vector belongs to. Every vector of the
table is filed under its likeliest part; a query visits its likeliest parts
and ranks their vectors by exact cosine.

How many parts a query visits is measured, not guessed: the smallest number
that finds ``recall`` of the true neighbours of sampled vectors. Where these
parts hold too few vectors, the query goes on to its next ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir


@dataclass(frozen=True)
class Router:
    weights: np.ndarray  # one column for each part, the last row is the bias
    visits: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each vector, likeliest first."""
        return np.argsort(-_with_bias(vectors) @ self.weights, axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_bias(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([_unit(vectors), np.ones(len(vectors))])


def balanced_parts(neighbours: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Cut a neighbour graph (row i: the neighbours of i) into equal parts with few links between them.

    Vertices move, those with most to gain first, to the part that holds most
    of their neighbours and still has room.
    """
    n, degree = neighbours.shape
    room = -(-n // parts)
    part = np.random.default_rng(seed).permutation(n) % parts
    for _ in range(rounds):
        held = np.zeros((n, parts))
        np.add.at(held, (np.repeat(np.arange(n), degree), part[neighbours.ravel()]), 1)
        np.add.at(held, (neighbours.ravel(), np.repeat(part, degree)), 1)
        wanted, free = np.argsort(-held, axis=1, kind="stable"), np.full(parts, room)
        for i in np.argsort(-held.max(1), kind="stable"):
            part[i] = next(p for p in wanted[i] if free[p])
            free[part[i]] -= 1
    return part


def train_router(sample: np.ndarray, parts: int = 16, recall: float = 0.97, k: int = 5, steps: int = 300) -> Router:
    """Partition the sample's neighbour graph and learn to route vectors to its parts."""
    parts = max(1, min(parts, len(sample) // 20))
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1 if sample.ndim == 2 else 1, 1)), 1)
    unit = _unit(sample)
    nearness = unit @ unit.T
    np.fill_diagonal(nearness, -2)
    near = np.argsort(-nearness, axis=1, kind="stable")[:, :10]
    part, x = balanced_parts(near, parts), _with_bias(sample)
    target, weights, speed = np.eye(parts)[part], np.zeros((x.shape[1], parts)), 0.0
    for _ in range(steps):
        p = np.exp(x @ weights)
        speed = 0.9 * speed - x.T @ (p / p.sum(1, keepdims=True) - target) / len(x)
        weights = weights + 2.0 * speed
    order = Router(weights, parts).parts(sample)
    rank = np.argsort(order, axis=1)  # how soon a query visits each part
    needed = rank[np.arange(len(x))[:, None], order[near[:, :k], 0]]
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(weights, int(np.searchsorted(found, recall)) + 1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of vectors that have a direction: not NULL or zero, all components finite."""
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: F.Column, k: int = 5, parts: int = 16, recall: float = 0.97,
            sample_rows: int = 4000, block_rows: int = 20_000, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query row, by cosine.

    ``queries`` picks the query rows by a condition on ``id_col``. All other
    rows are candidates, and so are other queries. Returns (query_id, rank,
    ``id_col``, score); equal scores rank the smaller id first. Vectors that
    are NULL, zero or not finite take no part, nor do rows with a NULL id; of
    rows with one id, each is a candidate, but none for its own id. All
    vectors have the same length; other columns are ignored.

    The router is trained on at most ``sample_rows`` vectors, chosen by a
    hash. Parts are searched in blocks of about ``block_rows`` vectors, so a
    part that holds a third of all vectors is searched by many tasks.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = usable(vectors, id_col, vector_col).where("id is not null")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    router = train_router(np.array(sample.tolist(), float), parts, recall, k)
    kind = vectors.schema["id"].dataType.simpleString()

    def route(held: np.ndarray | None = None):
        """Add each vector's likeliest part; with the number of vectors ``held`` by each part, all that a query visits."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = router.parts(np.array(batch.column(1).to_pylist(), float))
                    visits = np.ones(len(found), int)
                    if held is not None:  # rows with the query's own id are no candidates
                        others = np.cumsum(held[found], axis=1) - batch.column(2).to_numpy()[:, None]
                        visits = np.maximum(router.visits, (others < k).sum(axis=1) + 1)
                    parts = [row[:n] for row, n in zip(found.tolist(), visits)]
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(parts, pa.list_(pa.int32()))],
                                                     ["id", "vector", "parts"])
        return run

    schema = f"id {kind}, vector array<double>, parts array<int>"
    filed = vectors.mapInArrow(route(), schema).select("id", "vector", F.col("parts")[0].alias("part")).checkpoint()
    asked = vectors.withColumnRenamed("id", id_col).where(queries).withColumnRenamed(id_col, "id")
    asked = asked.join(asked.groupBy("id").agg(F.count(F.lit(1)).alias("own")), "id")
    held = np.zeros(router.weights.shape[1], int)
    for part, n in filed.groupBy("part").count().collect():
        held[part] = n
    asked = asked.mapInArrow(route(held), schema).select("id", "vector", F.explode("parts").alias("part"))

    def blocks(table: DataFrame) -> DataFrame:
        return table.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n"))

    sizes = F.broadcast(blocks(filed).withColumnRenamed("n", "rows")  # one row for each part
                        .join(blocks(asked).withColumnRenamed("n", "asks"), "part"))
    own = F.xxhash64("id")
    filed = filed.join(sizes, "part").select("id", "vector", "part", F.pmod(own, "rows").alias("row_block"),
                                             F.explode(F.sequence(F.lit(0), F.col("asks") - 1)).alias("ask_block"))
    asked = asked.join(sizes, "part").select("id", "vector", "part", F.pmod(own, "asks").alias("ask_block"),
                                             F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row_block"))
    group = ["part", F.col("row_block").cast("int"), F.col("ask_block").cast("int")]
    found = asked.groupBy(*group).cogroup(filed.groupBy(*group)).applyInPandas(
        lambda a, b: _search(a, b, k), f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` rows of one block for each query of one block."""
    out = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id", kind="stable")
        ids, x = rows["id"].to_numpy(), np.stack(rows["vector"])
        size = np.sqrt(np.einsum("ij,ij->i", x, x))
        for query, vector in zip(queries["id"], queries["vector"]):
            # einsum adds up every row alike, so equal vectors get equal scores
            score = np.einsum("ij,j->i", x, vector) / (size * np.sqrt(np.einsum("j,j->", vector, vector)))
            score[ids == query] = -np.inf
            best = np.flatnonzero(score >= np.partition(score, -min(k, len(score)))[-min(k, len(score))])
            best = best[np.argsort(-score[best], kind="stable")][:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": score[best]}))
    found = pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})
    return found[np.isfinite(found["score"].astype(float))]
