"""Exact k-means over integer vectors, computed on dictionaries of their parts.

Components become integers, so all sums and distances are exact and do not
depend on how the rows are spread. Vectors are cut into short blocks of dimensions, and a chunk of vectors
is stored once as dictionaries: the distinct values of each block, and for every vector the numbers
of its own. Short blocks of whole numbers repeat often, so a round computes the distance
of each distinct value to each centroid's block once per chunk and sums, for
every vector, the partial distances its numbers point to. Nothing is rounded or left out.

Rows stay in their tasks: between the rounds only sums per centroid travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir

CHUNK_VALUES = 1 << 22
BLOCK_DIMS = 2


def usable_vectors(vectors: DataFrame, dims: int, scale: int, vector_col: str = "embedding") -> F.Column:
    """Whether a vector has ``dims`` components, all of them numbers that leave room for exact distances.

    Components may be up to 2^30 / ``scale`` / sqrt(dims); beyond that, distances would not fit in 64 bits.
    """
    bound = 2.0 ** 30 / scale / dims ** 0.5
    fits = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) <= bound, F.lit(False)))
    return F.coalesce((F.size(vector_col) == dims) & fits, F.lit(False))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector of ``dims`` finite components to one of ``k`` centroids.

    Component x counts as floor(``scale`` * x). The first centroids are the
    vectors whose ids have the smallest SHA-256 together with the seed. Each
    round assigns all vectors to their nearest centroid (ties: the smaller number) and moves
    it to the floor of their mean; a centroid without vectors stays. Afterwards all are assigned once more.

    Returns ``id_col``, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all, NULL beyond 64 bits) and centroid_sha256 (of the components, joined by
    commas). Other vectors are left out (see ``usable_vectors``). Repeated rows count as often as they occur;
    rows without an id take part but never start a centroid. Fewer than ``k`` vectors make fewer
    clusters. Other columns are ignored. Centroids, ``k`` rows of ``dims`` numbers, pass through the driver.
    """
    checkpoint_dir(vectors.sparkSession)
    kept = vectors.where(usable_vectors(vectors, dims, scale, vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = kept.where(F.col("id").isNotNull()).orderBy(chosen, "vector").limit(k).collect()
    centroids = np.floor(scale * np.array([r["vector"] for r in starts], "float64").reshape(-1, dims)).astype("int64")
    id_type = kept.schema["id"].dataType.simpleString()
    if not len(centroids):
        return kept.limit(0).selectExpr(f"id as `{id_col}`", *[f"cast(null as {t}) as {c}" for c, t in _RESULT.items()])
    chunks = kept.mapInArrow(partial(_encode, dims=dims, scale=scale), f"ids array<{id_type}>, {_CHUNK}").checkpoint()
    for _ in range(rounds):
        centroids = _moved(chunks, centroids)
    sums = chunks.mapInArrow(partial(_sums, centroids=centroids), _SUMS).groupBy("cluster").agg(F.sum("inertia").alias("inertia"))
    inertia = {r["cluster"]: r["inertia"] for r in sums.collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = chunks.mapInArrow(partial(_assigned, centroids=centroids), f"id {id_type}, cluster int, distance long")
    per_cluster = F.array(*[_long(inertia.get(c, 0)) for c in range(len(centroids))])
    return found.select(F.col("id").alias(id_col), "cluster", "distance",
                        F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
                        _long(sum(inertia.values())).alias("inertia"),
                        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"))


_CHUNK = "dims int, words binary, sizes array<int>, codes binary"
_SUMS = "cluster int, dim int, total decimal(38,0), n long, inertia decimal(38,0)"
_RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}


def _long(number: int) -> F.Column:
    """A 64-bit number, NULL if it doesn't fit."""
    return F.lit(int(number) if number < 1 << 63 else None).cast("long")


def _chunks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.Table]:
    """Join small batches, so that dictionaries span up to about ``CHUNK_VALUES`` components."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows * dims >= CHUNK_VALUES:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def encode_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a block, and for every row the number of its own."""
    order = np.lexsort(values.T)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    codes = np.empty(len(values), "uint32")
    codes[order] = np.cumsum(new) - 1
    return ranked[new], codes


def _encode(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its ids, the blocks' distinct values one after the other, and every vector's numbers."""
    for chunk in _chunks(batches, dims):
        ids, vectors = chunk.column(0).combine_chunks(), chunk.column(1).combine_chunks()
        values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False)).astype("int64").reshape(-1, dims)
        blocks = [encode_block(values[:, d:d + BLOCK_DIMS]) for d in range(0, dims, BLOCK_DIMS)]
        yield pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([dims], pa.int32()),
            pa.array([b"".join(words.tobytes() for words, _ in blocks)]),
            pa.array([[len(words) for words, _ in blocks]], pa.list_(pa.int32())),
            pa.array([b"".join(codes.tobytes() for _, codes in blocks)])], ["ids", "dims", "words", "sizes", "codes"])


def _blocks(chunk: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first dimension, distinct values, every vector's number) of each block of a chunk."""
    words, codes = np.frombuffer(chunk["words"], "int64"), np.frombuffer(chunk["codes"], "uint32")
    codes = codes.reshape(len(chunk["sizes"]), -1)
    at = 0
    for i, size in enumerate(chunk["sizes"]):
        first = i * BLOCK_DIMS
        width = min(BLOCK_DIMS, chunk["dims"] - first)
        yield first, words[at:at + size * width].reshape(size, width), codes[i]
        at += size * width


def _nearest(chunk: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vector's nearest centroid and squared distance, as sums of the distances of its blocks."""
    total = 0
    for first, words, codes in _blocks(chunk):
        apart = words[:, None, :] - centroids[None, :, first:first + words.shape[1]]
        total = total + (apart * apart).sum(axis=2)[codes]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(nearest)), nearest]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, dict]]:
    """The ids and the encoded vectors of every chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield row.column(0).flatten(), {n: row.column(n)[0].as_py() for n in ("dims", "words", "sizes", "codes")}


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per chunk, cluster and dimension: the sum of the components, counted by distinct value; distances in dimension 0."""
    k, wide = len(centroids), pa.decimal128(38, 0)
    for _, chunk in _rows(batches):
        nearest, distance = _nearest(chunk, centroids)
        n = np.bincount(nearest, minlength=k)
        totals = np.zeros((k, chunk["dims"]), "int64")
        for first, words, codes in _blocks(chunk):
            uses = np.bincount(nearest * len(words) + codes, minlength=k * len(words)).reshape(k, -1)
            totals[:, first:first + words.shape[1]] = uses @ words
        inertia = [sum(distance[nearest == c].tolist()) if d == 0 else 0 for c in range(k) for d in range(chunk["dims"])]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(k, dtype="int32"), chunk["dims"])), pa.array(np.tile(np.arange(chunk["dims"], dtype="int32"), k)),
            pa.array(totals.ravel()).cast(wide), pa.array(np.repeat(n, chunk["dims"])), pa.array(inertia, wide)],
            ["cluster", "dim", "total", "n", "inertia"])


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round, each at the floor of its vectors' mean."""
    sums = chunks.mapInArrow(partial(_sums, centroids=centroids), _SUMS)
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        moved[r["cluster"], r["dim"]] = int(r["total"]) // r["n"]
    return moved


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, chunk in _rows(batches):
        nearest, distance = _nearest(chunk, centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype("int32")), pa.array(distance)], ["id", "cluster", "distance"])
