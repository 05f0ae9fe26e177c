"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: each is the majority, over the
document's word shingles, of that bit of the shingle's hash. Documents whose
fingerprints differ in few bits are linked, and links are transitive.

Finding the close fingerprints takes two steps. Fingerprints are cut into
``max_distance + 2`` blocks of bits; two that differ in at most
``max_distance`` bits agree in two whole blocks or more, so comparing the
fingerprints that agree in some pair of blocks misses nothing. Inside such a
group the comparison is bit-sliced: plane ``b`` holds bit ``b`` of every
fingerprint as one long integer, so a shift and an exclusive-or compare
thousands of pairs at once, and bitwise carry-save counters add up their
distances. A block of pairs is given up as soon as all of them are too far.

Equal fingerprints are merged before any comparison, and a group leaves only
the links that connect it (at most one per member), never all its pairs.
Groups above ``block_rows`` members are compared in tiles of that size, on as
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.operators.components import link_components

BITS = 64
_HASHES_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Fingerprint of one text; a text without words (or NULL) has fingerprint 0.

    Words are separated by ASCII white space, A-Z are lower-cased. A text with
    fewer words than a shingle has one shingle: all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = (ends - lengths)[:shingles], ends[-shingles:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, shingles, _HASHES_AT_ONCE):
        spans = zip(starts[i:i + _HASHES_AT_ONCE].tolist(), ends[i:i + _HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) for every row; ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, fp long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text", block_rows: int = 16384) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per row of ``docs``: (``id_col``, fp, component_id), where
    ``component_id`` is the smallest id of its group (its own, if nothing is
    close). NULL and empty texts have fingerprint 0 and link like any other;
    repeated rows share a group; other columns are ignored.
    """
    prints = fingerprints(docs, shingle_words, seed, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = link_components(close_links(distinct.select("fp"), max_distance, block_rows))
    placed = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("component", "fp"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def close_links(prints: DataFrame, max_distance: int, block_rows: int = 16384) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` of each other."""
    cuts = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("part", "key"))
    sizes = keyed.groupBy("part", "key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("fp"), tiles).cast("int")
    tiled = keyed.join(sizes, ["part", "key"]).select(
        "fp", "part", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    group = ["part", "key", "low", "high"]
    tiled = tiled.select("fp", "part", "key", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"))
    return (tiled.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long").distinct())


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each whole group; rows arrive sorted by group."""
    rest = np.empty((0, 5), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)])
        starts = _starts(rows)
        whole, rest = rows[:starts[-1]], rows[starts[-1]:]
        if len(whole):
            yield _compared(whole, radius)
    if len(rest):
        yield _compared(rest, radius)


def _starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, (rows[1:, 1:] != rows[:-1, 1:]).any(1)])


def _compared(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    starts = _starts(rows)
    sizes = np.diff(np.r_[starts, len(rows)])
    order = np.argsort(-sizes, kind="stable")  # at any lag, the groups that still have pairs come first
    sizes = sizes[order]
    prints = rows[np.concatenate([np.arange(s, s + n) for s, n in zip(starts[order], sizes)]), 0]
    root = connected(prints.view(np.uint64), sizes, radius)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])


def connected(prints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For consecutive groups of the given sizes, each row's first row within its linked part."""
    place = np.concatenate([np.arange(n) for n in sizes])
    size = np.repeat(sizes, sizes)
    planes = [_as_int((prints >> np.uint64(b)) & np.uint64(1)) for b in range(BITS)]
    held, parent = len(prints), np.arange(len(prints))
    for lag in range(1, int(sizes[0])):
        active = int(np.searchsorted(-size, -lag))  # rows of groups with more than ``lag`` members
        if active <= held // 2:
            held, planes = active, [p & ((1 << active) - 1) for p in planes]
        near = close_pairs(planes, lag, _as_int(place[:active] + lag < size[:active]), radius)
        if near:
            bits = np.frombuffer(near.to_bytes(active // 8 + 1, "little"), np.uint8)
            low = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
            apart = parent[low] != parent[low + lag]
            if apart.any():
                for i in low[apart].tolist():
                    a, b = _root(parent, i), _root(parent, i + lag)
                    parent[max(a, b)] = min(a, b)
                while (parent != (up := parent[parent])).any():
                    parent = up
    return parent


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        i = parent[i]
    return int(i)


def _as_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits.astype(bool), bitorder="little").tobytes(), "little")


def close_pairs(planes: list[int], lag: int, valid: int, radius: int) -> int:
    """Bit ``i`` tells whether rows ``i`` and ``i + lag`` differ in at most ``radius`` bits, for ``i`` in ``valid``."""
    counter, over = [0] * (radius.bit_length() or 1), 0
    for i in range(0, len(planes), 2):
        x, y = planes[i], planes[i + 1]
        x, y, ones = x ^ (x >> lag), y ^ (y >> lag), counter[0]
        half = ones ^ x
        counter[0], carry = half ^ y, (ones & x) | (half & y)
        for k in range(1, len(counter)):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if i % 8 == 6:
            far, same = over & valid, valid  # compare the counters with the radius, highest bit first
            for k in reversed(range(len(counter))):
                if radius >> k & 1:
                    same &= counter[k]
                else:
                    far, same = far | (same & counter[k]), same & ~counter[k]
            if far == valid:
                return 0
    return valid & ~far
