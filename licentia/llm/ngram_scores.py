"""How expected a document's wording is, by Stupid Backoff over the corpus's own n-grams.

A word scores the share of its n-gram among the occurrences of the words before
it (Brants et al., *Large Language Models in Machine Translation*). If no other
document has the n-gram, the next shorter one is tried, and each such step costs
a factor. A document's own occurrences never count, else everything in it
would look familiar; a word found nowhere else scores a step below a word found once.

Every n-gram of every document is counted, however rare. The count table is
partitioned by the n-grams' hashes and joined to the documents' n-grams. As most
n-grams are rare, they outweigh the texts by far, so those of a block of documents
travel together: sorted, a partition's hashes shrink to about half, and one that
all documents share is one entry for each block, which leaves no partition much
larger than the others. The answers are counts in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir

_WORD_BITS = 48  # of a word's hash
# Bits of an n-gram's hash beyond those that number all n-grams: one in 2**16 that no other document has is taken for known.
_SPARE_BITS = 16
_BLOCK_BYTES = 5 << 20  # of text; a longer document is a block by itself
_PARTITION_GRAMS = 1 << 20
_BLOCK = "words array<int>, codes binary, vocabulary binary, n_grams long"


def _pack(numbers: np.ndarray) -> bytes:
    """Compress numbers with their first bytes side by side, then their second ones, and so on; most high ones are 0."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<u8").view("u1").reshape(-1, 8).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    by_rank = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "u1").reshape(8, -1)
    return np.ascontiguousarray(by_rank.T).view("<u8").ravel()


def _encode(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """One row per block of documents: their ids, word counts and words, as places in the block's vocabulary of hashes."""
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("int64"))
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _BLOCK_BYTES, "right")))
            split = pc.utf8_split_whitespace(pc.utf8_lower(texts.slice(first, last - first)))
            doc = np.repeat(np.arange(last - first), pc.list_value_length(split).to_numpy(zero_copy_only=False))
            flat = split.flatten()
            real = pc.not_equal(flat, "")
            found = flat.filter(real).dictionary_encode()
            words = np.bincount(doc[real.to_numpy(zero_copy_only=False)], minlength=last - first)
            codes = found.indices.to_numpy(zero_copy_only=False)
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in found.dictionary.to_pylist()], "u8") >> np.uint64(64 - _WORD_BITS)
            ids = batch.column(0).slice(first, last - first)
            n_grams = sum(len(h) for _, h in grams(words, codes, hashes, order))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([words], pa.list_(pa.int32())),
                 pa.array([_pack(codes)]), pa.array([_pack(hashes)]), pa.array([n_grams])],
                ["ids", "words", "codes", "vocabulary", "n_grams"])
            first = last


def _mixed(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """64-bit hashes of n-grams, from those of their last words and of the words before."""
    hashes = (before * np.uint64(0x9E3779B97F4A7C15) ^ last) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def grams(words: np.ndarray, codes: np.ndarray, vocabulary: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the n-gram that ends at each word, as a place among the block's distinct ones, and their hashes.

    The place is -1 where the document has fewer words before.
    """
    codes = codes.astype("int64")
    place = np.arange(len(codes)) - np.repeat(np.cumsum(words) - words, words)
    levels = [(codes, _mixed(vocabulary, np.uint64(0)))]
    for n in range(2, order + 1):
        before, hashes = levels[-1]
        here = np.flatnonzero(place >= n - 1)
        distinct, which = np.unique(before[here - 1] * len(vocabulary) + codes[here], return_inverse=True)
        index = np.full(len(codes), -1)
        index[here] = which
        levels.append((index, _mixed(vocabulary[distinct % max(len(vocabulary), 1)], hashes[distinct // max(len(vocabulary), 1)])))
    return levels


def _read(row: dict, order: int) -> tuple[np.ndarray, list, np.ndarray, np.ndarray, np.ndarray]:
    """(words per document, n-grams by length, all their hashes, how often each occurs in the block, order of the hashes)."""
    words = np.array(row["words"], "int64")
    levels = grams(words, _unpack(row["codes"]), _unpack(row["vocabulary"]), order)
    uses = np.concatenate([np.bincount(index[index >= 0], minlength=len(hashes)) for index, hashes in levels])
    hashes = np.concatenate([h for _, h in levels])
    return words, levels, hashes, uses, np.argsort(hashes, kind="stable")


def _ask(batches: Iterator[pa.RecordBatch], order: int, bits: int, width: int) -> Iterator[pa.RecordBatch]:
    """A row for each block and partition of the count table: the block's n-grams there and how often it has them."""
    for batch in batches:
        for row in batch.to_pylist():
            _, _, hashes, uses, sort = _read(row, order)
            hashes, uses = hashes[sort] >> np.uint64(64 - width), uses[sort]
            part = (hashes >> np.uint64(width - bits)).astype("int64")
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]] * len(spans), pa.int64()), pa.array([part[a] for a, _ in spans], pa.int64()),
                 pa.array([_pack(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                 pa.array([_pack(uses[a:b]) for a, b in spans], pa.binary())], ["block", "part", "grams", "uses"])


def _count(asked: pa.Table) -> pa.Table:
    """Count one partition's n-grams over all blocks; answer each block with their occurrences in the others."""
    hashes = [np.cumsum(_unpack(g.as_py()), dtype="u8") for g in asked["grams"]]
    uses = np.concatenate([_unpack(u.as_py()) for u in asked["uses"]]).astype("int64")
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    elsewhere = np.bincount(which, weights=uses).astype("int64")[which] - uses
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    return pa.table({"block": asked["block"], "part": asked["part"],
                     "elsewhere": pa.array([_pack(e) for e in np.split(elsewhere, ends)], pa.binary())})


def word_scores(words: np.ndarray, levels: list, totals: list[np.ndarray], corpus_words: int, backoff: float) -> np.ndarray:
    """The log score of every word of a block, given how often the corpus has each of its n-grams."""
    doc = np.repeat(np.arange(len(words)), words)
    others = np.maximum(corpus_words - words, 1)[doc]
    found, longest = [], np.zeros(len(doc), int)
    for (index, hashes), total in zip(levels, totals):
        here = np.flatnonzero(index >= 0)
        _, which, own = np.unique(doc[here] * len(hashes) + index[here], return_inverse=True, return_counts=True)
        n = np.zeros(len(doc))
        n[here] = total[index[here]] - own[which]
        found.append(n)
        longest[here] += 1
    steps = longest - 1
    score = np.where(found[0] > 0, np.log(np.maximum(found[0], 1)), np.log(backoff)) - np.log(others) + steps * np.log(backoff)
    for n in range(1, len(found)):
        seen = np.flatnonzero(found[n] > 0)
        score[seen] = np.log(found[n][seen] / found[n - 1][seen - 1]) + (steps[seen] - n) * np.log(backoff)
    return score


def _score(batches: Iterator[pa.RecordBatch], order: int, corpus_words: int, backoff: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, row in enumerate(batch.drop_columns("ids").to_pylist()):
            words, levels, hashes, uses, sort = _read(row, order)
            totals = uses.copy()
            if len(sort):
                totals[sort] += np.concatenate([_unpack(a["elsewhere"]) for a in row["answers"]]).astype("int64")
            by_level = np.split(totals, np.cumsum([len(h) for _, h in levels])[:-1])
            scores = word_scores(words, levels, by_level, corpus_words, backoff)
            sums = np.bincount(np.repeat(np.arange(len(words)), words), weights=scores, minlength=len(words))
            mean = pa.array(sums / np.maximum(words, 1), mask=words == 0)
            yield pa.RecordBatch.from_arrays([batch.column("ids").slice(i, 1).flatten(), pa.array(words), mean], ["id", "words", "score"])


def backoff_scores(docs: DataFrame, backoff: float = 0.4, id_col: str = "doc_id", text_col: str = "text",
                   order: int = 3) -> DataFrame:
    """(``id_col``, words, score) for every row: the mean log score of its words, at most 0.

    ``order`` is the number of words in the longest n-grams. Words stand between white space, and case is ignored.
    Rows without words (NULL, empty or blank texts) have 0 words and a NULL score. Every row is a
    document of its own, also one that repeats another or has its id, so copies make each other's wording familiar.
    NULL ids pass through; other columns are ignored.

    The encoded texts lie in the session's checkpoint folder for as long as the result is in use.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/wording-{uuid.uuid4().hex}"
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    (docs.mapInArrow(partial(_encode, order=order), f"ids array<{kind}>, {_BLOCK}")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(folder))
    blocks = spark.read.parquet(folder)
    size = blocks.agg(F.sum("n_grams").alias("grams"), F.sum(F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + w)).alias("words")).first()
    bits = max(3, (size["grams"] or 0) // _PARTITION_GRAMS).bit_length()
    width = min(64, (size["grams"] or 0).bit_length() + _SPARE_BITS)

    asked = blocks.drop("ids").mapInArrow(partial(_ask, order=order, bits=bits, width=width), "block long, part long, grams binary, uses binary")
    answers = asked.groupBy("part").applyInArrow(_count, "block long, part long, elsewhere binary")
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "elsewhere"))).alias("answers"))
    scored = blocks.join(answers, "block", "left").mapInArrow(
        partial(_score, order=order, corpus_words=size["words"] or 0, backoff=backoff), f"id {kind}, words long, score double")
    return scored.withColumnRenamed("id", id_col)
