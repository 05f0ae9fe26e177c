"""Remove lines that repeat an earlier line, exactly or nearly.

A line's tokens are its distinct word shingles (a line with fewer words than a
shingle is one token). Two lines match when the Jaccard similarity of their
tokens reaches the threshold. This is an exact similarity join: with tokens in
one fixed order, two matching lines share a token among the first few of each,
so only lines that share such a prefix token are compared (Chaudhuri et al.,
*A Primitive Operator for Similarity Joins*; Xiao et al., *Efficient Similarity
Joins for Near Duplicate Detection*). Rare tokens come first in the order,
which keeps the groups of lines under one prefix token small. Rarity is read
off a table of token counts with a fixed number of slots; tokens that share a
slot share its count, which may put them later but never loses a match.

Shingles are hashed in tasks with numpy, a whole batch of lines at a time;
Spark's built-in functions take several times as long for it. All counting,
joining and removing is left to Spark. Texts are read where they lie, at every size:
shuffles carry hashes, positions, and the tokens of lines that have a likely partner.
A very common line is one row after the first aggregate, and its copies leave
the similarity join before it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir

_SLOTS = 1 << 18
_HASH_BITS = 56  # of a token; the bits above hold its rarity class
_KEY_BITS = 40  # of a prefix token, where lines that share one are brought together
_WORDS = 1 << 20  # of 64 bits, in the table of lines that may have a match
_BROADCAST_ROWS = 2_000_000
_COMMON = 1000  # a line is common if it is more than one in so many; there are fewer common lines than that
_BYTES_AT_ONCE = 1 << 20
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, pos, line, text): every line that is not blank, named by its hash."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
    return lines.where(F.trim("text") != "").select("doc", "pos", F.xxhash64("text").alias("line"), "text")


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def shingle_hashes(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first line, line, hash) of every shingle of a column of lines, some megabytes of whole lines at a time.

    A shingle is ``words`` words between single blanks, or the whole of a
    shorter line. Its hash is a polynomial in its bytes, taken from running
    sums over the batch, with the bits mixed at the end.
    """
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _BYTES_AT_ONCE, "right")) - 1)
        text, edges = data[at[first]:at[last]], at[first:last + 1] - at[first]
        blanks = np.flatnonzero(text == 32)
        begins, ends = np.sort(np.append(edges[:-1], blanks + 1)), np.sort(np.append(edges[1:], blanks))
        n_words = np.diff(np.searchsorted(blanks, edges)) + 1
        n_shingles = np.maximum(n_words - words + 1, 1)
        line = np.repeat(np.arange(last - first), n_shingles)
        word = np.arange(len(line)) + np.repeat(np.cumsum(n_words - n_shingles) - (n_words - n_shingles), n_shingles)
        begin, end = begins[word], ends[word + np.minimum(n_words, words)[line] - 1]
        sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[text] * _powers(_BASE, len(text))))
        found = (sums[end] - sums[begin]) * _powers(pow(_BASE, -1, 1 << 64), len(text) + 1)[begin]
        for _ in range(2):
            found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        yield first, line, found ^ (found >> np.uint64(32))
        first = last


def rarity_classes(lines: DataFrame, shingle_words: int) -> np.ndarray:
    """The table of token counts: the logarithm of each slot's count, one byte a slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for _, _, hashes in shingle_hashes(batch.column(0), shingle_words):
                counts += np.bincount((hashes % _SLOTS).astype(np.int64), minlength=_SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    counted = lines.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(_SLOTS, np.uint8)
    table[counted["slot"].to_numpy()] = np.minimum(4 * np.log2(counted["n"].to_numpy() + 1), 127)
    return table


def _ordered_tokens(column: pa.Array, words: int, classes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(line, token, n, i): the distinct tokens of each line, rarest first, with their number and place."""
    for first, line, hashes in shingle_hashes(column, words):
        level = classes[(hashes % _SLOTS).astype(np.int64)].astype(np.int64)
        token = level << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        order = np.lexsort((token, line))
        line, token = line[order], token[order]
        new = np.append(True, (line[1:] != line[:-1]) | (token[1:] != token[:-1]))
        line, token = line[new], token[new]
        n = np.bincount(line)
        yield first + line, token, n[line], np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)


def prefix_tokens(lines: DataFrame, similarity: float, shingle_words: int, classes: np.ndarray) -> DataFrame:
    """(line, token): the tokens of each line that one of its matches must share, cut to the bits that tell them apart.

    This is the largest table of the job. Two tokens that are cut to the same bits only cost a comparison.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line, token, n, i in _ordered_tokens(batch.column(1), shingle_words, classes):
                early = i <= n - np.ceil(similarity * n - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(line[early])), pa.array(token[early] & ((1 << _KEY_BITS) - 1))], ["line", "token"])

    return lines.select("line", "text").mapInArrow(run, "line long, token long")


def token_sets(lines: DataFrame, shingle_words: int, classes: np.ndarray) -> DataFrame:
    """(line, place, marks, tokens): all tokens of each line, told apart by half their bits, which halves what a join moves.

    ``marks`` has 64 bits, and every token turns one of them over; so two lines
    differ in at least as many tokens as in marks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line, token, n, i in _ordered_tokens(batch.column(2), shingle_words, classes):
                starts = np.flatnonzero(i == 0)
                sets = pa.ListArray.from_arrays(pa.array(np.append(starts, len(i)).astype(np.int32)),
                                                pa.array(token.astype(np.int32)))
                marks = np.bitwise_xor.reduceat(np.left_shift(1, token >> 32 & 63), starts)
                of = pa.array(line[starts])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), pa.array(marks), sets],
                                                 ["line", "place", "marks", "tokens"])

    lines = lines.select("line", F.struct("doc", "pos").alias("place"), "text")
    kind = lines.schema["place"].dataType.simpleString()
    return lines.mapInArrow(run, f"line long, place {kind}, marks long, tokens array<int>")


def _sized(table: DataFrame) -> DataFrame:
    """A checkpointed table, marked for broadcast only if a count shows that it is small."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def _perhaps_among(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The lines that ``names`` lists and a few others, found where they lie.

    Every name sets one bit of a table of fixed size, which is broadcast in words of 64 bits.
    """
    word, bit = F.expr(f"pmod(shiftright(line, 6), {_WORDS}L)"), F.expr("shiftleft(1L, cast(line & 63L as int))")
    table = names.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return lines.join(F.broadcast(table), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")


def _blocks(tokens: DataFrame) -> DataFrame:
    """(line, block): lines that share a prefix token share a block; tokens of the very same lines make one block."""
    same = Window.partitionBy("token")
    shared = tokens.withColumn("others", F.min("line").over(same) != F.max("line").over(same)).where("others")
    members = F.bit_xor(F.xxhash64("line")).over(same)
    return shared.select("line", "token").distinct().select("line", members.alias("block")).distinct()


def near_lines(lines: DataFrame, firsts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """(line): the lines with a near copy among the lines before them.

    Lines of a block are compared by their marks first, so that only the tokens of likely matches are moved.
    """
    total = firsts.agg(F.sum("copies")).first()[0] or 0
    common = firsts.where(F.col("copies") * _COMMON > total).select("line", F.col("first").alias("kept"))
    once = lines.join(F.broadcast(common), "line", "left").where(
        F.col("kept").isNull() | (F.struct("doc", "pos") == F.col("kept"))).drop("kept")
    classes = rarity_classes(lines, shingle_words)
    blocks = _blocks(prefix_tokens(once, similarity, shingle_words, classes)).checkpoint()

    names = blocks.select("line").distinct()
    sets = token_sets(_perhaps_among(once, names), shingle_words, classes).checkpoint()
    sketches = (sets.select("line", "place", "marks", F.size("tokens").alias("n")).join(names.join(firsts, "line"), "line")
                .where(F.col("place") == F.col("first")).select("line", "first", "marks", "n"))
    needed = F.ceil(similarity / (1 + similarity) * (F.col("n") + F.col("b_n")) - 1e-9)
    alike = ((F.col("block") == F.col("b_block"))
             & (F.col("b_n") >= similarity * F.col("n")) & (F.col("n") >= similarity * F.col("b_n"))
             & (F.bit_count(F.col("marks").bitwiseXOR(F.col("b_marks"))) <= F.col("n") + F.col("b_n") - 2 * needed))

    def matched(a: DataFrame, condition: Column) -> DataFrame:
        b = a.select(*[F.col(c).alias(f"b_{c}") for c in a.columns])
        return a.join(b, alike & condition, "left_semi")

    likely = matched(blocks.join(sketches, "line"), F.col("b_first") != F.col("first")).checkpoint()
    full = likely.join(sets.select("line", F.col("place").alias("first"), "tokens"), ["line", "first"])
    return matched(full, (F.col("b_first") < F.col("first")) & (F.size(F.array_intersect("tokens", "b_tokens")) >= needed)
                   ).select("line").distinct()


def _with_gone(docs: DataFrame, gone: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with the places of the lines to remove, or NULL.

    Texts are never shuffled: a list that is too long for one broadcast is cut by
    document, and each part meets its own documents where they lie.
    """
    gone = gone.checkpoint()
    parts = max(1, -(-gone.count() // _BROADCAST_ROWS))

    def part(table: DataFrame, column: str, i: int) -> DataFrame:
        return table.where(F.pmod(F.xxhash64(column), F.lit(parts)) == i) if parts > 1 else table

    return reduce(DataFrame.union, [
        part(docs, id_col, i).join(F.broadcast(part(gone, "_doc", i)), F.col(id_col).eqNullSafe(F.col("_doc")), "left")
        for i in range(parts)])


def dedup_lines(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that match an earlier one, and with ``lines_removed``.

    Lines are ordered by ``id_col`` and then by their place in the text. Every
    later line of a matching pair goes, whether or not the earlier one stays.
    Words are what single blanks separate, and case counts. Blank lines match
    nothing and stay; so does every row, even with no line left. NULL texts
    stay NULL. Rows with equal ids count as one document, whose lines at the
    same place do not match each other; rows with a NULL id come first. A
    column called lines_removed is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    lines = _lines(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")))
    named = lines.select("doc", "pos", "line")
    firsts = named.groupBy("line").agg(F.min(F.struct("doc", "pos")).alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = firsts.checkpoint()
    near = near_lines(lines, firsts, similarity, shingle_words).withColumn("near", F.lit(True))
    marks = _sized(firsts.join(near, "line", "left").where("copies > 1 or near").select("line", "first", "near"))
    gone = named.join(marks, "line").where(F.col("near").isNotNull() | (F.struct("doc", "pos") != F.col("first")))
    gone = gone.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("pos").alias("_gone"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (_with_gone(docs, gone, id_col)
            .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .withColumn("lines_removed", F.coalesce(F.array_size("_gone"), F.lit(0))).drop("_doc", "_gone"))
