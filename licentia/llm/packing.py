"""Pack tokenised documents into fixed-length training sequences, related documents side by side.

Every document's tokens are counted into a hashed vector, which a fixed random
projection maps to a point in few dimensions. A Hilbert curve through that
space visits near points one after the other, so documents sorted by their
place on the curve have neighbours of similar content. Laid end to end in this
order, the documents form one long stream that is cut every ``length`` tokens;
the cut may fall inside a document. What is left at the end becomes sequences
whose lengths are powers of two, so nothing is padded.

Tokens are written once and moved once. The order is worked out on a narrow
table (place on the curve, token count): a range partitioning sorts it, and
running totals within the ranges plus one total for each range give every
document its place in the stream.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from licentia.sources.warehouse import checkpoint_dir

_HASHED = 256
_DIMENSIONS, _BITS = 3, 16
_PROJECTION = np.random.default_rng(11).normal(0, 1, (_HASHED, _DIMENSIONS))
_SLOT_OF = np.random.default_rng(13).integers(0, _HASHED, 1 << 16)  # of a token id's low bits
_BYTES_AT_ONCE = 8 << 20  # of texts: the more, the fewer lookups
_BYTES_KEPT = 32 << 20  # of known words
_WESTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[%s]*)$" % re.escape(string.punctuation)  # most words
_MARKS = re.compile("[\u0300-\u036f]")  # all that can join a letter A-Z in front of them


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place of each point (rows of non-negative integers below ``2**bits``) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            set_ = (x[i] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(set_, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def hashed_counts(ids: np.ndarray) -> np.ndarray:
    """How many of a document's token ids fall into each slot of its hashed vector."""
    return np.bincount(_SLOT_OF[ids & 0xFFFF], minlength=_HASHED)


def curve_keys(counts: np.ndarray) -> np.ndarray:
    """Place on the curve of each document, given its hashed counts."""
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    place = (np.clip(vectors @ _PROJECTION, -3, 3) + 3) / 6 * ((1 << _BITS) - 1)
    return hilbert_keys(place.astype(np.int64))


def _only_letters(word: str) -> bool:
    """Whether the tokenizer sees letters only: composing or lower-casing a letter can leave a mark behind it."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).lower()).isalpha())


def _letters_and_marks(word: str) -> tuple[str | None, str]:
    """A word's letters and the marks behind them, or the whole word where it has more than that."""
    letters = word.rstrip(string.punctuation)
    return (letters, word[len(letters):]) if _only_letters(letters) else (None, word)


def _lower_ascii(text: str) -> str:
    """Lower-case A-Z, which the tokenizer does too, unless a mark may have to join a capital first."""
    return text if _MARKS.search(text) else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class _Known:
    """Ids of words met before, as two columns: that takes a fraction of a dictionary's memory."""

    def __init__(self, learn: Callable[[list[str]], pa.Array]):
        self.learn = learn
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each word, NULL for NULL. When the columns are too long, all other words are forgotten."""
        words = words.dictionary_encode()
        names = words.dictionary
        new = names.filter(pc.invert(pc.is_in(names, self.words)))
        if len(new):
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, self.learn(new.to_pylist())])
        found = self.ids.take(pc.index_in(names, self.words))
        if self.words.nbytes + self.ids.nbytes > _BYTES_KEPT:
            self.words, self.ids = names, found
        return found.take(words.indices)


class _WordTokens:
    """Token ids of whole texts, by way of their words.

    The tokenizer never joins characters across a blank, nor letters with a
    mark behind them, and ignores the case of A-Z; so a text's ids are those of
    its words in a row, and "Word," has the ids of "word" and ",". Words recur,
    and a lookup is far cheaper than the merges. Splitting, looking up and
    joining work on columns, for many texts at a time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters, self.others = _Known(self._letters), _Known(self._one_by_one)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        texts = pa.array([_lower_ascii(text).replace("\n", " ") for text in texts], pa.large_string())
        words = pc.split_pattern(texts, " ")
        found = words.flatten().dictionary_encode()
        ids = self._ids(found.dictionary).take(found.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        raw = memoryview(ids.buffers()[2] or b"")
        return [bytes(raw[a:b]) for a, b in zip(at, at[1:])]

    def _ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word: those of its letters, and those of the marks behind them or of a word with marks elsewhere."""
        parts = pc.extract_regex(words, _WESTERN)
        letters, others = pc.struct_field(parts, "letters"), pc.struct_field(parts, "marks")
        rest = parts.is_null()
        split = [_letters_and_marks(word) for word in words.filter(rest).to_pylist()]
        letters = pc.replace_with_mask(letters, rest, pa.array([a for a, _ in split], pa.large_string()))
        others = pc.replace_with_mask(others, rest, pa.array([b for _, b in split], pa.large_string()))
        return pc.binary_join_element_wise(self.letters.ids_of(letters), self.others.ids_of(others),
                                           pa.scalar(b"", pa.large_binary()), null_handling="skip")

    def _letters(self, words: list[str]) -> pa.Array:
        """Ids of words of letters, in one call: each is one word to the tokenizer, so its ids stop where a word closes."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * np.flatnonzero(self.closing[ids]) + 4
        if len(ends) != len(words):  # lower-casing has broken a letter up
            return self._one_by_one(words)
        at = np.append(0, ends).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(at), pa.py_buffer(ids)])

    def _one_by_one(self, words: list[str]) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([np.array(f.ids, "<u4").tobytes() for f in found], pa.large_binary())


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> _WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
    return _WordTokens(path)


def tokenised(docs: DataFrame, tokenizer: str | None, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, place, tokens, packed): each document's place on the curve, token count and compressed ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end, squeeze = np.array([end_id], "<u4").tobytes(), zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            counts, lengths, packed = np.zeros((batch.num_rows, _HASHED)), [], []
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _BYTES_AT_ONCE, prepend=-1)).tolist()
            for i, stop in zip(starts, [*starts[1:], batch.num_rows]):
                texts = [t or "" for t in batch.column(1).slice(i, stop - i).to_pylist()]
                for k, raw in enumerate(words.encode(texts), i):
                    raw += end
                    counts[k] = hashed_counts(np.frombuffer(raw, "<u4"))
                    lengths.append(len(raw) // 4)
                    packed.append(squeeze(raw))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(curve_keys(counts), pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(packed, pa.binary())], ["id", "place", "tokens", "packed"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(
        run, f"id {docs.schema['id'].dataType.simpleString()}, place long, tokens long, packed binary")


def stream_starts(docs: DataFrame) -> DataFrame:
    """(row, first, total): where each row's tokens begin when all rows are laid along the curve.

    ``docs`` has (row, place, tokens). Rows at the same place are ordered by
    ``row``, so equal documents spread over ranges like any others.
    """
    ranged = (docs.select("row", "place", "tokens").repartitionByRange("place", "row")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    sums = ranged.groupBy("range").agg(F.sum("tokens").alias("sum"))  # one row for each range
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = sums.select("range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"),
                       F.sum("sum").over(everything).alias("total"))
    run = Window.partitionBy("range").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("end", F.sum("tokens").over(run)).join(F.broadcast(sums), "range")
            .select("row", (F.col("base") + F.col("end") - F.col("tokens")).alias("first"), "total"))


def cuts(first: int, tokens: int, total: int, length: int) -> list[tuple[int, int, int, int]]:
    """(start, length, sequence_id, offset) of the pieces of one document in a stream of ``total`` tokens."""
    full, pieces, at = total // length, [], first
    while at < first + tokens:
        if at < full * length:
            sequence, begin, size = at // length, at // length * length, length
        else:  # the rest of the stream: one sequence for each binary digit, longest first
            sequence, begin, rest = full, full * length, total - full * length
            while at >= begin + (size := 1 << (rest.bit_length() - 1)):
                sequence, begin, rest = sequence + 1, begin + size, rest - size
        end = min(first + tokens, begin + size)
        pieces.append((at - first, end - at, sequence, at - begin))
        at = end
    return pieces


def pack(docs: DataFrame, length: int = 4096, tokenizer: str | None = None, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document, one row for each piece of a document in a sequence.

    Returns (``id_col``, start, length, doc_tokens, sequence_id, offset, ids):
    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's, and ``ids`` holds the piece's token ids as little-endian
    32-bit integers. ``end_id`` closes every document, so a NULL or empty text
    is one token long. ``tokenizer`` is a file every worker can read; by
    default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names. Repeated
    rows and NULL ids are packed like any other; other columns are ignored.

    The token table lies in the session's checkpoint folder for as long as the
    result is in use.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    (tokenised(docs, tokenizer, end_id, id_col, text_col)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    tokens = spark.read.parquet(folder)
    placed = tokens.select("row", "id", "tokens", "packed").join(stream_starts(tokens), "row").drop("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            of, pieces, ids = [], [], []
            for i, (n, packed, first, total) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(1, 5)))):
                raw = expand(packed)
                for piece in cuts(first, n, total, length):
                    of.append(i)
                    pieces.append((piece[0], piece[1], n, piece[2], piece[3]))
                    ids.append(raw[4 * piece[0]:4 * (piece[0] + piece[1])])
            columns = [pa.array(c, pa.int64()) for c in zip(*pieces)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of, pa.int64())), *columns, pa.array(ids, pa.binary())],
                [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = placed.schema["id"].dataType.simpleString()
    return placed.mapInArrow(run, f"`{id_col}` {kind}, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")
