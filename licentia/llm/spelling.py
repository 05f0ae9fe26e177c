"""Spelling variants: rare words that are one typing error away from a much more frequent one.

The vocabulary is read as a trie whose edges are a distributed table, and
words walk down that trie together, one level per Spark job. A walk is a row
(word, path) at a position: the path is the trie word it is heading for, NULL
until its one edit is spent, and the characters up to the position name the node
it has reached. At each node a word may spend its edit on any edge but its own;
the rest of the path then has to exist in the trie edge by edge, and where it
ends in a word, the two are neighbours.

An edit in the front half of a word would have to be spent near the root,
where every edge lies on some word's way. Such pairs are found in a second
trie of the reversed words: in one of the two, the half before the edit is
shared, so walks start there, deep in the trie, where few edges remain. Each edge
also carries a signature of what follows it, which stops most walks that lead nowhere.

Edges span one character near the root and more further down, so the number of
levels grows with the logarithm of the longest word.
"""

from __future__ import annotations

import math
import string
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir

LETTER_RUN = "[A-Za-zÀ-ÿ]"


def letter_runs(docs: DataFrame, min_chars: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, run): every unbroken run of at least ``min_chars`` letters, A-Z in lower case.

    Runs repeat as often as they occur, in repeated rows too; NULL and empty texts have none.
    """
    runs = docs.select(F.col(id_col), F.explode(F.regexp_extract_all(
        text_col, F.lit(f"{LETTER_RUN}{{{min_chars},}}"), 0)).alias("run"))
    lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.withColumn("run", F.when(F.col("run").rlike("[A-Z]"), lowered).otherwise(F.col("run")))


def count_words(occurrences: DataFrame, min_chars: int = 7, min_count: int = 2, word_col: str = "run") -> DataFrame:
    """(word, n): the words of at least ``min_chars`` code points that occur ``min_count`` times or more."""
    return (occurrences.where(F.length(word_col) >= min_chars).groupBy(F.col(word_col).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def spelling_variants(words: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Each word with the form it probably misspells.

    ``words`` holds distinct ``word`` values with their counts ``n``; a NULL or empty word
    has no neighbours. Returns word, n, n_near (words one inserted, deleted or replaced
    code point away), form (the most frequent of them, ties to the smallest by code
    point, if it occurs at least ``min_ratio`` times as often as the word), form_n, and
    root (where following forms from the word ends; the word itself without a form).
    """
    if min_ratio <= 1:
        raise ValueError("a form has to be more frequent than its variants")
    spark = words.sparkSession
    folder = f"{checkpoint_dir(spark)}/spelling-{uuid.uuid4().hex}"
    words = _stored(words.select("word", "n"), f"{folder}/words")
    near = near_words(words, folder)
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near.join(counts, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    formed = -F.col("best.rank") >= F.col("n") * min_ratio
    found = _stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.rank")).alias("form_n")), f"{folder}/forms")
    return found.join(_roots(found, min_ratio), "word", "left").withColumn("root", F.coalesce("root", "word"))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """(word, near): each pair of distinct words one edit apart, in both orders.

    Walks between levels are written to ``folder``, which executors share.
    """
    spark = words.sparkSession
    words = words.where("word != ''")
    shortest, longest = words.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    both = words.select(F.explode(F.array(
        F.struct(F.lit(False).alias("reversed"), F.col("word"), F.expr("length(word) div 2").alias("shared")),
        F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("word"),
                 F.expr("length(word) - length(word) div 2").alias("shared")))).alias("w")).select("w.*")
    cuts = [d for d in node_depths(longest or 0) if shortest and d >= shortest // 2]
    walks, found = None, []
    for level, (here, below) in enumerate(zip(cuts, cuts[1:])):
        # A word one longer than another may share its half one position earlier than its own.
        edges = _edges(both.where((F.length("word") > here) & (F.col("shared") <= below)), here, below)
        starts = both.where((F.length("word") >= here) & (F.col("shared") < below)).select(
            "reversed", "word", F.lit(None).cast("string").alias("path"))
        if walks is not None:
            starts = starts.unionByName(walks)
        moved = _stored(_step(starts, edges, here, below), f"{folder}/level-{level}")
        found.append(moved.where("ends and length(path) <= reached"))
        walks = moved.where("length(path) > reached").select("reversed", "word", "path")
    if not found:
        return spark.createDataFrame([], "word string, near string")
    pairs = reduce(DataFrame.unionByName, found).select(
        *[F.when(F.col("reversed"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "path")])
    return (pairs.select(F.explode(F.array(F.struct("word", F.col("path").alias("near")),
                                           F.struct(F.col("path").alias("word"), F.col("word").alias("near")))).alias("p"))
            .select("p.*").distinct())


def node_depths(longest: int) -> list[int]:
    """Depths at which the trie has nodes: each up to 8, then a quarter further each time, past ``longest``."""
    depths = [0]
    while depths[-1] <= longest:
        depths.append(depths[-1] + max(1, depths[-1] // 4 if depths[-1] >= 8 else 1))
    return depths


def _rest(text: str | F.Column, start: int) -> F.Column:
    """What follows the first ``start`` characters."""
    return F.substring(text, start + 1, 1 << 30)


def _bit(key: F.Column) -> F.Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 2).bitwiseAND(63).cast("int"))


def _edges(words: DataFrame, here: int, below: int) -> DataFrame:
    """(node, label, follows, ends): the trie's edges between two depths.

    ``follows0`` to ``follows3`` hold 256 bits, in which each remainder found below the edge has set one;
    ``ends`` tells whether a word ends there.
    """
    key = F.col("key")
    return (words.select(F.xxhash64("reversed", F.substring("word", 1, here)).alias("node"),
                         F.substring("word", here + 1, below - here).alias("label"),
                         F.xxhash64(_rest("word", below)).alias("key"), (F.length("word") <= below).alias("end"))
            .groupBy("node", "label")
            .agg(*[F.bit_or(F.when(key.bitwiseAND(3) == i, _bit(key)).otherwise(F.lit(0).cast("long"))).alias(f"follows{i}")
                   for i in range(4)], F.max("end").alias("ends")))


def _step(walks: DataFrame, edges: DataFrame, here: int, below: int) -> DataFrame:
    """Move every walk that has spent its edit one edge on, and let the others spend theirs on each foreign edge.

    A walk without a path has not spent its edit. Returns (reversed, word, path, reached, ends).
    """
    width = below - here
    heading = F.coalesce("path", "word")
    # What has to follow the edge if the word's part beside it is as long as the label, or one shorter.
    walks = walks.withColumns({
        "node": F.xxhash64("reversed", F.substring(heading, 1, here)), "own": F.substring(heading, here + 1, width),
        "same": F.xxhash64(_rest(heading, below)), "less": F.xxhash64(_rest("word", below - 1))})

    def followed(need: str) -> F.Column:
        part = F.when(F.col(need).bitwiseAND(3) == 0, F.col("follows0"))
        for i in range(1, 4):
            part = part.when(F.col(need).bitwiseAND(3) == i, F.col(f"follows{i}"))
        return part.bitwiseAND(_bit(F.col(need))) != 0

    whole, size = F.length("label") == width, F.length("label")
    left = F.length("word") - here
    unspent = F.col("path").isNull()
    joined = walks.join(edges, "node").where(unspent == (F.col("label") != F.col("own"))).select(
        "reversed", "word", "path", "label", "ends",
        F.when(whole, followed("same") & (~unspent | (left >= width))).otherwise(~unspent | (left == size)).alias("replaces"),
        (unspent & F.when(whole, followed("less") & (left >= width - 1)).otherwise(left == size - 1)).alias("inserts"))

    def spend(allowed: str, taken: F.Column) -> F.Column:
        """The path that replaces the next ``taken`` characters with the label, if that is one edit."""
        part = F.substring(F.col("word"), F.lit(here + 1), taken)
        one_edit = F.levenshtein(part, "label", 1) == 1 if width > 1 else F.lit(True)
        path = F.concat(F.substring("word", 1, here), "label", F.substring(F.col("word"), taken + (here + 1), F.length("word")))
        return F.when(F.col(allowed) & one_edit, path)

    onward = F.array(F.when(~unspent, F.col("path")).otherwise(spend("replaces", size)), spend("inserts", size - 1))
    return (joined.where("replaces or inserts").select("reversed", "word", F.explode(onward).alias("path"), "ends")
            .where("path is not null").withColumn("reached", F.lit(below)))


def _roots(found: DataFrame, min_ratio: int) -> DataFrame:
    """(word, root) of every word with a form.

    Counts grow by ``min_ratio`` with each form, which bounds the chains; each join doubles the steps taken.
    """
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("form_n")).first()[0] or 1
    chain = math.log(most) / math.log(min_ratio) + 1
    for _ in range(math.ceil(math.log2(chain))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
