"""Mix sources to target weights down a tree such as domain, language, source.

The token budget starts at the root and is handed down level by level, in
proportion to the weights. A node can use no more than its documents hold,
times the epochs allowed. What it cannot use goes to its siblings, again by
weight; only what a whole family cannot use goes further up, to the siblings
of its parent.

A leaf spends its budget on whole epochs over its documents and then on the
first documents of one more epoch. Each epoch has an order of its own, seeded
by its number. The leaf's cut is found as one value of that order, from token
sums over slices of the order, so a source that holds a third of all documents
is summed by many tasks; with the cut known, documents are picked where they
lie, without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir

_SLICE_BITS = 12
_BROADCAST_LEAVES = 100_000


def word_count(text: Column) -> Column:
    """Words between white space; none in a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: Column) -> DataFrame:
    """``leaves`` (the levels and ``capacity``) with the tokens each may spend, as ``budget``.

    ``weights`` maps a path from the root, such as ``("web", "en")``, to its
    node's weight among its siblings; a node without one weighs 1, a node of
    weight 0 gets nothing.
    """
    spark = leaves.sparkSession
    total = leaves.agg(F.coalesce(F.sum("capacity"), F.lit(0)).alias("room"))
    above = total.select(F.least(budget, "room").cast("double").alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity"))
        given = [(*k, float(w)) for k, w in weights.items() if len(k) == depth]
        if given:
            named = [f"w{i}" for i in range(depth)]
            table = spark.createDataFrame(given, ", ".join(f"{n} string" for n in named) + ", weight double")
            same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(path, named)]
            nodes = nodes.join(F.broadcast(table), same, "left").drop(*named)
        else:
            nodes = nodes.withColumn("weight", F.lit(None).cast("double"))
        nodes = nodes.withColumn("weight", F.coalesce("weight", F.lit(1.0))).where("weight > 0")
        renamed = above.select(*[F.col(c).alias(f"p{i}") for i, c in enumerate(parent)], "budget")
        same = [F.col(c).eqNullSafe(F.col(f"p{i}")) for i, c in enumerate(parent)] or F.lit(True)
        nodes = nodes.join(renamed, same).drop(*[f"p{i}" for i in range(depth - 1)])
        # Fill the siblings to a common level (tokens for each unit of weight), those soon full first. The
        # level that spends the whole budget is the highest of what is left for the siblings not yet filled.
        family = Window.partitionBy(*(parent or [F.lit(0)]))
        order = family.orderBy(F.col("capacity") / F.col("weight"), path[-1])
        filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_ = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("left_level", (F.col("budget") - filled) / open_)
        above = nodes.withColumn("level", F.max("left_level").over(family)).select(
            *path, F.greatest(F.lit(0), F.least("capacity", F.col("level") * F.col("weight"))).alias("budget"))
    return above


def weighted_budget(leaves: DataFrame, level: str, weights: dict[tuple, float]) -> float:
    """The most tokens that can be spent with every branch of the first ``level`` getting its full part.

    ``leaves`` are those of ``leaf_budgets``. Branches of weight 0 and those without a token are left out.
    """
    given = [F.when(F.col(level) == k[0], float(w)) for k, w in weights.items() if len(k) == 1]
    branches = leaves.groupBy(level).agg(F.sum("capacity").alias("room")).withColumn("weight", F.coalesce(*given, F.lit(1.0)))
    most = branches.where("weight > 0 and room > 0").agg(F.min(F.col("room") / F.col("weight")) * F.sum("weight"))
    return most.first()[0] or 0.0


def _order(seed: int, epoch: Column, id_: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), id_)


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple, float], share: float | None = 0.5,
        max_epochs: int = 1, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pick documents so that the tree's leaves hold their weighted part of the budget.

    The budget is ``share`` of all words in ``docs``; without a share it is
    the largest one, up to all words, that gives every branch of the first
    level its full part. No document is used more than ``max_epochs`` times. Returns the picked rows of ``docs`` with
    an ``epoch`` column from 1, a row for each time a document is used. A leaf
    overshoots its budget by less than one document. NULL is a branch of its
    own; texts without words are picked with the documents around them;
    rows with equal ids stand at the same point of the order and are picked
    together; a column called epoch is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    counted = docs.select(F.col(id_col).alias("id"), *[F.col(c).cast("string").alias(c) for c in levels],
                          word_count(F.col(text_col)).alias("words")).checkpoint()
    leaves = counted.groupBy(*levels).agg(F.sum("words").alias("words"))
    total = counted.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    room = leaves.select(*levels, (F.col("words") * max_epochs).alias("capacity"))
    budget = min(total, weighted_budget(room, levels[0], weights)) if share is None else share * total
    budgets = leaf_budgets(room, levels, weights, F.lit(budget))
    plan = _match(leaves, budgets, levels).select(
        *levels, F.least(F.floor(F.col("budget") / F.greatest("words", F.lit(1))), F.lit(max_epochs)).alias("whole"),
        "budget", "words").withColumn("rest", F.col("budget") - F.col("whole") * F.col("words"))
    plan = plan.select(*levels, "whole", "rest").checkpoint()
    small = plan.count() <= _BROADCAST_LEAVES

    placed = _match(counted, F.broadcast(plan) if small else plan, levels)
    placed = placed.withColumn("at", _order(seed, F.col("whole"), F.col("id"))).withColumn(
        "slice", F.shiftright("at", 64 - _SLICE_BITS))
    slices = placed.groupBy(*levels, "slice", "rest").agg(F.sum("words").alias("words"))
    before = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    # The slice in which the budget runs out; only its documents are put in order one by one.
    last = slices.where("before < rest").groupBy(*levels).agg(F.max(F.struct("slice", "before")).alias("last"))
    last = last.select(*levels, "last.slice", "last.before")
    inside = _match(placed, F.broadcast(last) if small else last, [*levels, "slice"])
    run = Window.partitionBy(*levels).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("start", F.col("before") + F.coalesce(F.sum("words").over(run), F.lit(0)))
    cut = inside.where("start < rest").groupBy(*levels).agg(F.max("at").alias("cut"))
    plan = _match(plan, cut, levels, "left").select(*levels, "whole", "cut").checkpoint()

    docs = docs.drop("epoch")
    keys = [f"_{c}" for c in levels]
    plan = plan.select(*[F.col(c).alias(k) for c, k in zip(levels, keys)], "whole", "cut")
    same = [F.col(c).cast("string").eqNullSafe(F.col(k)) for c, k in zip(levels, keys)]
    packed = docs.select(F.struct("*").alias("doc"), *levels, F.col(id_col).alias("_id"))
    uses = F.col("whole") + F.coalesce(_order(seed, F.col("whole"), F.col("_id")) <= F.col("cut"),
                                       F.lit(False)).cast("long")
    return (packed.join(F.broadcast(plan) if small else plan, same).select("doc", uses.alias("uses"))
            .where("uses > 0").select("doc.*", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int"))).alias("epoch")))


def _match(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on equal columns, where NULL equals NULL; of columns in both tables, the left ones stay."""
    names = {c: f"_r_{c}" for c in on}
    right = right.withColumnsRenamed(names).drop(*[c for c in right.columns if c in left.columns and c not in on])
    same = [F.col(c).eqNullSafe(F.col(r)) for c, r in names.items()]
    return left.join(right, same, how).drop(*names.values())
