"""Relational building blocks shared by the pipeline, the checks and the reports.

Each operator is a thin, declarative composition of DataFrame calls, so
Catalyst can push filters through it, prune columns and fuse stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORDS = 1 << 20  # of 64 bits, in the table that tells which keys may be among some names


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, typed; absent ones become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Bag union by column name; repeated rows stay repeated. Adds no shuffle."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def survive(df: DataFrame, keys: list[str], columns: dict[str, str],
            count_as: str | None = None, extra: list[Column] = ()) -> DataFrame:
    """One row per key with the greatest non-NULL value of each column, chosen independently.

    ``columns`` maps output name to source column; ``extra`` adds further
    aggregates computed in the same pass. Partial aggregation runs before the
    shuffle, so a key holding many rows costs one row per map task.
    """
    aggs = [F.max(src).alias(out) for out, src in columns.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs, *extra)


def count_by(df: DataFrame, keys: list[str | Column], name: str = "row_count") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One-row count; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: list[str | Column], name: str = "row_count") -> DataFrame:
    """Keys that occur in more than one row, with their row counts."""
    return count_by(df, keys, name).where(F.col(name) > 1)


def distinct_keys(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    return df.select(*keys).distinct()


def keep_first(df: DataFrame, keys: list[Column], order: list[Column]) -> DataFrame:
    """Top-1 row per key by ``order``; the whole winning row is kept.

    Written as ``row_number() = 1`` so that Spark plans a partial
    window-group limit before the shuffle: each map task forwards at most one
    row per key, which also tames a key that holds a large share of the rows.
    """
    rn = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def missing_from(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right``."""
    return left.join(right, on=on, how="left_anti")


def perhaps_among(df: DataFrame, keys: list[str], names: DataFrame, among: bool = True) -> DataFrame:
    """Rows of ``df`` whose key is in ``names``, and a few others; without ``among``, all remaining rows.

    Rows are told apart where they lie: every name sets one bit of a table of
    fixed size, which is broadcast in words of 64 bits.
    """
    hashed = F.xxhash64(*keys)
    word, bit = F.pmod(F.shiftright(hashed, 6), F.lit(_WORDS)), F.expr("1L << cast(hashed & 63 as int)")
    table = (names.select(hashed.alias("hashed")).select(F.pmod(F.shiftright("hashed", 6), F.lit(_WORDS)).alias("__word"), bit.alias("__bit"))
             .groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    marked = F.getbit("__bits", hashed.bitwiseAND(F.lit(63)).cast("int")) == 1
    return df.join(F.broadcast(table), (word == F.col("__word")) & marked, "left_semi" if among else "left_anti")


def reconcile(left: DataFrame, right: DataFrame, key: str, labels: tuple[str, str],
              reason: str = "reason") -> DataFrame:
    """Keys present on one side only, labelled by side; NULL is a key like any other.

    One aggregate over both sides, so each distinct key is moved once.
    """
    sides = left.select(key, F.lit(1).alias("__side")).union(right.select(key, F.lit(2)))
    seen = sides.groupBy(key).agg(F.bit_or("__side").alias("__sides")).where(F.col("__sides") != 3)
    return seen.select(key, F.when(F.col("__sides") == 1, labels[0]).otherwise(labels[1]).alias(reason))


def enrich(left: DataFrame, right: DataFrame, on: list[str], defaults: dict) -> DataFrame:
    """Left join, with defaults for the right-hand columns of unmatched rows."""
    return left.join(right, on=on, how="left").fillna(defaults)


def ordered(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending sort, NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
