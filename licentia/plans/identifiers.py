"""Which columns tell licenses apart: the smallest sets whose values hardly any two licenses share.

A set with more columns never identifies worse, so the search goes from small
sets to large ones and leaves out every set that holds one already found.
Counts of distinct values prune the rest: a set cannot have more distinct
values than two parts of it multiplied, and with too few it cannot identify.

Licenses are read once and kept as one 64-bit hash for each column; the hashes of a
set's columns together name its values. (Two different values of a set share a name with a
chance of 1 in 2**64.) All remaining sets of one size are counted together in four passes,
each over a larger part of the values with all licenses that hold them. As soon as the values
seen are those of too many shared licenses, a set cannot identify and is not counted further.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licentia.plans.registry_sql import registry_sql
from licentia.sources.warehouse import checkpoint_dir

CANDIDATE_COLUMNS = ("license_state", "license_number", "license_type", "license_status", "first_name", "middle_name",
                     "last_name", "issue_date", "expiration_date")
MAX_SHARE = 0.01
_PARTS = (0, 1, 4, 8, 16)  # sixteenths of the values, at which the passes begin and end


def hashed_columns(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each column's value as a hash, which differs between columns; NULL has one of its own."""
    return rows.select(*[F.xxhash64(F.lit(i), F.col(c).isNull(), c).alias(c) for i, c in enumerate(columns)])


def count_values(hashed: DataFrame, sets: list[tuple[str, ...]], chosen: Column | None = None) -> dict[tuple[str, ...], tuple[int, int]]:
    """For each set of columns: its distinct values, and the rows whose values another row has too.

    ``chosen`` restricts the values, by their ``name``.
    """
    if not sets:
        return {}
    names = F.array(*[reduce(Column.bitwiseXOR, [F.col(c) for c in s]) for s in sets])
    named = hashed.select(F.posexplode(names).alias("set", "name"))
    groups = (named if chosen is None else named.where(chosen)).groupBy("set", "name").agg(F.count(F.lit(1)).alias("n"))
    found = {r["set"]: (r["distinct"], r["shared"]) for r in groups.groupBy("set").agg(
        F.count(F.lit(1)).alias("distinct"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shared")).collect()}
    return {s: found.get(i, (0, 0)) for i, s in enumerate(sets)}


def identifying_columns(licenses: DataFrame, columns: tuple[str, ...] = CANDIDATE_COLUMNS, max_share: float = MAX_SHARE) -> DataFrame:
    """(columns, column_count, shared): the sets that identify licenses and stop doing so without any of their columns.

    ``shared`` licenses equal another one in all of a set's columns; up to ``max_share`` of all may. NULL equals NULL.
    """
    checkpoint_dir(licenses.sparkSession)
    hashed = hashed_columns(licenses, columns).checkpoint()
    total = hashed.count()
    distinct = {s: n for s, (n, _) in count_values(hashed, [(c,) for c in columns]).items()}
    found: dict[tuple[str, ...], int] = {}
    part = F.pmod("name", F.lit(_PARTS[-1]))
    for size in range(1, len(columns) + 1):
        sets = [s for s in combinations(columns, size) if not any(set(f) <= set(s) for f in found)]
        # Licenses that share no values have one each, so an identifying set has at least as many.
        most = {s: min((distinct[s[:i] + s[i + 1:]] * distinct[s[i],] for i in range(size)), default=total) if size > 1 else distinct[s]
                for s in sets}
        open_ = [s for s in sets if most[s] >= (1 - max_share) * total]
        distinct |= {s: min(most[s], total) for s in sets}
        values, shared = dict.fromkeys(open_, 0), dict.fromkeys(open_, 0)
        for begin, end in pairwise(_PARTS):
            for s, (more, same) in count_values(hashed, open_, part.between(begin, end - 1)).items():
                values[s], shared[s] = values[s] + more, shared[s] + same
            open_ = [s for s in open_ if shared[s] <= max_share * total]
        distinct |= {s: values[s] for s in open_}
        found |= {s: shared[s] for s in open_}
    rows = [(", ".join(s), len(s), shared) for s, shared in found.items()]
    return licenses.sparkSession.createDataFrame(rows, "columns string, column_count int, shared bigint")


_BITS = {c: 1 << (len(CANDIDATE_COLUMNS) - i) for i, c in enumerate(CANDIDATE_COLUMNS, 1)}
_COLUMNS = ", ".join(CANDIDATE_COLUMNS)

IDENTIFYING_COLUMNS_SQL = registry_sql(f"""
, groups as (select {2 ** len(_BITS) - 1} - grouping({_COLUMNS}) as held, count(*) as n from licenses_mart group by cube ({_COLUMNS})),
sets as (select held, sum(case when n > 1 then n else 0 end)::bigint as shared from groups where held > 0 group by held),
identifying as (select * from sets where shared <= {MAX_SHARE} * (select count(*) from licenses_mart))
select concat_ws(', ', {', '.join(f"case when held & {b} > 0 then '{c}' end" for c, b in _BITS.items())}) as columns,
  bit_count(held)::int as column_count, shared
from identifying a where not exists (select 1 from identifying b where b.held <> a.held and b.held & a.held = b.held)
""")
