"""Names that differ by one typing error, as leads for joining the records of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.plans.registry_sql import registry_sql


def spoken_names(records: DataFrame) -> DataFrame:
    """(birth_year, name, records): the distinct names of people with a known birth year.

    Names are upper-cased and lose commas, periods, initials and extra spaces; their words keep their order.
    """
    words = F.split(F.regexp_replace(F.upper("practitioner_full_name"), "[,.]", ""), " ")
    name = F.array_join(F.filter(words, lambda w: F.length(w) >= 2), " ")
    return (records.where(F.col("birth_year").isNotNull()).select("birth_year", name.alias("name")).where("name != ''")
            .groupBy("birth_year", "name").agg(F.count(F.lit(1)).alias("records")))


def misspelled_names(records: DataFrame) -> DataFrame:
    """Pairs of names with one birth year that one inserted, dropped, replaced or swapped character tells apart.

    Each name is filed under itself and under what is left of it without each of
    its characters. Names one error apart share such an entry, and where and which
    character was left out tells the error, so no other pairs are formed:
    the same place is a replacement, the same character at neighbouring
    places a swap, and nothing left out of one of the names a dropped character.
    Entries are many times the names, which a size estimated from the names does not show;
    so the join is told to sort and never to broadcast them. An entry brings no name along: put back, the character gives it.
    """
    def left_out(i):
        return F.struct(F.concat(F.substring(F.col("name"), F.lit(1), i), F.substring(F.col("name"), i + 2, F.length("name"))).alias("entry"),
                        i.alias("place"), F.substring(F.col("name"), i + 1, F.lit(1)).alias("character"))

    whole = F.array(F.struct(F.col("name").alias("entry"), F.lit(-9).alias("place"), F.lit("").alias("character")))
    entries = F.concat(whole, F.transform(F.sequence(F.lit(0), F.length("name") - 1), left_out))
    filed = spoken_names(records).select("birth_year", "records", F.inline(entries))
    left, right = (filed.select("birth_year", "entry", *[F.col(c).alias(f"{side}_{c}") for c in ("records", "place", "character")])
                   for side in ("left", "right"))
    apart = F.abs(F.col("left_place") - F.col("right_place"))
    one_error = ((F.least("left_place", "right_place") < 0) | (apart == 0)
                 | ((apart == 1) & (F.col("left_character") == F.col("right_character"))))

    def name(side):
        entry, place = F.col("entry"), F.col(f"{side}_place")
        return F.when(place < 0, entry).otherwise(F.concat(
            F.substring(entry, F.lit(1), place), f"{side}_character", F.substring(entry, place + 1, F.length(entry)))).alias(f"{side}_name")

    pairs = left.join(right.hint("merge"), ["birth_year", "entry"]).where(one_error)
    return (pairs.select("birth_year", name("left"), name("right"), "left_records", "right_records")
            .where(F.col("left_name") < F.col("right_name")).distinct())


# -- reference SQL -------------------------------------------------------------
# Every pair of names with one birth year is tried; a[:i] || a[i+2:] is a without its character at i + 1.
MISSPELLED_NAMES_SQL = registry_sql("""
, spoken as (
  select birth_year, array_to_string(list_filter(string_split(regexp_replace(upper(practitioner_full_name), '[,.]', '', 'g'), ' '),
    lambda w: length(w) >= 2), ' ') as name from all_licenses where birth_year is not null
),
named as (select birth_year, name, count(*) as n from spoken where name <> '' group by all)
select a.birth_year, a.name as left_name, b.name as right_name, a.n as left_records, b.n as right_records
from named a join named b on a.birth_year = b.birth_year and a.name < b.name and abs(length(a.name) - length(b.name)) <= 1
where len(list_filter(range(0, greatest(length(a.name), length(b.name))), lambda i:
  case when length(a.name) < length(b.name) then a.name = left(b.name, i) || substr(b.name, i + 2)
       when length(a.name) > length(b.name) then b.name = left(a.name, i) || substr(a.name, i + 2)
       else left(a.name, i) || substr(a.name, i + 2) = left(b.name, i) || substr(b.name, i + 2)
         or (i > 0 and a.name = left(b.name, i - 1) || substr(b.name, i + 1, 1) || substr(b.name, i, 1) || substr(b.name, i + 2)) end)) > 0
""")
