"""Grouping licenses into people beyond exact identity, and estimates over practitioners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.functions import canon, parse_date, practitioner_id
from licentia.operators.components import connected_components
from licentia.sources.warehouse import checkpoint_dir

LINK_STATES = ("CA", "MA", "WA")


def name_key(full_name) -> F.Column:
    """Canonical name with commas and periods removed, words of 2+ characters sorted."""
    cleaned = F.regexp_replace(canon(full_name), "[,.]", "")
    words = F.filter(F.split(cleaned, " "), lambda w: F.length(w) >= 2)
    return F.array_join(F.array_sort(words), " ")


def link_keys(licenses: DataFrame) -> DataFrame:
    """(id, key) rows: a license is linked to every other license with one of its keys."""
    return _keys_array(licenses).select("id", F.explode("keys").alias("key")).where(F.col("key").isNotNull())


def _keys_array(licenses: DataFrame) -> DataFrame:
    """Each license id with the array of its (possibly NULL) link keys."""
    digits = F.regexp_replace(F.coalesce("license_number", F.lit("")), "[^0-9]", "")
    number_key = F.when(
        F.col("license_state").isin(*LINK_STATES) & (digits != F.lit(""))
        & ~digits.rlike("^0+$"),
        F.concat_ws("|", F.lit("n"), F.col("license_state"), digits))
    person = name_key("practitioner_full_name")
    person_key = F.when(F.col("birth_year").isNotNull() & (person != F.lit("")),
                        F.concat_ws("|", F.lit("p"), F.col("birth_year").cast("string"), person))
    return licenses.select("id", F.array(number_key, person_key).alias("keys"))


def practitioner_record_linkage(licenses: DataFrame) -> DataFrame:
    """Each license with the smallest license id of its linked group and the group's size.

    The license ids and their keys are checkpointed once, so the license
    mart is computed a single time for both the nodes and the edges. Links are
    followed between 64-bit hashes of the ids, which take a quarter of the room in every round.
    """
    checkpoint_dir(licenses.sparkSession)
    keyed = _keys_array(licenses.where(F.col("id").isNotNull())).withColumn("node", F.xxhash64("id")).checkpoint()
    edges = keyed.select("node", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
    roots = connected_components(keyed.select("node"), edges)
    members = keyed.select("node", "id").distinct().join(roots, "node").select("id", "component")
    people = members.groupBy("component").agg(F.min("id").alias("person_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(people, "component").select("id", "person_id", "group_size")


def approx_distinct_practitioners_by_state(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Records and estimated distinct practitioners per canonical raw state.

    HyperLogLog++ with relative standard deviation ``rsd`` (0.5% keeps the
    error well inside 2%); its registers merge map-side, so no state's
    records are ever gathered in one place.
    """
    pid = practitioner_id("practitioner_full_name", "birth_year", "state")
    return records.groupBy(canon("state").alias("state")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(pid, rsd).cast("double").alias("approx_practitioners"))


def approx_license_term_quantiles(licenses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of license term (days from issue to expiration) per license state.

    Greenwald-Khanna summaries with rank error at most ``1/accuracy`` of the
    group; each reported value is an actual term.
    """
    term = F.datediff(parse_date("expiration_date"), parse_date("issue_date"))
    q = F.percentile_approx("term", [0.25, 0.5, 0.75], accuracy)
    return (licenses.select("license_state", term.alias("term")).where(F.col("term").isNotNull())
            .groupBy("license_state")
            .agg(F.count(F.lit(1)).alias("terms"), q.alias("q"))
            .select("license_state", "terms", *[F.col("q")[i].cast("int").alias(n)
                                                for i, n in enumerate(("p25", "p50", "p75"))]))
