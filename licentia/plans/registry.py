"""The registry build: union of staged feeds, practitioner roll-up and the two marts.

Shuffles: the union adds none; the practitioner roll-up is one aggregate on
the practitioner id (partial aggregation first); the license mart is one
window on the logical license key, written as a top-1 so that Spark
pre-limits each key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from licentia.functions import (
    canon,
    distinct_list,
    license_key_parts,
    license_status,
    or_default,
    practitioner_id,
    state_code,
    state_license_id,
    surrogate_key,
)
from licentia.operators.relational import align, keep_first, survive, union_all
from licentia.plans.staging import COMMON_COLUMNS, feed_spec, stage
from licentia.sources.feeds import FEEDS, read_feeds

ALL_LICENSES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in COMMON_COLUMNS]
    + [T.StructField("birth_year", T.IntegerType()),
       T.StructField("compact_status", T.StringType()),
       T.StructField("active", T.StringType()),
       T.StructField("state_license_id", T.StringType())]
)
ALL_LICENSES_COLUMNS = tuple(ALL_LICENSES_SCHEMA.fieldNames())

LICENSE_KEY = ("__k_state", "__k_number", "__k_part_b", "__k_type")

LICENSES_COLUMNS = (
    "id", "license_state", "license_number", "license_type", "license_status", "first_name",
    "middle_name", "last_name", "issue_date", "expiration_date", "practitioner_full_name",
    "state_source", "state_license_number_part_b", "address_city", "address_state",
    "address_postal_code", "birth_year", "compact_status", "active", "state_license_id",
)

ALL_PRACTITIONERS_COLUMNS = (
    "practitioner_id", "practitioner_full_name", "practitioner_first_name",
    "practitioner_middle_name", "practitioner_last_name", "birth_year", "primary_state",
    "primary_city", "primary_address_state", "primary_postal_code", "compact_status_any",
    "active_any", "license_count",
)

PRACTITIONERS_COLUMNS = ("id", "first_name", "middle_name", "last_name", "license_types",
                         "authorized_to_practice_in")

# all_practitioners output column -> all_licenses source column (greatest non-NULL value).
REPRESENTATIVE_VALUES = {
    "practitioner_full_name": "practitioner_full_name",
    "practitioner_first_name": "practitioner_first_name",
    "practitioner_middle_name": "practitioner_middle_name",
    "practitioner_last_name": "practitioner_last_name",
    "birth_year": "birth_year",
    "primary_state": "state",
    "primary_city": "address_city",
    "primary_address_state": "address_state_raw",
    "primary_postal_code": "address_postal_code",
    "compact_status_any": "compact_status",
    "active_any": "active",
}


# -- union -------------------------------------------------------------------
def all_licenses(staged: dict[str, DataFrame], with_delivery: bool = False) -> DataFrame:
    """Bag union of the staged feeds, each cut to the 19 common columns."""
    schema = ALL_LICENSES_SCHEMA
    if with_delivery:
        schema = T.StructType(schema.fields + [T.StructField("delivery_id", T.LongType())])
    return union_all([align(staged[f], schema) for f in FEEDS if f in staged])


def stage_all(raw: dict[str, DataFrame], with_delivery: bool = False) -> dict[str, DataFrame]:
    return {feed: stage(df, feed_spec(feed), with_delivery) for feed, df in raw.items()}


def license_records(spark: SparkSession, source_dir: str, with_delivery: bool = False) -> DataFrame:
    """all_licenses straight from a folder of raw feed tables, one projection per feed."""
    raw = read_feeds(spark, source_dir)
    return union_all([stage(raw[f], feed_spec(f), with_delivery, ALL_LICENSES_SCHEMA) for f in FEEDS])


# -- practitioners -------------------------------------------------------------
def with_practitioner_id(records: DataFrame, name: str = "practitioner_id") -> DataFrame:
    return records.withColumn(name, practitioner_id("practitioner_full_name", "birth_year", "state"))


def practitioner_rollup(records: DataFrame) -> DataFrame:
    """One aggregate per practitioner id serving both practitioner relations.

    Holds the all_practitioners columns plus ``license_types`` and
    ``authorized_to_practice_in``. Both relations group the same records by
    the same key, so one shuffle computes both; the per-column maxima and the
    small distinct sets combine map-side before the shuffle.
    """
    active = license_status("license_status_raw") == F.lit("Active")
    lists = [distinct_list(canon("license_type_raw")).alias("license_types"),
             distinct_list("state", where=active).alias("authorized_to_practice_in")]
    return survive(with_practitioner_id(records), ["practitioner_id"], REPRESENTATIVE_VALUES,
                   count_as="license_count", extra=lists)


def all_practitioners(records_or_rollup: DataFrame) -> DataFrame:
    """Practitioners resolved by exact canonical name, birth year and raw state."""
    df = records_or_rollup
    if "license_count" not in df.columns:
        df = practitioner_rollup(df)
    return df.select(*ALL_PRACTITIONERS_COLUMNS)


def practitioners_mart(records_or_rollup: DataFrame) -> DataFrame:
    """One row per practitioner: names, distinct license types, raw states with an Active record.

    Built from the records before deduplication, so an Active record that
    loses the license survivor choice still authorizes practice.
    """
    df = records_or_rollup
    if "license_count" not in df.columns:
        df = practitioner_rollup(df)
    return df.select(
        F.col("practitioner_id").alias("id"),
        F.col("practitioner_first_name").alias("first_name"),
        F.col("practitioner_middle_name").alias("middle_name"),
        F.col("practitioner_last_name").alias("last_name"),
        or_default("license_types", "").alias("license_types"),
        or_default("authorized_to_practice_in", "").alias("authorized_to_practice_in"),
    )


# -- licenses ------------------------------------------------------------------
def with_license_key(records: DataFrame) -> DataFrame:
    """Add the four logical-key parts as columns."""
    parts = license_key_parts("state", "state_license_number", "state_license_number_part_b",
                              "license_type_raw")
    return records.select("*", *[p.alias(n) for p, n in zip(parts, LICENSE_KEY)])


def survivor_order(columns=ALL_LICENSES_COLUMNS):
    """Greatest expiration text first (NULL last), then the other columns ascending, NULLs last."""
    return [F.col("expiration_date_raw").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in columns if c != "expiration_date_raw"]


def first_records(keyed: DataFrame, keys: list, before: tuple = ()) -> DataFrame:
    """The first record per key by ``before`` and then ``survivor_order``.

    A record's per-feed key is a hash of three other columns, and hashes do
    not compress; it stays behind while records move and is then worked out
    again. A key that does not follow from the record travels as it is.
    """
    own, carried = state_license_id("state", "state_license_number", "license_type_raw"), F.col("state_license_id")
    light = keyed.withColumn("state_license_id", F.when(carried == own, "=").otherwise(F.concat(F.lit("!"), carried)))
    first = keep_first(light, keys, [*before, *survivor_order()])
    return first.withColumn("state_license_id", F.when(carried == "=", own).otherwise(F.expr("substring(state_license_id, 2)")))


def license_survivors(records: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One surviving record per logical key (and ``extra_keys``), key parts kept."""
    keyed = with_license_key(records)
    keys = [F.col(k) for k in (*LICENSE_KEY, *extra_keys)]
    return first_records(keyed, keys)


def license_columns() -> list:
    """Published license columns computed from a keyed survivor row."""
    return [
        surrogate_key(*LICENSE_KEY).alias("id"),
        state_code("state").alias("license_state"),
        F.col("state_license_number").alias("license_number"),
        F.col("__k_type").alias("license_type"),
        license_status("license_status_raw").alias("license_status"),
        F.col("practitioner_first_name").alias("first_name"),
        F.col("practitioner_middle_name").alias("middle_name"),
        F.col("practitioner_last_name").alias("last_name"),
        F.col("original_issue_date_raw").alias("issue_date"),
        F.col("expiration_date_raw").alias("expiration_date"),
        "practitioner_full_name", "state_source", "state_license_number_part_b", "address_city",
        F.col("address_state_raw").alias("address_state"),
        "address_postal_code", "birth_year", "compact_status", "active", "state_license_id",
    ]


def licenses_mart(records: DataFrame) -> DataFrame:
    """One row per logical license with a deterministic survivor, keyed and normalized."""
    return license_survivors(records).select(*license_columns())
