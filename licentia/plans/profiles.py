"""Profiles of the license records and raw feeds, for feed owners and data stewards.

Every profile is one aggregate over the records (or one per raw feed), so it
reads its input once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from licentia.functions import (
    canon,
    date_pattern,
    is_blank,
    known_state,
    license_status,
    number_shape,
    parse_date,
    practitioner_id,
    state_code,
)
from licentia.operators.relational import count_by
from licentia.sources.feeds import FEED_COLUMNS, TYPED_COLUMNS
from licentia.plans.registry_sql import (
    PID_SQL,
    blank_sql,
    canon_sql,
    parse_sql,
    pattern_sql,
    registry_sql,
    state_code_sql,
    status_sql,
)


# -- vocabularies ----------------------------------------------------------------
def status_vocabulary_profile(records: DataFrame) -> DataFrame:
    return (records.groupBy("state_source", "license_status_raw")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select("state_source", "license_status_raw",
                    license_status("license_status_raw").alias("license_status"), "record_count"))


def license_type_vocabulary(records: DataFrame) -> DataFrame:
    return (records.groupBy("state_source", "license_type_raw")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select("state_source", "license_type_raw", canon("license_type_raw").alias("license_type"),
                    "record_count"))


def license_number_format_profile(records: DataFrame) -> DataFrame:
    return (records.groupBy("state_source", number_shape("state_license_number").alias("number_shape"))
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.count_distinct("state_license_number").alias("distinct_numbers"),
                 F.min("state_license_number").alias("example")))


def license_counts_by_feed(records: DataFrame) -> DataFrame:
    return (records.groupBy("state_source", "state")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.count_distinct("state_license_id").alias("distinct_keys"))
            .withColumn("repeated_records", F.col("record_count") - F.col("distinct_keys")))


def practitioners_by_license_type(records: DataFrame) -> DataFrame:
    pid = practitioner_id("practitioner_full_name", "birth_year", "state")
    return (records.groupBy(canon("license_type_raw").alias("license_type"))
            .agg(F.count_distinct(pid).alias("practitioners"), F.count(F.lit(1)).alias("records")))


# -- dates -------------------------------------------------------------------------
def unparseable_expiration_dates(records: DataFrame) -> DataFrame:
    bad = ~is_blank("expiration_date_raw") & parse_date("expiration_date_raw").isNull()
    return count_by(records.where(bad), ["state_source", "expiration_date_raw"], "record_count")


def date_format_profile(records: DataFrame) -> DataFrame:
    """Which accepted pattern reads each issue and expiration text, per feed."""
    columns = ("original_issue_date_raw", "expiration_date_raw")
    labelled = records.select("state_source", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), date_pattern(c).alias("pattern")) for c in columns
    ])).alias("d"))
    return count_by(labelled, ["state_source", "d.column_name", "d.pattern"], "record_count")


# -- validity ----------------------------------------------------------------------
QUARANTINE_REASONS = ("missing_number", "missing_type", "unparseable_expiration", "unknown_state")


def with_quarantine_reasons(records: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of validity rules a record breaks (empty if usable)."""
    checks = {
        "missing_number": is_blank("state_license_number"),
        "missing_type": canon("license_type_raw") == F.lit(""),
        "unparseable_expiration": ~is_blank("expiration_date_raw") & parse_date("expiration_date_raw").isNull(),
        "unknown_state": ~known_state("state"),
    }
    flags = [F.when(cond, F.lit(name)) for name, cond in checks.items()]
    return records.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def quarantine_reason_counts(flagged: DataFrame) -> DataFrame:
    return count_by(flagged.select("state_source", F.explode("reasons").alias("reason")),
                    ["state_source", "reason"], "record_count")


def out_of_state_addresses(staged_california: DataFrame) -> DataFrame:
    return count_by(staged_california.where(~F.col("address_state_raw").eqNullSafe(F.lit("CA"))),
                    ["address_state_raw"], "record_count")


def california_excluded_counts(excluded: DataFrame) -> DataFrame:
    return count_by(excluded, ["reason", "indiv_or_org"], "row_count")


# -- feed overlap ------------------------------------------------------------------
STATE_FEEDS = {"CA": "california", "MA": "massachusetts", "WA": "washington"}


def cross_feed_license_overlap(records: DataFrame) -> DataFrame:
    """Numbers per state in the state's own feed, in the aggregator, or both.

    One aggregate over distinct (state code, number) pairs with a flag per
    side; no join.
    """
    code = F.when(F.col("state_source") == F.lit("misc"), state_code("state", otherwise=None))
    for c, feed in STATE_FEEDS.items():
        code = code.when(F.col("state_source") == F.lit(feed), F.lit(c))
    sides = (records.where(F.col("state_license_number").isNotNull())
             .select(code.alias("license_state"), F.col("state_license_number").alias("number"),
                     (F.col("state_source") == F.lit("misc")).alias("is_misc"))
             .where(F.col("license_state").isNotNull())
             .groupBy("license_state", "number")
             .agg(F.max(F.col("is_misc").cast("int")).alias("in_misc"),
                  F.max((~F.col("is_misc")).cast("int")).alias("in_state")))
    counts = sides.groupBy("license_state").agg(
        F.count(F.when((F.col("in_misc") == 1) & (F.col("in_state") == 1), 1)).alias("in_both"),
        F.count(F.when((F.col("in_misc") == 0) & (F.col("in_state") == 1), 1)).alias("only_state_feed"),
        F.count(F.when((F.col("in_misc") == 1) & (F.col("in_state") == 0), 1)).alias("only_misc"))
    spark = records.sparkSession
    states = spark.createDataFrame([(c,) for c in STATE_FEEDS], "license_state string")
    return states.join(counts, "license_state", "left").select(
        "license_state", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("in_both", "only_state_feed", "only_misc")])


# -- raw feed profiles ---------------------------------------------------------------
def column_null_profile(table_name: str, raw: DataFrame) -> DataFrame:
    """NULL and blank counts for every column of a raw table, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in raw.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.trim(c) == F.lit(""), 1)).alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b_{f.name}"))
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`n_{f.name}`").alias("null_count"),
                 F.col(f"`b_{f.name}`").alias("blank_count"))
        for f in raw.schema.fields]))
    return wide.select(F.col("__rows").alias("row_count"), rows.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "row_count", "c.null_count",
        "c.blank_count")


def exact_duplicate_rows(table_name: str, raw: DataFrame) -> DataFrame:
    """Exact copies within a delivery and copies that differ only by delivery.

    Rows are first counted per distinct full row (partial aggregation absorbs
    heavy repetition), then the distinct rows are grouped by content.
    """
    content = [F.col(f"`{c}`") for c in raw.columns if c != "delivery_id"]
    per_row = raw.groupBy(*content, "delivery_id").agg(F.count(F.lit(1)).alias("n"))
    per_content = per_row.groupBy(*content).agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"))
    return per_content.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_content"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "distinct_rows", "distinct_content",
             (F.col("row_count") - F.col("distinct_rows")).alias("exact_copies"),
             (F.col("distinct_rows") - F.col("distinct_content")).alias("cross_delivery_copies"))


def union_profiles(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL -------------------------------------------------------------
STATUS_VOCABULARY_PROFILE_SQL = registry_sql(f"""
select state_source, license_status_raw, {status_sql('license_status_raw')} as license_status,
  count(*) as record_count from all_licenses group by state_source, license_status_raw
""")

LICENSE_TYPE_VOCABULARY_SQL = registry_sql(f"""
select state_source, license_type_raw, {canon_sql('license_type_raw')} as license_type,
  count(*) as record_count from all_licenses group by state_source, license_type_raw
""")

LICENSE_NUMBER_FORMAT_PROFILE_SQL = registry_sql("""
select state_source,
  regexp_replace(regexp_replace(state_license_number, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') as number_shape,
  count(*) as record_count, count(distinct state_license_number) as distinct_numbers,
  min(state_license_number) as example
from all_licenses group by 1, 2
""")

LICENSE_COUNTS_BY_FEED_SQL = registry_sql("""
select state_source, state, count(*) as record_count, count(distinct state_license_id) as distinct_keys,
  count(*) - count(distinct state_license_id) as repeated_records
from all_licenses group by state_source, state
""")

PRACTITIONERS_BY_LICENSE_TYPE_SQL = registry_sql(f"""
select {canon_sql('license_type_raw')} as license_type, count(distinct {PID_SQL}) as practitioners,
  count(*) as records from all_licenses group by 1
""")

UNPARSEABLE_EXPIRATION_DATES_SQL = registry_sql(f"""
select state_source, expiration_date_raw, count(*) as record_count from all_licenses
where not ({blank_sql('expiration_date_raw')}) and {parse_sql('expiration_date_raw')} is null
group by all
""")

DATE_FORMAT_PROFILE_SQL = registry_sql(f"""
select state_source, 'original_issue_date_raw' as column_name, {pattern_sql('original_issue_date_raw')} as pattern,
  count(*) as record_count from all_licenses group by all
union all
select state_source, 'expiration_date_raw', {pattern_sql('expiration_date_raw')}, count(*)
from all_licenses group by all
""")

_KNOWN_STATE_SQL = ("coalesce(upper(trim(state, ' ')) in ('CA', 'CALIFORNIA', 'CALIFORNIA-RN', 'MA', "
                    "'MASSACHUSETTS', 'WA', 'WASHINGTON'), false)")

QUARANTINE_INVALID_RECORDS_SQL = registry_sql(f"""
, reasons as (
  select state_source, 'missing_number' as reason from all_licenses where {blank_sql('state_license_number')}
  union all select state_source, 'missing_type' from all_licenses where {canon_sql('license_type_raw')} = ''
  union all select state_source, 'unparseable_expiration' from all_licenses
    where not ({blank_sql('expiration_date_raw')}) and {parse_sql('expiration_date_raw')} is null
  union all select state_source, 'unknown_state' from all_licenses where not {_KNOWN_STATE_SQL}
)
select state_source, reason, count(*) as record_count from reasons group by all
""")

OUT_OF_STATE_ADDRESSES_SQL = registry_sql("""
select address_state_raw, count(*) as record_count from stg_california
where address_state_raw is distinct from 'CA' group by address_state_raw
""")

CALIFORNIA_EXCLUDED_ROWS_SQL = """
select case when indiv_or_org is null then 'missing_flag' when indiv_or_org = 'O' then 'organization'
  else 'other_flag' end as reason, indiv_or_org, count(*) as row_count
from california where indiv_or_org is distinct from 'I' group by all
"""

CROSS_FEED_LICENSE_OVERLAP_SQL = registry_sql(f"""
, codes as (select * from (values ('CA', 'california'), ('MA', 'massachusetts'), ('WA', 'washington')) t(code, feed)),
s as (select distinct c.code, a.state_license_number as n from all_licenses a join codes c on a.state_source = c.feed
      where a.state_license_number is not null),
m as (select distinct {state_code_sql('state', 'null')} as code, state_license_number as n from all_licenses
      where state_source = 'misc' and state_license_number is not null)
select c.code as license_state,
  (select count(*) from s join m on s.code = m.code and s.n = m.n where s.code = c.code) as in_both,
  (select count(*) from s where s.code = c.code and not exists (select 1 from m where m.code = s.code and m.n = s.n)) as only_state_feed,
  (select count(*) from m where m.code = c.code and not exists (select 1 from s where s.code = m.code and s.n = m.n)) as only_misc
from codes c
""")


def _null_profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        blank = f"count(*) filter (where trim(\"{name}\", ' ') = '')" if is_text else "0"
        parts.append(f"select '{table}' as table_name, '{name}' as column_name, count(*) as row_count, "
                     f"count(*) filter (where \"{name}\" is null) as null_count, "
                     f"cast({blank} as bigint) as blank_count from {table}")
    return "\nunion all\n".join(parts)


def _duplicate_sql(table: str, columns: list[str]) -> str:
    content = ", ".join(f'"{c}"' for c in columns if c != "delivery_id")
    return (f"select '{table}' as table_name, count(*) as row_count, "
            f"(select count(*) from (select distinct * from {table})) as distinct_rows, "
            f"(select count(*) from (select distinct {content} from {table})) as distinct_content, "
            f"count(*) - (select count(*) from (select distinct * from {table})) as exact_copies, "
            f"(select count(*) from (select distinct * from {table})) - "
            f"(select count(*) from (select distinct {content} from {table})) as cross_delivery_copies "
            f"from {table}")


# Raw feed columns in table order, with whether each is text.
RAW_COLUMNS = {feed: [(c, c not in TYPED_COLUMNS) for c in cols] for feed, cols in FEED_COLUMNS.items()}

COLUMN_NULL_PROFILE_SQL = "\nunion all\n".join(_null_profile_sql(t, cols) for t, cols in RAW_COLUMNS.items())
EXACT_DUPLICATE_ROWS_SQL = "\nunion all\n".join(
    _duplicate_sql(t, [c for c, _ in cols]) for t, cols in RAW_COLUMNS.items())
