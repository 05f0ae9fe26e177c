"""Reports over the published license and practitioner relations.

All are single aggregates or filters over the marts; Spark combines partial
aggregates map-side, so a state or type that holds a large share of the
licenses costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.functions import after, canon, contains_ci, distinct_list, parse_date, state_code
from licentia.operators.relational import count_by, count_rows, ordered
from licentia.plans.registry_sql import canon_sql, parse_sql, registry_sql, state_code_sql

DEFAULT_CUTOFF = "2025-12-31"
DEFAULT_AS_OF = "2026-06-30"
DEFAULT_WINDOW_DAYS = 90


# -- the three questions -----------------------------------------------------------
def registered_nurse_count(practitioners: DataFrame, text: str = "REGISTERED NURSE") -> DataFrame:
    """Practitioners whose license types mention ``text`` in any case."""
    return count_rows(practitioners.where(contains_ci("license_types", text)), "registered_nurses")


def license_counts_by_state(licenses: DataFrame) -> DataFrame:
    """Licenses per normalized state, ascending, NULL last."""
    return ordered(count_by(licenses, ["license_state"], "license_count"), ["license_state"])


def licenses_expiring_after(licenses: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Licenses whose parsed expiration is strictly after ``cutoff``."""
    name = "licenses_expiring_after_" + cutoff.replace("-", "_")
    return count_rows(licenses.where(after(parse_date("expiration_date"), cutoff)), name)


# -- license reports -------------------------------------------------------------
def licenses_by_state_and_status(licenses: DataFrame) -> DataFrame:
    return count_by(licenses, ["license_state", "license_status"], "license_count")


def licenses_by_type(licenses: DataFrame) -> DataFrame:
    return licenses.groupBy("license_state", "license_type").agg(
        F.count(F.lit(1)).alias("license_count"),
        F.count(F.when(F.col("license_status") == F.lit("Active"), F.lit(1))).alias("active_count"))


def expirations_by_month(licenses: DataFrame) -> DataFrame:
    month = F.trunc(parse_date("expiration_date"), "month").alias("expiration_month")
    return count_by(licenses, ["license_state", month], "license_count")


def licenses_issued_by_year(licenses: DataFrame) -> DataFrame:
    year = F.year(parse_date("issue_date")).alias("issue_year")
    return count_by(licenses, ["license_state", year], "license_count")


def licenses_with_parsed_dates(licenses: DataFrame) -> DataFrame:
    return licenses.select("id", "issue_date", "expiration_date",
                           parse_date("issue_date").alias("issue_on"),
                           parse_date("expiration_date").alias("expires_on"))


def licenses_expiring_within_window(licenses: DataFrame, as_of: str = DEFAULT_AS_OF,
                                    days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Active licenses expiring between ``as_of`` and ``as_of + days``, both included."""
    start = F.to_date(F.lit(as_of))
    expires = parse_date("expiration_date")
    return (licenses.where(F.col("license_status") == F.lit("Active"))
            .withColumn("expires_on", expires)
            .where(F.col("expires_on").between(start, F.date_add(start, days)))
            .select("id", "license_state", "license_number", "license_type", "first_name",
                    "last_name", "practitioner_full_name", "expires_on",
                    F.datediff("expires_on", start).alias("days_left")))


def expired_but_active(licenses: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active licenses whose parsed expiration is before ``as_of``."""
    day = F.to_date(F.lit(as_of))
    return (licenses.where(F.col("license_status") == F.lit("Active"))
            .withColumn("expired_on", parse_date("expiration_date"))
            .where(F.col("expired_on") < day)
            .select("id", "license_state", "license_number", "expiration_date", "expired_on",
                    F.datediff(day, "expired_on").alias("days_overdue")))


def license_number_type_conflicts(licenses: DataFrame) -> DataFrame:
    """(state, number) pairs carrying two or more license types."""
    return (licenses.where(F.col("license_number").isNotNull())
            .groupBy("license_state", "license_number")
            .agg(F.count_distinct("license_type").alias("type_count"),
                 distinct_list("license_type").alias("types"))
            .where(F.col("type_count") >= 2))


def misc_state_status_agreement(licenses: DataFrame) -> DataFrame:
    """Aggregator active flag versus the state feed's status for licenses both report.

    Each side is first counted per (state, number, value); the pair counts
    are products of those counts, so no pair is ever materialized, even when
    one number is shared by many licenses.
    """
    misc = (licenses.where(F.col("state_source") == F.lit("misc"))
            .groupBy("license_state", "license_number",
                     F.upper(F.trim("active")).alias("misc_active"))
            .agg(F.count(F.lit(1)).alias("n_misc")))
    other = (licenses.where(F.col("state_source") != F.lit("misc"))
             .groupBy("license_state", "license_number", F.col("license_status").alias("feed_status"))
             .agg(F.count(F.lit(1)).alias("n_feed")))
    return (misc.join(other, ["license_state", "license_number"])
            .groupBy("license_state", "misc_active", "feed_status")
            .agg(F.sum(F.col("n_misc") * F.col("n_feed")).cast("bigint").alias("pairs")))


def cross_state_practitioners(licenses: DataFrame) -> DataFrame:
    """People (canonical full name, birth year) with licenses in two or more states."""
    name = canon("practitioner_full_name")
    return (licenses.where(name != F.lit(""))
            .groupBy(name.alias("full_name"),
                     F.coalesce("birth_year", F.lit(0)).alias("birth_year"))
            .agg(F.count_distinct("license_state").alias("state_count"),
                 distinct_list("license_state").alias("states"),
                 F.count(F.lit(1)).alias("license_count"))
            .where(F.col("state_count") >= 2))


# -- practitioner reports -------------------------------------------------------
def practitioners_without_active_license(practitioners: DataFrame) -> DataFrame:
    return practitioners.where(F.col("authorized_to_practice_in") == F.lit("")).select(
        "id", "first_name", "middle_name", "last_name", "license_types")


def practitioner_license_count_distribution(people: DataFrame) -> DataFrame:
    return count_by(people, ["primary_state", "license_count"], "practitioners")


def nameless_practitioners(people: DataFrame) -> DataFrame:
    nameless = F.coalesce(F.trim("practitioner_full_name"), F.lit("")) == F.lit("")
    return people.where(nameless).select("practitioner_id", "primary_state", "birth_year", "license_count")


def multi_license_practitioners(rollup: DataFrame) -> DataFrame:
    """Practitioners with two or more license records, with their types and Active states.

    ``rollup`` is the fused practitioner aggregate, which already holds both
    the all_practitioners columns and the practitioner mart lists, so no
    join is needed.
    """
    return rollup.where(F.col("license_count") >= 2).select(
        "practitioner_id", "practitioner_full_name", "birth_year", "primary_state", "license_count",
        F.coalesce("license_types", F.lit("")).alias("license_types"),
        F.coalesce("authorized_to_practice_in", F.lit("")).alias("authorized_to_practice_in"))


# -- reference SQL -------------------------------------------------------------
REGISTERED_NURSE_COUNT_SQL = registry_sql("""
select count(*) as registered_nurses from practitioners_mart
where upper(license_types) like '%REGISTERED NURSE%'
""")

LICENSE_COUNTS_BY_STATE_SQL = registry_sql("""
select license_state, count(*) as license_count from licenses_mart
group by license_state order by license_state asc nulls last
""")

LICENSES_EXPIRING_AFTER_SQL = registry_sql(f"""
select count(*) as licenses_expiring_after_2025_12_31 from licenses_mart
where {parse_sql('expiration_date')} > date '2025-12-31'
""")

LICENSES_BY_STATE_AND_STATUS_SQL = registry_sql("""
select license_state, license_status, count(*) as license_count from licenses_mart group by all
""")

LICENSES_BY_TYPE_SQL = registry_sql("""
select license_state, license_type, count(*) as license_count,
  count(*) filter (where license_status = 'Active') as active_count
from licenses_mart group by all
""")

EXPIRATIONS_BY_MONTH_SQL = registry_sql(f"""
select license_state, cast(date_trunc('month', {parse_sql('expiration_date')}) as date) as expiration_month,
  count(*) as license_count from licenses_mart group by all
""")

LICENSES_ISSUED_BY_YEAR_SQL = registry_sql(f"""
select license_state, cast(year({parse_sql('issue_date')}) as integer) as issue_year,
  count(*) as license_count from licenses_mart group by all
""")

LICENSES_WITH_PARSED_DATES_SQL = registry_sql(f"""
select id, issue_date, expiration_date, {parse_sql('issue_date')} as issue_on,
  {parse_sql('expiration_date')} as expires_on from licenses_mart
""")

LICENSES_EXPIRING_WITHIN_WINDOW_SQL = registry_sql(f"""
, parsed as (select *, {parse_sql('expiration_date')} as expires_on from licenses_mart
             where license_status = 'Active')
select id, license_state, license_number, license_type, first_name, last_name, practitioner_full_name,
  expires_on, cast(expires_on - date '2026-06-30' as integer) as days_left
from parsed where expires_on between date '2026-06-30' and date '2026-06-30' + 90
""")

EXPIRED_BUT_ACTIVE_SQL = registry_sql(f"""
, parsed as (select *, {parse_sql('expiration_date')} as expired_on from licenses_mart
             where license_status = 'Active')
select id, license_state, license_number, expiration_date, expired_on,
  cast(date '2026-06-30' - expired_on as integer) as days_overdue
from parsed where expired_on < date '2026-06-30'
""")

LICENSE_NUMBER_TYPE_CONFLICTS_SQL = registry_sql("""
select license_state, license_number, count(distinct license_type) as type_count,
  string_agg(distinct license_type, ', ' order by license_type) as types
from licenses_mart where license_number is not null
group by license_state, license_number having count(distinct license_type) >= 2
""")

MISC_STATE_STATUS_AGREEMENT_SQL = registry_sql("""
select m.license_state, upper(trim(m.active, ' ')) as misc_active, o.license_status as feed_status,
  count(*) as pairs
from licenses_mart m join licenses_mart o
  on m.license_state = o.license_state and m.license_number = o.license_number
where m.state_source = 'misc' and o.state_source <> 'misc'
group by all
""")

CROSS_STATE_PRACTITIONERS_SQL = registry_sql(f"""
select {canon_sql('practitioner_full_name')} as full_name, cast(coalesce(birth_year, 0) as integer) as birth_year,
  count(distinct license_state) as state_count,
  string_agg(distinct license_state, ', ' order by license_state) as states,
  count(*) as license_count
from licenses_mart where {canon_sql('practitioner_full_name')} <> ''
group by 1, 2 having count(distinct license_state) >= 2
""")

PRACTITIONERS_WITHOUT_ACTIVE_LICENSE_SQL = registry_sql("""
select id, first_name, middle_name, last_name, license_types from practitioners_mart
where authorized_to_practice_in = ''
""")

PRACTITIONER_LICENSE_COUNT_DISTRIBUTION_SQL = registry_sql("""
select primary_state, license_count, count(*) as practitioners from all_practitioners group by all
""")

NAMELESS_PRACTITIONERS_SQL = registry_sql("""
select practitioner_id, primary_state, birth_year, license_count from all_practitioners
where coalesce(trim(practitioner_full_name, ' '), '') = ''
""")

MULTI_LICENSE_PRACTITIONERS_SQL = registry_sql("""
select a.practitioner_id, a.practitioner_full_name, a.birth_year, a.primary_state, a.license_count,
  p.license_types, p.authorized_to_practice_in
from all_practitioners a join practitioners_mart p on a.practitioner_id = p.id
where a.license_count >= 2
""")

EXPORT_LICENSES_BY_STATE_SQL = registry_sql("""
select license_state, count(*) as row_count from licenses_mart group by license_state
""")


def identity_splits_by_state_spelling(people: DataFrame) -> DataFrame:
    """People whose exact-match identity is split only by how their state is spelled.

    Groups practitioners by canonical full name, birth year (0 if unknown) and
    normalized state; a group holding two or more practitioner ids is one
    person counted several times because the raw state text differs (for
    example 'WA' and 'WASHINGTON'). Nameless practitioners are left out.
    """
    name = canon("practitioner_full_name")
    return (people.where(name != F.lit(""))
            .groupBy(name.alias("full_name"), F.coalesce("birth_year", F.lit(0)).alias("birth_year"),
                     state_code("primary_state").alias("license_state"))
            .agg(F.count(F.lit(1)).alias("practitioner_ids"),
                 distinct_list("primary_state").alias("state_spellings"),
                 F.sum("license_count").alias("license_records"))
            .where(F.col("practitioner_ids") >= 2))


IDENTITY_SPLITS_BY_STATE_SPELLING_SQL = registry_sql(f"""
select {canon_sql('practitioner_full_name')} as full_name, cast(coalesce(birth_year, 0) as integer) as birth_year,
  {state_code_sql('primary_state')} as license_state, count(*) as practitioner_ids,
  string_agg(distinct primary_state, ', ' order by primary_state) as state_spellings,
  cast(sum(license_count) as bigint) as license_records
from all_practitioners where {canon_sql('practitioner_full_name')} <> ''
group by 1, 2, 3 having count(*) >= 2
""")
