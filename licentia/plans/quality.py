"""Data tests over the built relations.

Each test returns its violating rows as a DataFrame; an empty result passes.
Tests report what they find and never repair the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licentia.functions import LICENSE_STATUSES, is_blank, packed_key, practitioner_id, unpacked_key
from licentia.operators.relational import count_rows, duplicate_keys, reconcile
from licentia.plans.registry_sql import canon_sql, key_sql, registry_sql

TEST_NAMES = (
    "check_not_null_ids", "check_unique_ids", "check_license_status_values",
    "check_active_has_expiration", "check_state_license_id_unique", "check_practitioner_ids_match",
)


# -- generic column tests ------------------------------------------------------
def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL ('' is a value)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    return duplicate_keys(df.where(F.col(column).isNotNull()), [column])


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Values outside an allowed list, with counts; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))


def required_when(df: DataFrame, column: str, condition) -> DataFrame:
    """Rows meeting ``condition`` whose column is NULL or blank."""
    return df.where(condition & is_blank(column))


# -- the six registry tests ------------------------------------------------------
def check_not_null_ids(licenses: DataFrame, practitioners: DataFrame, records: DataFrame,
                       people: DataFrame) -> DataFrame:
    """NULL identifier counts for the four keyed relations, one row each (0 included)."""
    checks = [("licenses", "id", licenses), ("practitioners", "id", practitioners),
              ("all_licenses", "state_license_id", records),
              ("all_practitioners", "practitioner_id", people)]
    parts = [count_rows(not_null(df, c), "null_rows")
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_rows")
             for t, c, df in checks]
    return reduce(DataFrame.unionByName, parts)


def check_unique_ids(licenses: DataFrame, practitioners: DataFrame, people: DataFrame) -> DataFrame:
    """Identifier values that occur more than once, per relation."""
    checks = [("licenses", "id", licenses), ("practitioners", "id", practitioners),
              ("all_practitioners", "practitioner_id", people)]
    parts = [unique(df.select(packed_key(c).alias(c)), c).select(
                 F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), unpacked_key(c).alias("value"), "row_count")
             for t, c, df in checks]
    return reduce(DataFrame.unionByName, parts)


def check_license_status_values(licenses: DataFrame) -> DataFrame:
    """license_status values outside the five normalized ones, with counts."""
    return accepted_values(licenses, "license_status", LICENSE_STATUSES)


def check_active_has_expiration(licenses: DataFrame) -> DataFrame:
    """Active licenses whose expiration date is NULL or blank."""
    return required_when(licenses, "expiration_date", F.col("license_status") == F.lit("Active")).select(
        "id", "license_state", "license_number", "license_status", "expiration_date")


def check_state_license_id_unique(records: DataFrame) -> DataFrame:
    """Per-feed license keys carried by more than one license record."""
    packed = records.select(packed_key("state_license_id").alias("state_license_id"))
    return duplicate_keys(packed, ["state_license_id"]).withColumn("state_license_id", unpacked_key("state_license_id"))


def check_practitioner_ids_match(licenses: DataFrame, practitioners: DataFrame) -> DataFrame:
    """Practitioner ids recomputed from the license mart versus the practitioner mart.

    The recomputation hashes the normalized license state while the
    practitioner mart hashes the raw state, so differences are expected and
    reported as they are.
    """
    recomputed = licenses.select(
        packed_key(practitioner_id("practitioner_full_name", "birth_year", "license_state")).alias("practitioner_id"))
    published = practitioners.select(packed_key("id").alias("practitioner_id"))
    return reconcile(recomputed, published, "practitioner_id",
                     ("in_licenses_not_practitioners", "in_practitioners_not_licenses")
                     ).withColumn("practitioner_id", unpacked_key("practitioner_id"))


def run_data_tests(licenses: DataFrame, practitioners: DataFrame, records: DataFrame,
                   people: DataFrame) -> dict[str, DataFrame]:
    return {
        "check_not_null_ids": check_not_null_ids(licenses, practitioners, records, people),
        "check_unique_ids": check_unique_ids(licenses, practitioners, people),
        "check_license_status_values": check_license_status_values(licenses),
        "check_active_has_expiration": check_active_has_expiration(licenses),
        "check_state_license_id_unique": check_state_license_id_unique(records),
        "check_practitioner_ids_match": check_practitioner_ids_match(licenses, practitioners),
    }


def data_quality_report(results: dict[str, DataFrame]) -> DataFrame:
    """One row per test: violations and whether it passed.

    The six counts are computed as one union of global aggregates, so a
    failing test never stops the others.
    """
    parts = []
    for name in TEST_NAMES:
        df = results[name]
        n = F.sum("null_rows") if name == "check_not_null_ids" else F.count(F.lit(1))
        parts.append(df.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("test_name"), "violations"))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


# -- reference SQL -------------------------------------------------------------
CHECK_NOT_NULL_IDS_SQL = registry_sql("""
select 'licenses' as table_name, 'id' as column_name, cast(count(*) filter (where id is null) as bigint) as null_rows from licenses_mart
union all select 'practitioners', 'id', cast(count(*) filter (where id is null) as bigint) from practitioners_mart
union all select 'all_licenses', 'state_license_id', cast(count(*) filter (where state_license_id is null) as bigint) from all_licenses
union all select 'all_practitioners', 'practitioner_id', cast(count(*) filter (where practitioner_id is null) as bigint) from all_practitioners
""")

CHECK_UNIQUE_IDS_SQL = registry_sql("""
select 'licenses' as table_name, 'id' as column_name, id as value, count(*) as row_count
from licenses_mart where id is not null group by id having count(*) > 1
union all select 'practitioners', 'id', id, count(*) from practitioners_mart
where id is not null group by id having count(*) > 1
union all select 'all_practitioners', 'practitioner_id', practitioner_id, count(*) from all_practitioners
where practitioner_id is not null group by practitioner_id having count(*) > 1
""")

CHECK_LICENSE_STATUS_VALUES_SQL = registry_sql("""
select license_status, count(*) as row_count from licenses_mart
where license_status is not null
  and license_status not in ('Active', 'Inactive', 'Expired', 'Suspended', 'Unknown')
group by license_status
""")

CHECK_ACTIVE_HAS_EXPIRATION_SQL = registry_sql("""
select id, license_state, license_number, license_status, expiration_date from licenses_mart
where license_status = 'Active' and coalesce(trim(expiration_date, ' '), '') = ''
""")

CHECK_STATE_LICENSE_ID_UNIQUE_SQL = registry_sql("""
select state_license_id, count(*) as row_count from all_licenses
group by state_license_id having count(*) > 1
""")

_RECOMPUTED_PID_SQL = key_sql(canon_sql("practitioner_full_name"), "coalesce(birth_year, 0)",
                              canon_sql("license_state"))

CHECK_PRACTITIONER_IDS_MATCH_SQL = registry_sql(f"""
, recomputed as (select distinct {_RECOMPUTED_PID_SQL} as pid from licenses_mart),
published as (select distinct id as pid from practitioners_mart)
select pid as practitioner_id, 'in_licenses_not_practitioners' as reason from recomputed
where pid not in (select pid from published)
union all
select pid, 'in_practitioners_not_licenses' from published where pid not in (select pid from recomputed)
""")

DATA_QUALITY_REPORT_SQL = registry_sql(f"""
, counts as (
  select 'check_not_null_ids' as test_name, cast((select count(*) filter (where id is null) from licenses_mart)
    + (select count(*) filter (where id is null) from practitioners_mart)
    + (select count(*) filter (where state_license_id is null) from all_licenses)
    + (select count(*) filter (where practitioner_id is null) from all_practitioners) as bigint) as violations
  union all select 'check_unique_ids', cast(
      (select count(*) from (select id from licenses_mart where id is not null group by id having count(*) > 1))
    + (select count(*) from (select id from practitioners_mart where id is not null group by id having count(*) > 1))
    + (select count(*) from (select practitioner_id from all_practitioners where practitioner_id is not null
                             group by practitioner_id having count(*) > 1)) as bigint)
  union all select 'check_license_status_values', cast((select count(distinct license_status) from licenses_mart
    where license_status not in ('Active', 'Inactive', 'Expired', 'Suspended', 'Unknown')) as bigint)
  union all select 'check_active_has_expiration', cast((select count(*) from licenses_mart
    where license_status = 'Active' and coalesce(trim(expiration_date, ' '), '') = '') as bigint)
  union all select 'check_state_license_id_unique', cast((select count(*) from (select state_license_id
    from all_licenses group by state_license_id having count(*) > 1)) as bigint)
  union all select 'check_practitioner_ids_match', cast((
      select count(*) from (select distinct {_RECOMPUTED_PID_SQL} as pid from licenses_mart) a
      where not exists (select 1 from practitioners_mart b where b.id = a.pid)) + (
      select count(*) from practitioners_mart b where not exists (
        select 1 from (select distinct {_RECOMPUTED_PID_SQL} as pid from licenses_mart) a where a.pid = b.id)) as bigint)
)
select test_name, violations, violations = 0 as passed from counts
""")
