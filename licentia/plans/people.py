"""Licenses seen with their holders, and people followed across states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from licentia.functions import canon, license_status, parse_date
from licentia.functions.text import STATE_ALIASES, distinct_list, is_blank, state_code
from licentia.operators.relational import enrich, union_all
from licentia.plans.linkage import name_key
from licentia.plans.registry import license_columns, license_survivors, practitioners_mart, with_practitioner_id
from licentia.plans.registry_sql import PID_SQL, canon_sql, full_name_sql, key_sql, parse_sql, registry_sql, state_code_sql, status_sql
from licentia.plans.staging import feed_spec, stage


def licenses_with_practitioner(records: DataFrame) -> DataFrame:
    """Every published license with its holder's id, license types and active states.

    The holder is found from the surviving record, whose state is still as delivered.
    """
    licenses = with_practitioner_id(license_survivors(records)).select(*license_columns(), "practitioner_id")
    holders = practitioners_mart(records).select(
        F.col("id").alias("practitioner_id"), F.col("license_types").alias("practitioner_license_types"),
        "authorized_to_practice_in")
    return enrich(licenses, holders, ["practitioner_id"], {}).select(
        "id", "license_state", "license_number", "license_type", "license_status", "practitioner_full_name",
        "practitioner_id", "practitioner_license_types", "authorized_to_practice_in")


def _people(records: DataFrame, *more: Column) -> DataFrame:
    """(name_key, birth_year, code, active) and more for each record with a name and a known state.

    A person is a name, whatever its word order and initials, and a birth year
    (0 if unknown).
    """
    code = state_code(F.trim("state"), otherwise=None)
    people = records.select(name_key("practitioner_full_name").alias("name_key"),
                            F.coalesce("birth_year", F.lit(0)).alias("birth_year"), code.alias("code"),
                            (license_status("license_status_raw") == "Active").alias("active"), *more)
    return people.where((F.col("name_key") != "") & F.col("code").isNotNull())


def practitioner_active_states_normalized(records: DataFrame) -> DataFrame:
    """People with records in two or more states, and the states where one of them is Active."""
    return (_people(records).groupBy("name_key", "birth_year")
            .agg(F.min("code").alias("least"), F.max("code").alias("greatest"), distinct_list("code").alias("licensed_in"),
                 distinct_list("code", where=F.col("active")).alias("active_in"))
            .where("least < greatest").drop("least", "greatest"))


def disciplined_but_active_elsewhere(raw: dict[str, DataFrame]) -> DataFrame:
    """People with a disciplined record in one state and an Active one in another, with all such states.

    Discipline is a suspended or revoked status, a Massachusetts revocation
    date or compliance action, or an action taken in Washington, however old.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (
        "state", "license_status_raw", "practitioner_full_name", "revoked_date", "compliance_actions", "ActionTaken")]
        + [T.StructField("birth_year", T.IntegerType())])
    records = union_all([stage(df, feed_spec(feed), schema=schema) for feed, df in raw.items()])
    disciplined = (F.coalesce(canon("license_status_raw").isin("SUSPENDED", "S", "REVOKED"), F.lit(False))
                   | ~is_blank("revoked_date") | ~is_blank("compliance_actions") | (canon("ActionTaken") == "YES"))
    marked = _people(records, disciplined.alias("disciplined")).where("active or disciplined")
    return (marked.groupBy("name_key", "birth_year")
            .agg(F.min("code").alias("least"), F.max("code").alias("greatest"),
                 distinct_list("code", where=F.col("disciplined")).alias("disciplined_in"),
                 distinct_list("code", where=F.col("active")).alias("active_in"))
            .where("least < greatest and disciplined_in != '' and active_in != ''").drop("least", "greatest"))


def simultaneous_state_licenses(records: DataFrame) -> DataFrame:
    """The unbroken runs of days on which a person was licensed in both of two states.

    A record is valid from its issue day through its expiration day. Per
    person and state, records are first joined into runs of days. Then each pair
    of states is gone through in order of time: a run overlaps with the other
    state's run that began last before it, or with none, so runs are never paired.
    """
    valid = _people(records, parse_date("original_issue_date_raw").alias("start"), parse_date("expiration_date_raw").alias("end"))
    person = ["name_key", "birth_year"]
    valid = valid.where("start <= end").select(*person, "code", "start", "end").distinct()
    by_start = Window.partitionBy(*person, "code").orderBy("start", "end")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("start") > F.date_add(covered, 1)).cast("int"), F.lit(1))
    runs = (valid.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*person, "code", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))

    others = F.explode(F.array_remove(F.array(*map(F.lit, STATE_ALIASES)), F.col("code"))).alias("other")
    paired = runs.select(*person, "code", others, "start", "end").withColumns({
        "state_a": F.least("code", "other"), "state_b": F.greatest("code", "other")})
    before = (Window.partitionBy(*person, "state_a", "state_b").orderBy("start", "code")
              .rowsBetween(Window.unboundedPreceding, -1))
    ends = {s: F.last(F.when(F.col("code") == F.col(s), F.col("end")), ignorenulls=True).over(before) for s in ("state_a", "state_b")}
    other_end = F.when(F.col("code") == F.col("state_a"), ends["state_b"]).otherwise(ends["state_a"])
    return (paired.withColumn("other_end", other_end).where("other_end >= start")
            .select(*person, "state_a", "state_b", F.col("start").alias("valid_from"), F.least("end", "other_end").alias("valid_to")))


# -- reference SQL -------------------------------------------------------------
LICENSES_WITH_PRACTITIONER_SQL = registry_sql(f"""
select {key_sql('r.k0', 'r.k1', 'r.k2', 'r.k3')} as id, {state_code_sql('r.state')} as license_state, r.state_license_number as license_number,
  r.k3 as license_type, {status_sql('r.license_status_raw')} as license_status, r.practitioner_full_name,
  r.pid as practitioner_id, p.license_types as practitioner_license_types, p.authorized_to_practice_in
from (select *, {PID_SQL} as pid from licenses_ranked where rn = 1) r left join practitioners_mart p on p.id = r.pid
""")

_NAME_KEY_SQL = f"""array_to_string(list_sort(list_filter(string_split(
  regexp_replace({canon_sql('practitioner_full_name')}, '[,.]', '', 'g'), ' '), lambda w: length(w) >= 2)), ' ')"""
_PERSON_SQL = f"""{_NAME_KEY_SQL} as name_key, coalesce(birth_year, 0) as birth_year,
  {state_code_sql("trim(state, ' ')", 'null')} as code, {status_sql('license_status_raw')} = 'Active' as active"""

PRACTITIONER_ACTIVE_STATES_NORMALIZED_SQL = registry_sql(f"""
, people as (select {_PERSON_SQL} from all_licenses)
select name_key, birth_year, string_agg(distinct code, ', ' order by code) as licensed_in,
  coalesce(string_agg(distinct code, ', ' order by code) filter (active), '') as active_in
from people where name_key <> '' and code is not null group by all having count(distinct code) > 1
""")

DISCIPLINED_BUT_ACTIVE_ELSEWHERE_SQL = registry_sql(f"""
, records as (
  select state, practitioner_full_name, birth_year, license_status_raw, false as action from all_licenses
  union all
  select 'MA', licensee_name, null, status, trim(coalesce(revoked_date, ''), ' ') <> '' or trim(coalesce(compliance_actions, ''), ' ') <> ''
  from massachusetts
  union all
  select 'WA', {full_name_sql('FirstName', 'MiddleName', 'LastName')}, BirthYear, Status, {canon_sql('ActionTaken')} = 'YES'
  from washington
),
people as (
  select {_PERSON_SQL}, action or {canon_sql('license_status_raw')} in ('SUSPENDED', 'S', 'REVOKED') as disciplined from records
),
named as (select distinct * from people where name_key <> '' and code is not null)
select d.name_key, d.birth_year, string_agg(distinct d.code, ', ' order by d.code) as disciplined_in,
  string_agg(distinct a.code, ', ' order by a.code) as active_in
from named d join named a on d.name_key = a.name_key and d.birth_year = a.birth_year and d.disciplined and a.active
group by all having bool_or(d.code <> a.code)
""")

# All overlaps of two records of a person, joined where they overlap or touch.
SIMULTANEOUS_STATE_LICENSES_SQL = registry_sql(f"""
, people as (
  select distinct {_PERSON_SQL}, {parse_sql('original_issue_date_raw')} as first_day, {parse_sql('expiration_date_raw')} as last_day from all_licenses
),
both_valid as (
  select distinct a.name_key, a.birth_year, a.code as state_a, b.code as state_b, greatest(a.first_day, b.first_day) as first_day,
    least(a.last_day, b.last_day) as last_day
  from people a join people b on a.name_key = b.name_key and a.birth_year = b.birth_year and a.code < b.code
    and a.first_day <= b.last_day and b.first_day <= a.last_day
  where a.name_key <> '' and a.first_day <= a.last_day and b.first_day <= b.last_day
),
marked as (
  select *, first_day > 1 + max(last_day) over (partition by name_key, birth_year, state_a, state_b order by first_day, last_day
    rows between unbounded preceding and 1 preceding) as apart from both_valid
),
numbered as (
  select *, count(*) filter (apart) over (partition by name_key, birth_year, state_a, state_b order by first_day, last_day
    rows between unbounded preceding and current row) as run from marked
)
select name_key, birth_year, state_a, state_b, min(first_day) as valid_from, max(last_day) as valid_to
from numbered group by name_key, birth_year, state_a, state_b, run
""")
