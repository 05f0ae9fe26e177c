"""The multi-state aggregator: its packed name and certification fields, and its reports beside the states' own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from licentia.functions import canon, license_status, state_code
from licentia.operators.relational import keep_first
from licentia.plans.registry import survivor_order
from licentia.plans.registry_sql import SURVIVOR_ORDER, canon_sql, registry_sql, state_code_sql, status_sql

# The text fields of one certification object and the output column each fills.
CERTIFICATION_FIELDS = {
    "Certification expiration date": "certification_expiration",
    "Focus/Specialty": "focus_specialty",
    "Focus/Specialty expiration date": "focus_expiration",
    "Prescription authority": "prescription_authority",
}
CERTIFICATIONS_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(name, T.StringType()) for name in CERTIFICATION_FIELDS]))


def certification_details(misc: DataFrame) -> DataFrame:
    """One row per certification object in the JSON array of each aggregator row.

    Only texts that are JSON arrays as a whole qualify (a lone object is not
    read as a one-element array, and nothing may follow the array); fields are
    kept as written and a missing field is NULL.
    """
    # The parser stops at the end of the first value. Inside another array it has to read on.
    text = F.concat(F.lit("["), "advanced_practice_license_recognition_information", F.lit("]"))
    outer = F.from_json(text, T.ArrayType(CERTIFICATIONS_SCHEMA))
    parsed = F.when(F.size(outer) == 1, F.get(outer, F.lit(0)))
    exploded = misc.select("license_state", "license", "name_on_license",
                           F.posexplode(parsed).alias("pos", "cert"))
    return exploded.where(F.col("cert").isNotNull()).select(
        "license_state", "license", "name_on_license", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("cert").getField(name).alias(out) for name, out in CERTIFICATION_FIELDS.items()])


def split_names(misc: DataFrame) -> DataFrame:
    """Split 'LAST, FIRST MIDDLE' into last, first and middle names; case is kept.

    Without a comma all three are NULL. Parts are trimmed of outer spaces, the
    given names split on runs of spaces, and empty parts become NULL.
    """
    name = F.col("name_on_license")
    has_comma = F.coalesce(name.contains(","), F.lit(False))
    last = F.trim(F.substring_index(name, ",", 1))
    rest = F.trim(F.expr("substr(name_on_license, instr(name_on_license, ',') + 1)"))
    words = F.split(rest, " +")
    first = F.element_at(words, 1)
    middle = F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), " ")
    middle = F.when(F.size(words) > 1, middle)
    return misc.select(
        "license_state", "license", "name_on_license",
        F.when(has_comma, F.nullif(first, F.lit(""))).alias("first_name"),
        F.when(has_comma, F.nullif(middle, F.lit(""))).alias("middle_name"),
        F.when(has_comma, F.nullif(last, F.lit(""))).alias("last_name"),
    )


def shared_license_number(state: str = "state", number: str = "state_license_number") -> tuple[Column, Column]:
    """State and number by which the aggregator and the state feeds name the same license.

    The aggregator puts RN before some California numbers, and has two more names for that state.
    """
    code = F.when(canon(state) == "CALIFORNIA-VN", "CA").otherwise(F.coalesce(state_code(F.trim(state), otherwise=None), canon(state)))
    plain = F.replace(F.upper(F.coalesce(number, F.lit(""))), F.lit(" "), F.lit(""))
    return code, F.when(code == "CA", F.regexp_replace(plain, "^RN(?=[0-9])", "")).otherwise(plain)


def status_as_of(records_with_delivery: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each license report of the aggregator beside what the state itself had last reported by then.

    Both sides shrink to one record per license and extract. In order of time,
    the state's last status is then carried forward to the aggregator's reports.
    """
    state, number = shared_license_number()
    records = (records_with_delivery.join(manifest.select("delivery_id", "extract_date"), "delivery_id")
               .withColumns({"license_state": state, "license_number": number, "reported": F.col("state_source") == "misc"})
               .where(~F.col("license_number").rlike("^0*$")))
    license_ = ["license_state", "license_number"]
    latest = keep_first(records, [F.col(c) for c in (*license_, "reported", "extract_date")], survivor_order())
    said = F.when(~F.col("reported"), F.struct(license_status("license_status_raw").alias("status"), F.col("extract_date").alias("on")))
    # A state's extract of the same day comes before the report.
    so_far = Window.partitionBy(*license_).orderBy("extract_date", "reported").rowsBetween(Window.unboundedPreceding, 0)
    return (latest.withColumn("state_said", F.last(said, ignorenulls=True).over(so_far)).where("reported")
            .select(*license_, "extract_date", F.upper(F.trim("active")).alias("misc_active"), F.col("state_said.status").alias("state_status"),
                    F.col("state_said.on").alias("state_extract_date"), F.datediff("extract_date", "state_said.on").alias("state_age_days")))


# -- reference SQL -------------------------------------------------------------
SPLIT_MISC_NAMES_SQL = """
with parts as (
  select license_state, license, name_on_license, contains(name_on_license, ',') as has_comma,
    trim(split_part(name_on_license, ',', 1), ' ') as last_part,
    trim(substr(name_on_license, strpos(name_on_license, ',') + 1), ' ') as rest
  from misc
), words as (
  select *, regexp_split_to_array(rest, ' +') as w from parts
)
select license_state, license, name_on_license,
  case when has_comma then nullif(w[1], '') end as first_name,
  case when has_comma and len(w) > 1 then nullif(array_to_string(w[2:], ' '), '') end as middle_name,
  case when has_comma then nullif(last_part, '') end as last_name
from words
"""

CERTIFICATION_DETAILS_SQL = """
with arrays as (
  select license_state, license, name_on_license,
    cast(advanced_practice_license_recognition_information as json) as j
  from misc
  where json_valid(advanced_practice_license_recognition_information)
    and json_type(cast(advanced_practice_license_recognition_information as json)) = 'ARRAY'
), items as (
  select license_state, license, name_on_license, unnest(range(cast(json_array_length(j) as bigint))) as i, j
  from arrays
), objs as (
  select license_state, license, name_on_license, cast(i + 1 as integer) as position,
    json_extract(j, '$[' || i || ']') as o
  from items
)
select license_state, license, name_on_license, position,
  json_extract_string(o, '$."Certification expiration date"') as certification_expiration,
  json_extract_string(o, '$."Focus/Specialty"') as focus_specialty,
  json_extract_string(o, '$."Focus/Specialty expiration date"') as focus_expiration,
  json_extract_string(o, '$."Prescription authority"') as prescription_authority
from objs where json_type(o) = 'OBJECT'
"""

SHARED_STATE_SQL = f"""case when {canon_sql('state')} = 'CALIFORNIA-VN' then 'CA'
  else coalesce({state_code_sql("trim(state, ' ')", 'null')}, {canon_sql('state')}) end"""
SHARED_NUMBER_SQL = f"""regexp_replace(replace(upper(coalesce(state_license_number, '')), ' ', ''),
  case when {SHARED_STATE_SQL} = 'CA' then '^RN([0-9])' else '^()$' end, '\\1')"""

AGGREGATOR_STATUS_AS_OF_SQL = registry_sql(f"""
, dated as (
  select a.*, f.extract_date, {SHARED_STATE_SQL} as st, {SHARED_NUMBER_SQL} as num, state_source = 'misc' as reported
  from all_licenses_d a join feed_deliveries f on a.delivery_id = f.delivery_id
),
latest as (
  select * from dated where not regexp_full_match(num, '0*')
  qualify row_number() over (partition by st, num, reported, extract_date order by {SURVIVOR_ORDER}) = 1
)
select r.st as license_state, r.num as license_number, r.extract_date, upper(trim(r.active, ' ')) as misc_active,
  case when s.st is not null then {status_sql('s.license_status_raw')} end as state_status, s.extract_date as state_extract_date,
  cast(date_diff('day', s.extract_date, r.extract_date) as integer) as state_age_days
from latest r left join latest s on s.st = r.st and s.num = r.num and not s.reported and s.extract_date <= r.extract_date
where r.reported qualify row_number() over (partition by r.st, r.num, r.extract_date order by s.extract_date desc nulls last) = 1
""")
