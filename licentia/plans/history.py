"""License versions over time: dated records, the current table, status history.

Records are dated by the extract date of the delivery they came in. The
manifest holds one row per delivered file, so joining it to the records is a
small-side join that adaptive execution turns into a broadcast once it has
measured the manifest's size.

The current table and the history are both top-1 choices per key with a
total order, so merging deliveries in any grouping or order gives the same
result, and applying a delivery twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licentia.functions import license_status, parse_date, surrogate_key
from licentia.operators.relational import missing_from, perhaps_among
from licentia.plans.registry import (
    LICENSE_KEY,
    first_records,
    license_columns,
    with_license_key,
)
from licentia.plans.registry_sql import (
    LICENSE_KEY_SQL,
    SURVIVOR_ORDER,
    key_sql,
    parse_sql,
    registry_sql,
    state_code_sql,
    status_sql,
)

DEFAULT_HISTORY_AS_OF = "2025-06-30"

CURRENT_COLUMNS = ("id", "license_state", "license_number", "license_type", "license_status",
                   "issue_date", "expiration_date", "practitioner_full_name", "state_source",
                   "as_of_extract")

# What a subscriber of the current table is told about, and the day up to which one was last served.
COMPARED_COLUMNS = ("license_state", "license_number", "license_type", "license_status", "issue_date",
                    "expiration_date", "practitioner_full_name", "state_source")
DEFAULT_SYNCED_TO = "2025-12-31"


def dated_records(records_with_delivery: DataFrame, manifest: DataFrame) -> DataFrame:
    """License records with their delivery's extract date and the logical key parts."""
    dates = manifest.select("delivery_id", "extract_date")
    return with_license_key(records_with_delivery.join(dates, "delivery_id"))


# -- current table -------------------------------------------------------------
def pending_deliveries(dated: DataFrame, manifest: DataFrame, applied: DataFrame) -> DataFrame:
    """(delivery_id, turn): the landed deliveries not yet applied, numbered in arrival order."""
    landed = manifest.join(dated.select("delivery_id"), "delivery_id", "left_semi")
    turn = F.row_number().over(Window.orderBy("received_at", "delivery_id"))
    return missing_from(landed, applied, ["delivery_id"]).select("delivery_id", turn.alias("turn"))


def merge_current(current: DataFrame | None, dated: DataFrame) -> DataFrame:
    """Merge dated, keyed records into the stored current records.

    Per logical key the records of the newest extract win, and among them the
    license survivor rule decides. ``current`` holds earlier merge results in
    the same layout, so the merge can be applied delivery by delivery.
    """
    candidates = dated if current is None else current.unionByName(dated)
    return first_records(candidates, [F.col(k) for k in LICENSE_KEY], (F.col("extract_date").desc(),))


def current_licenses(current: DataFrame) -> DataFrame:
    """Published view of the current records."""
    published = current.select(*license_columns(), F.col("extract_date").alias("as_of_extract"))
    return published.select(*CURRENT_COLUMNS)


def newest_deliveries(manifest: DataFrame) -> DataFrame:
    """(delivery_id): the delivery of each feed that arrived last."""
    newest = F.max(F.struct("received_at", "delivery_id"))["delivery_id"]
    return manifest.groupBy("feed").agg(newest.alias("delivery_id")).select("delivery_id")


def without_deliveries(current: DataFrame, dated: DataFrame, withdrawn: DataFrame, taken: DataFrame) -> DataFrame:
    """The current records as if the ``withdrawn`` deliveries had never arrived.

    Only licenses with a record among ``taken``, the records of those
    deliveries, are worked out again, from the records that remain. All
    other licenses stay where they lie.
    """
    keys = list(LICENSE_KEY)
    touched = taken.select(*keys).distinct()
    remaining = perhaps_among(missing_from(dated, withdrawn, ["delivery_id"]), keys, touched).join(touched, keys, "left_semi")
    kept = perhaps_among(current, keys, touched, among=False).unionByName(
        missing_from(perhaps_among(current, keys, touched), touched, keys))
    return kept.unionByName(merge_current(None, remaining))


def license_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Licenses of ``after`` that ``before`` lacks or shows differently, with the names of the changed columns."""
    old = before.select(F.col("id").alias("old_id"), *[F.col(c).alias(f"old_{c}") for c in COMPARED_COLUMNS])
    known = F.col("old_id").isNotNull()
    changed = F.concat_ws(", ", *[F.when(known & ~F.col(c).eqNullSafe(F.col(f"old_{c}")), c) for c in COMPARED_COLUMNS])
    return (after.join(old, F.col("id") == F.col("old_id"), "left").withColumn("changed_columns", changed)
            .where(~known | (F.col("changed_columns") != ""))
            .select("id", F.when(known, "update").otherwise("insert").alias("change_type"), "changed_columns",
                    *CURRENT_COLUMNS[1:]))


def served_to(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """(served_to): the last arrival before the first listed delivery whose rows have not landed; NULL if there is none.

    A listed delivery can land later, so a sync that started behind it would miss its changes.
    """
    arrivals = manifest.join(landed.select("delivery_id", F.lit(True).alias("landed")), "delivery_id", "left")
    gap = arrivals.where("landed is null and coalesce(declared_rows, 1) > 0").agg(F.min("received_at").alias("gap"))
    return arrivals.join(F.broadcast(gap), F.col("gap").isNull() | (F.col("received_at") < F.col("gap"))).agg(F.max("received_at").alias("served_to"))


# -- status history ---------------------------------------------------------------
def snapshots(dated: DataFrame) -> DataFrame:
    """The surviving record per logical key and extract date."""
    surv = first_records(dated, [F.col(k) for k in (*LICENSE_KEY, "extract_date")])
    return surv.select(*LICENSE_KEY, "extract_date", "state_source",
                       license_status("license_status_raw").alias("license_status"),
                       F.col("expiration_date_raw").alias("expiration_date"))


def status_history(snaps: DataFrame) -> DataFrame:
    """Periods of unchanged (status, expiration) per license, with validity dates.

    A snapshot starts a period when it is the license's first or differs from
    the previous snapshot; the next start closes it. Both windows share one
    partitioning by key, and a key holds at most one snapshot per extract.
    """
    w = Window.partitionBy(*LICENSE_KEY).orderBy("extract_date")
    prev_status = F.lag("license_status").over(w)
    prev_exp = F.lag("expiration_date").over(w)
    first = F.row_number().over(w) == 1
    changed = first | (prev_status != F.col("license_status")) | ~prev_exp.eqNullSafe(F.col("expiration_date"))
    starts = snaps.withColumn("__starts", changed).where(F.col("__starts")).drop("__starts")
    return starts.select(
        surrogate_key(*LICENSE_KEY).alias("id"), "license_status", "expiration_date",
        F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def status_transitions(history: DataFrame, licenses: DataFrame) -> DataFrame:
    """Counts of (feed, from status, to status) between consecutive periods."""
    w = Window.partitionBy("id").orderBy("valid_from")
    moves = (history.select("id", F.lag("license_status").over(w).alias("from_status"),
                            F.col("license_status").alias("to_status"))
             .where(F.col("from_status").isNotNull()))
    return (moves.join(licenses.select("id", "state_source"), "id")
            .groupBy("state_source", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions")))


def licenses_as_of(history: DataFrame, as_of: str = DEFAULT_HISTORY_AS_OF) -> DataFrame:
    day = F.to_date(F.lit(as_of))
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
                         ).select("id", "license_status", "expiration_date", "valid_from")


def renewal_gaps(history: DataFrame) -> DataFrame:
    """Times during which a license had expired before an extract showed it renewed.

    A license is current through its greatest expiration date so far; whole
    days between that and the start of a period with a later date are a gap.
    """
    dated = history.select("id", "valid_from", parse_date("expiration_date").alias("expires_on")).where("expires_on is not null")
    earlier = Window.partitionBy("id").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    seen = dated.withColumn("expired_on", F.max("expires_on").over(earlier))
    gap = F.datediff("valid_from", "expired_on") - 1
    return seen.where((F.col("expires_on") >= F.col("valid_from")) & (gap >= 1)).select(
        "id", "expired_on", F.col("valid_from").alias("renewed_on"), gap.alias("gap_days"))


def lapse_curve(history: DataFrame, licenses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per license type, the estimated share of licenses still current at each age at which some first lapsed.

    Licenses that have not lapsed count as current up to their age at the
    newest extract and then leave the estimate (Kaplan and Meier). Licenses
    are counted by type and age first, so the windows run over days, not licenses.
    """
    as_of = manifest.agg(F.max("extract_date").alias("as_of"))
    last = history.groupBy("id").agg(F.max(parse_date("expiration_date")).alias("last_on")).where("last_on is not null")
    renewed = renewal_gaps(history).groupBy("id").agg(F.min("expired_on").alias("expired_on"))
    issued = licenses.select("id", "license_type", parse_date("issue_date").alias("issue_on"))
    lapse = F.coalesce("expired_on", F.when(F.col("last_on") < F.col("as_of"), F.col("last_on")))
    ages = (issued.join(last, "id").join(renewed, "id", "left").join(F.broadcast(as_of)).withColumn("lapsed_on", lapse)
            .withColumn("age_days", F.datediff(F.coalesce("lapsed_on", "as_of"), "issue_on")).where("age_days >= 0"))
    counted = ages.groupBy("license_type", "age_days").agg(F.count(F.lit(1)).alias("n"), F.count("lapsed_on").alias("lapsed"))
    by_type = Window.partitionBy("license_type")
    at_risk = F.sum("n").over(by_type.orderBy(F.desc("age_days")))
    return (counted.withColumn("at_risk", at_risk).where("lapsed > 0")
            .withColumn("still_current", F.product(1 - F.col("lapsed") / F.col("at_risk")).over(by_type.orderBy("age_days")))
            .select("license_type", "age_days", "at_risk", "lapsed", "still_current"))


# -- record versions per license ------------------------------------------------------
def license_version_summary(records: DataFrame) -> DataFrame:
    parsed = parse_date("expiration_date_raw")
    return (with_license_key(records).groupBy(*LICENSE_KEY)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("expiration_date_raw").alias("distinct_expirations"),
                 F.min(parsed).alias("first_expires_on"), F.max(parsed).alias("last_expires_on"))
            .select(surrogate_key(*LICENSE_KEY).alias("id"), "records", "distinct_expirations",
                    "first_expires_on", "last_expires_on"))


def expiration_text_order_mismatches(records: DataFrame) -> DataFrame:
    """Licenses whose survivor (chosen by expiration text) is not the latest parsed expiration.

    The survivors and the per-key latest date are each one row per key, so
    the join between them is between two key-sized relations.
    """
    keyed = with_license_key(records)
    survivors = first_records(keyed, [F.col(k) for k in LICENSE_KEY]).select(
        *LICENSE_KEY, *license_columns())
    latest = keyed.groupBy(*LICENSE_KEY).agg(F.max(parse_date("expiration_date_raw")).alias("latest_on"))
    joined = survivors.join(latest, list(LICENSE_KEY))
    kept = parse_date("expiration_date")
    return (joined.withColumn("kept_on", kept)
            .where(F.col("latest_on").isNotNull()
                   & (F.col("kept_on").isNull() | (F.col("kept_on") < F.col("latest_on"))))
            .select("id", "license_state", "license_number",
                    F.col("expiration_date").alias("kept_expiration"), "kept_on", "latest_on"))


# -- reference SQL -------------------------------------------------------------
_KEY_PARTS = ", ".join(LICENSE_KEY_SQL)
_ID = key_sql(*LICENSE_KEY_SQL)

LICENSE_VERSION_SUMMARY_SQL = registry_sql(f"""
select {_ID} as id, count(*) as records, count(distinct expiration_date_raw) as distinct_expirations,
  min({parse_sql('expiration_date_raw')}) as first_expires_on,
  max({parse_sql('expiration_date_raw')}) as last_expires_on
from all_licenses group by {_KEY_PARTS}
""")

EXPIRATION_TEXT_ORDER_MISMATCHES_SQL = registry_sql(f"""
, latest as (select {_ID} as kid, max({parse_sql('expiration_date_raw')}) as latest_on
             from all_licenses group by {_KEY_PARTS}),
kept as (select id, license_state, license_number, expiration_date as kept_expiration,
                {parse_sql('expiration_date')} as kept_on from licenses_mart)
select k.id, k.license_state, k.license_number, k.kept_expiration, k.kept_on, l.latest_on
from kept k join latest l on k.id = l.kid
where l.latest_on is not null and (k.kept_on is null or k.kept_on < l.latest_on)
""")

_DATED_CTES = f"""
, dated as (
  select a.*, f.extract_date, {', '.join(f'{e} as k{i}' for i, e in enumerate(LICENSE_KEY_SQL))}
  from all_licenses_d a join feed_deliveries f on a.delivery_id = f.delivery_id
),
snap_ranked as (
  select *, row_number() over (partition by k0, k1, k2, k3, extract_date order by {SURVIVOR_ORDER}) as rn
  from dated
),
snaps as (
  select {key_sql('k0', 'k1', 'k2', 'k3')} as id, extract_date, {status_sql('license_status_raw')} as license_status,
    expiration_date_raw as expiration_date
  from snap_ranked where rn = 1
),
marked as (
  select *, lag(license_status) over (partition by id order by extract_date) as ps,
    lag(expiration_date) over (partition by id order by extract_date) as pe,
    row_number() over (partition by id order by extract_date) as n
  from snaps
),
starts as (
  select id, license_status, expiration_date, extract_date as valid_from from marked
  where n = 1 or ps <> license_status or pe is distinct from expiration_date
),
history as (
  select id, license_status, expiration_date, valid_from,
    lead(valid_from) over (partition by id order by valid_from) as valid_to
  from starts
)
"""

LICENSE_STATUS_HISTORY_SQL = registry_sql(_DATED_CTES + """
select id, license_status, expiration_date, valid_from, valid_to, valid_to is null as is_current from history
""")

LICENSE_RENEWAL_GAPS_SQL = registry_sql(_DATED_CTES + f"""
, periods as (
  select id, valid_from, {parse_sql('expiration_date')} as expires_on from history
)
select p.id, max(q.expires_on) as expired_on, p.valid_from as renewed_on,
  cast(date_diff('day', max(q.expires_on), p.valid_from) - 1 as integer) as gap_days
from periods p join periods q on q.id = p.id and q.valid_from < p.valid_from
where p.expires_on >= p.valid_from group by p.id, p.valid_from having date_diff('day', max(q.expires_on), p.valid_from) > 1
""")

LICENSE_LAPSE_CURVE_SQL = registry_sql(_DATED_CTES + f"""
, periods as (select id, valid_from, {parse_sql('expiration_date')} as expires_on from history),
gaps as (
  select p.id, max(q.expires_on) as expired_on from periods p join periods q on q.id = p.id and q.valid_from < p.valid_from
  where p.expires_on >= p.valid_from group by p.id, p.valid_from having date_diff('day', max(q.expires_on), p.valid_from) > 1
),
dates as (
  select l.license_type, {parse_sql('l.issue_date')} as issue_on, (select max(extract_date) from feed_deliveries) as as_of,
    (select max(expires_on) from periods p where p.id = l.id) as last_on,
    (select min(expired_on) from gaps g where g.id = l.id) as expired_on
  from licenses_mart l
),
ages as (select license_type, coalesce(expired_on, case when last_on < as_of then last_on end) as lapsed_on,
           date_diff('day', issue_on, coalesce(lapsed_on, as_of)) as age_days
         from dates where last_on is not null and age_days >= 0),
counted as (select license_type, age_days, count(*) as n, count(lapsed_on) as lapsed from ages group by all),
exposed as (select *, sum(n) over (partition by license_type order by age_days desc)::bigint as at_risk from counted)
select license_type, age_days::int as age_days, at_risk, lapsed, list_reduce(list(1 - lapsed / at_risk) over (
    partition by license_type order by age_days), lambda x, y: x * y) as still_current
from exposed where lapsed > 0
""")

LICENSES_AS_OF_DATE_SQL = registry_sql(_DATED_CTES + """
select id, license_status, expiration_date, valid_from from history
where valid_from <= date '2025-06-30' and (valid_to is null or valid_to > date '2025-06-30')
""")

LICENSE_STATUS_TRANSITIONS_SQL = registry_sql(_DATED_CTES + """
, moves as (
  select id, lag(license_status) over (partition by id order by valid_from) as from_status,
    license_status as to_status from history
)
select l.state_source, m.from_status, m.to_status, count(*) as transitions
from moves m join licenses_mart l on m.id = l.id
where m.from_status is not null group by all
""")

def _current_sql(name: str, deliveries: str = "true") -> str:
    """CTEs ending in ``name``, the current table made of the deliveries that meet a condition."""
    return f"""
, {name}_ranked as (
  select a.*, f.extract_date, row_number() over (partition by {', '.join(LICENSE_KEY_SQL)} order by extract_date desc, {SURVIVOR_ORDER}) as rn
  from all_licenses_d a join feed_deliveries f on a.delivery_id = f.delivery_id where {deliveries}
),
{name} as (
  select {key_sql(*LICENSE_KEY_SQL)} as id, {state_code_sql('state')} as license_state,
    state_license_number as license_number, {LICENSE_KEY_SQL[3]} as license_type,
    {status_sql('license_status_raw')} as license_status, original_issue_date_raw as issue_date,
    expiration_date_raw as expiration_date, practitioner_full_name, state_source, extract_date as as_of_extract
  from {name}_ranked where rn = 1
)
"""


INCREMENTAL_LICENSE_UPSERT_SQL = registry_sql(_current_sql("licenses_now") + "select * from licenses_now")

WITHDRAW_DELIVERIES_SQL = registry_sql(_current_sql("remaining", """f.delivery_id not in (
    select last(delivery_id order by received_at, delivery_id) from feed_deliveries group by feed)""") + "select * from remaining")

_CHANGED_SQL = ", ".join(f"case when n.{c} is distinct from o.{c} then '{c}' end" for c in COMPARED_COLUMNS)
LICENSE_CHANGE_FEED_SQL = registry_sql(
    _current_sql("before", f"received_at::date <= date '{DEFAULT_SYNCED_TO}'") + _current_sql("after") + f"""
select n.id, case when o.id is null then 'insert' else 'update' end as change_type,
  case when o.id is null then '' else concat_ws(', ', {_CHANGED_SQL}) end as changed_columns, n.* exclude (id)
from after n left join before o on n.id = o.id where o.id is null or concat_ws(', ', {_CHANGED_SQL}) <> ''
""")


# -- status mix per extract ------------------------------------------------------------
def license_status_by_extract(dated: DataFrame) -> DataFrame:
    """Records per feed, extract date and normalized status, to see status drift between extracts."""
    return (dated.groupBy("state_source", "extract_date",
                          license_status("license_status_raw").alias("license_status"))
            .agg(F.count(F.lit(1)).alias("record_count")))


LICENSE_STATUS_BY_EXTRACT_SQL = registry_sql(f"""
select a.state_source, f.extract_date, {status_sql('a.license_status_raw')} as license_status,
  count(*) as record_count
from all_licenses_d a join feed_deliveries f on a.delivery_id = f.delivery_id
group by all
""")
