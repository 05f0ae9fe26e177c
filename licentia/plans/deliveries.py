"""Delivery-level accounting: what landed, what was re-sent, what arrived late.

Feed rows are first reduced to counts per delivery, a relation the size of
the manifest, before anything is joined to the manifest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licentia.sources.feeds import FEEDS


def rows_per_delivery(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, delivery_id, rows) over all feeds; repeated rows count."""
    parts = [df.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(feed).alias("feed"), "delivery_id", "rows")
             for feed, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def landing_report(feeds: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Per feed: rows landed, distinct deliveries, and deliveries missing from the manifest."""
    per_delivery = rows_per_delivery(feeds)
    listed = manifest.select("delivery_id", "feed").distinct().withColumn("listed", F.lit(True))
    joined = per_delivery.join(listed, ["delivery_id", "feed"], "left")
    report = joined.groupBy("feed").agg(
        F.sum("rows").cast("bigint").alias("rows_landed"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("listed").isNull(), 1)).alias("unlisted_deliveries"))
    names = manifest.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string")
    return names.join(report, "feed", "left").select(
        "feed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("rows_landed", "deliveries", "unlisted_deliveries")])


def delivery_row_count_reconciliation(feeds: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    actual = rows_per_delivery(feeds)
    joined = manifest.join(actual, ["delivery_id", "feed"], "left")
    actual_rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return joined.select(
        "delivery_id", "feed", "declared_rows", actual_rows.alias("actual_rows"),
        (actual_rows - F.col("declared_rows")).alias("difference"),
        F.coalesce(F.col("declared_rows") == actual_rows, F.lit(False)).alias("matches"))


def resend_groups(manifest: DataFrame) -> DataFrame:
    """Each delivery with the original of its (feed, file, extract) group."""
    w = Window.partitionBy("feed", "file_name", "extract_date").orderBy("received_at", "delivery_id")
    return manifest.select("*", F.first("delivery_id").over(w).alias("original_delivery_id"))


def resent_deliveries(feeds: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Re-sent deliveries, with whether their rows equal the original's as a multiset.

    Rows of the copies and of their originals are counted per distinct
    content; a copy matches when every content count agrees. Only deliveries
    in groups of two or more take part, and no row is paired with another.
    """
    groups = resend_groups(manifest)
    copies = groups.where(F.col("delivery_id") != F.col("original_delivery_id")).select(
        "delivery_id", "feed", "file_name", "original_delivery_id", "received_at")
    verdicts = []
    for feed, df in feeds.items():
        pairs = copies.where(F.col("feed") == F.lit(feed)).select("delivery_id", "original_delivery_id")
        involved = (pairs.select("delivery_id")
                    .union(pairs.select(F.col("original_delivery_id").alias("delivery_id"))).distinct())
        # Only rows of re-sent deliveries and their originals are counted; the
        # involved ids are one row per delivery, a small side.
        rows = df.join(involved, "delivery_id", "left_semi")
        content = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != "delivery_id"]).alias("content")
        counted = rows.groupBy("delivery_id", content).agg(F.count(F.lit(1)).alias("n"))
        copy_side = counted.join(pairs, "delivery_id").select(
            "delivery_id", "content", F.col("n").alias("n_copy"))
        orig_side = (counted.withColumnRenamed("delivery_id", "original_delivery_id")
                     .join(pairs, "original_delivery_id")
                     .select("delivery_id", "content", F.col("n").alias("n_orig")))
        diff = (copy_side.join(orig_side, ["delivery_id", "content"], "full_outer")
                .where(~F.col("n_copy").eqNullSafe(F.col("n_orig")))
                .select("delivery_id").distinct().withColumn("differs", F.lit(True)))
        verdicts.append(diff)
    differs = reduce(DataFrame.unionByName, verdicts)
    return copies.join(differs, "delivery_id", "left").select(
        "delivery_id", "feed", "file_name", "original_delivery_id", "received_at",
        F.col("differs").isNull().alias("same_rows"))


def late_deliveries(manifest: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Deliveries received long after their extract, or after a newer extract arrived."""
    # Newest extracts first: a frame that only grows is kept up in one pass.
    age = F.datediff(F.lit("1970-01-01"), "extract_date")
    later = Window.partitionBy("feed").orderBy(age).rangeBetween(Window.unboundedPreceding, -1)
    flagged = manifest.select(
        "delivery_id", "feed", "extract_date", "received_at",
        F.datediff(F.to_date("received_at"), "extract_date").alias("lag_days"),
        F.coalesce(F.min("received_at").over(later) < F.col("received_at"), F.lit(False)).alias("overtaken"))
    return flagged.where((F.col("lag_days") > max_lag_days) | F.col("overtaken"))


def feed_freshness(feeds: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    summary = manifest.groupBy("feed").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("extract_date").alias("last_extract_date"),
        F.max("received_at").alias("last_received_at"))
    latest = (manifest.join(summary, "feed")
              .where(F.col("extract_date") == F.col("last_extract_date"))
              .select("feed", "delivery_id"))
    rows = (rows_per_delivery(feeds).join(latest, ["feed", "delivery_id"])
            .groupBy("feed").agg(F.sum("rows").cast("bigint").alias("rows_in_last_extract")))
    return summary.join(rows, "feed", "left").select(
        "feed", "deliveries", "last_extract_date", "last_received_at",
        F.coalesce("rows_in_last_extract", F.lit(0)).cast("bigint").alias("rows_in_last_extract"))


# -- reference SQL -------------------------------------------------------------
_ROWS_PER_DELIVERY_SQL = "\nunion all\n".join(
    f"select '{f}' as feed, delivery_id, count(*) as n from {f} group by delivery_id" for f in FEEDS)

LOAD_RAW_FEEDS_SQL = f"""
with per as ({_ROWS_PER_DELIVERY_SQL}),
feeds as (select * from (values ('california'), ('massachusetts'), ('washington'), ('misc')) t(feed))
select f.feed, cast(coalesce(sum(p.n), 0) as bigint) as rows_landed, count(p.delivery_id) as deliveries,
  count(p.delivery_id) filter (where not exists (
    select 1 from feed_deliveries d where d.delivery_id = p.delivery_id and d.feed = p.feed)) as unlisted_deliveries
from feeds f left join per p on f.feed = p.feed group by f.feed
"""

DELIVERY_ROW_COUNT_RECONCILIATION_SQL = f"""
with per as ({_ROWS_PER_DELIVERY_SQL})
select d.delivery_id, d.feed, d.declared_rows, cast(coalesce(p.n, 0) as bigint) as actual_rows,
  cast(coalesce(p.n, 0) as bigint) - d.declared_rows as difference,
  coalesce(d.declared_rows = coalesce(p.n, 0), false) as matches
from feed_deliveries d left join per p on d.delivery_id = p.delivery_id and d.feed = p.feed
"""

LATE_DELIVERIES_SQL = """
select d.delivery_id, d.feed, d.extract_date, d.received_at,
  cast(cast(d.received_at as date) - d.extract_date as integer) as lag_days,
  exists (select 1 from feed_deliveries o where o.feed = d.feed and o.extract_date > d.extract_date
          and o.received_at < d.received_at) as overtaken
from feed_deliveries d
where cast(d.received_at as date) - d.extract_date > 30
   or exists (select 1 from feed_deliveries o where o.feed = d.feed and o.extract_date > d.extract_date
              and o.received_at < d.received_at)
"""

FEED_FRESHNESS_SQL = f"""
with per as ({_ROWS_PER_DELIVERY_SQL}),
s as (select feed, count(*) as deliveries, max(extract_date) as last_extract_date,
        max(received_at) as last_received_at from feed_deliveries group by feed)
select s.feed, s.deliveries, s.last_extract_date, s.last_received_at,
  cast(coalesce((select sum(p.n) from feed_deliveries d join per p on p.delivery_id = d.delivery_id and p.feed = d.feed
                 where d.feed = s.feed and d.extract_date = s.last_extract_date), 0) as bigint) as rows_in_last_extract
from s
"""


def _resent_sql() -> str:
    parts = []
    for f in FEEDS:
        parts.append(f"""
  select c.delivery_id from copies c where c.feed = '{f}' and exists (
    (select * exclude (delivery_id) from {f} where delivery_id = c.delivery_id
     except all
     select * exclude (delivery_id) from {f} where delivery_id = c.original_delivery_id)
    union all
    (select * exclude (delivery_id) from {f} where delivery_id = c.original_delivery_id
     except all
     select * exclude (delivery_id) from {f} where delivery_id = c.delivery_id))""")
    differing = "\n  union all".join(parts)
    return f"""
with ranked as (
  select *, first_value(delivery_id) over (partition by feed, file_name, extract_date
    order by received_at, delivery_id) as original_delivery_id
  from feed_deliveries
), copies as (select * from ranked where delivery_id <> original_delivery_id),
differing as ({differing})
select delivery_id, feed, file_name, original_delivery_id, received_at,
  delivery_id not in (select delivery_id from differing) as same_rows
from copies
"""


RESENT_DELIVERIES_SQL = _resent_sql()
