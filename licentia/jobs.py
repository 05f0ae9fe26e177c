"""Runnable jobs: one function per registry job, each taking (spark, source_dir).

``source_dir`` is a folder holding the raw tables as Parquet files named after
them (``california.parquet``, ``massachusetts.parquet``, ``washington.parquet``,
``misc.parquet``, ``feed_deliveries.parquet``). Each job returns a DataFrame;
jobs that publish tables write them under the session's warehouse, in a
folder of their own per source folder (see ``registry_warehouse``).
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licentia.operators.relational import missing_from, union_all
from licentia.plans import (aggregator, build, deliveries, history, identifiers, linkage, matching, monitoring, names, people,
                            profiles, quality, registry, reports)
from licentia.plans.staging import excluded_rows, feed_spec, stage
from licentia.sources.feeds import FEEDS, delivered_columns, read_feed, read_feeds, read_manifest, table_path
from licentia.sources.warehouse import Warehouse, checkpoint_dir, default_root, new_version


def registry_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of one source folder: a subfolder named after the folder and a hash of its path."""
    path = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(path.rstrip("/"))) or "source"
    digest = hashlib.md5(path.encode()).hexdigest()[:10]
    return Warehouse(spark, f"{default_root(spark)}/{tag}-{digest}")


def _records(spark, source_dir, with_delivery=False):
    return registry.license_records(spark, source_dir, with_delivery)


def _licenses(spark, source_dir):
    return registry.licenses_mart(_records(spark, source_dir))


def _rollup(spark, source_dir):
    return registry.practitioner_rollup(_records(spark, source_dir))


# -- landing and staging -----------------------------------------------------------
def load_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the feeds and the manifest as raw tables; report rows and deliveries per feed."""
    landed = build.load_raw(spark, source_dir, registry_warehouse(spark, source_dir))
    return deliveries.landing_report({f: landed[f] for f in FEEDS}, landed["feed_deliveries"])


def stage_california(spark: SparkSession, source_dir: str) -> DataFrame:
    """California records conformed to the common record: individuals only, alternative
    columns merged, full name and feed key built."""
    return stage(read_feed(spark, source_dir, "california"), feed_spec("california"))


def stage_massachusetts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Massachusetts records conformed to the common record; name and address stay single fields."""
    return stage(read_feed(spark, source_dir, "massachusetts"), feed_spec("massachusetts"))


def stage_washington(spark: SparkSession, source_dir: str) -> DataFrame:
    """Washington records conformed to the common record, with the only birth year of any feed."""
    return stage(read_feed(spark, source_dir, "washington"), feed_spec("washington"))


def stage_misc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregator records conformed to the common record; the issuing state varies per row."""
    return stage(read_feed(spark, source_dir, "misc"), feed_spec("misc"))


def california_excluded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the California rows staging drops; keep them aside in a quarantine table."""
    excluded = excluded_rows(read_feed(spark, source_dir, "california"))
    kept = registry_warehouse(spark, source_dir).publish(excluded, "quarantine.california_excluded")
    return profiles.california_excluded_counts(kept)


# -- the build -------------------------------------------------------------------
def all_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conformed license records of the four feeds, repeats kept, in the 19 common columns."""
    return _records(spark, source_dir)


def all_practitioners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Practitioners by exact canonical name, birth year and raw state, with representative
    values and record counts."""
    return registry.all_practitioners(_records(spark, source_dir))


def licenses_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the license mart (replacing the previous version)."""
    return registry_warehouse(spark, source_dir).publish(_licenses(spark, source_dir), "marts.licenses")


def practitioners_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the practitioner mart (replacing the previous version)."""
    return registry_warehouse(spark, source_dir).publish(
        registry.practitioners_mart(_records(spark, source_dir)), "marts.practitioners")


def build_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build: raw tables, marts and data tests; row counts of the published relations."""
    return build.build_registry(spark, source_dir, registry_warehouse(spark, source_dir))


def build_registry_from_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Full build from delivered CSV files; return the license mart.

    ``feeds_dir`` holds one folder per feed, with a file for each delivery named
    ``.../delivery_id=<id>/...``. The table ``raw.delivered_columns`` tells which columns each file adds or lacks.
    """
    warehouse = registry_warehouse(spark, feeds_dir)
    warehouse.publish(delivered_columns(spark, feeds_dir), "raw.delivered_columns")
    build.build_registry(spark, feeds_dir, warehouse, read=build.read_delivered_tables)
    return warehouse.table(build.PUBLISHED["licenses"])


def resume_registry_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish the latest unfinished build of this source, or run a new one.

    A build is taken up again only if no newer marts were published in the meantime.
    """
    warehouse = registry_warehouse(spark, source_dir)
    return build.build_registry(spark, source_dir, warehouse, run_id=build.unfinished_run(warehouse))


def export_licenses_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the license mart as one folder per license state; report rows per folder."""
    return build.export_by_state(_licenses(spark, source_dir), registry_warehouse(spark, source_dir))


# -- data tests ------------------------------------------------------------------
def _test_inputs(spark, source_dir):
    records = _records(spark, source_dir)
    rollup = registry.practitioner_rollup(records)
    return (registry.licenses_mart(records), registry.practitioners_mart(rollup), records,
            registry.all_practitioners(rollup))


def check_not_null_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: NULL identifiers in the two marts and the two intermediate relations."""
    return quality.check_not_null_ids(*_test_inputs(spark, source_dir))


def check_unique_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: identifier values held by more than one row."""
    licenses, practitioners, _, people = _test_inputs(spark, source_dir)
    return quality.check_unique_ids(licenses, practitioners, people)


def check_license_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: license statuses outside the five normalized values."""
    return quality.check_license_status_values(_licenses(spark, source_dir))


def check_active_has_expiration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: Active licenses without an expiration date."""
    return quality.check_active_has_expiration(_licenses(spark, source_dir))


def check_state_license_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: per-feed license keys carried by more than one record."""
    return quality.check_state_license_id_unique(_records(spark, source_dir))


def check_practitioner_ids_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: practitioner ids recomputed from the license mart versus the practitioner mart."""
    licenses, practitioners, _, _ = _test_inputs(spark, source_dir)
    return quality.check_practitioner_ids_match(licenses, practitioners)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All six data tests: violations per test and whether it passed."""
    return quality.data_quality_report(quality.run_data_tests(*_test_inputs(spark, source_dir)))


# -- questions and reports ---------------------------------------------------------
def registered_nurse_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Practitioners whose license types mention Registered Nurse."""
    return reports.registered_nurse_count(registry.practitioners_mart(_rollup(spark, source_dir)))


def license_counts_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses per normalized state, sorted by state."""
    return reports.license_counts_by_state(_licenses(spark, source_dir))


def licenses_expiring_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses whose parsed expiration is after 2025-12-31."""
    return reports.licenses_expiring_after(_licenses(spark, source_dir))


def licenses_by_state_and_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses per normalized state and status."""
    return reports.licenses_by_state_and_status(_licenses(spark, source_dir))


def licenses_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses, and the Active ones, per normalized state and license type."""
    return reports.licenses_by_type(_licenses(spark, source_dir))


def expirations_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses per normalized state and month of parsed expiration."""
    return reports.expirations_by_month(_licenses(spark, source_dir))


def licenses_issued_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses per normalized state and year of original issue."""
    return reports.licenses_issued_by_year(_licenses(spark, source_dir))


def licenses_with_parsed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license with its issue and expiration dates parsed."""
    return reports.licenses_with_parsed_dates(_licenses(spark, source_dir))


def licenses_expiring_within_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active licenses expiring within 90 days of 2026-06-30, for renewal outreach."""
    return reports.licenses_expiring_within_window(_licenses(spark, source_dir))


def expired_but_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses marked Active whose parsed expiration is before 2026-06-30."""
    return reports.expired_but_active(_licenses(spark, source_dir))


def license_number_type_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """License numbers that one state attaches to more than one license type."""
    return reports.license_number_type_conflicts(_licenses(spark, source_dir))


def misc_state_status_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregator active flag versus the state feed's status for licenses both report."""
    return reports.misc_state_status_agreement(_licenses(spark, source_dir))


def cross_state_practitioners(spark: SparkSession, source_dir: str) -> DataFrame:
    """People (canonical name and birth year) licensed in two or more normalized states."""
    return reports.cross_state_practitioners(_licenses(spark, source_dir))


def practitioners_without_active_license(spark: SparkSession, source_dir: str) -> DataFrame:
    """Practitioners with no Active record, not authorized to practice anywhere."""
    return reports.practitioners_without_active_license(
        registry.practitioners_mart(_rollup(spark, source_dir)))


def practitioner_license_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of license records per practitioner, per raw state."""
    return reports.practitioner_license_count_distribution(
        registry.all_practitioners(_rollup(spark, source_dir)))


def nameless_practitioners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Practitioner groups formed by records without a name."""
    return reports.nameless_practitioners(registry.all_practitioners(_rollup(spark, source_dir)))


def identity_splits_by_state_spelling(spark: SparkSession, source_dir: str) -> DataFrame:
    """People split into several practitioner ids only by how their state is spelled."""
    return reports.identity_splits_by_state_spelling(registry.all_practitioners(_rollup(spark, source_dir)))


def multi_license_practitioners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Practitioners with two or more license records, with their types and Active states."""
    return reports.multi_license_practitioners(_rollup(spark, source_dir))


# -- profiles ----------------------------------------------------------------------
def status_vocabulary_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw status spelling per feed, its normalized status and frequency."""
    return profiles.status_vocabulary_profile(_records(spark, source_dir))


def license_type_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw license type spelling per feed, its canonical form and frequency."""
    return profiles.license_type_vocabulary(_records(spark, source_dir))


def license_number_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapes of license numbers per feed (digits as 9, letters as A)."""
    return profiles.license_number_format_profile(_records(spark, source_dir))


def license_counts_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and distinct feed keys per feed and raw state spelling."""
    return profiles.license_counts_by_feed(_records(spark, source_dir))


def practitioners_by_license_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct practitioners and records per canonical license type."""
    return profiles.practitioners_by_license_type(_records(spark, source_dir))


def unparseable_expiration_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present expiration texts that no accepted pattern reads, per feed."""
    return profiles.unparseable_expiration_dates(_records(spark, source_dir))


def date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many issue and expiration texts each accepted pattern reads, per feed."""
    return profiles.date_format_profile(_records(spark, source_dir))


def quarantine_invalid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split records into usable and quarantined tables; count reasons per feed."""
    warehouse = registry_warehouse(spark, source_dir)
    flagged = profiles.with_quarantine_reasons(_records(spark, source_dir, with_delivery=True))
    # One flagged table is written first, so both outputs come from the same evaluation.
    stored = warehouse.publish(flagged, "quarantine.flagged_records")
    warehouse.publish(stored.where(F.size("reasons") == 0).drop("reasons"), "quarantine.usable_records")
    warehouse.publish(stored.where(F.size("reasons") > 0), "quarantine.invalid_records")
    return profiles.quarantine_reason_counts(stored)


def identifying_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest sets of columns that tell licenses apart."""
    checkpoint_dir(spark)
    return identifiers.identifying_columns(_licenses(spark, source_dir))


def out_of_state_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """California individual records whose own address state is not exactly CA."""
    return profiles.out_of_state_addresses(stage_california(spark, source_dir))


def cross_feed_license_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """License numbers in a state's own feed, in the aggregator, or both."""
    return profiles.cross_feed_license_overlap(_records(spark, source_dir))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts for every column of every raw feed."""
    return profiles.union_profiles([profiles.column_null_profile(f, df)
                                    for f, df in read_feeds(spark, source_dir).items()])


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies within a delivery and copies across deliveries, per feed."""
    return profiles.union_profiles([profiles.exact_duplicate_rows(f, df)
                                    for f, df in read_feeds(spark, source_dir).items()])


def certification_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aggregator's certification JSON exploded to one row per certification."""
    return aggregator.certification_details(read_feed(spark, source_dir, "misc"))


def split_misc_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aggregator's 'LAST, FIRST MIDDLE' names split into parts."""
    return aggregator.split_names(read_feed(spark, source_dir, "misc"))


# -- deliveries --------------------------------------------------------------------
def delivery_row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared versus landed rows per delivery."""
    return deliveries.delivery_row_count_reconciliation(read_feeds(spark, source_dir),
                                                        read_manifest(spark, source_dir))


def resent_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries re-sending an earlier file, and whether their rows equal the original's."""
    return deliveries.resent_deliveries(read_feeds(spark, source_dir), read_manifest(spark, source_dir))


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries received long after their extract or after a newer extract."""
    return deliveries.late_deliveries(read_manifest(spark, source_dir))


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: deliveries, latest extract and arrival, rows in the latest extract."""
    return deliveries.feed_freshness(read_feeds(spark, source_dir), read_manifest(spark, source_dir))


def unusual_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries whose size or mix of statuses departs from what their feed usually sends."""
    return monitoring.unusual_deliveries(_records(spark, source_dir, with_delivery=True), read_manifest(spark, source_dir))


def shared_licenses_between_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many licenses any two deliveries of a feed have in common, from one stored summary for each.

    Only deliveries without a summary are read; those listed but not landed get theirs in a later call.
    """
    warehouse, manifest = registry_warehouse(spark, source_dir), read_manifest(spark, source_dir)
    records = _records(spark, source_dir, with_delivery=True)
    stored = _stored(spark, warehouse, "monitoring.license_sketches")
    if stored is not None:
        new = missing_from(manifest, stored, ["delivery_id"]).select("delivery_id").collect()  # a row for each new file
        records = records.where(F.col("delivery_id").isin([r.delivery_id for r in new]))
    sketches = monitoring.license_sketches(records)
    sketches = sketches if stored is None else stored.unionByName(sketches)
    return monitoring.shared_licenses(warehouse.publish(sketches, "monitoring.license_sketches"), manifest)


# -- versions and history ------------------------------------------------------------
def _dated(spark, source_dir):
    return history.dated_records(_records(spark, source_dir, with_delivery=True),
                                 read_manifest(spark, source_dir))


def _stored(spark, warehouse, name, schema=None):
    """A stored table, or an empty one (None without a schema) if it was never written."""
    try:
        return warehouse.table(name)
    except LookupError:
        return spark.createDataFrame([], schema) if schema else None


def _merge_pending(spark, source_dir, warehouse, dated, table, batch_size=None):
    """Merge the deliveries neither applied to ``table`` nor withdrawn from it; return its records."""
    checkpoint_dir(spark)
    current = _stored(spark, warehouse, f"{table}.license_records")
    applied = _stored(spark, warehouse, f"{table}.applied_deliveries", "delivery_id bigint")
    withdrawn = _stored(spark, warehouse, f"{table}.withdrawn_deliveries", "delivery_id bigint")
    pending = history.pending_deliveries(dated, read_manifest(spark, source_dir), applied.unionByName(withdrawn)).checkpoint()
    count = pending.count()
    size = batch_size or max(count, 1)
    for start in range(0, count, size):
        batch = pending.where(F.col("turn").between(start + 1, start + size)).select("delivery_id")
        merged = history.merge_current(current, dated.join(batch, "delivery_id", "left_semi"))
        current = warehouse.publish(merged, f"{table}.license_records")
        applied = warehouse.publish(applied.unionByName(batch), f"{table}.applied_deliveries")
    return history.merge_current(None, dated.limit(0)) if current is None else current


def incremental_license_upsert(spark: SparkSession, source_dir: str, batch_size: int | None = None
                               ) -> DataFrame:
    """Merge the deliveries not yet applied into the stored current table, in arrival order.

    A delivery counts as applied once its rows are merged; one that is listed
    but has not landed stays pending. A restart applies only the rest, and
    re-applying a delivery would change nothing anyway.
    """
    warehouse = registry_warehouse(spark, source_dir)
    return history.current_licenses(_merge_pending(spark, source_dir, warehouse, _dated(spark, source_dir), "current", batch_size))


def withdraw_deliveries(spark: SparkSession, source_dir: str, delivery_ids: list[int] | None = None,
                        table: str = "corrected") -> DataFrame:
    """Take back bad deliveries: the current table as if they had never arrived.

    Without ids, each feed's last arrived delivery goes. The job keeps a
    current table of its own, so the uncorrected one stays for comparison;
    ``table="current"`` corrects that one. Withdrawn deliveries are recorded,
    so no later merge brings them back, and their rows are kept apart.
    """
    warehouse, dated = registry_warehouse(spark, source_dir), _dated(spark, source_dir)
    current = _merge_pending(spark, source_dir, warehouse, dated, table)
    if delivery_ids is None:
        latest = history.newest_deliveries(read_manifest(spark, source_dir))
    else:
        latest = spark.createDataFrame([(i,) for i in delivery_ids], "delivery_id bigint")
    earlier = _stored(spark, warehouse, f"{table}.withdrawn_deliveries", "delivery_id bigint")
    withdrawn = warehouse.publish(earlier.unionByName(latest).distinct(), f"{table}.withdrawn_deliveries")
    taken = warehouse.publish(dated.join(withdrawn, "delivery_id", "left_semi"), f"{table}.withdrawn_records")
    # All withdrawn deliveries are taken out again, in case an earlier call stopped after recording its own.
    corrected = history.without_deliveries(current, dated, withdrawn, taken)
    return history.current_licenses(warehouse.publish(corrected, f"{table}.license_records"))


def license_change_feed(spark: SparkSession, source_dir: str, since: str = history.DEFAULT_SYNCED_TO) -> DataFrame:
    """What changed in the current license table by deliveries that arrived after the day ``since``.

    Every sync is a version of the table ``changes.licenses``; ``changes.served``
    holds the last arrival it covers without a gap, from which the next sync can start.
    """
    warehouse, dated, manifest = registry_warehouse(spark, source_dir), _dated(spark, source_dir), read_manifest(spark, source_dir)
    known = dated.join(manifest.where(F.to_date("received_at") <= F.lit(since).cast("date")), "delivery_id", "left_semi")
    before, after = (history.current_licenses(history.merge_current(None, d)) for d in (known, dated))
    changes = warehouse.publish(history.license_changes(before, after), "changes.licenses")
    landed = union_all([df.select("delivery_id") for df in read_feeds(spark, source_dir).values()]).distinct()
    warehouse.publish(history.served_to(manifest, landed), "changes.served")
    return changes


def license_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the snapshot records and the derived status history; return the history."""
    warehouse = registry_warehouse(spark, source_dir)
    snaps = warehouse.publish(history.snapshots(_dated(spark, source_dir)), "history.snapshots")
    return warehouse.publish(history.status_history(snaps), "history.license_status")


def _history(spark, source_dir):
    return history.status_history(history.snapshots(_dated(spark, source_dir)))


def license_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between normalized statuses from one history period to the next, per feed."""
    return history.status_transitions(_history(spark, source_dir), _licenses(spark, source_dir))


def license_renewal_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per license, the times between an expiration and the renewal that ended the lapse."""
    return history.renewal_gaps(_history(spark, source_dir))


def license_lapse_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long licenses of each type stay current before they first lapse."""
    return history.lapse_curve(_history(spark, source_dir), _licenses(spark, source_dir), read_manifest(spark, source_dir))


def license_status_by_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per feed, extract date and normalized status."""
    return history.license_status_by_extract(_dated(spark, source_dir))


def licenses_as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses and their statuses as they stood on 2025-06-30, from the status history."""
    return history.licenses_as_of(_history(spark, source_dir))


def license_version_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per logical license: records, distinct expirations, first and last parsed expiration."""
    return history.license_version_summary(_records(spark, source_dir))


def expiration_text_order_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses whose survivor, chosen by expiration text, is not the latest parsed
    expiration."""
    return history.expiration_text_order_mismatches(_records(spark, source_dir))


# -- people ----------------------------------------------------------------------------
def licenses_with_practitioner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published license beside its holder's license types and active states."""
    return people.licenses_with_practitioner(_records(spark, source_dir))


def practitioner_active_states_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """People licensed in several states, with the states where they may practice."""
    return people.practitioner_active_states_normalized(_records(spark, source_dir))


def disciplined_but_active_elsewhere(spark: SparkSession, source_dir: str) -> DataFrame:
    """People disciplined in one state who hold an Active license in another."""
    return people.disciplined_but_active_elsewhere(read_feeds(spark, source_dir))


# -- linkage and estimates ------------------------------------------------------------
def practitioner_record_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses grouped into people through shared numbers or name and birth year,
    transitively."""
    return linkage.practitioner_record_linkage(_licenses(spark, source_dir))


def approx_distinct_practitioners_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and estimated distinct practitioners per canonical raw state."""
    return linkage.approx_distinct_practitioners_by_state(_records(spark, source_dir))


def approx_license_term_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated quartiles of license term length per normalized state."""
    return linkage.approx_license_term_quantiles(_licenses(spark, source_dir))


def learned_record_match_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the record-match model on the reviewed pairs, store it and score every pair.

    The model lies in the folder that ``matching.models`` names last; ``matching.quality``
    holds how well it ranks held-out pairs, beside exact-match identity.
    """
    warehouse = registry_warehouse(spark, source_dir)
    pairs = spark.read.parquet(table_path(source_dir, "reviewed_pairs"))
    profiles = warehouse.publish(matching.license_profiles(_records(spark, source_dir)), "matching.profiles")
    features = warehouse.publish(matching.pair_features(pairs, profiles), "matching.features")
    model = matching.train(features)
    scored = warehouse.publish(matching.score(features, model), "matching.scores")
    if model is not None:
        folder = f"{warehouse.root}/models/record_match/v={new_version()}"
        model.save(folder)
        warehouse.publish(spark.createDataFrame([(folder,)], "path string"), "matching.models")
    warehouse.publish(matching.ranking_quality(scored), "matching.quality")
    return scored.select("pair_id", "held_out", "score")


def score_record_pairs(spark: SparkSession, source_dir: str, pairs: DataFrame) -> DataFrame:
    """(pair_id, score) of any pairs in the layout of reviewed_pairs, by the model stored last."""
    model = PipelineModel.load(registry_warehouse(spark, source_dir).table("matching.models").first().path)
    unjudged = pairs.withColumn("same_person", F.lit(None).cast("boolean"))
    profiles = matching.license_profiles(_records(spark, source_dir))
    return matching.score(matching.pair_features(unjudged, profiles), model).select("pair_id", "score")


def misspelled_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of names with one birth year that one typing error tells apart."""
    return names.misspelled_names(_records(spark, source_dir))


def simultaneous_state_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which one person was licensed in two states at once."""
    return people.simultaneous_state_licenses(_records(spark, source_dir))


def aggregator_status_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aggregator's license reports beside what the state had last reported by then."""
    return aggregator.status_as_of(_records(spark, source_dir, with_delivery=True), read_manifest(spark, source_dir))
