"""Restarted builds, merges and streams lose nothing and never bring old data back."""

from pyspark.sql import functions as F

from feed_rows import make_feed
from licentia import jobs
from licentia.plans import aggregator, build, history
from licentia.sources.feeds import FEEDS, MANIFEST, read_manifest
from licentia.sources.warehouse import Warehouse


def manifest_of(spark, rows):
    """A manifest from (delivery_id, file_name, extract_date, received_at) of Washington deliveries."""
    return spark.createDataFrame(
        [(d, "washington", name, extract, received, 1) for d, name, extract, received in rows],
        "delivery_id bigint, feed string, file_name string, extract_date string, received_at string, row_count bigint",
    ).withColumns({"extract_date": F.to_date("extract_date"), "received_at": F.to_timestamp("received_at")})


def write_source(spark, folder, licenses, deliveries=((1, "a", "2025-01-01", "2025-01-02"),)):
    """A source folder whose only records are Washington licenses, given as (number, delivery_id)."""
    rows = [{"CredentialNumber": n, "Status": "ACTIVE", "delivery_id": d} for n, d in licenses]
    for feed in FEEDS:
        make_feed(spark, feed, rows if feed == "washington" else []).write.mode("overwrite").parquet(
            f"{folder}/{feed}.parquet")
    manifest_of(spark, deliveries).write.mode("overwrite").parquet(f"{folder}/{MANIFEST}.parquet")


def test_resume_does_not_replace_newer_marts(spark, tmp_path):
    source = str(tmp_path / "source")
    write_source(spark, source, [("N1", 1)])
    warehouse = jobs.registry_warehouse(spark, source)
    build.build_registry(spark, source, warehouse, run_id="stopped", steps=build.BUILD_STEPS[:2])
    assert build.unfinished_run(warehouse) == "stopped"
    write_source(spark, source, [("N1", 1), ("N2", 1)])
    build.build_registry(spark, source, warehouse, run_id="newer")
    assert build.unfinished_run(warehouse) is None
    jobs.resume_registry_build(spark, source)
    assert warehouse.table("marts.licenses").count() == 2


def test_listed_delivery_is_merged_when_its_rows_land_later(spark, tmp_path):
    source = str(tmp_path / "source")
    listed = [(1, "a", "2025-01-01", "2025-01-02"), (2, "b", "2025-02-01", "2025-02-02")]
    write_source(spark, source, [("N1", 1)], listed)
    assert jobs.incremental_license_upsert(spark, source).count() == 1
    write_source(spark, source, [("N1", 1), ("N2", 2)], listed)
    spark.catalog.clearCache()
    got = {r.license_number for r in jobs.incremental_license_upsert(spark, source).collect()}
    assert got == {"N1", "N2"}


def test_changes_are_served_up_to_the_first_delivery_that_has_not_landed(spark, tmp_path):
    source = str(tmp_path / "source")
    listed = [(1, "a", "2025-01-01", "2025-01-02"), (2, "b", "2025-02-01", "2025-02-02"), (3, "c", "2025-03-01", "2025-03-02")]
    for licenses, served in (([("N1", 1), ("N3", 3)], "2025-01-02"), ([("N1", 1), ("N2", 2), ("N3", 3)], "2025-03-02")):
        write_source(spark, source, licenses, listed)
        spark.catalog.clearCache()
        jobs.license_change_feed(spark, source)
        assert str(jobs.registry_warehouse(spark, source).table("changes.served").first().served_to)[:10] == served


def land(spark, folder, number, delivery):
    """Land one Washington license as a delivery; the other feeds land an empty one."""
    for feed in FEEDS:
        rows = [{"CredentialNumber": number, "Status": "ACTIVE", "delivery_id": delivery}] if feed == "washington" else []
        make_feed(spark, feed, rows).coalesce(1).write.parquet(f"{folder}/{feed}/{delivery:03d}")


def test_export_keeps_states_apart_and_as_written(spark, tmp_path):
    licenses = spark.createDataFrame([("a", "06"), ("b", "06"), ("c", ""), ("d", None)], "id string, license_state string")
    got = build.export_by_state(licenses, Warehouse(spark, str(tmp_path / "w"))).collect()
    assert {tuple(r) for r in got} == {("06", 2), ("", 1), (None, 1)}


def test_certifications_are_whole_json_arrays(spark):
    # Made-up certification texts; only the first three are JSON arrays.
    one = '{"Focus/Specialty": "Family"}'
    texts = [f"[{one}]", f"\n\t [{one}, {one}] \n", "[]", f"[{one}] junk", one, f"[{one}], [{one}]", "", None, "NOT SUPPLIED"]
    misc = make_feed(spark, "misc", [
        {"license": str(i), "advanced_practice_license_recognition_information": t} for i, t in enumerate(texts)])
    got = [(r.license, r.position, r.focus_specialty) for r in aggregator.certification_details(misc).collect()]
    assert sorted(got) == [("0", 1, "Family"), ("1", 1, "Family"), ("1", 2, "Family")]


def test_withdrawing_deliveries_again_or_in_turns_changes_nothing(spark, data_root):
    source = f"{data_root}/sf0.001"
    last = [r[0] for r in history.newest_deliveries(read_manifest(spark, source)).collect()]
    want = sorted(map(str, jobs.withdraw_deliveries(spark, source, table="at_once").collect()))
    jobs.withdraw_deliveries(spark, source, last[:2], table="in_turns")
    jobs.withdraw_deliveries(spark, source, [*last[1:], -1], table="in_turns")
    again = jobs.withdraw_deliveries(spark, source, last[:1], table="in_turns")
    assert sorted(map(str, again.collect())) == want
