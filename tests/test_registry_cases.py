"""The registry build on small hand-written feeds.

All names, numbers and addresses below are made up for the tests.
"""

from pyspark.sql import functions as F

from feed_rows import empty_feeds, make_feed
from licentia.plans import quality, registry, reports
from licentia.plans.staging import feed_spec, stage


def build(spark, **feeds):
    raw = {**empty_feeds(spark), **{k: make_feed(spark, k, v) for k, v in feeds.items()}}
    return registry.all_licenses(registry.stage_all(raw))


def test_only_exact_individuals_are_staged(spark):
    ca = make_feed(spark, "california", [{"indiv_or_org": f, "license_number": str(i)}
                                         for i, f in enumerate(["I", "O", "i", None])])
    assert [r.state_license_number for r in stage(ca, feed_spec("california")).collect()] == ["0"]


def test_california_address_state_and_issue_date(spark):
    ca = make_feed(spark, "california", [{"indiv_or_org": "I", "state": "NV", "original_isuue_date": "01-01-2020",
                                          "license_type": "", "license_type_name": "X"}])
    row = stage(ca, feed_spec("california")).collect()[0]
    assert (row.state, row.address_state_raw, row.original_issue_date_raw) == ("CA", "NV", None)
    assert row.license_type_raw == ""


def test_same_license_under_two_state_spellings_stays_two(spark):
    records = build(spark, washington=[{"CredentialNumber": "RN1", "CredentialType": "T", "Status": "ACTIVE",
                                        "FirstName": "Ada", "LastName": "Example"}],
                    misc=[{"license_state": "WASHINGTON", "license": "RN1", "type": "T",
                           "license_status": "ACTIVE", "name_on_license": "EXAMPLE, ADA"}])
    mart = registry.licenses_mart(records)
    assert sorted(r.license_state for r in mart.collect()) == ["WA", "WA"]
    mismatches = quality.check_practitioner_ids_match(mart, registry.practitioners_mart(records)).collect()
    assert {r.reason for r in mismatches} == {"in_licenses_not_practitioners", "in_practitioners_not_licenses"}


def test_survivor_is_greatest_expiration_text(spark):
    rows = [{"license_number": "1", "CredentialType": None, "ExpirationDate": e} for e in
            ["12-01-2020", "01-01-2026", None]]
    records = build(spark, washington=[{"CredentialNumber": "N1", "ExpirationDate": r["ExpirationDate"]}
                                       for r in rows])
    assert [r.expiration_date for r in registry.licenses_mart(records).collect()] == ["12-01-2020"]


def test_ties_resolve_the_same_under_any_partitioning(spark):
    rows = [{"CredentialNumber": "N1", "Status": s, "ExpirationDate": "20300101"} for s in ("CLOSED", "ACTIVE")]
    records = build(spark, washington=rows)
    for n in (1, 3, 7):
        got = registry.licenses_mart(records.repartition(n)).collect()
        assert [r.license_status for r in got] == ["Active"]


def test_practitioner_lists_use_records_before_deduplication(spark):
    rows = [{"CredentialNumber": "N1", "CredentialType": "RN", "Status": "ACTIVE", "ExpirationDate": "20240101",
             "FirstName": "Ada", "LastName": "Example", "BirthYear": 1980},
            {"CredentialNumber": "N1", "CredentialType": "RN", "Status": "EXPIRED", "ExpirationDate": "20260101",
             "FirstName": "Ada", "LastName": "Example", "BirthYear": 1980}]
    records = build(spark, washington=rows)
    assert [r.license_status for r in registry.licenses_mart(records).collect()] == ["Expired"]
    p = registry.practitioners_mart(records).collect()
    assert [(r.authorized_to_practice_in, r.license_types) for r in p] == [("WA", "RN")]
    assert [r.license_count for r in registry.all_practitioners(records).collect()] == [2]


def test_license_types_are_sorted_and_keep_empty_type(spark):
    rows = [{"CredentialNumber": str(i), "CredentialType": t, "FirstName": "Ada", "LastName": "Example"}
            for i, t in enumerate(["b", None, "a", "B"])]
    p = registry.practitioners_mart(build(spark, washington=rows)).collect()
    assert [r.license_types for r in p] == [", A, B"]


def test_representative_values_are_chosen_per_column(spark):
    rows = [{"indiv_or_org": "I", "license_number": "1", "first_name": "Ada", "org_or_last_name": "Example",
             "city": "Alpha", "zip": "99999"},
            {"indiv_or_org": "I", "license_number": "2", "first_name": "Ada", "org_or_last_name": "Example",
             "city": "Zeta", "zip_code": "00001"}]
    people = registry.all_practitioners(build(spark, california=rows)).collect()
    assert [(r.primary_city, r.primary_postal_code) for r in people] == [("Zeta", "99999")]


def test_misc_and_massachusetts_names_stay_unsplit(spark):
    p = registry.practitioners_mart(build(spark, misc=[{"license_state": "WA", "license": "1",
                                                        "name_on_license": "EXAMPLE, ADA"}])).collect()
    assert [(r.first_name, r.middle_name, r.last_name) for r in p] == [(None, None, None)]


def test_part_b_splits_licenses_but_not_feed_keys(spark):
    rows = [{"indiv_or_org": "I", "license_number": "7", "license_type": "RN", "license_number_part_b": b}
            for b in ("1", "2")]
    records = build(spark, california=rows)
    assert registry.licenses_mart(records).count() == 2
    assert quality.check_state_license_id_unique(records).collect()[0].row_count == 2


def test_active_without_expiration_is_reported(spark):
    rows = [{"CredentialNumber": str(i), "Status": "ACTIVE", "ExpirationDate": e}
            for i, e in enumerate([None, " ", "junk"])]
    bad = quality.check_active_has_expiration(registry.licenses_mart(build(spark, washington=rows)))
    assert sorted(r.license_number for r in bad.collect()) == ["0", "1"]


def test_registered_nurse_count_ignores_short_forms(spark):
    records = build(spark, washington=[{"CredentialNumber": "1", "CredentialType": "Advanced Registered Nurse",
                                        "Status": "EXPIRED", "FirstName": "Bo", "LastName": "Example"}],
                    misc=[{"license_state": "WA", "license": "2", "type": "RN", "name_on_license": "X, Y"}])
    assert reports.registered_nurse_count(registry.practitioners_mart(records)).collect()[0][0] == 1


def test_empty_feeds_give_empty_marts_and_zero_counts(spark):
    records = build(spark)
    assert registry.licenses_mart(records).columns == list(registry.LICENSES_COLUMNS)
    assert registry.practitioners_mart(records).count() == 0
    assert reports.licenses_expiring_after(registry.licenses_mart(records)).collect()[0][0] == 0
    report = quality.data_quality_report(quality.run_data_tests(
        registry.licenses_mart(records), registry.practitioners_mart(records), records,
        registry.all_practitioners(records)))
    assert all(r.passed for r in report.collect())


def test_record_count_invariants(spark, data_root):
    from licentia.plans.registry import license_records

    records = license_records(spark, f"{data_root}/sf0.001")
    people = registry.all_practitioners(records)
    assert people.agg(F.sum("license_count")).collect()[0][0] == records.count()
    mart = registry.licenses_mart(records)
    again = registry.licenses_mart(records.repartition(5))
    assert sorted(map(tuple, mart.collect())) == sorted(map(tuple, again.collect()))


def test_fused_practitioner_mart_equals_its_join_form(spark, data_root):
    from licentia.functions import canon, distinct_list, license_status
    from licentia.operators.relational import enrich
    from licentia.plans.registry import license_records

    records = registry.with_practitioner_id(license_records(spark, f"{data_root}/sf0.001"))
    lists = records.groupBy("practitioner_id").agg(
        distinct_list(canon("license_type_raw")).alias("license_types"),
        distinct_list("state", where=license_status("license_status_raw") == F.lit("Active"))
        .alias("authorized_to_practice_in"))
    people = registry.all_practitioners(records.drop("practitioner_id"))
    joined = enrich(people, lists, ["practitioner_id"], {"license_types": "", "authorized_to_practice_in": ""})
    join_form = joined.select(F.col("practitioner_id").alias("id"), F.col("practitioner_first_name").alias("first_name"),
                              F.col("practitioner_middle_name").alias("middle_name"),
                              F.col("practitioner_last_name").alias("last_name"), "license_types",
                              "authorized_to_practice_in")
    fused = registry.practitioners_mart(records.drop("practitioner_id"))
    assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, join_form.collect()))


def test_union_keeps_every_staged_row_and_deduplication_is_idempotent(spark, data_root):
    from licentia.plans.registry import license_records, license_survivors
    from licentia.plans.staging import feed_spec, stage
    from licentia.sources.feeds import FEEDS, read_feed

    source = f"{data_root}/sf0.001"
    records = license_records(spark, source)
    staged = sum(stage(read_feed(spark, source, f), feed_spec(f)).count() for f in FEEDS)
    assert records.count() == staged
    once = license_survivors(records).select(*registry.ALL_LICENSES_COLUMNS)
    twice = license_survivors(once).select(*registry.ALL_LICENSES_COLUMNS)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def manifest_of(spark, rows):
    """A made-up delivery manifest: (delivery_id, feed, file_name, extract_date, received_at)."""
    df = spark.createDataFrame(rows, "delivery_id bigint, feed string, file_name string, e string, r string")
    return df.select("delivery_id", "feed", "file_name", F.to_date("e").alias("extract_date"),
                     F.to_timestamp_ntz("r").alias("received_at"), F.lit(None).cast("bigint").alias("declared_rows"))


def test_late_deliveries_flag_lag_and_overtaking(spark):
    from licentia.plans.deliveries import late_deliveries

    manifest = manifest_of(spark, [
        (1, "washington", "a", "2025-01-01", "2025-01-31 23:00:00"),   # 30 days: on time
        (2, "washington", "b", "2025-02-01", "2025-03-04 01:00:00"),   # 31 days: late
        (3, "washington", "c", "2025-03-01", "2025-03-02 00:00:00"),   # arrives before 2
        (4, "misc", "d", "2025-01-01", "2025-01-02 00:00:00"),
    ])
    got = {r.delivery_id: (r.lag_days, r.overtaken) for r in late_deliveries(manifest).collect()}
    assert got == {2: (31, True)}


def test_resent_copies_point_to_the_first_received(spark):
    from licentia.plans.deliveries import resent_deliveries

    manifest = manifest_of(spark, [
        (10, "washington", "f", "2025-01-01", "2025-01-02 00:00:00"),
        (11, "washington", "f", "2025-01-01", "2025-01-02 00:00:00"),   # same time: larger id is the copy
        (12, "washington", "f", "2025-01-01", "2025-01-05 00:00:00"),
    ])
    rows = [{"CredentialNumber": "N1", "delivery_id": d} for d in (10, 11, 12)] + \
        [{"CredentialNumber": "N2", "delivery_id": 12}]
    feeds = {**empty_feeds(spark), "washington": make_feed(spark, "washington", rows)}
    got = {r.delivery_id: (r.original_delivery_id, r.same_rows)
           for r in resent_deliveries(feeds, manifest).collect()}
    assert got == {11: (10, True), 12: (10, False)}


def test_generic_column_tests(spark):
    df = spark.createDataFrame([("a", "Active"), ("a", "ACTIVE"), (None, None), (None, "Odd")], "k string, s string")
    assert [tuple(r) for r in quality.unique(df, "k").collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.accepted_values(df, "s", ["Active"]).orderBy("s").collect()] == \
        [("ACTIVE", 1), ("Odd", 1)]
    assert quality.not_null(df, "k").count() == 2
