"""Jobs without a single exact SQL statement: checked against brute force, bounds or round trips."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from feed_rows import make_feed
from licentia import jobs
from licentia.plans import build, history, linkage, registry
from licentia.plans.registry import license_records
from licentia.sources.feeds import read_feed_csv
from licentia.sources.warehouse import Warehouse


def small(data_root):
    return f"{data_root}/sf0.001"


def test_record_linkage_matches_union_find(spark, data_root):
    licenses = registry.licenses_mart(license_records(spark, small(data_root)))
    got = {r.id: (r.person_id, r.group_size) for r in linkage.practitioner_record_linkage(licenses).collect()}
    keys = linkage.link_keys(licenses).collect()
    ids = [r.id for r in licenses.select("id").collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_with_key = {}
    for r in keys:
        if r.key in first_with_key:
            a, b = find(r.id), find(first_with_key[r.key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_with_key[r.key] = r.id
    members = defaultdict(list)
    for i in set(ids):
        members[find(i)].append(i)
    want = {}
    for group in members.values():
        for i in group:
            want[i] = (min(group), len(group))
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_approx_distinct_is_within_two_percent(spark, data_root):
    records = license_records(spark, f"{data_root}/sf0.01")
    approx = {r.state: r for r in linkage.approx_distinct_practitioners_by_state(records).collect()}
    exact = (registry.with_practitioner_id(records)
             .groupBy(F.upper(F.trim(F.coalesce("state", F.lit("")))).alias("state"))
             .agg(F.count_distinct("practitioner_id").alias("n"), F.count(F.lit(1)).alias("records"))
             .collect())
    for r in exact:
        assert approx[r.state].records == r.records
        assert abs(approx[r.state].approx_practitioners - r.n) <= 0.02 * r.n


def test_term_quantiles_are_actual_terms_near_the_exact_rank(spark, data_root):
    from licentia.functions import parse_date

    licenses = registry.licenses_mart(license_records(spark, f"{data_root}/sf0.01"))
    got = {r.license_state: r for r in linkage.approx_license_term_quantiles(licenses).collect()}
    terms = defaultdict(list)
    term = F.datediff(parse_date("expiration_date"), parse_date("issue_date"))
    for r in licenses.select("license_state", term.alias("t")).where(F.col("t").isNotNull()).collect():
        terms[r.license_state].append(r.t)
    assert set(got) == set(terms)
    for state, values in terms.items():
        values.sort()
        n = len(values)
        assert got[state].terms == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(got[state], name)
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - exact_rank) for rank in ranks) <= slack


def test_build_twice_gives_identical_tables_and_resume_finishes_a_stopped_build(spark, data_root, tmp_path):
    source = small(data_root)
    first = Warehouse(spark, str(tmp_path / "a"))
    report = {r.table_name: r.row_count for r in build.build_registry(spark, source, first).collect()}
    assert set(report) == {"all_licenses", "all_practitioners", "licenses", "practitioners"}
    assert report["licenses"] == registry.licenses_mart(license_records(spark, source)).count()
    again = Warehouse(spark, str(tmp_path / "b"))
    stopped = build.build_registry(spark, source, again, run_id="r1", steps=("load_raw", "all_licenses"))
    assert {r.table_name for r in stopped.collect()} == {"all_licenses"}
    resumed = {r.table_name: r.row_count for r in build.build_registry(spark, source, again, run_id="r1").collect()}
    assert resumed == report
    assert again.completed_steps("r1") == set(build.BUILD_STEPS)
    for name in ("marts.licenses", "marts.practitioners"):
        a = sorted(map(tuple, first.table(name).collect()))
        b = sorted(map(tuple, again.table(name).collect()))
        assert a == b


def test_publish_replaces_whole_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.publish(spark.range(5), "t.x")
    wh.publish(spark.range(2), "t.x")
    assert wh.table("t.x").count() == 2


def test_upsert_is_independent_of_merge_grouping(spark, data_root, tmp_path):
    source = small(data_root)
    one_by_one = jobs.incremental_license_upsert(spark, source, batch_size=1)
    rows_a = sorted(map(tuple, one_by_one.collect()))
    manifest = spark.read.parquet(f"{source}/feed_deliveries.parquet")
    dated = history.dated_records(license_records(spark, source, with_delivery=True), manifest)
    at_once = history.current_licenses(history.merge_current(None, dated))
    assert rows_a == sorted(map(tuple, at_once.collect()))
    twice = history.merge_current(history.merge_current(None, dated), dated)
    assert sorted(map(tuple, history.current_licenses(twice).collect())) == rows_a


def test_export_partitions_by_state(spark, data_root):
    source = small(data_root)
    got = {r.license_state: r.row_count for r in jobs.export_licenses_by_state(spark, source).collect()}
    want = {r.license_state: r.license_count for r in jobs.license_counts_by_state(spark, source).collect()}
    assert got == want


def test_csv_feed_keeps_text_as_delivered(spark, tmp_path):
    # Made-up feed lines: a doubled quote, a quoted comma, a leading zero, N/A, no final newline.
    path = tmp_path / "misc.csv"
    path.write_text('license,name_on_license,compact_status,advanced_practice_license_recognition_information\n'
                    '00123,"EXAMPLE, ADA",N/A,"[{""Focus/Specialty"": ""Family""}]"')
    row = read_feed_csv(spark, str(path)).collect()[0]
    assert row.license == "00123"
    assert row.name_on_license == "EXAMPLE, ADA"
    assert row.compact_status == "N/A"
    assert row.advanced_practice_license_recognition_information == '[{"Focus/Specialty": "Family"}]'


def test_status_history_and_as_of(spark):
    rows = [{"CredentialNumber": "N1", "Status": s, "ExpirationDate": e, "delivery_id": d}
            for s, e, d in [("ACTIVE", "20250101", 1), ("ACTIVE", "20250101", 2), ("EXPIRED", "20250101", 3),
                            ("ACTIVE", "20270101", 4)]]
    wa = make_feed(spark, "washington", rows)
    manifest = spark.createDataFrame(
        [(d, "washington", f"f{d}", f"2024-0{d}-01") for d in (1, 2, 3, 4)],
        "delivery_id bigint, feed string, file_name string, extract_date string",
    ).withColumn("extract_date", F.to_date("extract_date"))
    records = registry.all_licenses({"washington": registry.stage_all({"washington": wa}, True)["washington"]},
                                    with_delivery=True)
    periods = history.status_history(history.snapshots(history.dated_records(records, manifest)))
    got = [(r.license_status, str(r.valid_from), str(r.valid_to), r.is_current)
           for r in periods.orderBy("valid_from").collect()]
    assert got == [("Active", "2024-01-01", "2024-03-01", False), ("Expired", "2024-03-01", "2024-04-01", False),
                   ("Active", "2024-04-01", "None", True)]
    as_of = history.licenses_as_of(periods, "2024-03-15").collect()
    assert [r.license_status for r in as_of] == ["Expired"]


def test_plans_stay_in_the_jvm_and_shuffle_once_per_mart(spark, data_root):
    records = license_records(spark, small(data_root))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    union_plan = plan(records)
    assert "Exchange" not in union_plan
    for df in (registry.licenses_mart(records), registry.practitioners_mart(records)):
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan(registry.licenses_mart(records))


def test_test_data_dir_is_used(data_root):
    assert os.path.isdir(small(data_root))


def test_feeds_round_trip_through_csv_into_the_same_marts(spark, data_root, tmp_path):
    from licentia.sources.feeds import FEEDS, read_feeds, write_feed_csv

    source = small(data_root)
    raw = read_feeds(spark, source)
    for feed, df in raw.items():
        write_feed_csv(df, str(tmp_path / feed))
    again = {feed: read_feed_csv(spark, str(tmp_path / feed)) for feed in FEEDS}
    for feed in FEEDS:
        assert sorted(map(tuple, again[feed].select(*raw[feed].columns).collect()), key=str) == \
            sorted(map(tuple, raw[feed].collect()), key=str)
    from_csv = registry.licenses_mart(registry.all_licenses(registry.stage_all(again)))
    from_parquet = registry.licenses_mart(license_records(spark, source))
    assert sorted(map(tuple, from_csv.collect()), key=str) == sorted(map(tuple, from_parquet.collect()), key=str)
