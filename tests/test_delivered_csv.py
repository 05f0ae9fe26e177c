"""Delivered CSV files whose columns differ from file to file, up to the published marts."""

import csv
import gzip

import pytest
from feed_rows import make_feed

from licentia import jobs
from licentia.plans import registry
from licentia.sources import feeds

# Made-up license records with awkward texts.
NAMES = ["Zoë", ' "Ada"', "Line\nbreak", "a,b\\", "N/A"]


def write_delivery(folder, feed, delivery, header, rows):
    path = folder / feed / f"delivery_id={delivery}"
    path.mkdir(parents=True)
    with open(path / "file.csv", "w", encoding="utf-8", newline="") as out:
        csv.writer(out).writerows([header, *rows])


def washington(number, name, **more):
    return {"CredentialNumber": number, "FirstName": name, "LastName": "Lee", "CredentialType": "Registered Nurse License",
            "Status": "ACTIVE", "BirthYear": 1980, "ExpirationDate": "20270101", **more}


@pytest.fixture
def delivered(tmp_path):
    records = [washington(f"RN0000{i}", name) for i, name in enumerate(NAMES)]
    header = list(records[0])
    write_delivery(tmp_path, "washington", 1, header, [[r[c] for c in header] for r in records[:2] + records[:1]])
    turned = header[::-1]
    write_delivery(tmp_path, "washington", 2, [*turned[:2], "Status note", *turned[2:]],
                   [[*[r[c] for c in turned[:2]], "x", *[r[c] for c in turned[2:]]] for r in records[2:4]])
    short = [c for c in header if c not in ("BirthYear", "ExpirationDate")]
    write_delivery(tmp_path, "washington", 3, short, [[records[4][c] for c in short]])
    for feed in ("california", "massachusetts", "misc"):
        write_delivery(tmp_path, feed, 9, [c for c in feeds.FEED_COLUMNS[feed] if c != "delivery_id"], [])
    records[4] |= {"BirthYear": None, "ExpirationDate": None}
    return str(tmp_path), [{**r, "delivery_id": d} for r, d in zip(records + records[:1], (1, 1, 2, 2, 3, 1))]


def key(rows):
    return sorted(map(str, rows))


def test_values_belong_to_the_column_their_header_names(spark, delivered):
    folder, records = delivered
    got = feeds.read_delivered_feed(spark, folder, "washington")
    want = make_feed(spark, "washington", records).select(got.columns)
    assert got.dtypes == want.dtypes
    assert key(got.collect()) == key(want.collect())
    assert feeds.read_delivered_feed(spark, folder, "misc").count() == 0


def test_added_and_missing_columns_are_reported(spark, delivered):
    report = {(r.feed, r.delivery_id): r for r in feeds.delivered_columns(spark, delivered[0]).collect()}
    assert report["washington", 2].added == ["Status note"] and report["washington", 1].added == []
    assert set(report["washington", 3].missing) - set(report["washington", 1].missing) == {"BirthYear", "ExpirationDate"}
    assert report["misc", 9].missing == []


def test_the_marts_equal_those_of_the_tables(spark, delivered):
    folder, records = delivered
    tables = {f: make_feed(spark, f, records if f == "washington" else []) for f in feeds.FEEDS}
    got = jobs.build_registry_from_csv(spark, folder)
    want = registry.licenses_mart(registry.all_licenses(registry.stage_all(tables)))
    assert got.columns == want.columns and key(got.collect()) == key(want.collect())
    stored = jobs.registry_warehouse(spark, folder)
    assert stored.table("raw.washington").count() == 6
    assert stored.table("marts.practitioners").count() == 5
    assert stored.table("quality.data_quality_report").count() == 6


def test_one_folder_may_mix_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("license,type\n1,RN\n")
    (tmp_path / "b.csv").write_text('type,license,license\nLPN,2,3\n"",,\n')
    (tmp_path / "c.csv").write_text("")
    got = feeds.read_feed_csv(spark, str(tmp_path)).select("license", "type").collect()
    assert {tuple(r) for r in got} == {("1", "RN"), ("2", "LPN"), (None, "")}


def test_compressed_deliveries_are_read_like_others(spark, tmp_path):
    path = tmp_path / "washington" / "delivery_id=7"
    path.mkdir(parents=True)
    with gzip.open(path / "file.csv.gz", "wt", encoding="utf-8", newline="") as out:
        csv.writer(out).writerows([["FirstName", "CredentialNumber"], *[[name, i] for i, name in enumerate(NAMES)]])
    got = feeds.read_delivered_feed(spark, str(tmp_path), "washington").orderBy("CredentialNumber").collect()
    assert [(r.FirstName, r.delivery_id) for r in got] == [(name, 7) for name in NAMES]
