"""Lapse curves, identifying columns and comparisons of deliveries, on small tables made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from licentia.plans import history, identifiers
from licentia.plans.registry import ALL_LICENSES_SCHEMA


def test_lapse_curve_equals_a_hand_calculated_one(spark):
    # RN: lapses after 10 and 30 days, one license still current after 20; LPN: none lapsed.
    periods = [("a", "2024-01-11"), ("b", "2030-01-01"), ("c", "2024-01-31"), ("d", "2030-01-01"), ("e", None)]
    hist = spark.createDataFrame([(i, date(2024, 1, 1), e) for i, e in periods], "id string, valid_from date, expiration_date string")
    issued = [("a", "RN", "2024-01-01"), ("b", "RN", "2024-02-10"), ("c", "RN", "2024-01-01"), ("d", "LPN", "2024-01-01"), ("e", "RN", "2024-01-01")]
    licenses = spark.createDataFrame(issued, "id string, license_type string, issue_date string")
    manifest = spark.createDataFrame([(date(2024, 3, 1),)], "extract_date date")
    got = [tuple(r) for r in history.lapse_curve(hist, licenses, manifest).orderBy("age_days").collect()]
    assert got == [("RN", 10, 3, 1, pytest.approx(2 / 3)), ("RN", 30, 1, 1, 0.0)]


def test_all_smallest_identifying_sets_are_found(spark):
    # a and b identify only together, c does alone; NULL equals NULL but not an empty text.
    rows = [(i % 4, i // 4, None if i == 0 else "" if i == 1 else str(i), "same") for i in range(16)]
    table = spark.createDataFrame(rows, "a int, b int, c string, d string")
    found = identifiers.identifying_columns(table, ("a", "b", "c", "d"), 0).collect()
    assert {tuple(r) for r in found} == {("c", 1, 0), ("a, b", 2, 0)}
    assert identifiers.identifying_columns(table, ("a", "d"), 0).count() == 0
    assert identifiers.identifying_columns(table.union(table), ("a", "b", "c"), 0.01).count() == 0


def manifest_of(spark, count):
    first = date(2024, 1, 1)
    return spark.createDataFrame([(i, "washington", first + timedelta(30 * i), datetime(2024, 1, 1)) for i in range(count)],
                                 "delivery_id long, feed string, extract_date date, received_at timestamp")


def test_a_part_of_the_values_settles_columns_that_others_share(spark):
    hashed = identifiers.hashed_columns(spark.range(4000).selectExpr("id % 2000 as a"), ("a",))
    part, rest = (identifiers.count_values(hashed, [("a",)], c)[("a",)] for c in (F.col("name") % 16 == 0, F.col("name") % 16 != 0))
    assert (part[0] + rest[0], part[1] + rest[1]) == (2000, 4000) and 40 < part[1] < 1000
