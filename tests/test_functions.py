"""Column expressions on hand-written values."""

from datetime import date

from pyspark.sql import functions as F

from licentia.functions import (
    canon,
    first_present,
    full_name,
    is_blank,
    license_status,
    parse_date,
    state_code,
    surrogate_key,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_state_code_maps_upper_cased_aliases_without_trimming(spark):
    got = one_column(spark, ["california-rn", " WA", "Oregon", None, "Massachusetts"], state_code)
    assert got == ["CA", " WA", "Oregon", None, "MA"]


def test_license_status_trims_and_matches_exactly(spark):
    got = one_column(spark, [" a ", "inact", "UNENCUMBERED", "EXPIRED (see history)", None, "s", ""],
                     license_status)
    assert got == ["Active", "Inactive", "Unknown", "Unknown", "Unknown", "Suspended", "Unknown"]


def test_canon_and_blank(spark):
    assert one_column(spark, [" ab c ", None, "\tx"], canon) == ["AB C", "", "\tX"]
    assert one_column(spark, [None, "", "   ", "N/A"], is_blank) == [True, True, True, False]


def test_first_present_keeps_empty_text(spark):
    df = spark.createDataFrame([("", "X"), (None, "Y"), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(first_present("a", "b")).collect()] == ["", "Y", None]


def test_full_name_skips_nulls_and_empty_middle(spark):
    df = spark.createDataFrame([("Ada", "", "Example"), (None, None, None), (" Bo", "Q.", None)],
                               "f string, m string, l string")
    assert [r[0] for r in df.select(full_name("f", "m", "l")).collect()] == ["Ada Example", "", "Bo Q."]


def test_surrogate_key_matches_known_digest_and_separates_nulls(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), ("a", ""), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == "8ca2ed590cf2ea2404f2e67641bcdf50"
    assert len(set(keys[1:])) == 3


def test_parse_date_accepts_the_four_patterns_only(spark):
    values = ["1-5-2031", "2031-01-05 10:11:12", "20310105", " 2031-1-5 ", "01/05/2031", "02-30-2031",
              "", None, "2031-01-05T00:00:00", "00-00-0000", "N/A"]
    got = one_column(spark, values, parse_date)
    day = date(2031, 1, 5)
    assert got == [day, day, day, day, None, None, None, None, None, None, None]


def test_every_job_is_runnable_by_name():
    from licentia.__main__ import available_jobs

    names = available_jobs()
    assert {"build_registry", "licenses_mart", "license_counts_by_state", "practitioner_record_linkage"} <= set(names)
    assert "registry_warehouse" not in names


def test_state_helpers(spark):
    from licentia.functions import known_state

    assert one_column(spark, ["washington", " MA", "Oregon", None], lambda c: state_code(c, otherwise=None)) == \
        ["WA", None, None, None]
    assert one_column(spark, [" ma ", "CALIFORNIA-RN", "California-VN", None], known_state) == \
        [True, True, False, False]


def test_number_shape_and_empty_to_null(spark):
    from licentia.functions import empty_to_null, number_shape

    assert one_column(spark, ["RN-0012 a", "00000000", None], number_shape) == ["AA-9999 A", "99999999", None]
    assert one_column(spark, ["", " ", None, "x"], empty_to_null) == [None, " ", None, "x"]


def test_date_pattern_labels_and_after(spark):
    from licentia.functions import after, date_pattern

    values = ["  ", None, "1-5-2031", "2031-01-05 00:00:00", "2031-1-5", "20310105", "01/05/2031"]
    assert one_column(spark, values, date_pattern) == [
        "blank", "blank", "M-d-yyyy", "yyyy-M-d H:m:s", "yyyy-M-d", "yyyyMMdd", "unparseable"]
    days = spark.createDataFrame([(date(2025, 12, 31),), (date(2026, 1, 1),), (None,)], "d date")
    assert [r[0] for r in days.select(after("d", "2025-12-31")).collect()] == [False, True, False]


def test_shape_tests_change_no_date(spark):
    from licentia.functions.dates import ACCEPTED_DATE_PATTERNS, parse_date

    texts = ["1-2-2031", "001-5-2031", "12-31-2031", "13-1-2031", "2031-1-2", "2031-01-02 3:4:5", "2031-01-02 03:04", "20310102",
             "2031012", "01/02/2031", " 2031-01-02 ", "2-30-2031", "1-2-31", "", None, "soon", "2031-1-2x", "0-1-2031"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    plain = F.coalesce(*[F.try_to_date(F.trim("t"), p) for p in ACCEPTED_DATE_PATTERNS])
    assert rows.where(~parse_date("t").eqNullSafe(plain)).count() == 0
