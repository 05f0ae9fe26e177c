"""What the jobs leave behind when rows are shuffled, and that nothing is lost by it. All values are made up for the tests."""

from pyspark.sql import functions as F

from licentia import jobs
from licentia.functions import packed_key, state_license_id, unpacked_key
from licentia.operators.relational import perhaps_among, reconcile
from licentia.plans import registry


def test_packed_keys_are_short_and_unpack_to_any_text(spark):
    texts = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef" * 2 + "\n", "0123456789abcdef", "é", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select("id", packed_key("id").alias("p"))
    got = rows.select("id", "p", unpacked_key("p").alias("back")).collect()
    assert [r.back for r in got] == texts
    assert len(got[0].p) == 16 and len({bytes(r.p) for r in got[:-1]}) == len(texts) - 1


def test_survivors_keep_per_feed_keys_that_do_not_follow_from_the_record(spark):
    records = spark.createDataFrame([("CA", str(i), "RN", k) for i, k in enumerate(["own", None, "=", "!x"])],
                                    "state string, state_license_number string, license_type_raw string, state_license_id string")
    derived = state_license_id("state", "state_license_number", "license_type_raw")
    records = records.withColumn("state_license_id", F.when(F.col("state_license_id") == "own", derived).otherwise(F.col("state_license_id")))
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in registry.ALL_LICENSES_SCHEMA if f.name not in records.columns]
    records = records.select("*", *absent)
    kept = registry.license_survivors(records).select(*records.columns)
    assert sorted(map(str, kept.collect())) == sorted(map(str, records.collect()))


def test_rows_are_told_apart_without_losing_any(spark):
    rows = spark.range(5000).select((F.col("id") - 2500).cast("string").alias("a"), F.lit("x").alias("b"))
    names = rows.where("a % 100 = 0")
    among, rest = (perhaps_among(rows, ["a", "b"], names, among) for among in (True, False))
    assert among.join(names, ["a", "b"], "left_semi").count() == names.count() == 50
    assert among.count() < 60 and sorted(r.a for r in among.union(rest).collect()) == sorted(r.a for r in rows.collect())


def test_keys_are_reconciled_in_one_aggregate(spark, capsys):
    left, right = (spark.createDataFrame([(v,) for v in values], "k string") for values in (["a", "a", "b", None], ["b", "c", "c"]))
    found = reconcile(left, right, "k", ("left only", "right only"))
    assert {tuple(r) for r in found.collect()} == {("a", "left only"), (None, "left only"), ("c", "right only")}
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_match_model_works_out_profiles_once(spark, data_root):
    source = f"{data_root}/sf0.001"
    jobs.learned_record_match_model(spark, source)
    assert not jobs.registry_warehouse(spark, source).table("matching.profiles").isEmpty()
