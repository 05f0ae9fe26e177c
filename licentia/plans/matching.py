"""A trained model of whether two license records belong to the same person.

Exact-match identity splits a person whose name is spelled in two ways and joins
namesakes. The model weighs what two licenses say (names and how rare they are,
birth years, license numbers, dates, places) and learns the weights from pairs
that clerks have reviewed. All features compare the two sides, so swapping them changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from licentia.functions import canon, parse_date, practitioner_id, state_code

SIDES = ("left", "right")
LICENSE = ("source", "state", "number")
_ALIKE = ("first", "last", "middle", "whole_name")
_EQUAL = ("birth_year", "digits", "issued", "expires", "city", "postal_code", "code", "type")
FEATURES = (*[f"{c}_alike" for c in _ALIKE], *[f"{c}_equal" for c in _EQUAL], "middle_initial_equal", "names_crossed",
            "first_rarity", "last_rarity", "birth_years_apart", "same_number_in_state", "missing")


def name_parts(full_name: str | Column) -> dict[str, Column]:
    """First, middle and last name of 'First Middle Last' or 'LAST, FIRST MIDDLE', upper-cased, without periods."""
    name = F.regexp_replace(canon(full_name), r"\.", "")
    turned = F.regexp_replace(name, r"^([^,]*),(.*)$", "$2 $1")
    words = F.filter(F.split(turned, "[ ,]+"), lambda w: w != "")
    many = F.size(words) > 1
    middle = F.when(F.size(words) > 2, F.array_join(F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(1))), " "))
    return {"first": F.when(many, F.get(words, F.lit(0))), "middle": middle,
            "last": F.when(F.size(words) > 0, F.element_at(words, F.greatest(F.size(words), F.lit(1)))),
            "whole_name": F.nullif(F.array_join(F.array_sort(words), " "), F.lit(""))}


def license_profiles(records: DataFrame) -> DataFrame:
    """What the records of each (source, state, number) say: the greatest value of every attribute.

    The aggregate combines before its shuffle, so a number that many records carry is no burden.
    """
    said = {**name_parts("practitioner_full_name"), "birth_year": F.col("birth_year"),
            "digits": F.nullif(F.regexp_replace(F.regexp_replace("state_license_number", "[^0-9]", ""), "^0+", ""), F.lit("")),
            "issued": parse_date(F.translate("original_issue_date_raw", "/", "-")),
            "expires": parse_date(F.translate("expiration_date_raw", "/", "-")),
            "city": F.nullif(canon("address_city"), F.lit("")), "postal_code": F.nullif(F.substring("address_postal_code", 1, 5), F.lit("")),
            "code": state_code(F.trim("state"), otherwise=None), "type": F.nullif(canon("license_type_raw"), F.lit("")),
            "identity": F.unhex(practitioner_id("practitioner_full_name", "birth_year", "state"))}
    keys = [F.col("state_source").alias("source"), canon("state").alias("state"), canon("state_license_number").alias("number")]
    return records.select(*keys, *[e.alias(n) for n, e in said.items()]).groupBy(*LICENSE).agg(*[F.max(n).alias(n) for n in said])


def with_held_out(pairs: DataFrame) -> DataFrame:
    """Mark every fifth pair, and every pair of the same two licenses, as one the model must not learn from."""
    sides = [F.struct(F.col(f"{s}_source"), canon(f"{s}_state"), canon(f"{s}_number")).cast("struct<a:string,b:string,c:string>")
             for s in SIDES]
    same = Window.partitionBy(F.least(*sides), F.greatest(*sides))
    return pairs.withColumn("held_out", F.max(F.col("pair_id") % 5 == 0).over(same))


def _alike(a: Column, b: Column) -> Column:
    """1 for equal texts, less for each letter that differs; a text that begins the other (an initial) is close."""
    edits = F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))
    return F.when(a.startswith(b) | b.startswith(a), F.greatest(F.lit(0.9), 1 - edits)).otherwise(1 - edits)


def pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``pairs`` with held_out, exact (whether exact-match identity joins them) and the ``FEATURES``.

    A comparison is 0 where a side says nothing, 1 for equal and -1 for different values. Licenses
    without one of the ``profiles`` are compared like licenses that say nothing. Profiles are read
    several times, so a caller with many of them stores them first.
    """
    joined = with_held_out(pairs)
    for side in SIDES:
        named = profiles.select(*[F.col(c).alias(f"{side[0]}_{c}") for c in profiles.columns])
        joined = joined.join(named, reduce(Column.__and__, [
            (F.col(f"{side}_source") if c == "source" else canon(f"{side}_{c}")) == F.col(f"{side[0]}_{c}") for c in LICENSE]), "left")
    # How much a shared name tells: the logarithm of how few licenses bear it.
    total = profiles.agg(F.count(F.lit(1)).alias("licenses"))
    for name in ("first", "last"):
        share = profiles.where(F.col(name).isNotNull()).groupBy(F.col(name).alias(f"l_{name}")).agg(F.count(F.lit(1)).alias("bearers"))
        rarity = share.crossJoin(F.broadcast(total)).select(f"l_{name}", F.log(F.col("licenses") / F.col("bearers")).alias(f"{name}_rarity"))
        joined = joined.join(rarity, f"l_{name}", "left")

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"l_{name}"), F.col(f"r_{name}")

    def equal(a: Column, b: Column) -> Column:
        return F.coalesce(F.when(a == b, 1.0).when(a != b, -1.0), F.lit(0.0))

    (first, first2), (last, last2), (middle, middle2), (year, year2) = (both(c) for c in ("first", "last", "middle", "birth_year"))
    found = {f"{c}_alike": F.coalesce(_alike(*both(c)), F.lit(-1.0)) for c in _ALIKE}
    found |= {f"{c}_equal": equal(*both(c)) for c in _EQUAL}
    found |= {
        "middle_initial_equal": equal(F.substring(middle, 1, 1), F.substring(middle2, 1, 1)),
        "names_crossed": F.coalesce(((first == last2) & (last == first2)).cast("double"), F.lit(0.0)),
        "first_rarity": F.when(first == first2, F.col("first_rarity")).otherwise(0.0),
        "last_rarity": F.when(last == last2, F.col("last_rarity")).otherwise(0.0),
        "birth_years_apart": F.coalesce(F.abs(year - year2).cast("double"), F.lit(-1.0)),
        "same_number_in_state": F.coalesce(((F.col("l_digits") == F.col("r_digits")) & (F.col("l_code") == F.col("r_code"))).cast("double"), F.lit(0.0)),
        "missing": F.col("l_source").isNull().cast("double") + F.col("r_source").isNull().cast("double")}
    exact = F.coalesce((F.col("l_identity") == F.col("r_identity")).cast("double"), F.lit(0.0))
    return joined.select("pair_id", "held_out", F.col("same_person").cast("double").alias("label"), exact.alias("exact"),
                         *[found[c].cast("double").alias(c) for c in FEATURES])


def train(features: DataFrame, trees: int = 60, depth: int = 8, seed: int = 5) -> PipelineModel | None:
    """A random forest over the reviewed pairs that aren't held out; None unless they hold both verdicts."""
    known = features.where(~F.col("held_out") & F.col("label").isNotNull())
    if known.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=4, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(known)


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``features`` with ``score``, 0 to 1: how likely a pair is one person; 0.5 for all without a model."""
    if model is None:
        return features.withColumn("score", F.lit(0.5))
    return model.transform(features).withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """(judge, pairs, ranked_right) over the held-out pairs with a verdict, for the model and for exact-match identity.

    ``ranked_right`` is the share of all combinations of a match and a non-match in which the match scores higher,
    ties counting half; NULL if there is no such combination.
    """
    judged = scored.where(F.col("held_out") & F.col("label").isNotNull())
    n, kinds = judged.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    rows = []
    for judge, column in (("model", "score"), ("exact match", "exact")):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label", numBins=0)
        rows.append((judge, n, evaluator.evaluate(judged) if kinds == 2 else None))
    return scored.sparkSession.createDataFrame(rows, "judge string, pairs long, ranked_right double")
