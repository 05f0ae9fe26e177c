"""The record-match model, names one typing error apart and licenses valid at once, against plain versions."""

import random
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from licentia import jobs
from licentia.plans import matching, names, people
from licentia.plans.registry import ALL_LICENSES_SCHEMA


def records(spark, rows):
    """License records from partial rows; unnamed columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in ALL_LICENSES_SCHEMA.fieldNames()) for r in rows], ALL_LICENSES_SCHEMA)


def test_match_model_ranks_unseen_pairs_and_ignores_sides(spark, data_root):
    source = f"{data_root}/sf0.001"
    scores = {r.pair_id: r.score for r in jobs.learned_record_match_model(spark, source).collect()}
    quality = {r.judge: r.ranked_right for r in jobs.registry_warehouse(spark, source).table("matching.quality").collect()}
    assert quality["model"] >= 0.9 > quality["exact match"]
    pairs = spark.read.parquet(f"{source}/reviewed_pairs.parquet")
    assert len(scores) == pairs.count() and all(0 <= s <= 1 for s in scores.values())
    turned = {f"{a}_{c}": f"{b}_{c}" for a, b in (("left", "right"), ("right", "left")) for c in matching.LICENSE}
    again = jobs.score_record_pairs(spark, source, pairs.select("pair_id", *[F.col(old).alias(new) for new, old in turned.items()]))
    assert all(abs(scores[r.pair_id] - r.score) < 1e-9 for r in again.collect())


def test_pairs_of_the_same_licenses_are_held_out_together(spark):
    rows = [(1, "CA", "1", "WA", "2"), (5, "wa ", "2", "CA", "1"), (6, "CA", "1", "WA", "3"), (10, "MA", "9", "MA", "8")]
    pairs = spark.createDataFrame([(i, "x", a, m, "x", b, n) for i, a, m, b, n in rows],
                                  "pair_id long, left_source string, left_state string, left_number string, "
                                  "right_source string, right_state string, right_number string")
    assert {r.pair_id for r in matching.with_held_out(pairs).where("held_out").collect()} == {1, 5, 10}


def one_typing_error(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] - apart[0] == 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelled_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("AÉ𝔸B", k=rng.randint(2, 5))) for _ in range(150)]
    spoken = [(f"{w.lower()}, x. {rng.choice(['BA', ''])}", rng.choice([1960, 1961])) for w in words] + [("", 1960), (None, 1960), ("AB", None)]
    got = {(r.birth_year, r.left_name, r.right_name) for r in names.misspelled_names(
        records(spark, [{"practitioner_full_name": n, "birth_year": y} for n, y in spoken])).collect()}
    known = {(y, " ".join(p for p in n.upper().replace(",", "").replace(".", "").split(" ") if len(p) > 1)) for n, y in spoken if n and y}
    want = {(y, a, b) for (y, a), (z, b) in combinations(sorted(known), 2) if y == z and one_typing_error(a, b)}
    assert got == want and len(want) > 50


def test_licenses_valid_at_once_equal_a_count_of_days(spark):
    rng = random.Random(4)
    first, rows, days = date(2024, 1, 1), [], {}
    for _ in range(120):
        person, state, start, length = rng.choice(["ADA LEE", "BO KIM"]), rng.choice(["CA", "MA", "washington"]), rng.randrange(900), rng.randint(-1, 25)
        issued, expires = first + timedelta(start), first + timedelta(start + length)
        rows.append({"practitioner_full_name": person, "state": state, "original_issue_date_raw": str(issued), "expiration_date_raw": str(expires)})
        days.setdefault((" ".join(sorted(person.split())), state[:2].upper()), set()).update(issued + timedelta(i) for i in range(length + 1))
    want = set()
    for (person, a), (other, b) in combinations(sorted(days), 2):
        both = days[person, a] & days[other, b] if person == other else set()
        for day in both:
            if day - timedelta(1) not in both:
                last = day
                while last + timedelta(1) in both:
                    last += timedelta(1)
                want.add((person, 0, a, b, day, last))
    assert {tuple(r) for r in people.simultaneous_state_licenses(records(spark, rows)).collect()} == want and len(want) > 20


def test_entries_of_names_are_never_broadcast(spark):
    records = spark.createDataFrame([("ADA LOVELACE", 1950), ("ADA LOVELACF", 1950)], "practitioner_full_name string, birth_year int")
    found = names.misspelled_names(records)
    assert found.count() == 1
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
