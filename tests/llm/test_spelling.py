"""Spelling variants against a comparison of all words with all words."""

import random

import pytest

from licentia.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, ratio):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_match_an_all_pairs_comparison(spark, seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 13))) for _ in range(150)]
    texts += ["x" * 70, "x" * 71, "x" * 35 + "y" + "x" * 34, "𝄞" * 7, "𝄞" * 6, "river", "rivers", "river's"]
    words = {w: rng.choice([2, 3, 30, 400, 5000, 70_000]) for w in texts}
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, near string")
    got = spelling.spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {tuple(r) for r in got} == plain_variants(words, 10)
    assert len(got) == len(words)


def test_words_are_letter_runs_that_repeat(spark):
    rows = [(1, "Evening, EVENING evening-time éCOLIERS"), (2, "écoliers's ÉCOLIERS"), (2, "écoliers's ÉCOLIERS"), (None, "evening"),
            (3, None), (4, ""), (5, "z" * 100_000), (6, "z" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as run", "2 as word", "3 as n")
    words = {r.word: r.n for r in spelling.count_words(spelling.letter_runs(docs)).collect()}
    assert words == {"evening": 4, "écoliers": 3, "Écoliers": 2, "z" * 100_000: 2}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(empty).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("lonely", 3), ("", 5)], empty.schema)).count() == 2
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, min_ratio=1)
