"""Each operator against a brute-force version on small rows, odd ones included."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from licentia.llm import (line_dedup, mixing, neighbours, ngram_scores, packing, quality, queries, secrets, simhash,
                          stream_dedup, url_rules)

DOC = "doc_id long, text string, lang string, source string"
WORDS = "the river ran past old mills and under seven stone bridges before it met the sea at dawn".split()


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + f" {seed}"


def odd_docs(spark):
    """Made-up documents: NULLs, empty and blank texts, repeated rows, exact and near copies, a long text."""
    long = sentence(1, 300)
    rows = [(1, long, "en", "a"), (2, long.upper(), "en", "a"), (3, long + " end", "en", None), (4, None, None, "b"),
            (5, "", "en", "b"), (6, " \n\t ", "de", "b"), (7, "ÄÖ ünï 𝄞 one", "de", "a"), (7, "ÄÖ ünï 𝄞 one", "de", "a"),
            (8, "äÖ ünï 𝄞 one", "de", "a"), (9, sentence(2, 30_000), "en", "a"), (10, "ab cd", "fr", "c")]
    return spark.createDataFrame(rows + [(i, sentence(i, 40), "en", "a") for i in range(11, 60)], DOC)


@pytest.fixture(scope="module")
def docs(spark):
    return odd_docs(spark).withColumns({"fp": F.lit("x"), "row": F.lit(1), "epoch": F.lit("y"), "digest": F.lit(2)})


def test_secrets_match_the_plain_patterns(spark):
    # Made-up credentials, for this test only.
    texts = ['api_key: "abcdef" PASSWORD = short', "secret=token:abcdefgh", "AKIA" + "Q7" * 8 + " AKIAQ", "é" * 3 + "0af" * 8,
             None, "", "v Zq8rT2xLm4Kp9WvB3nYc6HdF1 w", "id 123e4567-e89b-12d3-a456-426614174000 snake_case_identifier_name"]
    found = [r["spans"] for r in secrets.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    got = [[tuple(s) for s in spans] for spans in found]
    assert got[0] == [("assign", 0, 16)]
    assert got[1] == []  # the value of the first match is too short, and the next match would start inside it
    assert got[2] == [("access", 0, 20)]
    assert got[3] == [("hex", 3, 27)]
    assert got[4] == got[5] == got[7] == []
    assert got[6] == [("random", 2, 27)]


def test_random_letters_are_no_identifier():
    # Made-up keys, for this test only.
    keys = ["qZrKvTxWbLmJpYcNhGdFsQzRkVtXwBlMjPyCnHgD", "xqzvkwjpfhgbtmrdlcny", "QZXKVWJPTBMRDLCNYGHF", "hGtRwQpLzX-kJvBnMcXzQ-82731",
            "qZrKvTxWbLmJpYcNhGdF=="]
    # Ordinary identifiers, some of which need a token for every other character.
    names = ["how-to-bake-a-cake-at-home", "DB_PWD_MGR_CFG_SVC_URL_ID", "usr/lib/x/y/z/a/b/c/d", "a/b/c/d/getUserName/e/f", "2024-01-01-12-30-45",
             "getElementsByTagNameNS", "Donaudampfschifffahrt", "-" * 30, "----- Title ------------"]
    vocabulary = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    assert [secrets.spans_in(f"see {k} here", vocabulary) for k in keys] == [[("random", 4, 4 + len(k))] for k in keys]
    assert [n for n in names if secrets.spans_in(f"see {n} here", vocabulary)] == []


def test_streamed_duplicates(spark, tmp_path):
    rows = [(1, "Same text"), (5, "same TEXT"), (3, None), (4, ""), (9, "É"), (8, "é"), (2, "same text")]
    table = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(table)
    state = str(tmp_path / "state")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in
           stream_dedup.duplicate_texts(spark, table, state).collect()}
    assert got == {1: (5, 3, False), 5: (5, 3, True), 2: (5, 3, False), 3: (4, 2, False), 4: (4, 2, True),
                   9: (9, 1, True), 8: (8, 1, True)}
    # More files arrive; the stored state is extended.
    spark.createDataFrame([(7, "same text"), (6, "new")], "doc_id long, text string").write.mode("append").parquet(table)
    later = {r["doc_id"]: r for r in stream_dedup.duplicate_texts(spark, table, state).collect()}
    assert (later[5]["keep_id"], later[7]["group_size"], later[6]["group_size"]) == (7, 4, 1)
    assert "docs/part-" in later[7]["kept_at"] and later[6]["kept_at"] is None


def test_streamed_duplicates_in_a_later_file_with_an_old_date(spark, tmp_path):
    table, state = tmp_path / "docs", str(tmp_path / "state")
    spark.createDataFrame([(1, "same")], "doc_id long, text string").write.parquet(str(table))
    stream_dedup.index_texts(spark, str(table), state)
    known = set(table.glob("part-*"))
    spark.createDataFrame([(2, "same")], "doc_id long, text string").write.mode("append").parquet(str(table))
    for part in set(table.glob("part-*")) - known:
        os.utime(part, (10**9, 10**9))
    assert [(r["keep_id"], r["copies"]) for r in stream_dedup.index_texts(spark, str(table), state).collect()] == [(2, 2)]


def test_simhash_fingerprint_is_the_bit_majority():
    words = "a b C d e f".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).lower(), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.simhash(" a b\tC d\ne f ") == expected
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 3, dtype=np.uint64)
    prints = np.array([b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, n, replace=False)))
                       for b in base for n in rng.integers(0, 9, 40)])
    planes = [simhash._as_int((prints >> np.uint64(b)) & np.uint64(1)) for b in range(64)]
    for lag in (1, 2, 39):
        near = simhash.close_pairs(planes, lag, (1 << (len(prints) - lag)) - 1, radius)
        expected = [int(a ^ b).bit_count() <= radius for a, b in zip(prints, prints[lag:])]
        assert [bool(near >> i & 1) for i in range(len(expected))] == expected


@pytest.mark.parametrize("block_rows", [7, 16384])
def test_simhash_groups(spark, docs, block_rows):
    """Blocks of seven rows force the tiled comparison."""
    got = simhash.near_duplicates(docs, 2, 6, block_rows=block_rows).collect()
    assert len(got) == docs.count()
    prints = {r["doc_id"]: r["fp"] & (1 << 64) - 1 for r in got}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 6:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert group[2] == group[3] == 1 and group[5] == group[6] == 4


def test_url_rules(spark):
    urls = [("http://WWW.example.com/en/a?x#y", "www.example.com/en/", "allow"), ("https://example.com/en/", "example.com/en/", "block"),
            ("https://a.example.com/EN/", "com/", "allow"), ("http://b.net/es/1", "net/es/", "block"), ("http://notcom/", None, "allow"),
            ("http://b.net/es", None, "allow"), ("http://x.org/free-Casino/1", "casino", "block"), ("http://x.org/casinos", None, "allow"),
            ("http://c.com", None, "allow"), (None, None, "allow"), ("mailto:x", None, "allow"), ("http://b.net/es/1", "net/es/", "block")]
    rules = [url_rules.site_rule(*r) for r in queries.SITE_RULES] + [url_rules.word_rule("block", "casino")]
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [u[1:] for u in urls]
    assert (got[0]["host"], got[0]["path"], got[8]["path"], got[9]["host"]) == ("www.example.com", "/en/a", "", "")
    index = {r["rule"]: r["word"] for r in url_rules.rule_index(spark, rules, pages.selectExpr("url as site")).collect()}
    assert index["example.com/en/"] == "en" or index["example.com/en/"] == "example"
    assert index["net/es/"] in ("net", "es")


def test_quality_learns_from_document_labels(spark):
    good = [(i, sentence(i, 150), 1) for i in range(120)]
    bad = [(i, sentence(i, 100) + " | 9 | ##" * 20, 0) for i in range(120, 240)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.train(table.where("doc_id % 4 != 0"), table.select("doc_id", "quality"))
    rest = table.where("doc_id % 4 = 0").union(spark.createDataFrame([(None, None, 1), (500, "", 1)], table.schema))
    scores = {r["doc_id"]: r["score"] for r in quality.score(rest, model).collect()}
    assert len(scores) == 62 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(0, 120, 4)) > max(scores[i] for i in range(120, 240, 4))


def test_long_texts_have_the_passages_of_their_parts(monkeypatch):
    text = " \n".join(sentence(i, 10) for i in range(400)) + " again again"
    whole = quality.passage_features(text)
    monkeypatch.setattr(quality, "_BLOCK_BYTES", 700)
    assert np.array_equal(quality.passage_features(text), whole) and len(whole) == -(-len(text.split()) // quality.PASSAGE_WORDS)
    model, texts = quality.AttentionClassifier(), [text, None, "", "a b", text[:3000]]
    at_once = model.scores([quality.passage_features(t) for t in texts])
    monkeypatch.setattr(quality, "_SCORED_PASSAGES", 2)
    assert model.score_texts(texts) == pytest.approx(at_once) and len(model.score_texts([])) == 0


def test_quality_gradient():
    rng = np.random.default_rng(0)
    bags, labels = [rng.normal(size=(n, quality.FEATURES)) for n in (1, 3, 2)], np.array([1.0, 0.0, 1.0])
    model, sizes = quality.AttentionClassifier(), np.array([1, 3, 2])
    args = np.concatenate(bags), np.cumsum(sizes) - sizes, np.repeat(np.arange(3), sizes)

    def loss():
        p = model._forward(*args)[-1]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, slope in model._gradient(*args, labels).items():
        change = rng.normal(size=np.shape(slope)) * 1e-5
        before, kept = loss(), model.weights[name]
        model.weights[name] = kept + change
        assert loss() - before == pytest.approx((slope * change).sum(), rel=1e-2, abs=1e-9)
        model.weights[name] = kept


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(3000, 12)).tolist())]
    rows[100] = (100, rows[50][1])
    rows[150], rows[200], rows[250] = (150, None), (200, [0.0] * 12), (250, [float("nan")] * 12)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, parts=8, block_rows=150).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    fit = {i: np.array(v) for i, v in rows if v and np.isfinite(v).all() and any(v)}
    ids = np.array(list(fit))
    x = np.stack(list(fit.values()))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    queries_ = [i for i in fit if i % 50 == 0]
    assert set(got) == set(queries_)
    for q in queries_:
        s = x @ x[ids == q][0]
        s[ids == q] = -2
        found += len({i for i, _ in got[q]} & set(ids[np.argsort(-s)[:5]].tolist()))
        assert len(got[q]) == 5 and all(abs(s[ids == i][0] - score) < 1e-12 for i, score in got[q])
    assert found / (5 * len(queries_)) >= 0.9
    assert got[50][0] == (100, pytest.approx(1))
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert neighbours.nearest(table.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_queries_in_a_small_part_go_on_to_others(spark, monkeypatch):
    """Vectors to the left have a part of their own, which holds little more than the query."""
    monkeypatch.setattr(neighbours, "train_router", lambda *_: neighbours.Router(np.array([[-1.0, 1], [0, 0], [0, 0]]), 1))
    rows = [(0, [-1.0, 0.0]), (0, [-1.0, 0.0]), (1, [-1.0, 0.5]), *[(i, [1.0, i / 10]) for i in range(2, 12)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table.where("vec_id != 0").union(table.where("vec_id = 0").limit(1)), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"])] == [1, 11, 10, 9, 8]
    assert len(neighbours.nearest(table, F.col("vec_id") == 0).collect()) == 5


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packing_is_an_exact_round_trip(spark, docs):
    length = 64
    pieces = packing.pack(docs, length).collect()
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    expected = Counter((r["doc_id"], tuple(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]))
                       for r in docs.collect())
    for r in pieces:
        assert len(r["ids"]) == 4 * r["length"]
    texts = defaultdict(dict)
    for r in pieces:
        texts[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    for doc_id, ids in expected:
        if expected[doc_id, ids] == 1:
            assert sum((texts[doc_id][s] for s in sorted(texts[doc_id])), []) == list(ids)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = sum(len(ids) * n for (_, ids), n in expected.items())
    assert sum(r["length"] for r in pieces) == total
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1].tolist()]
    sizes = [sum(n for _, n in sequences[i]) for i in range(len(sequences))]
    full = total // length
    assert sizes[:full] == [length] * full and all(s.bit_count() == 1 for s in sizes[full:])
    assert packing.pack(docs.limit(0)).count() == 0


def spread(budget, nodes):
    """Hand a budget to {name: (capacity, weight)} one small step at a time."""
    left, got, open_ = budget, dict.fromkeys(nodes, 0.0), dict(nodes)
    while left > 1e-9 and open_:
        step = min([left / sum(w for _, w in open_.values())] + [(c - got[k]) / w for k, (c, w) in open_.items()])
        for k, (_, w) in open_.items():
            got[k] += step * w
        left -= step * sum(w for _, w in open_.values())
        open_ = {k: v for k, v in open_.items() if v[0] - got[k] > 1e-9}
    return got


def test_budgets_go_to_siblings_before_ancestors(spark):
    room = {("w", "en"): 100, ("w", "de"): 10, ("w", None): 40, ("b", "en"): 20, ("b", "de"): 5}
    weights = {("w",): 1, ("b",): 3, ("w", "de"): 4}
    leaves = spark.createDataFrame([(*k, v) for k, v in room.items()], "domain string, lang string, capacity long")
    got = {(r["domain"], r["lang"]): r["budget"] for r in
           mixing.leaf_budgets(leaves, ["domain", "lang"], weights, F.lit(80)).collect()}
    top = spread(80, {"w": (150, 1), "b": (25, 3)})
    expected = {}
    for d in top:
        family = {k: (v, weights.get(k, 1)) for k, v in room.items() if k[0] == d}
        expected |= spread(top[d], family)
    assert got == pytest.approx(expected)


def test_mixture_takes_each_leaf_to_its_budget(spark, docs):
    levels = ["lang", "source"]
    most = max(len((r["text"] or "").split()) for r in docs.where("doc_id != 9").collect())
    small = docs.where("doc_id != 9")
    counted = {(r["lang"], r["source"]): r["n"] for r in small.groupBy(*levels).agg(
        F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    leaves = spark.createDataFrame([(*k, 2 * v) for k, v in counted.items()], "lang string, source string, capacity long")
    budget = 1.2 * sum(counted.values())
    budgets = {(r["lang"], r["source"]): r["budget"] for r in
               mixing.leaf_budgets(leaves, levels, {("de",): 2}, F.lit(budget)).collect()}
    picked = mixing.mix(small, levels, {("de",): 2}, share=1.2, max_epochs=2)
    assert picked.columns == [*[c for c in docs.columns if c != "epoch"], "epoch"]
    words, times = Counter(), Counter()
    for r in picked.collect():
        words[r["lang"], r["source"]] += len((r["text"] or "").split())
        times[r["doc_id"], r["epoch"]] += 1
    assert max(e for _, e in times) == 2
    for leaf, b in budgets.items():
        assert b - 1e-6 <= words[leaf] < b + 2 * most or words[leaf] == b == 0
    assert mixing.mix(small.limit(0), levels, {}).count() == 0


def test_pipeline_takes_the_largest_budget_that_meets_the_weights(spark):
    docs = spark.createDataFrame([(i, sentence(i, 9), "en", "src1" if i else "src0") for i in range(20)], DOC)
    picked = corpus_pipeline.mix_sources(spark, docs, "")
    # The one crawled document gives at most 4 times its 10 words; they are a quarter of 160, out of 200.
    assert picked.where("doc_id = 0").count() == 4 and picked.count() == 16 and picked.columns == docs.columns
    even = docs.withColumn("source", F.when(F.col("doc_id") < 5, "src0").otherwise("src1"))
    assert corpus_pipeline.mix_sources(spark, even, "").count() == 20
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def plain_backoff(texts, order, backoff=0.4):
    """Each text's mean log score, with the n-grams of all other texts as its corpus."""
    words = [(t or "").lower().split() for t in texts]
    counts = [Counter(tuple(ws[i:i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1)) for ws in words]
    everything = sum(counts, Counter())
    for ws, own in zip(words, counts):
        others, size, logs = everything - own, max(1, sum(map(len, words)) - len(ws)), []
        for i in range(len(ws)):
            gram, factor = tuple(ws[max(0, i - order + 1):i + 1]), 1
            while len(gram) > 1 and not others[gram]:
                gram, factor = gram[1:], factor * backoff
            share = others[gram] / others[gram[:-1]] if len(gram) > 1 else (others[gram] or backoff) / size
            logs.append(np.log(factor * share))
        yield len(ws), pytest.approx(np.mean(logs)) if ws else None


@pytest.mark.parametrize("order", [1, 2, 4])
def test_backoff_scores_equal_a_plain_version(spark, order):
    rng = np.random.default_rng(order)
    texts = ["a b a b c", "A b  d", None, " ", "z", "", "a b a b c", "é\u2028É x", *[" ".join(rng.choice(list("abcdeé"), n)) for n in range(1, 60)]]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, words int, block string")
    got = {r["doc_id"]: (r["words"], r["score"]) for r in ngram_scores.backoff_scores(docs.repartition(5), order=order).collect()}
    assert got == dict(enumerate(plain_backoff(texts, order)))
    assert ngram_scores.backoff_scores(docs.limit(0)).count() == 0


def test_gibberish_scores_below_all_prose(spark):
    rng = np.random.default_rng(8)
    junk = [(-i, " ".join("".join(rng.choice(list("abcdefghij"), 9)) for _ in range(200))) for i in range(1, 6)]
    prose = [(i, " ".join(WORDS[(i + k) % len(WORDS)] for k in range(10 + i))) for i in range(1, 80)]
    scores = ngram_scores.backoff_scores(spark.createDataFrame(junk + prose, "doc_id long, text string")).orderBy("score")
    assert {r["doc_id"] for r in scores.limit(5).collect()} == {-1, -2, -3, -4, -5}


def shingles(line, n=5):
    words = line.split(" ")
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))}


def test_lines_that_match_an_earlier_one_go(spark):
    rng = np.random.default_rng(8)
    base = [sentence(i, 60) for i in range(12)]
    rows = []
    for i in range(60):
        picked = [base[k].split(" ") for k in rng.integers(0, 12, 4)]
        for words in picked:
            for _ in range(rng.integers(0, 3)):
                words[rng.integers(0, len(words))] = f"x{rng.integers(0, 50)}"
        rows.append((i, "\n".join([" ".join(w) for w in picked] + ["", "Short line", f"own {i}"])))
    rows += [(60, None), (61, ""), (None, base[0]), (62, "own 1\n\nown 62")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, lines_removed int")
    seen, expected = [], {}
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        kept = []
        for line in (text or "").split("\n"):
            own = shingles(line)
            if not line or not any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                kept.append(line)
            if line:
                seen.append(own)
        expected[doc_id] = None if text is None else "\n".join(kept)
    got = line_dedup.dedup_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected and len(got) == len(rows)
    assert {r["doc_id"]: r["lines_removed"] for r in got}[62] == 1
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_texts_stay_where_they_lie_when_many_documents_lose_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BROADCAST_ROWS", 2)
    docs = spark.createDataFrame([(i, f"the same line\nline number {i}") for i in range(12)] + [(None, "the same line")],
                                 "doc_id long, text string")
    found = line_dedup.dedup_lines(docs)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found.collect()} == {
        None: ("the same line", 0), **{i: (f"line number {i}", 1) for i in range(12)}}


def test_held_out_fold_is_the_checksum_of_the_id(spark):
    got = spark.range(50).select("id", queries.held_out(F.col("id")).alias("h")).collect()
    assert [r["h"] for r in got] == [zlib.crc32(str(r["id"]).encode()) % 5 == 0 for r in got]
