"""The corpus jobs' result columns against plain versions, over small folders of odd rows."""

import hashlib
import re

import pytest

from licentia.llm import queries

# Made-up texts and credentials, for this test only.
DOCS = [(1, 'api_key: "abcdef12" and AKIA' + "Q7" * 8), (2, None), (3, ""), (4, "token=" + "0af" * 8 + " " + "0af" * 9), (5, "Plain text"),
        (6, "plain TEXT"), (7, "v Zq8rT2xLm4Kp9WvB3nYc6HdF1 w password = short " + "é " * 5000 + "secret:longer_one")]
PATTERNS = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*d, "en", "src1") for d in DOCS], "doc_id long, text string, lang string, source string").write.parquet(
        f"{out}/documents.parquet")
    return out


def test_secret_spans(spark, folder):
    want = {}
    for doc, text in DOCS:
        spans = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text or "", re.ASCII) if len(m[1]) >= SHORTEST[kind])
        counts = [sum(n == kind for _, n, _ in spans) for kind in range(3)]
        want[doc] = (*counts, hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest())
    found = queries.secret_spans(spark, folder)
    assert found.columns[:6] == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    rows = found.collect()
    assert {r.doc_id: tuple(r[1:5]) for r in rows} == want and len(rows) == len(DOCS)
    assert [r.n_random for r in rows if r.doc_id == 7] == [1]


def test_exact_duplicates(spark, folder):
    def digest(text):
        return hashlib.sha256((text or "").lower().encode()).hexdigest()

    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.exact_duplicates(spark, folder).collect()}
    groups = {}
    for doc, text in DOCS:
        groups.setdefault(digest(text), []).append(doc)
    assert got == {doc: (max(g), len(g), doc == max(g), d) for d, g in groups.items() for doc in g}
