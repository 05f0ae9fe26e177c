"""Secrets in texts: credential assignments, access keys, long hex strings, and random-looking strings.

The first three kinds are patterns. The fourth is a token-efficiency test: a
tokenizer's vocabulary holds the pieces of ordinary words, so ordinary text
needs one token for several characters, while a random string falls apart into
tokens of one or two. Long strings with few characters per token are reported
unless they are digests of a known length or identifiers (UUIDs, numbers,
words joined by separators), which are random-looking but no secrets. Words
have one case, a capital or camel case; other letters are tested like the rest,
and so is every run of letters that is long enough to be a secret by itself.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
SPANS = "array<struct<kind:string,start:long,end:long>>"

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_WORD = r"(?:[A-Z]{1,15}|[A-Z]?[a-z]{1,15}(?:[A-Z][a-z]{2,15})*|[0-9]+)"
# Digests in hex (MD5, SHA-1, SHA-2 family), UUIDs, and words or numbers joined by separators.
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    rf"|(?!.*[A-Za-z]{{20}})[+/_=-]*{_WORD}(?:[+/_=-]+{_WORD})*[+/_=-]*|[+/_=-]+)")

# The split pattern that belongs to the byte-level rank files.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def spans_in(text: str | None, vocabulary: str, max_chars_per_token: float = 2.0) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, in code points, by start and then by kind as listed.

    Spans of one kind never overlap; a random-looking string that a pattern
    already covers is not reported again. NULL counts as empty text.
    """
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    patterned, at, covered = sorted((a, b) for _, a, b in found), 0, 0
    for m in _LONG.finditer(text):
        start, end = m.span()
        while at < len(patterned) and patterned[at][0] < end:
            covered = max(covered, patterned[at][1])
            at += 1
        if start < covered or _KNOWN.fullmatch(m[0]):
            continue
        if end - start <= max_chars_per_token * len(_encoding(vocabulary).encode_ordinary(m[0])):
            found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, vocabulary: str | None = None, max_chars_per_token: float = 2.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, spans) for every row of ``docs``, rows without secrets included.

    ``vocabulary`` is a tiktoken rank file that every worker can read; by
    default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names. The
    scan is row by row without a shuffle; NULL ids and repeated rows pass
    through, other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in spans_in(t.as_py(), path, max_chars_per_token)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [id_col, "spans"])

    docs = docs.select(F.col(id_col), F.col(text_col))
    return docs.mapInArrow(run, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, spans {SPANS}")


def span_text(spans: F.Column, kinds: tuple[str, ...] = KINDS) -> F.Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
