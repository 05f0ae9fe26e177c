"""Allow and block rules for URLs, looked up by their rarest word.

A rule is a regular expression over a URL's host and path, together with the
literal words (runs of letters and digits) that every match contains. Running
every rule on every URL costs rules times URLs. Instead each rule is filed
under the one of its words that the fewest URLs contain; a URL's words fetch
the rules filed under them, and only those run. A rule without literal words
is tried on every URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    verdict: str  # "allow" or "block"
    pattern: str  # searched in host + path
    words: tuple[str, ...]  # lower-case words that every match contains whole
    site: bool = False  # a host and path rule; these go before word rules, the longest first


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for ``host/path``: the host and its subdomains, paths that start with the rule's path."""
    literal = re.sub(r"([^A-Za-z0-9/])", r"\\\1", site)
    # The last word may go on in the URL when the rule's path does not end at a separator.
    whole = site if re.search(r"[^A-Za-z0-9]$", site) else re.sub(r"[A-Za-z0-9]+$", "", site)
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{literal}", tuple(re.findall(r"[a-z0-9]+", whole.lower())), True)


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for URLs that contain a word between separators, in either case."""
    return Rule(word, verdict, rf"(?i)(?:^|[^a-z0-9]){word}(?:$|[^a-z0-9])", (word,))


def host_of(url: F.Column) -> F.Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: F.Column) -> F.Column:
    """From after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(site: F.Column) -> F.Column:
    return F.array_distinct(F.split(F.lower(site), "[^a-z0-9]+"))


def rule_index(spark: SparkSession, rules: list[Rule], sites: DataFrame) -> DataFrame:
    """The rules, each with the ``word`` it is filed under: its rarest in ``sites`` (column ``site``)."""
    known = sorted({w for r in rules for w in r.words})
    seen = (sites.select(F.explode(F.array_intersect(_words(F.col("site")), F.lit(known).cast("array<string>")))
                         .alias("word")).groupBy("word").count())
    counts = {r["word"]: r["count"] for r in seen.collect()}  # at most one row for each word of the rules
    rows = [(r.name, r.verdict, r.pattern, r.site, min(r.words, key=lambda w: (counts.get(w, 0), w), default=""))
            for r in rules]
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, site_rule boolean, word string")


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    Of the site rules that fit, the longest wins; if none fits, the longest
    fitting word rule does. ``rule`` names the winner, NULL if no rule fits;
    the verdict is then ``default``. NULL URLs and URLs without ``://`` have
    an empty host and path and fit no site rule. Every distinct site is judged
    once, so repeated URLs cost one lookup; repeated rows are kept. Columns of
    ``pages`` called host, path, rule or verdict are replaced.
    """
    url = F.col(url_col)
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url)}).drop("rule", "verdict")
    sites = pages.select(F.concat("host", "path").alias("site")).distinct()
    index = rule_index(pages.sparkSession, rules, sites)
    fetched = sites.select("site", F.explode(F.array_union(_words(F.col("site")), F.array(F.lit("")))).alias("word"))
    fits = fetched.join(index, "word").where(F.expr("site rlike pattern"))
    best = fits.groupBy("site").agg(F.max(F.struct("site_rule", F.length("rule"), "rule", "verdict")).alias("best"))
    judged = pages.withColumn("site", F.concat("host", "path")).join(best, "site", "left")
    return (judged.withColumn("rule", F.col("best.rule"))
            .withColumn("verdict", F.coalesce("best.verdict", F.lit(default)))
            .withColumn("site_rule", F.coalesce("best.site_rule", F.lit(False))).drop("site", "best"))
