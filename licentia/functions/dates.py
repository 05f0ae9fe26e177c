"""Parsing of the date texts the feeds deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from licentia.functions.text import ColumnLike, col, is_blank

# The accepted date patterns, tried in this order; the first that reads the
# whole trimmed text as a real calendar date wins.
ACCEPTED_DATE_PATTERNS = ("M-d-yyyy", "yyyy-M-d H:m:s", "yyyy-M-d", "yyyyMMdd")

# What a text must look like for a pattern to have a chance. Parsing a text that
# does not fit costs far more than this test; leading zeros are let through.
_SHAPES = {
    "M-d-yyyy": r"^\d{1,3}-\d+-\d+$",
    "yyyy-M-d H:m:s": r"^\d{4,}-\d+-\d+ \d+:\d+:\d+$",
    "yyyy-M-d": r"^\d{4,}-\d+-\d+$",
    "yyyyMMdd": r"^\d{8}$",
}


def _read(text: Column, pattern: str) -> Column:
    """The text as a date if the pattern reads it, else NULL."""
    date = F.try_to_date(text, pattern)
    return F.when(text.rlike(_SHAPES[pattern]), date) if pattern in _SHAPES else date


def parse_date(c: ColumnLike, patterns=ACCEPTED_DATE_PATTERNS) -> Column:
    """Date of the first pattern that matches the trimmed text, else NULL."""
    text = F.trim(col(c))
    return F.coalesce(*[_read(text, p) for p in patterns])


def date_pattern(c: ColumnLike, patterns=ACCEPTED_DATE_PATTERNS) -> Column:
    """Label of the pattern that reads a text: 'blank', a pattern, or 'unparseable'."""
    text = F.trim(col(c))
    expr = F.when(is_blank(c), F.lit("blank"))
    for p in patterns:
        expr = expr.when(_read(text, p).isNotNull(), F.lit(p))
    return expr.otherwise(F.lit("unparseable"))


def after(c: ColumnLike, cutoff: str) -> Column:
    """True when a date is strictly after the cutoff; NULL is never after."""
    return F.coalesce(col(c) > F.to_date(F.lit(cutoff)), F.lit(False))
