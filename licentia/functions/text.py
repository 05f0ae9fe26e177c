"""Text column expressions used to conform and normalize license records.

Every function returns a Spark ``Column`` built only from built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon(c: ColumnLike) -> Column:
    """NULL becomes '', outer U+0020 spaces are removed, then upper-cased.

    Used for key parts and for the published license type.
    """
    return F.upper(F.trim(F.coalesce(col(c), F.lit(""))))


def is_blank(c: ColumnLike) -> Column:
    """True for NULL, '' or text made only of spaces."""
    return F.coalesce(F.trim(col(c)), F.lit("")) == F.lit("")


def empty_to_null(c: ColumnLike) -> Column:
    """Exactly '' becomes NULL; everything else passes unchanged."""
    return F.nullif(col(c), F.lit(""))


def or_default(c: ColumnLike, value) -> Column:
    """Replace NULL with a literal default such as '' or 0."""
    return F.coalesce(col(c), F.lit(value))


def first_present(*cols: ColumnLike) -> Column:
    """First non-NULL of alternative columns; '' counts as a value."""
    return F.coalesce(*[col(c).cast("string") for c in cols])


def full_name(first: ColumnLike, middle: ColumnLike, last: ColumnLike) -> Column:
    """First, middle and last joined by single spaces.

    NULL parts are skipped, an empty middle name is skipped, and outer spaces
    of the result are removed; three NULLs give ''.
    """
    return F.trim(F.concat_ws(" ", col(first), empty_to_null(middle), col(last)))


def contains_ci(c: ColumnLike, text: str) -> Column:
    """Case-insensitive substring test."""
    return F.upper(col(c)).contains(text.upper())


# Raw state spellings (compared upper-cased, untrimmed) and the code each maps to.
STATE_ALIASES = {
    "CA": ("CA", "CALIFORNIA", "CALIFORNIA-RN"),
    "MA": ("MA", "MASSACHUSETTS"),
    "WA": ("WA", "WASHINGTON"),
}

# Trimmed, upper-cased status spellings and the normalized status each maps to;
# anything else, blank or NULL is 'Unknown'.
STATUS_ALIASES = {
    "Active": ("ACTIVE", "A"),
    "Inactive": ("INACTIVE", "INACT", "I"),
    "Expired": ("EXPIRED", "E"),
    "Suspended": ("SUSPENDED", "S"),
}
UNKNOWN_STATUS = "Unknown"
LICENSE_STATUSES = tuple(STATUS_ALIASES) + (UNKNOWN_STATUS,)


def state_code(c: ColumnLike, otherwise: str | None = "keep") -> Column:
    """Map a raw state spelling to its two-letter code.

    Unmapped values pass through unchanged (``otherwise='keep'``) or become
    NULL (``otherwise=None``). No trimming is applied, so ' WA' stays unmapped.
    """
    upper = F.upper(col(c))
    expr = None
    for code, aliases in STATE_ALIASES.items():
        cond = upper.isin(*aliases)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    fallback = col(c) if otherwise == "keep" else F.lit(None).cast("string")
    return expr.otherwise(fallback)


def license_status(c: ColumnLike) -> Column:
    """Normalize a raw status to Active, Inactive, Expired, Suspended or Unknown."""
    key = F.upper(F.trim(col(c)))
    expr = None
    for status, aliases in STATUS_ALIASES.items():
        cond = key.isin(*aliases)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(UNKNOWN_STATUS))


def known_state(c: ColumnLike) -> Column:
    """True when the trimmed, upper-cased state is one of the mapped spellings."""
    aliases = [a for group in STATE_ALIASES.values() for a in group]
    return F.coalesce(F.upper(F.trim(col(c))).isin(*aliases), F.lit(False))


def number_shape(c: ColumnLike) -> Column:
    """ASCII digits become '9' and ASCII letters 'A'; other characters stay."""
    return F.regexp_replace(F.regexp_replace(col(c), "[0-9]", "9"), "[A-Za-z]", "A")


def distinct_list(c: ColumnLike, where: Column | None = None) -> Column:
    """Aggregate: distinct non-NULL values sorted by code point, joined by ', '.

    With ``where``, only rows meeting the condition contribute; no rows give ''.
    """
    value = col(c) if where is None else F.when(where, col(c))
    return F.array_join(F.array_sort(F.collect_set(value)), ", ")
