"""Deterministic surrogate keys for feed licenses, logical licenses and practitioners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from licentia.functions.text import ColumnLike, canon, col, or_default

# Written in place of a NULL key part, so that (a, NULL) and (a, '') differ.
NULL_PART = "_dbt_utils_surrogate_key_null_"
_LONGER = bytes(17)


def surrogate_key(*parts: ColumnLike) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-', NULL parts replaced."""
    return F.md5(F.concat_ws("-", *[F.coalesce(col(p).cast("string"), F.lit(NULL_PART)) for p in parts]))


def state_license_id(state: ColumnLike, number: ColumnLike, license_type: ColumnLike) -> Column:
    """Per-feed license key over the raw (state, number, type); part B is not used."""
    return surrogate_key(state, number, license_type)


def packed_key(key: ColumnLike) -> Column:
    """A surrogate key as the 16 bytes it spells, half of what its text takes in a shuffle.

    Any other text keeps all its bytes, with an ending that makes it longer than that.
    """
    text = col(key)
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(_LONGER)))


def unpacked_key(packed: ColumnLike) -> Column:
    """The text that ``packed_key`` was given."""
    size = F.octet_length(col(packed))
    return F.when(size == 16, F.lower(F.hex(col(packed)))).otherwise(
        F.substring(col(packed), F.lit(1), size - len(_LONGER)).cast("string"))


def license_key_parts(state: ColumnLike, number: ColumnLike, part_b: ColumnLike,
                      license_type: ColumnLike) -> list[Column]:
    """The four parts that identify a logical license."""
    return [canon(state), or_default(number, ""), or_default(part_b, ""), canon(license_type)]


def license_id(state: ColumnLike, number: ColumnLike, part_b: ColumnLike,
               license_type: ColumnLike) -> Column:
    """Key of a logical license: canonical state, number, part B, canonical type."""
    return surrogate_key(*license_key_parts(state, number, part_b, license_type))


def practitioner_id(full_name: ColumnLike, birth_year: ColumnLike, state: ColumnLike) -> Column:
    """Exact-match identity: canonical full name, birth year (0 if unknown), canonical state."""
    return surrogate_key(canon(full_name), or_default(birth_year, 0).cast("string"), canon(state))
