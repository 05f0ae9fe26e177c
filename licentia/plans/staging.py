"""Conform each state feed to the common license record.

A feed is described as data: an optional row filter, the expression for each
common column, and the extra columns passed through. Adding a state means
adding one spec. Staging is a single ``select`` per feed (plus a filter for
California), so it needs no shuffle and Catalyst prunes every column a later
step does not use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from licentia.functions import first_present, full_name, state_license_id

# The 15 columns every staged feed starts with, in order.
COMMON_COLUMNS = (
    "state", "state_source", "state_license_number", "state_license_number_part_b",
    "license_type_raw", "license_status_raw", "original_issue_date_raw", "expiration_date_raw",
    "practitioner_first_name", "practitioner_middle_name", "practitioner_last_name",
    "practitioner_full_name", "address_city", "address_state_raw", "address_postal_code",
)


def _null_text() -> Column:
    return F.lit(None).cast("string")


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto the common license record."""

    feed: str
    columns: dict[str, Column]                   # common column -> expression over the raw feed
    key: tuple[Column, Column, Column]           # (state, number, type) of the per-feed key
    extras: tuple[tuple[str, str], ...] = ()     # (output name, raw column) passed through
    row_filter: Callable[[DataFrame], DataFrame] | None = None  # rows the feed contributes
    middle: tuple[tuple[str, Column], ...] = field(default=())  # columns placed before extras


def individuals(df: DataFrame) -> DataFrame:
    """Rows flagged exactly 'I'; 'i', 'O' and NULL are dropped."""
    return df.where(F.col("indiv_or_org") == F.lit("I"))


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def california_spec() -> FeedSpec:
    """How the california feed maps onto the common record."""
    return FeedSpec(
        feed="california",
        columns={
            "state": F.lit("CA"),
            "state_source": F.lit("california"),
            "state_license_number": _c("license_number"),
            "state_license_number_part_b": _c("license_number_part_b"),
            "license_type_raw": first_present("license_type", "license_type_name"),
            "license_status_raw": _c("license_status"),
            "original_issue_date_raw": _c("original_issue_date"),
            "expiration_date_raw": _c("expiration_date"),
            "practitioner_first_name": _c("first_name"),
            "practitioner_middle_name": _c("middle_name"),
            "practitioner_last_name": _c("org_or_last_name"),
            "practitioner_full_name": full_name("first_name", "middle_name", "org_or_last_name"),
            "address_city": _c("city"),
            # The feed's own address state; the license state above is the constant.
            "address_state_raw": _c("state"),
            "address_postal_code": first_present("zip_code", "zip"),
        },
        key=(F.lit("CA"), _c("license_number"), first_present("license_type", "license_type_name")),
        extras=tuple((n, n) for n in (
            "suffix", "degree", "school", "year_graduated", "county", "license_type_code",
            "speciality_code", "agency_name", "country", "status_effective_date",
            "address_line_1", "address_line_2")) + (
            ("address_line1_raw", "address_line1"), ("address_line2_raw", "address_line2"),
            ("relationship_name", "relationship_name"),
            ("relationship_name_part_b", "relationship_name_part_b"),
            ("original_isuue_date", "original_isuue_date"),
        ),
        row_filter=individuals,
    )


def massachusetts_spec() -> FeedSpec:
    """How the massachusetts feed maps onto the common record."""
    return FeedSpec(
        feed="massachusetts",
        columns={
            "state": F.lit("MA"),
            "state_source": F.lit("massachusetts"),
            "state_license_number": _c("license_number"),
            "state_license_number_part_b": _null_text(),
            "license_type_raw": _c("license_type"),
            "license_status_raw": _c("status"),
            "original_issue_date_raw": _c("issue_date"),
            "expiration_date_raw": _c("expiration_date"),
            "practitioner_first_name": _null_text(),
            "practitioner_middle_name": _null_text(),
            "practitioner_last_name": _null_text(),
            "practitioner_full_name": _c("licensee_name"),
            "address_city": _null_text(),
            "address_state_raw": F.lit("MA"),
            "address_postal_code": _null_text(),
        },
        key=(F.lit("MA"), _c("license_number"), _c("license_type")),
        middle=(("address_full", _c("address")),),
        extras=tuple((n, n) for n in (
            "drug_schedules", "revoked_date", "associated_records", "void_date", "certification",
            "retirement_date", "aprn_supervision", "surrendered_date", "compliance_actions", "fines")),
    )


def washington_spec() -> FeedSpec:
    """How the washington feed maps onto the common record."""
    return FeedSpec(
        feed="washington",
        columns={
            "state": F.lit("WA"),
            "state_source": F.lit("washington"),
            "state_license_number": _c("CredentialNumber"),
            "state_license_number_part_b": _null_text(),
            "license_type_raw": _c("CredentialType"),
            "license_status_raw": _c("Status"),
            "original_issue_date_raw": _c("FirstIssueDate"),
            "expiration_date_raw": _c("ExpirationDate"),
            "practitioner_first_name": _c("FirstName"),
            "practitioner_middle_name": _c("MiddleName"),
            "practitioner_last_name": _c("LastName"),
            "practitioner_full_name": full_name("FirstName", "MiddleName", "LastName"),
            "birth_year": _c("BirthYear").cast("int"),
            "address_city": _null_text(),
            "address_state_raw": F.lit("WA"),
            "address_postal_code": _null_text(),
        },
        key=(F.lit("WA"), _c("CredentialNumber"), _c("CredentialType")),
        extras=(("LastIssueDate", "LastIssueDate"), ("ActionTaken", "ActionTaken"), ("CEDueDate", "CEDueDate")),
    )


def misc_spec() -> FeedSpec:
    """How the misc feed maps onto the common record."""
    return FeedSpec(
        feed="misc",
        columns={
            "state": _c("license_state"),
            "state_source": F.lit("misc"),
            "state_license_number": _c("license"),
            "state_license_number_part_b": _null_text(),
            "license_type_raw": _c("type"),
            "license_status_raw": _c("license_status"),
            "original_issue_date_raw": _c("license_original_issue_date"),
            "expiration_date_raw": _c("license_expiration_date"),
            "practitioner_first_name": _null_text(),
            "practitioner_middle_name": _null_text(),
            "practitioner_last_name": _null_text(),
            "practitioner_full_name": _c("name_on_license"),
            "address_city": _null_text(),
            "address_state_raw": _c("license_state"),
            "address_postal_code": _null_text(),
        },
        key=(_c("license_state"), _c("license"), _c("type")),
        extras=(("compact_status", "compact_status"),
                ("advanced_practice_license_recognition_information",
                 "advanced_practice_license_recognition_information"),
                ("active", "active")),
    )

SPEC_BUILDERS = {"california": california_spec, "massachusetts": massachusetts_spec,
                 "washington": washington_spec, "misc": misc_spec}


def feed_spec(feed: str) -> FeedSpec:
    """The spec of a feed by name."""
    return SPEC_BUILDERS[feed]()


def stage(raw: DataFrame, spec: FeedSpec, with_delivery: bool = False,
          schema: T.StructType | None = None) -> DataFrame:
    """Conform one raw feed: filter, map columns, pass extras, add the per-feed key.

    With ``with_delivery`` the raw ``delivery_id`` is kept as a last column, so
    that later steps can date each record by its delivery. With ``schema``
    the output is cut to exactly those columns in one projection (absent
    ones become typed NULLs), which is how the feeds are aligned for their
    union.
    """
    df = raw if spec.row_filter is None else spec.row_filter(raw)
    exprs = dict(spec.columns)
    exprs.update(spec.middle)
    exprs.update({out: _c(src) for out, src in spec.extras})
    exprs["state_license_id"] = state_license_id(*spec.key)
    if with_delivery:
        exprs["delivery_id"] = F.col("delivery_id")
    if schema is None:
        return df.select(*[e.alias(n) for n, e in exprs.items()])
    fields = list(schema.fields)
    if with_delivery and "delivery_id" not in schema.fieldNames():
        fields.append(T.StructField("delivery_id", T.LongType()))
    return df.select(*[exprs.get(f.name, F.lit(None)).cast(f.dataType.simpleString()).alias(f.name)
                       for f in fields])


def excluded_rows(raw: DataFrame) -> DataFrame:
    """California rows that staging drops, each with the reason it is dropped."""
    flag = F.col("indiv_or_org")
    reason = (F.when(flag.isNull(), F.lit("missing_flag"))
              .when(flag == F.lit("O"), F.lit("organization"))
              .otherwise(F.lit("other_flag")))
    return raw.where(flag.isNull() | (flag != F.lit("I"))).withColumn("reason", reason)
