"""Column expressions: text cleaning, status and state vocabularies, keys and dates."""

from licentia.functions.dates import ACCEPTED_DATE_PATTERNS, after, date_pattern, parse_date
from licentia.functions.keys import (
    NULL_PART,
    license_id,
    license_key_parts,
    packed_key,
    practitioner_id,
    state_license_id,
    surrogate_key,
    unpacked_key,
)
from licentia.functions.text import (
    LICENSE_STATUSES,
    canon,
    contains_ci,
    distinct_list,
    empty_to_null,
    first_present,
    full_name,
    is_blank,
    known_state,
    license_status,
    number_shape,
    or_default,
    state_code,
)

__all__ = [
    "ACCEPTED_DATE_PATTERNS", "LICENSE_STATUSES", "NULL_PART", "after", "canon", "contains_ci",
    "date_pattern", "distinct_list", "empty_to_null", "first_present", "full_name", "is_blank",
    "known_state", "license_id", "license_key_parts", "license_status", "number_shape",
    "or_default", "packed_key", "parse_date", "practitioner_id", "state_code", "state_license_id",
    "surrogate_key", "unpacked_key",
]
