"""Rule data: the record contract, value ranges, accepted lists, bands and patterns.

Operators take these as parameters, so a caller can pass a different contract or
range without touching code. The values here define the business results and are
kept together in plain text.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The date that stands in for "today" in the cleaning rules unless a caller passes one.
DEFAULT_AS_OF = _dt.date(2025, 6, 30)

# Dates before this are implausible for registrations and payments.
EARLIEST_PLAUSIBLE_DATE = _dt.date(2000, 1, 1)

# Cleaned e-mail pattern, matched against the untrimmed value; \z so a trailing newline fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Phone numbers are kept when they hold this many digits, inclusive.
PHONE_DIGITS_MIN = 7
PHONE_DIGITS_MAX = 15

# Payment statuses and service types kept by the cleaned layer.
ACCEPTED_PAYMENT_STATUSES = ("paid", "pending", "failed")
ACCEPTED_SERVICE_TYPES = ("data", "voice", "sms", "tv", "bundle")

# Statuses that the status mart reports; "undefined" is left out.
KNOWN_STATUSES = ("active", "inactive", "suspended")

# Statuses that mean a customer is no longer active.
CHURNED_STATUSES = ("inactive", "suspended")

# Values declared acceptable for the typed (not yet cleaned) layer's checks.
TYPED_ACCEPTED_PLAN_TYPES = ("Prepago", "Pospago", "Control")
TYPED_ACCEPTED_SERVICES = ("voice", "sms", "international", "roaming", "data")
# Every service value the typed layer is expected to carry.
KNOWN_SERVICE_VALUES = ("voice", "sms", "data", "tv", "bundle", "roaming", "international")


@dataclass(frozen=True)
class Range:
    """Inclusive or exclusive numeric bounds; ``None`` means unbounded."""

    low: object = None
    high: object = None
    low_inclusive: bool = True
    high_inclusive: bool = True


# Value ranges of the cleaned layer; values outside become NULL.
AGE_RANGE = Range(0, 120)
CREDIT_SCORE_RANGE = Range(0, 1000)
BILL_RANGE = Range(0, 100000, high_inclusive=False)
CREDIT_LIMIT_RANGE = Range(0, 1000000, high_inclusive=False)
DATA_USAGE_RANGE = Range(0, None)
LATITUDE_RANGE = Range(-90, 90)
LONGITUDE_RANGE = Range(-180, 180)
PAYMENT_AMOUNT_RANGE = Range(0, 10000000, low_inclusive=False, high_inclusive=False)


@dataclass(frozen=True)
class Band:
    """A label for values between ``low`` and ``high``, both inclusive; ``None`` is open."""

    label: str
    low: object = None
    high: object = None


# Age groups of the demographic marts; an age outside every band is NULL.
AGE_GROUP_BANDS = (
    Band("Teen", 0, 17),
    Band("Young Adult", 18, 25),
    Band("Adult", 26, 45),
    Band("Senior", 46, None),
)

# Age ranges of the revenue segments; anything else, NULL included, is ">60".
AGE_RANGE_BANDS = (
    Band("<25", None, 24),
    Band("25-40", 25, 40),
    Band("41-60", 41, 60),
)
AGE_RANGE_DEFAULT = ">60"

# Credit score ranges of the revenue segments; anything else, NULL included, is ">850".
CREDIT_SCORE_RANGE_BANDS = (
    Band("<500", None, 499),
    Band("500-700", 500, 700),
    Band("701-850", 701, 850),
)
CREDIT_SCORE_RANGE_DEFAULT = ">850"

# Credit segments; anything else, NULL included, is "Unknown".
CREDIT_SEGMENT_BANDS = (
    Band("Poor", 300, 499),
    Band("Fair", 500, 599),
    Band("Good", 600, 699),
    Band("Very Good", 700, 749),
    Band("Excellent", 750, 850),
)
CREDIT_SEGMENT_DEFAULT = "Unknown"


@dataclass(frozen=True)
class FieldRule:
    """One property of the record contract.

    ``types`` lists accepted JSON types: object, array, string, number, integer,
    boolean, null. ``minimum``/``maximum`` bound numbers, ``min_length`` strings,
    ``pattern`` is searched anywhere in a string (a '.' never crosses a newline).
    ``items`` is the accepted type of array elements; ``item_fields`` the required
    fields of object elements with their accepted types.
    """

    name: str
    types: tuple
    required: bool = True
    minimum: object = None
    maximum: object = None
    min_length: int | None = None
    pattern: str | None = None
    items: str | None = None
    item_fields: tuple = field(default_factory=tuple)


# The customer record contract: property, accepted JSON types and constraints, in contract order.
CUSTOMER_RECORD_CONTRACT = (
    FieldRule("customer_id", ("integer",)),
    FieldRule("first_name", ("string",)),
    FieldRule("last_name", ("string",)),
    FieldRule("email", ("string",), pattern=r"@[^\n]*\."),
    FieldRule("phone_number", ("string",), min_length=7),
    FieldRule("age", ("integer",), minimum=0, maximum=120),
    FieldRule("country", ("string",)),
    FieldRule("city", ("string",)),
    FieldRule("operator", ("string",)),
    FieldRule("plan_type", ("string",)),
    FieldRule("monthly_data_gb", ("number",)),
    FieldRule("monthly_bill_usd", ("number", "string", "null"), required=False),
    FieldRule("registration_date", ("string",)),
    FieldRule("status", ("string",)),
    FieldRule("device_brand", ("string", "null"), required=False),
    FieldRule("device_model", ("string", "null"), required=False),
    FieldRule("contracted_services", ("array",), required=False, items="string"),
    FieldRule("record_uuid", ("string",)),
    FieldRule("last_payment_date", ("string", "null")),
    FieldRule("credit_limit", ("number",)),
    FieldRule("data_usage_current_month", ("number",)),
    FieldRule("latitude", ("number",)),
    FieldRule("longitude", ("number",)),
    FieldRule(
        "payment_history",
        ("null", "array"),
        required=False,
        items="object",
        item_fields=(("date", ("string",)), ("status", ("string",)), ("amount", ("number", "string"))),
    ),
    FieldRule("credit_score", ("integer",), minimum=0, maximum=1000),
)
