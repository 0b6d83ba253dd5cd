"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcolake import rules

# Split just after every character that is neither a letter nor a digit, so each
# piece starts a word in the sense of PostgreSQL's initcap.
_WORD_START_SPLIT = r"(?<=[^\p{L}\p{N}])"


def title_case(col: Column) -> Column:
    """Upper-case the first letter or digit after any non-alphanumeric character.

    All other characters are lower-cased and spacing is kept, so ``ana-maría`` gives
    ``Ana-María`` and `` bogota`` gives `` Bogota``. Spark's ``initcap`` alone only
    starts words after spaces. NULL stays NULL.
    """
    pieces = F.split(col, _WORD_START_SPLIT, -1)
    return F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")


def title_trim(col: Column) -> Column:
    """Trim, then title case."""
    return title_case(F.trim(col))


def digits_only(col: Column) -> Column:
    """Keep only the ASCII digits of a text, in order."""
    return F.regexp_replace(col, r"[^0-9]", "")


def clean_email(col: Column, pattern: str = rules.EMAIL_PATTERN) -> Column:
    """Lower-cased, trimmed address when the untrimmed value matches ``pattern``, else NULL."""
    return F.when(col.rlike(pattern), F.lower(F.trim(col)))


def clean_phone(
    col: Column, low: int = rules.PHONE_DIGITS_MIN, high: int = rules.PHONE_DIGITS_MAX
) -> Column:
    """The original text when it holds ``low`` to ``high`` digits, else NULL."""
    return F.when(F.length(digits_only(col)).between(low, high), col)


def normalize_device_model(col: Column) -> Column:
    """``'MODEL '`` followed by the value's digits; NULL stays NULL."""
    return F.concat(F.lit("MODEL "), digits_only(col))


def contact_email_key(col: Column) -> Column:
    """Lower-cased, trimmed e-mail usable to link identities: non-empty and holding '@'."""
    e = F.lower(F.trim(col))
    return F.when((F.length(e) > 0) & e.contains("@"), e)


def contact_phone_key(col: Column, min_digits: int = rules.PHONE_DIGITS_MIN) -> Column:
    """The digits of a phone number when there are at least ``min_digits`` of them."""
    d = digits_only(col)
    return F.when(F.length(d) >= min_digits, d)
