"""Date column expressions for the mixed formats found in landed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_mixed_date(col: Column) -> Column:
    """Parse a registration date by its exact whole-string shape.

    ``YYYY-MM-DD``, ``DD-MM-YY`` (00-69 is 20xx, 70-99 is 19xx) and ``DD/MM/YYYY``.
    Anything else, timestamps, padded text and impossible dates included, is NULL.
    """
    two_digit_year = F.substring(col, 7, 2).cast("int")
    century = F.when(two_digit_year >= 70, F.lit("19")).otherwise(F.lit("20"))
    full_year_text = F.concat(F.substring(col, 1, 6), century, F.substring(col, 7, 2))
    return (
        F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(full_year_text, "dd-MM-yyyy"))
        .when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(col, "dd/MM/yyyy"))
    )


def parse_iso_or_us_date(col: Column) -> Column:
    """Parse billing and payment dates.

    Text starting with ``YYYY-MM-DD`` takes that date (so ISO timestamps keep their
    day); text that is exactly ``MM/DD/YYYY`` is read month first. Anything else,
    impossible dates included, is NULL.
    """
    return (
        F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
        .when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(col, "MM/dd/yyyy"))
    )


def null_outside_dates(col: Column, low, high) -> Column:
    """The date when ``low <= x <= high``, else NULL."""
    return F.when(col.between(F.lit(low), F.lit(high)), col)


def month_start(col: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col, "month")
