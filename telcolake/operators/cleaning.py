"""Cleaning operators: dictionary standardisation, value rules and bands.

Every standardiser looks a normalised key up in the variant dictionary and
falls back to a rule when the key is not listed. Matching is exact on the key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.functions.text import title_trim
from telcolake.sources.dictionaries import LookupSpec, apply_lookups


@dataclass(frozen=True)
class Standardizer:
    """How one column is standardised.

    ``key`` turns the raw value into the dictionary key; ``fallback`` gives the
    value when the key is not listed; ``finish`` is applied to the result either way.
    """

    column: str
    domain: str
    key: Callable[[Column], Column]
    fallback: Callable[[Column], Column]
    finish: Callable[[Column], Column] | None = None


def _lower(c: Column) -> Column:
    return F.lower(c)


def _lower_trim(c: Column) -> Column:
    return F.lower(F.trim(c))


def _undefined(c: Column) -> Column:
    return F.lit("undefined")


# Customer dimension rules: first and last names, country, city, carrier, plan and status.
CUSTOMER_STANDARDIZERS = (
    Standardizer("first_name", "first_name", _lower, title_trim),
    Standardizer("last_name", "last_name", _lower, title_trim),
    Standardizer("country", "country", _lower_trim, title_trim),
    Standardizer("city", "city", _lower, lambda c: c, finish=title_trim),
    Standardizer("operator", "operator", _lower, _lower_trim),
    Standardizer("plan_type", "plan_type", _lower_trim, _undefined),
    Standardizer("status", "status", _lower_trim, _undefined),
)

# Device brand rule.
BRAND_STANDARDIZER = Standardizer("brand", "brand", _lower_trim, title_trim)


def standardize(df: DataFrame, dictionary: DataFrame, standardizers, source_columns: dict | None = None) -> DataFrame:
    """Replace each standardised column with its dictionary standard or fallback.

    ``source_columns`` maps an output column to the input column it reads when
    they differ (for instance ``brand`` from ``device_brand``).
    """
    source_columns = source_columns or {}
    specs = [LookupSpec(f"_std_{s.column}", s.domain, s.key(F.col(source_columns.get(s.column, s.column))))
             for s in standardizers]
    looked_up = apply_lookups(df, dictionary, specs)
    out = {}
    for s in standardizers:
        raw = F.col(source_columns.get(s.column, s.column))
        value = F.coalesce(F.col(f"_std_{s.column}"), s.fallback(raw))
        if s.finish is not None:
            value = s.finish(value)
        out[s.column] = value
    return looked_up.withColumns(out).drop(*[sp.out for sp in specs])


def standardize_first_names(df: DataFrame, dictionary: DataFrame, col: str = "first_name") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "first_name", _lower, title_trim)])


def standardize_last_names(df: DataFrame, dictionary: DataFrame, col: str = "last_name") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "last_name", _lower, title_trim)])


def standardize_countries(df: DataFrame, dictionary: DataFrame, col: str = "country") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "country", _lower_trim, title_trim)])


def standardize_cities(df: DataFrame, dictionary: DataFrame, col: str = "city") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "city", _lower, lambda c: c, finish=title_trim)])


def standardize_operators(df: DataFrame, dictionary: DataFrame, col: str = "operator") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "operator", _lower, _lower_trim)])


def standardize_plan_types(df: DataFrame, dictionary: DataFrame, col: str = "plan_type") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "plan_type", _lower_trim, _undefined)])


def standardize_statuses(df: DataFrame, dictionary: DataFrame, col: str = "status") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "status", _lower_trim, _undefined)])


def standardize_brands(df: DataFrame, dictionary: DataFrame, col: str = "brand") -> DataFrame:
    return standardize(df, dictionary, [Standardizer(col, "brand", _lower_trim, title_trim)])


def restrict_to_domain(df: DataFrame, col: str, values, on_miss: str = "null") -> DataFrame:
    """Outside the allowed ``values``, either NULL the value (``on_miss='null'``) or drop the row."""
    allowed = F.col(col).isin(*values)
    if on_miss == "drop":
        return df.filter(allowed)
    return df.withColumn(col, F.when(allowed, F.col(col)))


def assign_bands(col: Column, bands, default=None) -> Column:
    """Label a number by the first band whose inclusive bounds contain it, else ``default``."""
    expr = None
    for b in bands:
        cond = F.lit(True)
        if b.low is not None:
            cond = cond & (col >= F.lit(b.low))
        if b.high is not None:
            cond = cond & (col <= F.lit(b.high))
        cond = col.isNotNull() & cond
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    return expr.otherwise(F.lit(default)) if default is not None else expr

