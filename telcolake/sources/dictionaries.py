"""Rule dictionaries: loading, conflict checks and lookups.

Two dictionaries drive standardisation. The seed dictionary ``(domain, raw,
standard)`` maps exact, case-sensitive spellings in the silver layer. The variant
dictionary ``(domain, variant, standard)`` maps lower-cased spellings in the
cleaned layer.

Lookups are joins, whatever the size of the dictionary; Spark broadcasts the
small ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SEED_SCHEMA = StructType(
    [
        StructField("domain", StringType(), False),
        StructField("raw", StringType(), False),
        StructField("standard", StringType(), False),
    ]
)


class SeedConflictError(ValueError):
    """The seed dictionary maps one spelling to more than one standard."""


def load_mapping_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a seed dictionary CSV with a ``domain,raw,standard`` header."""
    return spark.read.csv(path, header=True, schema=SEED_SCHEMA)


def mapping_seed_check(mapping: DataFrame, key_col: str = "raw") -> DataFrame:
    """One row per distinct ``(domain, key)``: its agreed standard, entry count and conflict flag.

    Text compares exactly. ``conflict`` is true when the pair has more than one
    distinct standard, and then ``standard`` is NULL.
    """
    return (
        mapping.groupBy("domain", key_col)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("standard").alias("_standards"),
            F.min("standard").alias("_standard"),
        )
        .select(
            "domain",
            key_col,
            F.when(F.col("_standards") == 1, F.col("_standard")).alias("standard"),
            "entries",
            (F.col("_standards") > 1).alias("conflict"),
        )
    )


def require_consistent(mapping: DataFrame, key_col: str = "raw") -> None:
    """Fail when any ``(domain, key)`` of the dictionary has conflicting standards."""
    conflicts = mapping_seed_check(mapping, key_col).filter("conflict")
    bad = conflicts.limit(5).collect()
    if bad:
        sample = ", ".join(f"{r['domain']}:{r[key_col]!r}" for r in bad)
        raise SeedConflictError(f"dictionary maps these spellings to several standards: {sample}")


@dataclass(frozen=True)
class LookupSpec:
    """Add column ``out`` holding the ``domain`` standard of ``key`` (NULL when unmapped)."""

    out: str
    domain: str
    key: Column


def _standards(dictionary: DataFrame, domain: str, key_col: str, value_col: str) -> DataFrame:
    """``key, standard`` of one domain, one row per key; the job fails at a key with several standards."""
    entries = dictionary.filter((F.col("domain") == domain) & F.col(key_col).isNotNull()).groupBy(key_col).agg(
        F.min(value_col).alias("_first"), F.max(value_col).alias("_last"))
    clash = F.raise_error(F.concat(F.lit(f"dictionary maps this {domain} to several standards: "), F.col(key_col)))
    return entries.select(key_col, F.when(F.col("_first") != F.col("_last"), clash).otherwise(F.col("_first")))


def apply_lookups(
    df: DataFrame, dictionary: DataFrame, specs: list, key_col: str = "variant", value_col: str = "standard"
) -> DataFrame:
    """Add one looked-up column per spec; exact match on the key text.

    ``dictionary`` has rows of ``(domain, key, standard)``; repeated rows are fine, conflicting ones fail.
    """
    for i, s in enumerate(specs):
        key = f"_lookup_key_{i}"
        side = _standards(dictionary, s.domain, key_col, value_col).toDF(key, s.out)
        df = df.withColumn(key, s.key).join(side, key, "left").drop(key)
    return df
