"""Spellings that the cleaning dictionary does not know, with the nearest standard, for those who maintain it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.operators.cleaning import BRAND_STANDARDIZER, CUSTOMER_STANDARDIZERS

# Variants that one row of the comparison holds, and the shares into which each domain's spellings are split.
_BLOCK, _SHARES = 1000, 16


def _looked_up(df: DataFrame, standardizers: dict) -> DataFrame:
    """One row per looked-up value of ``df``: its domain, its dictionary key as ``spelling`` and the customer."""
    keys = [F.struct(F.lit(s.domain).alias("domain"), s.key(F.col(column)).alias("spelling"))
            for column, s in standardizers.items()]
    return df.select("customer_id", F.inline(F.array(*keys))).filter(F.col("spelling").isNotNull())


def unmapped_spellings(customers: DataFrame, devices: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``domain, spelling, occurrences, customers, suggestion, distance`` of every spelling that is no known variant.

    ``distance`` is the edit distance to the nearest variant of the domain and ``suggestion`` that variant's standard,
    the first in code point order among equally near ones; both are NULL for a domain without variants.
    """
    values = _looked_up(customers, {s.column: s for s in CUSTOMER_STANDARDIZERS}).unionByName(
        _looked_up(devices, {"device_brand": BRAND_STANDARDIZER}))
    known = dictionary.select("domain", "variant", "standard").dropna().distinct()
    unknown = values.join(known.select("domain", F.col("variant").alias("spelling")), ["domain", "spelling"], "left_anti")
    counted = unknown.groupBy("domain", "spelling").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("customer_id").alias("customers"))
    return counted.join(_nearest(counted.select("domain", "spelling"), known), ["domain", "spelling"], "left").select(
        "domain", "spelling", "occurrences", "customers", "near.standard", "near.distance").withColumnRenamed(
        "standard", "suggestion")


def _nearest(spellings: DataFrame, known: DataFrame) -> DataFrame:
    """The nearest variant of each spelling as ``near``.

    Every spelling meets its domain's variants in blocks, each reduced to its best at once, so no pairs are written out.
    Shares of the spellings meet copies of the blocks, so a domain with most of them is not one task.
    """
    blocks = 1 + known.count() // _BLOCK
    variants = known.groupBy("domain", F.pmod(F.xxhash64("variant"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("variant", "standard")).alias("variants"))
    copies = variants.select("domain", "variants", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("share"))
    shared = spellings.withColumn("share", F.pmod(F.hash("spelling"), F.lit(_SHARES)))
    best = F.array_min(F.transform("variants", lambda v: F.struct(
        F.levenshtein(F.col("spelling"), v["variant"]).alias("distance"), v["standard"].alias("standard"))))
    return shared.join(copies, ["domain", "share"]).select("domain", "spelling", best.alias("near")).groupBy(
        "domain", "spelling").agg(F.min("near").alias("near"))
