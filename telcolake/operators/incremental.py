"""Incremental loading: take rows newer than a target and upsert them by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_timestamp(target: DataFrame | None, ts_col: str = "ingestion_timestamp"):
    """The target's greatest ``ts_col``, or ``None`` for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(ts_col).alias("m")).first()["m"]


def newer_than(source: DataFrame, bound, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Source rows strictly newer than ``bound``; all rows when ``bound`` is ``None`` (a first run).

    The bound is a literal, so the filter reaches the Parquet scan.
    """
    if bound is None:
        return source
    return source.filter(F.col(ts_col) > F.lit(bound))


def newer_than_target(source: DataFrame, target: DataFrame | None, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Rows of ``source`` newer than everything in ``target``; late rows are ignored."""
    return newer_than(source, max_timestamp(target, ts_col), ts_col)


def upsert_by_key(target: DataFrame | None, delta: DataFrame, key) -> DataFrame:
    """Replace target rows whose key occurs in ``delta`` and insert the rest of ``delta``."""
    keys = [key] if isinstance(key, str) else list(key)
    if target is None:
        return delta
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def compare_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row that says how two versions of a table differ, rows matched by ``key``.

    ``rows_before, rows_after, removed, added, changed``; a row changed if any other column differs, two NULLs being
    equal. Keys must be unique within each version.
    """
    rest = [c for c in after.columns if c != key]
    one = lambda df, name: df.select(F.col(key).alias("_key"), F.struct(*rest).alias(name))
    both = one(before, "_old").join(one(after, "_new"), "_key", "full_outer")
    count = lambda condition, name: F.count_if(condition).alias(name)
    old, new = F.col("_old"), F.col("_new")
    return both.agg(
        count(old.isNotNull(), "rows_before"), count(new.isNotNull(), "rows_after"), count(new.isNull(), "removed"),
        count(old.isNull(), "added"), count(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new), "changed"))
