"""Steps shared by the text operators: running totals and choosing rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake.sources.storage import stored


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def with_running_total(df: DataFrame, order: list, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row in ``order``.

    Rows are dealt over tasks by ranges of the order, summed within each range, and shifted by the sums of
    the ranges before; only one row per range meets in a single task. ``df`` should be narrow.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        F.col("_range"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(F.broadcast(shifts), "_range")  # one row per range
        .withColumn(total, F.col("_shift") + F.col("_within"))
        .drop("_range", "_shift", "_within")
    )


def chosen_rows(docs: DataFrame, key: Column, chosen: DataFrame, chosen_key: Column) -> DataFrame:
    """One row of ``docs`` for each key among ``chosen``, with the columns of ``docs``.

    Keys are structs, which compare NULL fields as equal. The rows are shuffled once: the join and the
    removal of repeated rows use the same partitioning.
    """
    wanted = chosen.select(chosen_key.alias("_key")).distinct()
    return docs.withColumn("_key", key).join(wanted, "_key").dropDuplicates(["_key"]).drop("_key")
