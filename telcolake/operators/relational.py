"""Generic relational operators: keep-latest per key, referential filters and fact joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# "Latest" record version: greatest landing time, then file name, then position.
LATEST_ORDER = ("ingestion_timestamp", "source_file_name", "record_pos")


def keep_latest(df: DataFrame, keys, order=LATEST_ORDER) -> DataFrame:
    """Keep the newest row per key, NULL keys grouping together.

    Written as a grouped ``max`` over a struct whose leading fields are the order
    columns, so each map task first reduces its rows to one per key before the
    shuffle. A key holding a large share of the rows therefore costs one row per
    task in the exchange, not all of its rows in one task. The remaining columns
    follow the order columns in the struct and break exact ties deterministically.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return latest.select(*[F.col(c) for c in keys], *[F.col(f"_latest.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def most_frequent(rows: DataFrame, key: str, how_many: int = 1000) -> DataFrame:
    """The ``how_many`` most frequent values of ``key``; any other value holds at most one ``how_many``-th of the rows."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.desc("_rows"), key).limit(how_many).select(key)


def look_up(rows: DataFrame, table: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row per ``key``, without gathering a common key in one task.

    The keys in ``frequent`` (a bounded list, see ``most_frequent``) are looked up in a broadcast copy of their table
    rows. Their rows pass the join of the other keys spread over all tasks by a hash of the whole row.
    """
    values = [c for c in table.columns if c != key]
    common = frequent.join(table, key, "left").select(key, F.struct(*values).alias("_common"))
    spread = F.when(F.col("_common").isNotNull(), F.xxhash64(*rows.columns))
    others = table.select(key, F.struct(*values).alias("_other")).withColumn("_spread", F.lit(0).cast("long"))
    return (
        rows.join(F.broadcast(common), key, "left")
        .withColumn("_spread", F.coalesce(spread, F.lit(0).cast("long")))
        .join(others, [key, "_spread"], "left")
        .select(*rows.columns, *[F.coalesce(f"_common.{c}", f"_other.{c}").alias(c) for c in values])
    )


def spread_thin_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores before costly row-wise work.

    Large inputs arrive as many file splits and are returned unchanged, so this
    never adds a shuffle at scale; a few large row groups are dealt round-robin
    over all cores instead of being parsed by one task each. Apply it to a scan
    (filters are still pushed below it), not to a plan with joins, whose stages
    would have to run to report their partition count.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def keep_referenced(child: DataFrame, parent: DataFrame, key: str = "customer_id") -> DataFrame:
    """Drop child rows whose key has no parent row (orphans).

    A semi-join: child columns only, and at most one output row per child row
    even if the parent key were repeated.
    """
    return child.join(parent.select(key).distinct(), key, "left_semi")


def customer_billing_facts(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Billing rows with a non-NULL bill joined to their customer's attributes.

    One-to-many: every billing row of a customer counts, under the customer's
    current attributes.
    """
    bills = billing.filter(F.col("monthly_bill_usd").isNotNull()).select("customer_id", "monthly_bill_usd")
    return customers.join(bills, "customer_id", "inner")


def customer_device_facts(customers: DataFrame, devices: DataFrame) -> DataFrame:
    """Device rows with a non-NULL brand joined to their customer's attributes."""
    brands = devices.filter(F.col("brand").isNotNull()).select("customer_id", "brand")
    return customers.join(brands, "customer_id", "inner")
