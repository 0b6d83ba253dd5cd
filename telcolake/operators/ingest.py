"""Delivery-level ingest decisions: which landed files changed, and the digests in force.

A delivery is one landed copy of a source file. It is unchanged when its content
digest equals the digest in force for its file name: that of the latest earlier
delivery of the same name, else the latest digest recorded in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_ORDER = ("landed_at", "delivery_id")


def latest_ledger_digests(ledger: DataFrame | None) -> DataFrame | None:
    """The digest in force per file name: the latest ledger row by ``recorded_at``."""
    if ledger is None:
        return None
    return ledger.groupBy("source_file_name").agg(
        F.max(F.struct("recorded_at", "content_md5")).getField("content_md5").alias("_ledger_md5")
    )


def mark_changed_deliveries(deliveries: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Add ``previous_md5`` (the digest in force, NULL when none) and ``changed``.

    Deliveries of one name are ordered by landing time, then delivery id. File
    names compare exactly.
    """
    w = Window.partitionBy("source_file_name").orderBy(*DELIVERY_ORDER)
    with_prev = deliveries.withColumn("_prev_md5", F.lag("content_md5").over(w))
    latest = latest_ledger_digests(ledger)
    if latest is not None:
        with_prev = with_prev.join(latest, "source_file_name", "left")
    else:
        with_prev = with_prev.withColumn("_ledger_md5", F.lit(None).cast("string"))
    in_force = F.coalesce(F.col("_prev_md5"), F.col("_ledger_md5"))
    return with_prev.withColumns(
        {
            "previous_md5": in_force,
            "changed": in_force.isNull() | (F.col("content_md5") != in_force),
        }
    ).drop("_prev_md5", "_ledger_md5")


def changed_deliveries(deliveries: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Deliveries whose content differs from the digest in force for their file name."""
    return (
        mark_changed_deliveries(deliveries, ledger)
        .filter("changed")
        .select("delivery_id", "source_file_name", "content_md5", "previous_md5")
    )


def digests_after(deliveries: DataFrame, recorded_at) -> DataFrame:
    """Ledger rows for the digest in force after ``deliveries``: the last one per file name."""
    last = deliveries.groupBy("source_file_name").agg(
        F.max(F.struct(*DELIVERY_ORDER, "content_md5")).getField("content_md5").alias("content_md5")
    )
    return last.select("source_file_name", "content_md5", F.lit(recorded_at).cast("timestamp").alias("recorded_at"))
