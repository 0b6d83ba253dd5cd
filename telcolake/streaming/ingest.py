"""The bronze load and validation counts as Structured Streaming jobs.

Deliveries land as Parquet files of ``(delivery_id, record_pos, raw)`` rows, one
folder per delivery, in landing order. The file source's checkpoint tracks which
files were processed, so a stopped stream resumes where it left off.

The bronze stream runs the batch load on each micro-batch: the digest ledger is
the state between batches, and a micro-batch that is retried finds its
deliveries already in bronze and appends nothing, so every record lands at most
once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telcolake.operators.validation import validate_records
from telcolake.plans.bronze import Ledger, ingest_deliveries
from telcolake.sources.storage import AppendTable, VersionedTable

LANDED_RECORD_SCHEMA = "delivery_id bigint, record_pos int, raw string"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed record rows from the delivery folders under ``landing_dir``."""
    reader = spark.readStream.schema(LANDED_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/*")


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    deliveries: DataFrame,
    ledger: Ledger,
    bronze: AppendTable,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming bronze load; ``deliveries`` describes every landed delivery.

    Each micro-batch is loaded with the same skip rule, gate and audit columns as
    the daily batch load, then the ledger is updated.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("delivery_id").distinct()
        batch_deliveries = deliveries.join(ids, "delivery_id", "left_semi")
        ingest_deliveries(
            batch_deliveries, batch, ledger, bronze,
            load_time=_dt.datetime.now(_dt.timezone.utc), run_id=f"stream-batch-{batch_id}",
        )

    writer = (
        landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_validation_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    deliveries: DataFrame,
    output: VersionedTable,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running valid and rejected record counts per source file, kept across restarts.

    A stateful streaming aggregation per file name; after each micro-batch the
    complete totals are written as a new version of ``output``. The set of
    deliveries per file name is bounded by its re-deliveries.
    """
    names = deliveries.select("delivery_id", "source_file_name")
    validated = validate_records(landing_stream(spark, landing_dir, max_files_per_trigger)).join(
        names, "delivery_id", "inner"
    )
    counts = validated.groupBy("source_file_name").agg(
        F.size(F.collect_set("delivery_id")).cast("long").alias("deliveries"),
        F.count_if(F.col("record_validated")).alias("valid_count"),
        F.count_if(~F.col("record_validated")).alias("invalid_count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        output.write(batch)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
