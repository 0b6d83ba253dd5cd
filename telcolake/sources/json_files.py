"""Landing-folder sources: JSON record files and their content digests.

A landed file holds either one JSON array of customer objects or JSON Lines.
Each array file is one task here, and scale comes from many files; ``json_arrays`` splits a single large one.
JSON Lines files are split by Spark like any text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.functions import json as J

LANDED_FILE_COLUMNS = ("source_file_name", "content_md5", "landed_at")


def scan_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of each JSON array file under ``path``.

    Columns: ``source_file_name``, ``record_pos`` (0-based position in the file)
    and ``raw`` (the element's compact JSON text). A file that is not one JSON
    array (truncated, a repeated key anywhere, or another value) yields a single
    row with NULL ``record_pos`` and its whole text as ``raw``, so the contract
    rejects it instead of it vanishing.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file_name"), F.col("value").alias("text")
    )
    elements = F.try_variant_get(J.parse(F.col("text")), "$", "array<variant>")
    parsed = files.withColumn("_elements", elements)
    good = parsed.filter(F.col("_elements").isNotNull()).select(
        "source_file_name", F.posexplode("_elements").alias("record_pos", "_v")
    ).select("source_file_name", "record_pos", J.to_text(F.col("_v")).alias("raw"))
    bad = parsed.filter(F.col("_elements").isNull()).select(
        "source_file_name", F.lit(None).cast("int").alias("record_pos"), F.col("text").alias("raw")
    )
    return good.unionByName(bad)


def scan_json_lines(spark: SparkSession, path: str, separator: str | None = None) -> DataFrame:
    """One row per line of JSON Lines files under ``path``, text kept as landed, blank lines too.

    Records end at line breaks, or at ``separator`` where records themselves may have some.

    ``record_pos`` is the 0-based position among a file's lines. Large
    files are split across tasks: each split numbers its own lines, and only the
    small table of per-split line counts is ordered per file to find each split's
    offset, so no task ever sorts a whole file.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path, lineSep=separator)
        .select(
            F.col("_metadata.file_path").alias("source_file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("raw"),
        )
        .withColumn("_id", F.monotonically_increasing_id())
    )
    splits = lines.groupBy("source_file_name", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    before = Window.partitionBy("source_file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    return lines.join(offsets, ["source_file_name", "_block"]).select(
        "source_file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first")).cast("int").alias("record_pos"),
        "raw",
    )


def landed_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """``source_file_name``, ``content_md5`` and ``landed_at`` (modification time) of every file under ``path``.

    The digest is computed on the executors from the file content.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("_metadata.file_path").alias("source_file_name"),  # spelt as the record scans spell it
        F.md5(F.col("content")).alias("content_md5"),
        F.col("modificationTime").alias("landed_at"),
    )


def dated_deliveries(files: DataFrame) -> DataFrame:
    """Deliveries of files that lie in folders ``landed_at=<microseconds>/delivery_id=<id>/source_file_name=<name>``.

    Names are unescaped, so a file keeps its own name and landing time however it was copied. ``path`` is that of the file.
    """
    part = lambda name: F.regexp_extract("source_file_name", f"/{name}=([^/]*)/", 1)
    return files.select(
        part("delivery_id").cast("long").alias("delivery_id"), F.url_decode(F.replace(
            part("source_file_name"), F.lit("+"), F.lit("%2B"))).alias("name"),
        "content_md5", F.timestamp_micros(part("landed_at").cast("long")).alias("landed_at"),
        F.col("source_file_name").alias("path")).withColumnRenamed("name", "source_file_name")


def skip_loaded_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Files whose digest differs from the latest one recorded for their name in ``ledger``."""
    if ledger is None:
        return files
    latest = ledger.groupBy("source_file_name").agg(
        F.max(F.struct("recorded_at", "content_md5")).getField("content_md5").alias("_recorded")
    )
    joined = files.join(latest, "source_file_name", "left")
    return joined.filter(F.col("_recorded").isNull() | (F.col("_recorded") != F.col("content_md5"))).drop("_recorded")
