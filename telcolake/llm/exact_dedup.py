"""Exact deduplication of documents by a 128-bit content hash, with the texts themselves compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.common import chosen_rows, stored
from telcolake.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text in which each run of ASCII white space is one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def row_key() -> Column:
    """``doc_id`` and the hash of the text, which together tell documents apart where ids are missing or repeated."""
    return F.struct("doc_id", F.md5(normalised(F.col("text"))).alias("content_hash"))


def exact_duplicates(docs: DataFrame, content_hash=F.md5) -> DataFrame:
    """One row per document: ``doc_id, content_hash, text_sha256, keep_id, group_size, kept``.

    Documents with equal normalised texts form a group, and the one with the smallest ``doc_id`` stays. Texts
    are grouped by hash and text together: map tasks reduce copies to one row each before the shuffle, and
    texts that share a hash by accident stay apart. Ids then join on the hash alone; only where a hash stands
    for several texts do its documents join on their text too.

    Empty and NULL texts are equal. A NULL ``doc_id`` stays only if no document of its group has an id. Rows
    that repeat both id and text are all marked as kept. Other columns are ignored.
    """
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("_text")).select(
        "doc_id", "_text", content_hash(F.col("_text")).alias("content_hash"))
    texts = rows.groupBy("content_hash", "_text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(texts.groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("_texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
    ), "exact-groups")

    ids = rows.select("doc_id", "content_hash", F.sha2(F.col("_text"), 256).alias("text_sha256"))
    found = ids.join(groups.filter("_texts = 1").drop("_texts"), "content_hash")
    shared = groups.filter("_texts > 1").select("content_hash")
    if not shared.isEmpty():
        apart = rows.join(shared, "content_hash", "left_semi")
        own = texts.join(shared, "content_hash", "left_semi")
        found = found.unionByName(apart.join(own, ["content_hash", "_text"]).withColumn(
            "text_sha256", F.sha2(F.col("_text"), 256)).drop("_text"))
    return found.select(
        "doc_id", "content_hash", "text_sha256", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of each group the row with the smallest ``doc_id``, whole."""
    kept = exact_duplicates(docs).filter("kept")
    return chosen_rows(docs, row_key(), kept, F.struct("doc_id", "content_hash"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the folder's ``documents`` are exact copies, and which copy stays."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
