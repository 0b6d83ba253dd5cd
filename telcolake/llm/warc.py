"""WARC derivatives: a metadata record and a plain-text conversion record for every archived HTTP response."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake.llm.common import let

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript|svg|head)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
_SPACE = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")


def plain_text(page: str | None) -> str:
    """The visible text of an HTML page: tags removed, blocks on lines of their own, entities resolved."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page or "")))
    return _LINES.sub("\n", _SPACE.sub(" ", html.unescape(text))).strip()


def header_map(block: Column) -> Column:
    """The fields of a header block by lower-cased name; of repeated names the last, and none if there is no block."""
    lines = F.filter(F.split(block, "\r?\n"), lambda line: line.rlike("^[^:\\s]+:"))
    fields = F.transform(lines, lambda line: F.struct(
        F.lower(F.substring_index(line, ":", 1)).alias("key"), F.trim(F.regexp_replace(line, "^[^:]+:", "")).alias("value")))
    last = F.filter(fields, lambda f, i: ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda g: g["key"] == f["key"]))
    return F.map_from_entries(last)


def parsed_responses(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``warc`` and ``http`` header maps, the ``http_header`` block and the ``payload`` of response records.

    Rows whose record is NULL, of another type or without an id are left out, as they have no derivatives.
    """
    # Read once in a generator, below which no filter is pushed with a copy of this work.
    read = let(F.split(F.col(record), "\r\n\r\n", 3), lambda parts: F.struct(
        parts.alias("parts"), header_map(parts[0]).alias("warc")))
    return (
        records.select("*", F.explode(F.array(read)).alias("_read"))
        .withColumn("warc", F.col("_read.warc")).withColumn("_parts", F.col("_read.parts")).drop("_read")
        .filter((F.lower(F.col("warc")["warc-type"]) == "response") & F.col("warc")["warc-record-id"].isNotNull())
        .withColumn("http_header", F.coalesce(F.get("_parts", F.lit(1)), F.lit("")))
        .withColumn("http", header_map(F.col("http_header")))
        .withColumn("payload", F.coalesce(F.get("_parts", F.lit(2)), F.lit("")))
        .drop("_parts")
    )


def _digest(text: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(text, 256))


def _record_id(*parts: Column) -> Column:
    """A record id that a rerun gives again."""
    return F.regexp_replace(F.md5(F.concat_ws("\n", *parts)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """Two WARC records per response: ``metadata`` with the source's headers, ``conversion`` with the plain text.

    Adds ``record_type, record_id, refers_to, target_uri, date, block_digest, source_digest, block`` and the whole
    ``derived`` record, and keeps the other columns. ``refers_to`` is the response's id; both keep its address and
    date, and its payload digest, which is computed where the source has none. The metadata block repeats the HTTP
    header fields as they came. Repeated responses give repeated records; an empty page has an empty text.
    """
    @F.pandas_udf("string")
    def to_text(pages: pd.Series) -> pd.Series:
        return pages.map(plain_text)

    kept = [c for c in records.columns if c != record and c not in ("warc", "http", "http_header", "payload")]
    clean = records.select(*kept, record) if record in records.columns else records
    source = parsed_responses(clean, record).select(
        *[F.col(c).alias(f"in_{c}") for c in kept], F.col("warc")["warc-record-id"].alias("refers_to"),
        F.col("warc")["warc-target-uri"].alias("target_uri"), F.col("warc")["warc-date"].alias("date"),
        F.coalesce(F.col("warc")["warc-payload-digest"], _digest(F.col("payload"))).alias("source_digest"),
        F.regexp_replace("http_header", r"^HTTP/[^\r\n]*(\r\n)?", "").alias("_fields"), to_text("payload").alias("_text"))
    both = source.select("*", F.explode(F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"),
                 F.concat(F.col("_fields"), F.lit("\r\n")).alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain").alias("content_type"), F.col("_text").alias("block")),
    )).alias("_new")).select("*", "_new.*").drop("_new", "_fields", "_text")
    both = both.withColumn("record_id", _record_id(F.col("refers_to"), F.col("record_type"))).withColumn(
        "block_digest", _digest(F.col("block")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    header = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(field(n, v), F.lit("")) for n, v in (
        ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", F.col("record_id")), ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Target-URI", F.col("target_uri")), ("WARC-Date", F.col("date")), ("WARC-Block-Digest", F.col("block_digest")),
        ("WARC-Source-Payload-Digest", F.col("source_digest")), ("Content-Type", F.col("content_type")),
        ("Content-Length", F.octet_length("block")))])
    new = ["record_type", "record_id", "refers_to", "target_uri", "date", "block_digest", "source_digest", "block"]
    return both.select(*[F.col(f"in_{c}").alias(c) for c in kept if c not in new and c != "derived"], *new,
                       F.concat(header, F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n")).alias("derived"))
