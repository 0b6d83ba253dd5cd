"""Secrets in texts, told apart by who holds them across the whole corpus.

Rules find assignments to secret-looking names, access keys and long hexadecimal strings. Other opaque strings are
only candidates. A value that many owners hold in texts of their own is an example that was copied around; one that few
hold, or that mostly lies in the repositories of one owner, looks live. Candidates that look live are reported along with
what the rules found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.common import stored
from telcolake.llm.exact_dedup import normalised
from telcolake.llm.spans import described, in_order, matches
from telcolake.sources.tables import read_table

KINDS = ["assign", "access", "hex"]
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
# A string of at least 20 characters that mixes digits, capitals and small letters; its kind is "opaque". It may follow
# a name and "="; at its own end "=" is padding.
_OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"


def rule_spans(text: Column) -> Column:
    """What the rules find; matches that are too short are dropped after matching, not searched again."""
    assign = F.filter(matches(text, _ASSIGN + _VALUE, "assign"),
                      lambda s: F.length(F.regexp_replace(s["value"], "^" + _ASSIGN, "")) >= 8)
    return F.concat(assign, matches(text, "AKIA[A-Z0-9]{12,}", "access"), matches(text, "[0-9a-f]{32,}", "hex"))


def opaque_spans(text: Column) -> Column:
    return F.filter(matches(text, _OPAQUE, "opaque"), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]"))


def ownership(values: DataFrame) -> DataFrame:
    """Distinct ``repositories`` and ``owners`` of each ``value_hash``, and the ``most_of_one`` owner's repositories.

    Copies of one text count once, for the first owner and repository that hold it. They are removed in each task
    first, so a value copied everywhere is no hot group.
    """
    texts = values.groupBy("value_hash", "text_hash").agg(F.min(F.struct("owner", "repository")).alias("first"))
    held = texts.select("value_hash", "first.*").distinct()
    by_owner = held.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value_hash").agg(
        F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"), F.max("repositories").alias("most_of_one"))


def secrets(docs: DataFrame, owner: Column, repository: Column, most_owners: int = 3) -> DataFrame:
    """``doc_id, rule_spans, spans, live, copied`` for each row of ``docs``.

    ``rule_spans`` are those of the rules, ``spans`` adds opaque strings that look live: at most
    ``most_owners`` owners hold them, or one owner has at least half of the repositories that do.
    An opaque string inside a rule's span is the same secret and is not reported again.
    ``live`` and ``copied`` count the spans whose value looks live or widely copied. Values are compared by their
    SHA-256 hash. A NULL owner or repository counts as one of its own; NULL and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.md5(normalised(text)).alias("text_hash"), rule_spans(text).alias("rule_spans"), opaque_spans(text).alias("opaque")), "secret-spans")
    bare = F.regexp_replace(F.col("span.value"), "^" + _ASSIGN, "")
    inside = lambda s: F.exists("rule_spans", lambda r: (r["start"] <= s["start"]) & (s["end"] <= r["end"]))
    spans = F.concat(F.transform("rule_spans", lambda s: F.struct(s.alias("span"), F.lit(False).alias("known"))),
                     F.transform("opaque", lambda s: F.struct(s.alias("span"), inside(s).alias("known"))))
    values = found.select("row", "owner", "repository", "text_hash", F.inline(spans)).withColumn("value_hash", F.sha2(bare, 256))
    live = (F.col("owners") <= most_owners) | (2 * F.col("most_of_one") >= F.col("repositories"))
    judged = values.filter("not known").join(ownership(values), "value_hash").groupBy("row").agg(
        F.collect_list(F.when(live & (F.col("span.kind") == "opaque"), F.col("span"))).alias("added"),
        F.count(F.when(live, 1)).alias("live"), F.count(F.when(~live, 1)).alias("copied"))
    nothing = F.filter("opaque", lambda s: F.lit(False))
    return found.join(judged, "row", "left").select(
        "doc_id", in_order(F.col("rule_spans"), KINDS, by_kind=False).alias("rule_spans"),
        in_order(F.concat("rule_spans", F.coalesce("added", nothing)), KINDS, by_kind=False).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("live"), F.coalesce("copied", F.lit(0)).alias("copied"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the folder's ``documents``; a source is an owner, and its texts in one language a repository."""
    found = secrets(read_table(spark, tables_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(described(F.col("rule_spans")), 256).alias("base_sha256"),
                        described(F.col("spans")).alias("spans"), "live", "copied")
