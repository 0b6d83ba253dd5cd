"""Bronze-layer operators: record validation, content hashes, audit columns and batch gating.

Every rule is a Column expression over one parsed variant, so validation is a
single narrow projection on the executors; no record passes through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from telcolake import rules
from telcolake.functions import json as J
from telcolake.functions.json_values import json_digest, json_field_types

_PARSED = "_record"


def _item_predicate(rule: rules.FieldRule):
    """Predicate on one array element for ``rule.items``."""

    def pred(e: Column) -> Column:
        if rule.items == "string":
            return F.coalesce(J.type_is_string(J.json_type(e)), F.lit(False))
        # Required fields present with the right types imply an object: arrays and
        # scalars have no keys, so no schema of the element is derived.
        ok = F.lit(True)
        for name, accepted in rule.item_fields:
            sub = F.try_variant_get(e, f"$.{name}", "variant")
            ok = ok & sub.isNotNull() & J.type_matches(J.json_type(sub), sub, accepted)
        return ok

    return pred


def _field_errors(v: Column, is_object: Column, rule: rules.FieldRule) -> list:
    """Error labels ``field:rule`` for one contract property, each NULL when it passes."""
    x = J.get(v, rule.name)
    container = "array" in rule.types or "object" in rule.types
    # Containers are never passed to schema_of_variant, whose cost grows with their content.
    t = F.when(~J.is_array(x), J.json_type(x)) if container else J.json_type(x)
    present = is_object & x.isNotNull()
    type_ok = J.container_type_matches(x, rule.types) if container else J.type_matches(t, x, rule.types)
    checked = present & type_ok
    out = []
    if rule.required:
        out.append(F.when(is_object & x.isNull(), F.lit(f"{rule.name}:required")))
    out.append(F.when(present & ~type_ok, F.lit(f"{rule.name}:type")))
    if rule.minimum is not None or rule.maximum is not None:
        value = F.try_variant_get(x, "$", "double")
        outside = F.lit(False)
        if rule.minimum is not None:
            outside = outside | (value < F.lit(rule.minimum))
        if rule.maximum is not None:
            outside = outside | (value > F.lit(rule.maximum))
        out.append(F.when(checked & J.type_is_number(t) & outside, F.lit(f"{rule.name}:range")))
    if rule.min_length is not None:
        text = F.try_variant_get(x, "$", "string")
        out.append(
            F.when(checked & J.type_is_string(t) & (F.length(text) < rule.min_length), F.lit(f"{rule.name}:minLength"))
        )
    if rule.pattern is not None:
        text = F.try_variant_get(x, "$", "string")
        out.append(F.when(checked & J.type_is_string(t) & ~text.rlike(rule.pattern), F.lit(f"{rule.name}:pattern")))
    if rule.items is not None:
        elements = F.try_variant_get(x, "$", "array<variant>")
        all_ok = F.coalesce(F.forall(elements, _item_predicate(rule)), F.lit(False))
        out.append(F.when(checked & J.is_array(x) & ~all_ok, F.lit(f"{rule.name}:items")))
    return out


def validate_records(
    df: DataFrame,
    raw_col: str = "raw",
    contract: tuple = rules.CUSTOMER_RECORD_CONTRACT,
    parsed_col: str | None = None,
) -> DataFrame:
    """Add ``record_validated`` and ``validation_error`` for JSON text in ``raw_col``.

    A record is valid when it is one JSON object without repeated keys that meets
    every rule of ``contract``. ``validation_error`` lists every failed
    ``field:rule`` in contract order, or ``record:json`` / ``record:object`` when
    the text is not one JSON value or not an object; it is NULL for valid records.
    With ``parsed_col`` the parsed variant is kept under that name for later steps.
    """
    parsed = J.with_parsed(df, raw_col, _PARSED)
    v = F.col(_PARSED)
    is_object = v.isNotNull() & F.coalesce(J.is_object_text(F.col(raw_col)), F.lit(False))
    errors = [
        F.when(v.isNull(), F.lit("record:json")),
        F.when(v.isNotNull() & ~is_object, F.lit("record:object")),
    ]
    for rule in contract:
        errors.extend(_field_errors(v, is_object, rule))
    joined = F.concat_ws(",", *errors)
    error = F.when(joined != F.lit(""), joined)
    out = parsed.withColumn("validation_error", error).withColumn(
        "record_validated", F.col("validation_error").isNull()
    )
    if parsed_col:
        return out.withColumnRenamed(_PARSED, parsed_col)
    return out.drop(_PARSED)


def split_valid_invalid(validated: DataFrame) -> tuple:
    """Two frames: accepted records and rejected records with their error."""
    return validated.filter("record_validated"), validated.filter("NOT record_validated")


def validation_summary(validated: DataFrame, keys: tuple = ("delivery_id",)) -> DataFrame:
    """Valid and invalid record counts per key (a delivery by default)."""
    return validated.groupBy(*keys).agg(
        F.count_if(F.col("record_validated")).alias("valid_count"),
        F.count_if(~F.col("record_validated")).alias("invalid_count"),
    ).withColumn("total_count", F.col("valid_count") + F.col("invalid_count"))


def record_hash(raw: Column) -> Column:
    """SHA-256 hex of the record's JSON value, independent of key order, spacing, escaping and how numbers are written.

    Of a repeated key the last value counts. NULL when the text is not one JSON value.
    """
    return json_digest(raw)


def hash_records(df: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Add ``record_hash``."""
    return df.withColumn("record_hash", record_hash(F.col(raw_col)))


def count_copies(hashed: DataFrame, hash_col: str = "record_hash") -> DataFrame:
    """Add ``copies``: how many rows share the row's hash (NULL for NULL hashes).

    Counts are pre-aggregated per hash before they are joined back, so a hash held
    by a large share of the rows never gathers those rows in one task.
    """
    counts = hashed.filter(F.col(hash_col).isNotNull()).groupBy(hash_col).agg(F.count(F.lit(1)).alias("copies"))
    return hashed.join(counts, hash_col, "left")


def add_audit_metadata(
    df: DataFrame,
    run_id: str,
    ingested_at: _dt.datetime,
    source_system: Column | None = None,
) -> DataFrame:
    """Add the bronze audit columns to valid and rejected rows alike.

    ``load_status`` is ``loaded`` for valid and ``failed`` for rejected records;
    ``uuid`` is a digest of the run id, delivery and position, so re-running a
    load gives the same values; ``ingest_date`` is the partition column.
    """
    ts = F.lit(ingested_at).cast(TimestampType())
    cols = {
        "record_hash": record_hash(F.col("raw")),
        "load_status": F.when(F.col("record_validated"), F.lit("loaded")).otherwise(F.lit("failed")),
        "ingestion_timestamp": ts,
        "pipeline_run_id": F.lit(run_id),
        "uuid": F.md5(F.concat_ws("|", F.lit(run_id), F.col("delivery_id").cast("string"), F.col("record_pos").cast("string"))),
        "ingest_date": F.to_date(ts),
    }
    if source_system is not None:
        cols["source_system"] = source_system
    return df.withColumns(cols)


def gate_batch_on_valid(validated: DataFrame, batch_col: str = "delivery_id") -> DataFrame:
    """Keep every record of batches that hold at least one valid record.

    A batch with none loads nothing. The batch ids are aggregated first (partial
    aggregation on the map side), then semi-joined back.
    """
    good = validated.filter("record_validated").select(batch_col).distinct()
    return validated.join(good, batch_col, "left_semi")


def field_profile(records: DataFrame, deliveries: DataFrame, contract: tuple = rules.CUSTOMER_RECORD_CONTRACT) -> DataFrame:
    """Which top-level fields and value types records carry, how often, and since when, to spot drift from the contract.

    Records that are not one JSON object are left out; valid or not, all others count. ``first_landed`` and
    ``last_landed`` are NULL for fields whose deliveries are unknown. Fields are counted per delivery first, so landing
    times join a small table.
    """
    fields = records.select("delivery_id", F.explode(json_field_types(F.col("raw"))).alias("f")).select("delivery_id", "f.*")
    by_delivery = fields.groupBy("delivery_id", "field", "json_type").agg(F.count(F.lit(1)).alias("n"))
    return by_delivery.join(deliveries.select("delivery_id", "landed_at"), "delivery_id", "left").groupBy(
        "field", "json_type").agg(
        F.sum("n").alias("records"), F.col("field").isin(*[r.name for r in contract]).alias("in_contract"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
