"""Data-quality checks and diagnostics.

Each check returns its violating rows; an empty result passes. ``quality_report``
runs a list of checks and reports one row of failures per check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.functions.text import clean_email
from telcolake.operators.relational import keep_latest

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "failures", "passed")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def check_unique_combination(df: DataFrame, cols: list) -> DataFrame:
    """Repeated column tuples, NULLs grouping together, with their counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with their counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with that ``field``."""
    parents = parent.select(F.col(field).alias(col)).distinct()
    return child.filter(F.col(col).isNotNull()).join(parents, col, "left_anti")


@dataclass(frozen=True)
class Check:
    """One declared check of a table column.

    ``kind`` is ``not_null``, ``unique``, ``accepted_values`` or ``relationships``.
    ``values`` lists accepted values; ``parent`` and ``parent_field`` name the
    referenced table and column.
    """

    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None


ROW_CHECKS = ("not_null", "accepted_values")


def _row_failures(table: str, df: DataFrame, checks: list) -> DataFrame:
    """Failures of all checks that look at single rows, from one scan of the table."""
    def violated(check: Check):
        c = F.col(check.column)
        return c.isNull() if check.kind == "not_null" else c.isNotNull() & ~c.isin(*check.values)

    counts = df.agg(*[F.count_if(violated(c)).alias(f"_{i}") for i, c in enumerate(checks)])
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
        F.col(f"_{i}").alias("failures")) for i, c in enumerate(checks)])))


def _key_failures(check: Check, tables: dict) -> DataFrame:
    """Failures of a check that brings equal values together."""
    df = tables[check.table]
    if check.kind == "unique":
        bad = check_unique(df, check.column).agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failures"))
    elif check.kind == "relationships":
        bad = check_relationships(df, check.column, tables[check.parent], check.parent_field).agg(
            F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return bad.select(F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                      F.lit(check.kind).alias("check_name"), "failures")


def quality_report(tables: dict, checks) -> DataFrame:
    """One row per check: table, column, check name, number of failures and whether it passed.

    All checks of a table that look at single rows share one scan.
    """
    by_row: dict = {}
    for check in checks:
        if check.kind in ROW_CHECKS:
            by_row.setdefault(check.table, []).append(check)
    rows = [_row_failures(table, tables[table], own) for table, own in by_row.items()]
    rows += [_key_failures(c, tables) for c in checks if c.kind not in ROW_CHECKS]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


# The customer key of the typed layer, and the columns from which the cleaned layer makes its ids.
TYPED_COMBINATIONS = {
    "customers": ("customer_id",),
    "customer_billing": ("customer_id", "last_payment_date", "monthly_bill_usd"),
    "customer_location": ("customer_id", "latitude", "longitude"),
    "customer_services": ("customer_id", "service", "ingestion_timestamp"),
    "devices": ("customer_id", "device_brand", "device_model"),
}


def unique_combination_report(tables: dict, combinations: dict) -> DataFrame:
    """Per table, how many combinations of its columns occur in several rows, and how many rows are surplus.

    Values compare as given, NULLs with each other too. Each table is grouped once; tasks count their own rows first.
    """
    rows = []
    for name, columns in combinations.items():
        repeated = check_unique_combination(tables[name], list(columns))
        rows.append(repeated.agg(
            F.count(F.lit(1)).alias("failures"), F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("surplus_rows"),
        ).select(F.lit(name).alias("table_name"), F.array(*map(F.lit, columns)).alias("column_names"), "*"))
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("failures") == 0)


def cleaned_layer_checks(
    customers: str = "customers_cleaned",
    children: dict | None = None,
) -> list:
    """Checks of the cleaned layer: ids present and unique, children tied to known customers."""
    children = children or {
        "billing_cleaned": "billing_id",
        "location_cleaned": "location_id",
        "payments_cleaned": "payment_id",
        "services_cleaned": "service_id",
        "devices_cleaned": "device_id",
    }
    checks = [Check(customers, "customer_id", "not_null"), Check(customers, "customer_id", "unique")]
    for table, id_col in children.items():
        checks += [
            Check(table, "customer_id", "not_null"),
            Check(table, id_col, "not_null"),
            Check(table, id_col, "unique"),
            Check(table, "customer_id", "relationships", parent=customers, parent_field="customer_id"),
        ]
    return checks


def typed_layer_checks() -> list:
    """Declared checks of the typed layer, which fail on versioned data by design."""
    return [
        Check("customers", "customer_id", "unique"),
        Check("customers", "plan_type", "accepted_values", values=rules.TYPED_ACCEPTED_PLAN_TYPES),
        Check("customer_services", "service", "accepted_values", values=rules.TYPED_ACCEPTED_SERVICES),
        Check("customer_payments", "customer_id", "relationships", parent="customers", parent_field="customer_id"),
        Check("devices", "customer_id", "relationships", parent="customers", parent_field="customer_id"),
        Check("customer_billing", "customer_id", "relationships", parent="customers", parent_field="customer_id"),
    ]


class QualityCheckFailed(AssertionError):
    """At least one quality check found violating rows."""


def require_passed(report: DataFrame, refreshed: tuple = ()) -> None:
    """Raise when any check of a (materialised) report failed.

    Tables named in ``refreshed`` are kept incrementally: they may hold rows of customers that have since left the
    dimension, so their relationship checks are reported but do not fail the run.
    """
    expected = F.col("table_name").isin(*refreshed) & (F.col("check_name") == "relationships")
    failed = report.filter(~F.col("passed") & ~expected).limit(20).collect()
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']}:{r['check_name']}={r['failures']}" for r in failed)
        raise QualityCheckFailed(f"quality checks failed: {names}")


def duplicate_customer_versions(customers: DataFrame) -> DataFrame:
    """Customers that appear in more than one record version, with first and last landing time."""
    return (
        customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
        .filter(F.col("versions") > 1)
    )


def orphan_child_rows(customers: DataFrame, children: dict) -> DataFrame:
    """Per child table and customer id: rows whose id never occurs among the customers."""
    known = customers.select("customer_id").distinct()
    parts = []
    for name, child in children.items():
        counted = child.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.join(known, "customer_id", "left_anti").select(
            F.lit(name).alias("table_name"), "customer_id", "rows"
        ))
    return reduce(DataFrame.unionByName, parts)


def unaccepted_values(df: DataFrame, col: str, values, distinct_of: str | None = None) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row count (and distinct ``distinct_of``)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias("customers"))
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(col).agg(*aggs)


def customers_dropped_by_cleaning(customers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Customers absent from the cleaned dimension, with the reason their newest version gives.

    ``email`` when the newest e-mail fails the cleaned-email rule (also when the
    age fails too), else ``age``.
    """
    latest = keep_latest(customers.select("customer_id", "email", "age", "ingestion_timestamp",
                                          "source_file_name", "record_pos"), ["customer_id"])
    dropped = latest.join(cleaned.select("customer_id"), "customer_id", "left_anti")
    email_ok = clean_email(F.col("email")).isNotNull()
    return dropped.select(
        "customer_id", F.when(~email_ok, F.lit("email")).otherwise(F.lit("age")).alias("reason")
    )


def stale_orphans(targets: dict, customers: DataFrame) -> DataFrame:
    """Per refreshed table and customer id: target rows whose customer left the rebuilt dimension."""
    known = customers.select("customer_id").distinct()
    parts = []
    for name, target in targets.items():
        counted = target.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.join(known, "customer_id", "left_anti").select(
            F.lit(name).alias("table_name"), "customer_id", "rows"
        ))
    return reduce(DataFrame.unionByName, parts)
