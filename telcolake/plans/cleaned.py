"""Cleaned-layer jobs: the dimension and its children, incremental refreshes, checks and diagnostics."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.operators import cleaned as T
from telcolake.operators import quality as Q
from telcolake.operators import spellings
from telcolake.operators.incremental import compare_versions, max_timestamp, newer_than
from telcolake.plans.common import cleaned_from_folder, run_concurrently, typed_tables
from telcolake.plans.silver import table_counts
from telcolake.sources.keyed import KeyedTables
from telcolake.sources.storage import VersionedTable, Warehouse, new_workspace
from telcolake.sources.tables import TableFolder

# The instant that splits the incremental refreshes' first and second run.
FIRST_RUN_CUTOFF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def customers_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_from_folder(spark, tables_dir).customers


def billing_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_from_folder(spark, tables_dir).billing


def location_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_from_folder(spark, tables_dir).location


def payments_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_from_folder(spark, tables_dir).payments


def services_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_from_folder(spark, tables_dir).services


def devices_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_from_folder(spark, tables_dir).devices


# Incrementally refreshed children: source table, cleaning step and upsert key.
INCREMENTAL_CHILDREN = {
    "billing_cleaned": ("customer_billing", lambda src, c, as_of: T.billing_cleaned(src, c, as_of), "billing_id"),
    "location_cleaned": ("customer_location", lambda src, c, as_of: T.location_cleaned(src, c), "location_id"),
    "payments_cleaned": ("customer_payments", lambda src, c, as_of: T.payments_cleaned(src, c, as_of), "payment_id"),
    "services_cleaned": ("customer_services", lambda src, c, as_of: T.services_cleaned(src, c), "service_id"),
}


def refresh_child(
    tables: KeyedTables, source: DataFrame, customers: DataFrame, name: str,
    as_of: _dt.date = rules.DEFAULT_AS_OF,
) -> DataFrame:
    """One incremental run of a child table: clean the source rows newer than the target and upsert them.

    The target's greatest timestamp is read before the run; late rows are
    ignored and an empty or missing target is a first run. Only the parts of the
    table that new rows fall into are written anew, and a failed run leaves the
    target as it was.
    """
    _, clean, key = INCREMENTAL_CHILDREN[name]
    delta = clean(newer_than(source, max_timestamp(tables.read(name))), customers, as_of)
    return tables.upsert(name, delta, key)


def _before(df: DataFrame, instant) -> DataFrame:
    return df.filter(F.col("ingestion_timestamp") < F.lit(instant))


def incremental_refresh(spark: SparkSession, tables_dir: str, name: str, target_root: str | None = None,
                        cutoff: _dt.datetime = FIRST_RUN_CUTOFF) -> DataFrame:
    """Two daily runs of one child table: up to ``cutoff``, then with everything landed since."""
    folder = TableFolder(spark, tables_dir)
    source_name = INCREMENTAL_CHILDREN[name][0]
    source = folder.read(source_name)
    target = KeyedTables(spark, target_root or new_workspace(spark, "incremental"))
    early_customers = T.known_customer_ids(_before(folder.customers, cutoff))
    refresh_child(target, _before(source, cutoff), early_customers, name)
    all_customers = T.known_customer_ids(folder.customers)
    return refresh_child(target, source, all_customers, name)


def full_refresh_cleaned_layer(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the four incrementally kept tables from all rows and tell how each changed.

    Rebuilding removes rows of customers who have left the dimension and takes in rows that came late. The four tables
    change at once: until then, and if the rebuild fails, readers see the old ones.
    """
    tables = KeyedTables(spark, root or new_workspace(spark, "full-refresh"))
    for name in INCREMENTAL_CHILDREN:
        incremental_refresh(spark, tables_dir, name, tables.root)
    return rebuild_children(tables, typed_tables(TableFolder(spark, tables_dir)))


def rebuild_children(tables: KeyedTables, typed: dict, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Replace the incrementally kept tables by ones built from all typed rows; one row of differences per table."""
    before = {name: tables.read(name) for name in INCREMENTAL_CHILDREN}
    customers = T.known_customer_ids(typed["customers"])
    after = tables.replace({
        name: (clean(typed[source], customers, as_of), key) for name, (source, clean, key) in INCREMENTAL_CHILDREN.items()})
    changes = [compare_versions(before[name], after[name], key).select(F.lit(name).alias("table_name"), "*")
               for name, (_, _, key) in INCREMENTAL_CHILDREN.items()]
    return reduce(DataFrame.unionByName, changes)


def incremental_billing_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_refresh(spark, tables_dir, "billing_cleaned")


def incremental_location_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_refresh(spark, tables_dir, "location_cleaned")


def incremental_payments_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_refresh(spark, tables_dir, "payments_cleaned")


def incremental_services_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_refresh(spark, tables_dir, "services_cleaned")


def stale_orphans_after_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the four refreshed tables whose customer is no longer in the rebuilt dimension."""
    folder = TableFolder(spark, tables_dir)
    targets = {
        "incremental_billing_refresh": incremental_refresh(spark, tables_dir, "billing_cleaned"),
        "incremental_location_refresh": incremental_refresh(spark, tables_dir, "location_cleaned"),
        "incremental_payments_refresh": incremental_refresh(spark, tables_dir, "payments_cleaned"),
        "incremental_services_refresh": incremental_refresh(spark, tables_dir, "services_cleaned"),
    }
    return Q.stale_orphans(targets, T.known_customer_ids(folder.customers))


def write_cleaned_layer(typed: dict, dictionary: DataFrame, warehouse: Warehouse,
                        as_of: _dt.date = rules.DEFAULT_AS_OF) -> dict:
    """The cleaning job: rebuild the dimension, upsert four children, rebuild devices.

    The dimension is written first and its written copy feeds the children, so
    the customer set is computed once. Returns the tables read back.
    """
    customers = warehouse.replace("cleaned", "customers_cleaned", T.customers_cleaned(typed["customers"], dictionary, as_of))
    written = {"customers_cleaned": customers}
    for name, (source_name, _, _) in INCREMENTAL_CHILDREN.items():
        written[name] = refresh_child(warehouse.keyed("cleaned"), typed[source_name], customers, name, as_of)
    written["devices_cleaned"] = warehouse.replace(
        "cleaned", "devices_cleaned", T.devices_cleaned(typed["devices"], customers, dictionary)
    )
    return written


def cleaned_quality_report(tables: dict) -> DataFrame:
    return Q.quality_report(tables, Q.cleaned_layer_checks())


def build_cleaned_layer(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the cleaning job over a folder's typed tables, then its quality report; one row per table.

    The report is written as a table; the run fails if any check
    fails, but for customers that rows of earlier refreshes have outlived.
    """
    folder = TableFolder(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_root or new_workspace(spark, "cleaned"))
    written = write_cleaned_layer(typed_tables(folder), folder.variant_dictionaries, warehouse)
    report = warehouse.replace("quality", "quality_report_cleaned", cleaned_quality_report(written))
    Q.require_passed(report, refreshed=tuple(INCREMENTAL_CHILDREN))
    return table_counts(written)


def quality_report_cleaned(spark: SparkSession, tables_dir: str, report_root: str | None = None) -> DataFrame:
    """The cleaned layer's checks over the cleaned tables of a folder, written as a table.

    Fails after writing when any check fails.
    """
    # Each table is written once; every check of it then reads a few stored columns.
    warehouse = Warehouse(spark, new_workspace(spark, "checked"))
    computed = cleaned_from_folder(spark, tables_dir).by_name()
    tables = dict(zip(computed, run_concurrently(lambda name: warehouse.replace("cleaned", name, computed[name]), computed)))
    target = VersionedTable(spark, report_root or new_workspace(spark, "quality") + "/quality_report_cleaned")
    report = target.write(cleaned_quality_report(tables))
    Q.require_passed(report)
    return report


def quality_report_silver(spark: SparkSession, tables_dir: str, report_root: str | None = None) -> DataFrame:
    """The typed layer's declared checks, written as a table; failures are expected on versioned data."""
    tables = typed_tables(TableFolder(spark, tables_dir))
    target = VersionedTable(spark, report_root or new_workspace(spark, "quality") + "/quality_report_silver")
    return target.write(Q.quality_report(tables, Q.typed_layer_checks()))


def unique_combination_report(spark: SparkSession, tables_dir: str, report_root: str | None = None) -> DataFrame:
    """Repeated column combinations in the typed layer, written as a table; versioned rows are expected to repeat."""
    tables = typed_tables(TableFolder(spark, tables_dir))
    target = VersionedTable(spark, report_root or new_workspace(spark, "quality") + "/unique_combination_report")
    return target.write(Q.unique_combination_report(tables, Q.TYPED_COMBINATIONS))


def duplicate_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_customer_versions(TableFolder(spark, tables_dir).customers)


def orphan_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_tables(TableFolder(spark, tables_dir))
    children = {k: v for k, v in typed.items() if k != "customers"}
    return Q.orphan_child_rows(typed["customers"], children)


def unaccepted_service_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    services = TableFolder(spark, tables_dir).customer_services
    return Q.unaccepted_values(services, "service", rules.KNOWN_SERVICE_VALUES, distinct_of="customer_id")


def unaccepted_plan_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = TableFolder(spark, tables_dir).customers
    return Q.unaccepted_values(customers, "plan_type", rules.TYPED_ACCEPTED_PLAN_TYPES)


def unmapped_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings in the typed tables that the variant dictionary lacks, with the nearest standard."""
    folder = TableFolder(spark, tables_dir)
    return spellings.unmapped_spellings(folder.customers, folder.devices, folder.variant_dictionaries)


def customers_dropped_by_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = TableFolder(spark, tables_dir)
    return Q.customers_dropped_by_cleaning(folder.customers, T.known_customer_ids(folder.customers))
