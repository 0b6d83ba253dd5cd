"""Erasing customers from landed records and every later layer, as privacy law gives them the right to."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.functions.json_values import names_customer
from telcolake.plans.cleaned import INCREMENTAL_CHILDREN
from telcolake.plans.common import clean_typed_tables, run_concurrently
from telcolake.plans.gold import read_cleaned, write_gold_layer
from telcolake.sources.storage import Warehouse, new_workspace
from telcolake.sources.tables import TYPED_TABLES, TableFolder

SOURCE_TABLES = ("customer_json", *TYPED_TABLES, "status_observations")


def erase_rows(warehouse: Warehouse, name: str, customer_ids: list) -> tuple:
    """Replace source table ``name`` by the rows of all other customers; return its line of the report.

    Counts are taken while the table is written, so it is read once. ``unattributable`` counts landed texts that are not
    one JSON object: they stay, and someone has to look at them.
    """
    table = warehouse.read("source", name)
    theirs = names_customer(customer_ids)(F.col("raw")) if name == "customer_json" else F.coalesce(
        F.col("customer_id").isin(customer_ids), F.lit(False))
    seen = Observation()
    marked = table.withColumn("_theirs", theirs).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if("_theirs").alias("erased"),
        F.count_if(F.col("_theirs").isNull()).alias("unattributable"))
    warehouse.replace("source", name, marked.filter(~F.coalesce("_theirs", F.lit(False))).drop("_theirs"))
    found = seen.get
    return name, found["rows"], found["erased"], found["rows"] - found["erased"], found["unattributable"]


def erase_customers(warehouse: Warehouse, customer_ids: list, dictionary: DataFrame,
                    as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Erase customers from the warehouse's source tables, then rebuild its cleaned tables and marts without them.

    Returns ``table_name, rows_before, erased, rows_after, unattributable``. Each table is replaced as a whole, so a run
    that broke off is simply run again: it erases what is left and rebuilds the rest. Readers no longer see the rows, but
    earlier versions keep them until storage drops those; ``VersionedTable.earlier_versions`` lists them.
    """
    report = run_concurrently(lambda name: erase_rows(warehouse, name, customer_ids), SOURCE_TABLES)
    cleaned = clean_typed_tables({n: warehouse.read("source", n) for n in TYPED_TABLES}, dictionary, as_of).by_name()
    children = {name: (cleaned.pop(name), key) for name, (_, _, key) in INCREMENTAL_CHILDREN.items()}
    run_concurrently(lambda name: warehouse.replace("cleaned", name, cleaned[name]), cleaned)
    warehouse.keyed("cleaned").replace(children)
    write_gold_layer(read_cleaned(warehouse), warehouse)
    return warehouse.spark.createDataFrame(
        report, "table_name string, rows_before long, erased long, rows_after long, unattributable long")


def customer_erasure(spark: SparkSession, tables_dir: str, customer_ids: tuple = (1000,), root: str | None = None) -> DataFrame:
    """Erase customers from copies of a folder's tables and report what went; the folder itself stays as it is."""
    folder = TableFolder(spark, tables_dir)
    warehouse = Warehouse(spark, root or new_workspace(spark, "erasure"))
    missing = [n for n in SOURCE_TABLES if warehouse.read("source", n) is None]
    run_concurrently(lambda name: warehouse.replace("source", name, folder.read(name)), missing)
    return erase_customers(warehouse, list(customer_ids), folder.variant_dictionaries)
