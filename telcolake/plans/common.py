"""Shared inputs of the jobs: the cleaned tables computed from a folder of typed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.operators import cleaned as T
from telcolake.operators.relational import spread_thin_input
from telcolake.operators.validation import validate_records
from telcolake.sources.tables import TableFolder


class CleanedTables:
    """The cleaned customer dimension and its five children, each built when first used."""

    def __init__(self, typed: dict | None = None, dictionary=None, as_of: _dt.date = rules.DEFAULT_AS_OF,
                 **tables: DataFrame):
        self._typed = typed
        self._dictionary = dictionary
        self._as_of = as_of
        self._tables = dict(tables)

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            t, c = self._typed, None
            if name != "customers":
                c = self.known_ids
            builders = {
                "customers": lambda: T.customers_cleaned(t["customers"], self._dictionary, self._as_of),
                "billing": lambda: T.billing_cleaned(t["customer_billing"], c, self._as_of),
                "location": lambda: T.location_cleaned(t["customer_location"], c),
                "payments": lambda: T.payments_cleaned(t["customer_payments"], c, self._as_of),
                "services": lambda: T.services_cleaned(t["customer_services"], c),
                "devices": lambda: T.devices_cleaned(t["devices"], c, self._dictionary),
            }
            self._tables[name] = builders[name]()
        return self._tables[name]

    @property
    def known_ids(self) -> DataFrame:
        """Ids of the dimension; read from the dimension itself when it was given, else derived narrowly."""
        if "customers" in self._tables or self._typed is None:
            return self.customers.select("customer_id")
        if "known_ids" not in self._tables:
            self._tables["known_ids"] = T.known_customer_ids(self._typed["customers"])
        return self._tables["known_ids"]

    customers = property(lambda self: self._get("customers"))
    billing = property(lambda self: self._get("billing"))
    location = property(lambda self: self._get("location"))
    payments = property(lambda self: self._get("payments"))
    services = property(lambda self: self._get("services"))
    devices = property(lambda self: self._get("devices"))

    def by_name(self) -> dict:
        return {
            "customers_cleaned": self.customers,
            "billing_cleaned": self.billing,
            "location_cleaned": self.location,
            "payments_cleaned": self.payments,
            "services_cleaned": self.services,
            "devices_cleaned": self.devices,
        }

    def mart_inputs(self) -> "_MartInputs":
        return _MartInputs(self)


class _MartInputs:
    """Mapping view of the mart inputs that builds a table only when a mart asks for it."""

    _NAMES = ("customers", "billing", "devices", "services", "payments")

    def __init__(self, tables: CleanedTables):
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._NAMES:
            raise KeyError(name)
        return getattr(self._tables, name)


def clean_typed_tables(
    typed: dict, dictionary, as_of: _dt.date = rules.DEFAULT_AS_OF
) -> CleanedTables:
    """The cleaned tables of typed tables keyed by their names, built lazily."""
    return CleanedTables(typed, dictionary, as_of)


def run_concurrently(fn, items, concurrency: int = 4) -> list:
    """``[fn(item) for item in items]`` with up to ``concurrency`` Spark jobs submitted at once.

    For independent table writes and counts: the scheduler shares the executors
    between the jobs, so small jobs stop waiting for each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(items) or 1))) as pool:
        return list(pool.map(fn, items))


def typed_tables(folder: TableFolder) -> dict:
    return {
        name: folder.read(name)
        for name in ("customers", "customer_billing", "customer_location", "customer_payments",
                     "customer_services", "devices")
    }


def cleaned_from_folder(spark: SparkSession, tables_dir: str, as_of: _dt.date = rules.DEFAULT_AS_OF) -> CleanedTables:
    """The cleaned tables of a folder's typed tables and variant dictionary."""
    folder = TableFolder(spark, tables_dir)
    return clean_typed_tables(typed_tables(folder), folder.variant_dictionaries, as_of)


def validated_records(spark: SparkSession, tables_dir: str, parsed_col: str | None = None) -> DataFrame:
    """The folder's landed JSON records with ``record_validated`` and ``validation_error``."""
    records = spread_thin_input(TableFolder(spark, tables_dir).customer_json)
    return validate_records(records, parsed_col=parsed_col)


def with_delivery_metadata(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Records with their delivery's landing time (as ``ingestion_timestamp``) and file name."""
    meta = deliveries.select(
        "delivery_id", F.col("landed_at").alias("ingestion_timestamp"), "landed_at", "source_file_name",
        "source_system",
    )
    return records.join(meta, "delivery_id", "inner")
