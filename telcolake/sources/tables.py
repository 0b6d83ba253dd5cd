"""Reading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables of the pipeline, by layer.
LANDING_TABLES = ("landed_files", "customer_json", "load_ledger")
DICTIONARY_TABLES = ("mapping_dictionaries", "variant_dictionaries")
TYPED_TABLES = (
    "customers",
    "customer_billing",
    "customer_location",
    "devices",
    "customer_payments",
    "customer_services",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder; projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class TableFolder:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
