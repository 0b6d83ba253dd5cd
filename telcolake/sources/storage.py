"""Table storage on Parquet: a shared workspace, versioned tables and append-only tables.

Parquet has no transactions, so a table that is replaced is written as a new
version folder and a one-row entry in the table's version log makes it current
only after the data write succeeded. Readers always take the latest logged
version, so a failed run leaves the current version untouched and can simply be
run again. Append-only tables (bronze, the digest ledger) log each finished append
in the same way.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

_VERSION_LOG_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from the session's ``spark.checkpoint.dir``. Without that setting it lies in
    the session's warehouse, which every executor reaches too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/telcolake-shared"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/telcolake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps read the files, so they neither repeat the work nor depend on an executor that may be lost.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or ``None`` when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


class VersionedTable:
    """A table replaced as a whole by writing a new version folder.

    Layout: ``<root>/data/v<NNNNNN>-<token>`` holds each version and
    ``<root>/versions`` logs the committed ones. Failed attempts leave an unlogged
    folder behind that no reader ever sees.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/versions"

    def _log(self) -> DataFrame | None:
        return try_read_parquet(self.spark, self.log_path)

    def current(self):
        """``(version, path)`` of the latest committed version, or ``None``."""
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max(F.struct("version", "path")).alias("v")).first()
        if row is None or row["v"] is None:
            return None
        return row["v"]["version"], row["v"]["path"]

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame | None:
        cur = self.current()
        if cur is None:
            return None
        return self.spark.read.parquet(cur[1])

    def earlier_versions(self) -> list:
        """Folders of versions that later ones replaced, oldest first; no reader needs them any more."""
        log, cur = self._log(), self.current()
        if cur is None:
            return []
        return [r["path"] for r in log.filter(F.col("path") != cur[1]).orderBy("version").collect()]

    def write(self, df: DataFrame, partition_by: tuple = ()) -> DataFrame:
        """Write ``df`` as the next version and return it read back from storage."""
        cur = self.current()
        version = 1 if cur is None else cur[0] + 1
        path = f"{self.root}/data/v{version:06d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, _dt.datetime.now(_dt.timezone.utc))], _VERSION_LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(path)


class AppendTable:
    """An append-only Parquet table, optionally partitioned.

    Layout: ``<root>/data/load=<token>`` holds the rows of one append and ``<root>/commits`` names
    the finished ones. Readers see an append as a whole or not at all, and one that broke off is
    simply done again.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.log_path = f"{self.root}/commits"
        self.partition_by = tuple(partition_by)

    def read(self) -> DataFrame | None:
        commits = try_read_parquet(self.spark, self.log_path)
        if commits is None:
            return None
        return self.spark.read.parquet(self.data_path).join(commits, "load", "left_semi").drop("load")

    def append(self, df: DataFrame) -> int:
        """Add the rows of ``df`` and return their number."""
        load = f"l{uuid.uuid4().hex}"
        path = f"{self.data_path}/load={load}"
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        written = try_read_parquet(self.spark, path)
        rows = 0 if written is None else written.count()
        if rows:
            self.spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(self.log_path)
        return rows


class Warehouse:
    """Named versioned tables under one root folder, one sub-folder per layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{layer}/{name}")

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        return self.table(layer, name).write(df)

    def keyed(self, layer: str) -> "KeyedTables":
        """The layer's tables that are kept by upserts."""
        from telcolake.sources.keyed import KeyedTables

        return KeyedTables(self.spark, f"{self.root}/{layer}/keyed")

    def read(self, layer: str, name: str) -> DataFrame | None:
        found = self.table(layer, name).read()
        return self.keyed(layer).read(name) if found is None else found
