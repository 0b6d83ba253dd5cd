"""Tables split into parts by a hash of their key, so that an upsert writes only the parts it touches.

One log lists the files of every part of every table. A commit is one entry in it, however many tables and parts it
covers: readers see all of it or none, and a job that breaks off leaves the tables as they were.

Layout: ``<root>/data/<token>/<table>/part=<n>`` holds what one commit wrote, ``<root>/commits`` is the log.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telcolake.operators.incremental import upsert_by_key
from telcolake.sources.storage import try_read_parquet

_LOG = "commit long, table string, key string, parts int, part int, path string, schema string"
# Enough for small tables. A part should hold some hundred MB, so give large tables thousands.
PARTS = 16


class KeyedTables:
    """A group of tables with one key column each. The number of parts is fixed when a table is first written."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts

    def _current(self) -> dict:
        """The latest log row of each part, by table; their number is bounded by tables and parts."""
        log = try_read_parquet(self.spark, f"{self.root}/commits")
        if log is None:
            return {}
        rest = [F.col(c) for c in log.columns if c not in ("table", "part")]
        found: dict = {}
        for row in log.groupBy("table", "part").agg(F.max(F.struct(*rest)).alias("last")).select("table", "part", "last.*").collect():
            found.setdefault(row["table"], {})[row["part"]] = row
        return found

    def _files(self, rows) -> DataFrame:
        """The rows of some parts of one table."""
        rows = list(rows)
        schema = StructType.fromJson(json.loads(rows[0]["schema"]))
        paths = sorted(r["path"] for r in rows if r["path"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame | None:
        """The table as last committed, or None if it was never written."""
        parts = self._current().get(table)
        return None if parts is None else self._files(parts.values())

    def _written(self, token: str, table: str, df: DataFrame, key: str, parts: int) -> dict:
        """Write ``df`` by part; the path of each part that has rows."""
        folder = f"{self.root}/data/{token}/{table}"
        placed = df.withColumn("part", _part_of(key, parts))
        placed.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(folder)
        written = try_read_parquet(self.spark, folder)
        # Only folder names are read for this, and there are no more of them than parts.
        return {} if written is None else {int(r[0]): f"{folder}/part={r[0]}" for r in written.select("part").distinct().collect()}

    def _commit(self, rows: list) -> None:
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def _next(self, current: dict) -> int:
        return 1 + max((r["commit"] for parts in current.values() for r in parts.values()), default=0)

    def replace(self, tables: dict) -> dict:
        """Replace tables, given as ``{name: (rows, key)}``, all at once; return them read back."""
        current, token, rows = self._current(), uuid.uuid4().hex, []
        for name, (df, key) in tables.items():
            parts = next(iter(current[name].values()))["parts"] if name in current else self.parts
            paths = self._written(token, name, df, key, parts)
            rows += [(self._next(current), name, key, parts, p, paths.get(p), df.schema.json()) for p in range(parts)]
        self._commit(rows)
        return {name: self.read(name) for name in tables}

    def upsert(self, name: str, delta: DataFrame, key: str) -> DataFrame:
        """Replace the table's rows whose key occurs in ``delta``, add the rest of it, and leave other parts alone."""
        current = self._current()
        if name not in current:
            return self.replace({name: (delta, key)})[name]
        rows = current[name]
        parts = next(iter(rows.values()))["parts"]
        token = uuid.uuid4().hex
        # The delta is written first: it is read twice, and its parts are then known.
        paths = self._written(token, f"{name}-delta", delta, key, parts)
        if not paths:
            return self._files(rows.values())
        kept = self._files(rows[p] for p in paths)
        new = self.spark.read.schema(delta.schema).parquet(*paths.values())
        merged_paths = self._written(token, name, upsert_by_key(kept, new, key), key, parts)
        self._commit([(self._next(current), name, key, parts, p, merged_paths.get(p), kept.schema.json()) for p in paths])
        return self.read(name)


def _part_of(key: str, parts: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")
