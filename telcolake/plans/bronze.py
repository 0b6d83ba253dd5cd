"""Bronze jobs: validate landed records, decide which deliveries load, and append them.

Every job takes the Spark session and a folder of input tables. Jobs that write
take a fresh workspace under the session's shared folder unless a location is
passed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.operators import ingest as I
from telcolake.operators import silver as S
from telcolake.operators import validation as V
from telcolake.operators.reconciliation import reconcile_deliveries, record_outcomes
from telcolake.operators.relational import spread_thin_input
from telcolake.plans.common import validated_records
from telcolake.sources import dictionaries as Dct
from telcolake.sources.json_arrays import NotAnArrayError, split_json_array_file
from telcolake.sources.storage import AppendTable, VersionedTable, new_workspace
from telcolake.sources.tables import TableFolder

BRONZE_COLUMNS = (
    "delivery_id", "record_pos", "raw", "record_validated", "validation_error", "record_hash",
    "load_status", "source_file_name", "source_system", "ingestion_timestamp",
)


def validate_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every landed JSON record against the customer record contract."""
    return validated_records(spark, tables_dir).select(
        "delivery_id", "record_pos", "record_validated", "validation_error"
    )


def rejected_records(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Write the records that fail the contract to a quarantine table, with the reason, and return it."""
    rejected = validated_records(spark, tables_dir).filter(~F.col("record_validated")).select(
        "delivery_id", "record_pos", "raw", "validation_error"
    )
    root = quarantine_root or new_workspace(spark, "quarantine") + "/rejected_records"
    return VersionedTable(spark, root).write(rejected)


def delivery_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and total record counts per landed delivery that has records."""
    folder = TableFolder(spark, tables_dir)
    counts = V.validation_summary(validated_records(spark, tables_dir))
    return counts.join(folder.landed_files.select("delivery_id", "source_file_name"), "delivery_id", "inner").select(
        "delivery_id", "source_file_name", "valid_count", "invalid_count", "total_count"
    )


def landed_record_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A key-order independent content hash per landed record, with the number of copies."""
    hashed = V.hash_records(spread_thin_input(TableFolder(spark, tables_dir).customer_json)).select(
        "delivery_id", "record_pos", "record_hash"
    )
    return V.count_copies(hashed).select("delivery_id", "record_pos", "record_hash", "copies")


def landed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and value types that the landed records carry, and when they were first and last seen."""
    folder = TableFolder(spark, tables_dir)
    return V.field_profile(spread_thin_input(folder.customer_json), folder.landed_files)


def landed_record_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every landed record of each delivery: rejected, untyped, superseded, dropped or current.

    Records are parsed once; the few columns that decide their fate are written and then read for both counts.
    """
    folder = TableFolder(spark, tables_dir)
    records = spread_thin_input(folder.customer_json).join(
        folder.landed_files.select("delivery_id", "source_file_name", "landed_at"), "delivery_id")
    outcomes = new_workspace(spark, "reconciliation") + "/outcomes"
    record_outcomes(V.validate_records(records, parsed_col=S.RECORD), S.RECORD).write.parquet(outcomes)
    return reconcile_deliveries(folder.landed_files, spark.read.parquet(outcomes))


def gate_batches_on_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of deliveries that hold at least one valid record."""
    gated = V.gate_batch_on_valid(validated_records(spark, tables_dir))
    return gated.select("delivery_id", "record_pos", "record_validated")


def changed_landed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose content differs from the digest in force for their file name."""
    folder = TableFolder(spark, tables_dir)
    return I.changed_deliveries(folder.landed_files, folder.load_ledger)


def parse_landed_registration_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registration date of every landed object that has one as a string, parsed by shape."""
    return S.registration_dates(TableFolder(spark, tables_dir).customer_json)


def checked_mapping_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed dictionary's distinct spellings; fails when one maps to several standards."""
    mapping = TableFolder(spark, tables_dir).mapping_dictionaries
    Dct.require_consistent(mapping)
    return Dct.mapping_seed_check(mapping)


class Ledger:
    """What loads have recorded: digests by file name, with an optional read-only history, and deliveries seen."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.table = AppendTable(spark, root)
        self.history = history.select("source_file_name", "content_md5", "recorded_at") if history is not None else None

    def current(self) -> DataFrame | None:
        own = self.table.read()
        if own is None:
            return self.history
        own = own.filter("delivery_id IS NULL").drop("delivery_id")
        if self.history is None:
            return own
        return self.history.unionByName(own)

    def unseen(self, deliveries: DataFrame) -> DataFrame:
        """Deliveries that no finished load has looked at, whether it loaded or skipped them."""
        seen = self.table.read()
        return deliveries if seen is None else deliveries.join(
            seen.select("delivery_id").dropna().distinct(), "delivery_id", "left_anti")

    def record(self, rows: DataFrame, deliveries: DataFrame) -> None:
        """Add digests and the deliveries they came from, in one append, so a failed load records neither."""
        digests = rows.select("source_file_name", "content_md5", "recorded_at", F.lit(None).cast("long").alias("delivery_id"))
        self.table.append(digests.unionByName(deliveries.select("delivery_id"), allowMissingColumns=True))


def ingest_deliveries(
    deliveries: DataFrame,
    records: DataFrame,
    ledger: Ledger,
    bronze: AppendTable,
    load_time: _dt.datetime | None = None,
    run_id: str | None = None,
) -> int:
    """Load changed deliveries into bronze; return the number of rows appended.

    Deliveries are taken in landing order. Unchanged deliveries load nothing; a
    changed delivery without a valid record loads nothing; otherwise all its
    records load, valid and rejected, with audit columns. Deliveries already in
    bronze are skipped, so re-running after a failure never duplicates rows. The
    ledger learns the digests in force only after the bronze write. Deliveries that
    an earlier load has seen are left out first: a later digest of the same file
    name must not make an old delivery look changed.
    """
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc)
    run_id = run_id or uuid.uuid4().hex
    records = spread_thin_input(records)
    deliveries = ledger.unseen(deliveries)
    marked = I.mark_changed_deliveries(deliveries, ledger.current())
    changed = marked.filter("changed").select("delivery_id", "source_file_name", "source_system", "landed_at")
    todo = records.join(changed, "delivery_id", "left_semi")
    existing = bronze.read()
    if existing is not None:
        todo = todo.join(existing.select("delivery_id").distinct(), "delivery_id", "left_anti")
    # Validation is the costly step: its result is written once, for the gate and for the load.
    staging = new_workspace(records.sparkSession, "validated-records")
    V.validate_records(todo).write.parquet(staging)
    gated = V.gate_batch_on_valid(records.sparkSession.read.parquet(staging))
    rows = V.add_audit_metadata(gated.join(changed, "delivery_id", "inner"), run_id, load_time)
    appended = bronze.append(rows.select(*BRONZE_COLUMNS, "landed_at", "uuid", "pipeline_run_id", "ingest_date"))
    ledger.record(I.digests_after(deliveries, load_time), deliveries)
    return appended


def bronze_table(spark: SparkSession, root: str) -> AppendTable:
    return AppendTable(spark, root, partition_by=("ingest_date",))


def ingest_customer_files(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                          load_time: _dt.datetime | None = None) -> DataFrame:
    """The daily bronze load of a folder's landed files, returned as the bronze table's rows.

    The ledger starts from the folder's recorded digests; bronze and the new
    ledger rows live in ``workspace`` (a fresh one by default).
    """
    folder = TableFolder(spark, tables_dir)
    workspace = workspace or new_workspace(spark, "ingest")
    ledger = Ledger(spark, f"{workspace}/load_ledger", history=folder.load_ledger)
    bronze = bronze_table(spark, f"{workspace}/bronze/customers_raw_json")
    ingest_deliveries(folder.landed_files, folder.customer_json, ledger, bronze, load_time)
    loaded = bronze.read()
    if loaded is None:
        return spark.createDataFrame([], _bronze_schema(spark))
    return loaded.select(*BRONZE_COLUMNS)


def _bronze_schema(spark: SparkSession):
    return (
        "delivery_id bigint, record_pos int, raw string, record_validated boolean, validation_error string, "
        "record_hash string, load_status string, source_file_name string, source_system string, "
        "ingestion_timestamp timestamp"
    )


def landed_deliveries(files: DataFrame, source_system: str = "S3") -> DataFrame:
    """Deliveries of landing files: one per file, content and landing time, with an id from all three."""
    return files.select(
        F.xxhash64("source_file_name", "content_md5", "landed_at").alias("delivery_id"),
        "source_file_name", "content_md5", "landed_at", F.lit(source_system).alias("source_system"),
    )


def ingest_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    ledger: Ledger,
    bronze: AppendTable,
    file_format: str = "array",
    source_system: str = "S3",
    load_time: _dt.datetime | None = None,
) -> int:
    """The daily load straight from a landing folder of JSON array (or JSON Lines) files.

    Digests come from the file contents, so a file rewritten in place is seen as
    changed; records are read with their positions and loaded by
    ``ingest_deliveries``. Returns the number of rows appended.
    """
    from telcolake.sources.json_files import landed_file_digests, scan_json_array_files, scan_json_lines

    deliveries = landed_deliveries(landed_file_digests(spark, landing_dir), source_system)
    scan = scan_json_array_files if file_format == "array" else scan_json_lines
    records = scan(spark, landing_dir).join(
        deliveries.select("delivery_id", "source_file_name"), "source_file_name", "inner"
    ).select("delivery_id", "record_pos", "raw")
    return ingest_deliveries(deliveries, records, ledger, bronze, load_time)


def load_json_array_file(spark: SparkSession, path: str, bronze: AppendTable, source_system: str = "S3",
                         load_time: _dt.datetime | None = None) -> int:
    """Load one JSON array file, larger than any worker's memory if need be; return the number of rows appended.

    All elements load, valid and rejected, unless none is valid. A file that is not one whole JSON array raises
    ``NotAnArrayError`` and loads nothing. Positions are long here, so give such files a bronze table of their own.
    """
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc)
    workspace = new_workspace(spark, "array-file")
    V.validate_records(split_json_array_file(spark, path, f"{workspace}/pieces")).write.parquet(f"{workspace}/validated")
    validated = spark.read.parquet(f"{workspace}/validated")
    # Validation refuses objects that repeat a key, which are JSON values all the same; only refused texts are read again.
    refused = validated.filter(F.col("raw").isNull() | ~F.is_valid_utf8("raw") | (F.col("validation_error") == "record:json"))
    if not refused.filter(V.record_hash(F.col("raw")).isNull() | ~F.is_valid_utf8("raw")).isEmpty():
        raise NotAnArrayError(f"{path} is not one whole JSON array")
    if validated.filter("record_validated").isEmpty():
        return 0
    delivery = {"delivery_id": F.xxhash64(F.lit(path), F.lit(load_time)), "source_file_name": F.lit(path)}
    rows = V.add_audit_metadata(validated.withColumns(delivery), uuid.uuid4().hex, load_time, F.lit(source_system))
    return bronze.append(rows)
