"""Bronze loads: skip rules, gating, idempotent reruns and the streaming load (records made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from records import LANDED_SCHEMA, landed_rows, record
from telcolake.operators.ingest import changed_deliveries
from telcolake.plans.bronze import Ledger, bronze_table, ingest_customer_files, ingest_deliveries
from telcolake.sources.storage import VersionedTable
from telcolake.streaming.ingest import start_bronze_stream, start_validation_counts_stream

DELIVERY_SCHEMA = "delivery_id bigint, source_file_name string, content_md5 string, landed_at timestamp, source_system string"
LEDGER_SCHEMA = "source_file_name string, content_md5 string, recorded_at timestamp"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _deliveries(spark, rows):
    return spark.createDataFrame(
        [(d, name, md5, T0 + dt.timedelta(hours=h), "S3") for d, name, md5, h in rows], DELIVERY_SCHEMA
    )


def test_three_scenarios(spark, scratch):
    deliveries = _deliveries(spark, [(1, "mixed.json", "m1", 1), (2, "same.json", "s1", 2), (3, "bad.json", "b1", 3)])
    records = spark.createDataFrame(
        landed_rows(record(), record(customer_id=...), delivery_id=1)
        + landed_rows(record(), delivery_id=2)
        + landed_rows('{"foo": "bar"}', delivery_id=3),
        LANDED_SCHEMA,
    )
    history = spark.createDataFrame([("same.json", "s1", T0)], LEDGER_SCHEMA)
    ledger = Ledger(spark, scratch + "/ledger", history=history)
    bronze = bronze_table(spark, scratch + "/bronze")
    assert ingest_deliveries(deliveries, records, ledger, bronze, load_time=T0) == 2
    rows = sorted(bronze.read().collect(), key=lambda r: r["record_pos"])
    assert [(r["delivery_id"], r["load_status"]) for r in rows] == [(1, "loaded"), (1, "failed")]
    assert rows[0]["source_system"] == "S3" and rows[0]["record_hash"] and rows[1]["validation_error"]
    # Reloading the same input adds nothing.
    assert ingest_deliveries(deliveries, records, ledger, bronze, load_time=T0 + dt.timedelta(days=1)) == 0
    assert bronze.read().count() == 2


def test_a_rerun_does_not_load_what_was_skipped(spark, scratch):
    deliveries = _deliveries(spark, [(1, "f.json", "A", 1), (2, "f.json", "B", 2)])
    records = spark.createDataFrame(
        landed_rows(record(), delivery_id=1) + landed_rows(record(age=33), delivery_id=2), LANDED_SCHEMA)
    ledger = Ledger(spark, scratch + "/rerun_ledger", history=spark.createDataFrame([("f.json", "A", T0)], LEDGER_SCHEMA))
    bronze = bronze_table(spark, scratch + "/rerun_bronze")
    runs = [ingest_deliveries(deliveries, records, ledger, bronze, load_time=T0 + dt.timedelta(days=d)) for d in (1, 2, 3)]
    assert runs == [1, 0, 0]
    assert [r["delivery_id"] for r in bronze.read().collect()] == [2]


def test_changed_deliveries_follow_landing_order(spark):
    deliveries = _deliveries(spark, [(1, "f", "A", 1), (2, "f", "A", 2), (3, "f", "B", 3), (4, "F", "B", 0),
                                     (5, "g", "C", 5)])
    ledger = spark.createDataFrame([("f", "Z", T0), ("f", "A", T0 + dt.timedelta(minutes=1)), ("g", "C", T0)],
                                   LEDGER_SCHEMA)
    got = {r["delivery_id"]: r["previous_md5"] for r in changed_deliveries(deliveries, ledger).collect()}
    assert got == {3: "A", 4: None}


def test_folder_load_is_idempotent(spark, sf0001, scratch):
    first = ingest_customer_files(spark, sf0001, workspace=scratch)
    again = ingest_customer_files(spark, sf0001, workspace=scratch)
    assert first.count() == again.count() > 0
    assert again.groupBy("delivery_id", "record_pos").count().filter("count > 1").count() == 0


def _land(records, ids, landing, start):
    for i, d in enumerate(ids):
        records.filter(F.col("delivery_id") == d).coalesce(1).write.parquet(f"{landing}/{start + i:06d}-{d}")


def test_stream_matches_batch_load_across_restarts(spark, sf0001, scratch):
    from telcolake.sources.tables import TableFolder

    folder = TableFolder(spark, sf0001)
    ids = [r[0] for r in folder.landed_files.orderBy("landed_at", "delivery_id").select("delivery_id").collect()]
    records = folder.customer_json.select("delivery_id", "record_pos", "raw")
    ledger = Ledger(spark, scratch + "/s_ledger", history=folder.load_ledger)
    bronze = bronze_table(spark, scratch + "/s_bronze")
    counts = VersionedTable(spark, scratch + "/s_counts")
    landing = scratch + "/landing"
    for start, part in ((0, ids[:1]), (1, ids[1:])):
        _land(records, part, landing, start)
        start_bronze_stream(spark, landing, folder.landed_files, ledger, bronze, scratch + "/ckpt").awaitTermination()
        start_validation_counts_stream(spark, landing, folder.landed_files, counts, scratch + "/ckpt2").awaitTermination()
    streamed = bronze.read().select("delivery_id", "record_pos", "raw", "load_status").collect()
    batch = ingest_customer_files(spark, sf0001, workspace=scratch + "/batch").select(
        "delivery_id", "record_pos", "raw", "load_status").collect()
    assert sorted(streamed) == sorted(batch)
    totals = {r["source_file_name"]: r for r in counts.read().collect()}
    assert sum(r["valid_count"] + r["invalid_count"] for r in totals.values()) == records.count()


def test_landing_folder_load_sees_rewritten_files(spark, scratch):
    import json
    import os
    import time

    from telcolake.plans.bronze import ingest_landing_folder

    landing = (scratch[len("file:"):] if scratch.startswith("file:") else scratch) + "/landing_files"
    os.makedirs(landing)
    with open(f"{landing}/a b.json", "w") as f:
        json.dump([record(), record(customer_id=2)], f)
    with open(f"{landing}/b.json", "w") as f:
        f.write('[{"foo": "bar"}]')
    ledger = Ledger(spark, scratch + "/lf_ledger")
    bronze = bronze_table(spark, scratch + "/lf_bronze")
    assert ingest_landing_folder(spark, landing, ledger, bronze, load_time=T0) == 2
    assert ingest_landing_folder(spark, landing, ledger, bronze, load_time=T0 + dt.timedelta(hours=1)) == 0
    time.sleep(1)
    with open(f"{landing}/a b.json", "w") as f:
        json.dump([record(customer_id=3)], f)
    assert ingest_landing_folder(spark, landing, ledger, bronze, load_time=T0 + dt.timedelta(hours=2)) == 1
    rows = bronze.read().collect()
    assert sorted(json.loads(r["raw"])["customer_id"] for r in rows) == [2, 3, 4711]
    assert all(r["load_status"] == "loaded" for r in rows)
