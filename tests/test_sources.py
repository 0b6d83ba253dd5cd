"""Landing-folder sources on files written by the test (contents made up)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from records import record
from telcolake.sources.dictionaries import (
    LookupSpec, SeedConflictError, apply_lookups, load_mapping_seed, require_consistent,
)
from telcolake.sources.json_files import landed_file_digests, scan_json_array_files, scan_json_lines, skip_loaded_files
from telcolake.sources.storage import AppendTable, VersionedTable


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_array_files_and_bad_files(spark, scratch):
    folder = _local(scratch) + "/landing"
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as f:
        json.dump([record(), record(customer_id=2)], f)
    with open(f"{folder}/b.json", "w") as f:
        f.write('[{"customer_id": 1, "customer_id": 2}]')
    rows = sorted(scan_json_array_files(spark, folder).collect(), key=lambda r: (r[0], r[1] if r[1] is not None else -1))
    assert [(os.path.basename(r[0]), r[1]) for r in rows] == [("a.json", 0), ("a.json", 1), ("b.json", None)]
    assert json.loads(rows[1]["raw"])["customer_id"] == 2


def test_json_lines_positions(spark, scratch):
    folder = _local(scratch) + "/lines"
    os.makedirs(folder)
    with open(f"{folder}/c.jsonl", "w") as f:
        for i in range(5):
            f.write(json.dumps(record(customer_id=i)) + "\n")
            if i == 2:
                f.write("\n")
    rows = scan_json_lines(spark, folder).collect()
    found = sorted((r["record_pos"], json.loads(r["raw"])["customer_id"] if r["raw"] else None) for r in rows)
    assert found == [(0, 0), (1, 1), (2, 2), (3, None), (4, 3), (5, 4)]  # the blank line stays, to be rejected


def test_digests_skip_recorded_files(spark, scratch):
    folder = _local(scratch) + "/digests"
    os.makedirs(folder)
    for name, body in (("x.json", "[1]"), ("y.json", "[2]")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(body)
    files = landed_file_digests(spark, folder)
    digests = {os.path.basename(r[0]): r[1] for r in files.collect()}
    assert len(digests["x.json"]) == 32
    ledger = files.filter(files.source_file_name.endswith("x.json")).selectExpr(
        "source_file_name", "content_md5", "landed_at AS recorded_at")
    left = [os.path.basename(r[0]) for r in skip_loaded_files(files, ledger).collect()]
    assert left == ["y.json"]


def test_seed_csv_and_conflicts(spark, scratch):
    folder = _local(scratch) + "/seed"
    os.makedirs(folder)
    with open(f"{folder}/seed.csv", "w") as f:
        f.write("domain,raw,standard\ncountry,cl,Chile\ncountry,cl,Chile\nstatus,ACTIVE,active\n")
    seed = load_mapping_seed(spark, f"{folder}/seed.csv")
    require_consistent(seed)
    bad = seed.unionByName(spark.createDataFrame([("country", "cl", "Colombia")], seed.schema))
    try:
        require_consistent(bad)
    except SeedConflictError as err:
        assert "country:'cl'" in str(err)
    else:
        raise AssertionError("conflict not reported")


def test_versioned_table_keeps_last_committed_version(spark, scratch):
    t = VersionedTable(spark, scratch + "/vt")
    assert t.read() is None
    t.write(spark.range(3))
    t.write(spark.range(5))
    assert t.read().count() == 5 and t.current()[0] == 2


def test_lookups_match_exactly_and_refuse_conflicts(spark):
    d = spark.createDataFrame([("city", "lima", "Lima"), ("city", "lima", "Lima"), ("city", "cali", "Cali"), ("brand", "aple", "Apple")],
                              "domain string, variant string, standard string")
    df = spark.createDataFrame([("lima", "aple"), ("quito", None), (None, "aple")], "c string, b string")
    specs = [LookupSpec("c_std", "city", F.col("c")), LookupSpec("b_std", "brand", F.col("b"))]
    found = [(r["c"], r["c_std"], r["b_std"]) for r in apply_lookups(df, d, specs).collect()]
    assert sorted(found, key=str) == sorted([("lima", "Lima", "Apple"), ("quito", None, None), (None, None, "Apple")], key=str)
    conflicting = d.unionByName(spark.createDataFrame([("city", "lima", "Cali")], d.schema))
    with pytest.raises(Exception, match="this city to several standards: lima"):
        apply_lookups(df, conflicting, specs).collect()


def test_an_append_that_broke_off_is_not_read(spark, scratch):
    t = AppendTable(spark, scratch + "/appended", partition_by=("day",))
    rows = lambda n: spark.range(n).selectExpr("id", "DATE'2024-01-01' AS day")
    assert t.read() is None and t.append(rows(0)) == 0 and t.read() is None
    assert t.append(rows(3)) == 3
    rows(5).write.partitionBy("day").parquet(t.data_path + "/load=lbroken")  # written, but never logged
    assert t.read().count() == 3
    assert t.append(rows(2)) == 2 and t.read().count() == 5
