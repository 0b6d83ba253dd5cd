"""Erasing customers from landed records, typed tables, cleaned tables and marts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compare import diff
from telcolake.functions.json_values import names_customer
from telcolake.operators.gold import MARTS
from telcolake.plans.erasure import SOURCE_TABLES, customer_erasure
from telcolake.sources.storage import Warehouse
from telcolake.sources.tables import read_table

TEXTS = {
    '{"customer_id": 1000}': True, '{"a": {"customer_id": 1}, "customer_id": 1000.0}': True, '{"customer_id": 1e3}': True,
    '{"customer_id": "1000"}': True, '{"customer\\u005fid": "\\u0031000"}': True, '{"customer_id": 1, "customer_id": 1000}': True,
    '{"customer_id": 1000, "customer_id": 1}': False, '{"customer_id": -1000}': False, '{"customer_id": "1000.0"}': False,
    '{"customer_id": [1000]}': False, '{"a": {"customer_id": 1000}}': False, '{"customer_id": null}': False, "{}": False,
    '{"customer_id": " 1000"}': False, '{"customer_id": "1e3"}': False, '[{"customer_id": 1000}]': None, '{"customer_id": 1000': None, "1000": None, "": None,
}


def test_ids_are_found_however_they_are_written(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "raw string")
    assert {r[0]: r[1] for r in rows.select("raw", names_customer([7, 1000])(F.col("raw"))).collect()} == {**TEXTS, None: None}


def _mentions(raw: str) -> bool:
    try:
        value = json.loads(raw)
    except ValueError:
        return False
    found = value.get("customer_id") if isinstance(value, dict) else None
    return not isinstance(found, bool) and found in (1000, "1000")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_erasure_leaves_all_other_rows_and_can_be_repeated(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    report = {r["table_name"]: r for r in customer_erasure(spark, tables_dir, root=scratch).collect()}
    assert set(report) == set(SOURCE_TABLES)
    warehouse = Warehouse(spark, scratch)
    for name, line in report.items():
        given = read_table(spark, tables_dir, name).collect()
        others = [r for r in given if not (_mentions(r["raw"]) if name == "customer_json" else r["customer_id"] == 1000)]
        assert (line["rows_before"], line["erased"], line["rows_after"]) == (len(given), len(given) - len(others), len(others))
        left = warehouse.read("source", name)
        assert not diff(left.collect(), [r.asDict() for r in others], left.columns)
    assert report["customer_json"]["erased"] > 0 and report["customer_json"]["unattributable"] > 0
    assert warehouse.read("cleaned", "customers_cleaned").filter("customer_id = 1000").isEmpty()
    assert warehouse.read("cleaned", "payments_cleaned").filter("customer_id = 1000").isEmpty()
    assert all(warehouse.table("gold", mart).exists() for mart in MARTS)
    if folder == "odd":
        again = customer_erasure(spark, tables_dir, root=scratch).collect()
        assert all(r["erased"] == 0 and r["rows_before"] == report[r["table_name"]]["rows_after"] for r in again)
        assert len(warehouse.table("source", "customers").earlier_versions()) == 2
