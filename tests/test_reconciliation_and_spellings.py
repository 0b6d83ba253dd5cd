"""Where landed records ended up, and spellings the dictionary lacks, compared with plain counts."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from records import LANDED_SCHEMA, landed_rows, record
from telcolake.operators.reconciliation import reconcile_deliveries, record_outcomes
from telcolake.operators.spellings import unmapped_spellings
from telcolake.operators.validation import validate_records
from telcolake.plans import cleaned
from telcolake.sources.tables import read_table


def test_each_record_has_one_outcome(spark):
    files = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "delivery_id long, source_file_name string, landed_at int")
    old = landed_rows(record(customer_id=1), record(customer_id=2), record(customer_id=-3), "null")
    new = landed_rows(record(customer_id=1), record(customer_id=1), record(customer_id=2, email="nobody@no where.test"), delivery_id=2)
    strays = landed_rows(record(customer_id=1), delivery_id=9)
    records = spark.createDataFrame(old + new + new[1:2] + strays, LANDED_SCHEMA).join(files, "delivery_id")
    found = reconcile_deliveries(files, record_outcomes(validate_records(records, parsed_col="p"), "p"))
    assert found.columns[2:] == ["records", "rejected", "untyped", "superseded", "dropped", "current"]
    counts = {r["delivery_id"]: tuple(r)[2:] for r in found.collect()}
    # Customer 1's newest record lies there twice: one copy is current, the other superseded like the record before it.
    assert counts == {1: (4, 1, 1, 2, 0, 0), 2: (4, 0, 0, 2, 1, 1), 3: (0, 0, 0, 0, 0, 0)}


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_unknown_spellings_get_the_nearest_standard(spark, odd):
    customers, devices, dictionary = (read_table(spark, odd, n) for n in ("customers", "devices", "variant_dictionaries"))
    dictionary = dictionary.filter("domain != 'status'")  # a domain without variants
    variants = defaultdict(set)
    for r in dictionary.collect():
        variants[r["domain"]].add((r["variant"], r["standard"]))
    seen = defaultdict(list)
    trimmed = ("country", "plan_type", "status", "brand")
    columns = ("first_name", "last_name", "country", "city", "operator", "plan_type", "status")
    for rows, pairs in ((customers, [(c, c) for c in columns]), (devices, [("device_brand", "brand")])):
        for r in rows.collect():
            for column, domain in pairs:
                if r[column] is not None:
                    spelling = r[column].strip(" ") if domain in trimmed else r[column]
                    seen[domain, spelling.lower()].append(r["customer_id"])
    expected = {}
    for (domain, spelling), ids in seen.items():
        if spelling not in {v for v, _ in variants[domain]}:
            near = min(((_distance(spelling, v), s) for v, s in variants[domain]), default=(None, None))
            expected[domain, spelling] = (len(ids), len(set(ids)), near[1], near[0])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in unmapped_spellings(customers, devices, dictionary).collect()}
    assert found == expected and len(found) > 20


def test_spellings_query_runs_on_whole_tables(spark, sf001):
    found = cleaned.unmapped_spellings(spark, sf001)
    assert found.filter(F.col("distance") == 0).isEmpty() and not found.isEmpty()
    assert dict(found.dtypes) == {"domain": "string", "spelling": "string", "occurrences": "bigint", "customers": "bigint",
                                  "suggestion": "string", "distance": "int"}
