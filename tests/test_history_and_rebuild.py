"""Customer history and churn on hand-built versions, tables kept by upserts, and values of positions and devices."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from records import  record
from telcolake.operators import cleaned as T
from telcolake.operators import history as H
from telcolake.operators.incremental import compare_versions
from telcolake.operators.validation import validate_records
from telcolake.plans import gold
from telcolake.sources.keyed import KeyedTables

VERSION = ("customer_id long, ingestion_timestamp timestamp, source_file_name string, record_pos int, "
           "plan_type string, operator string, country string, city string, status string")
DICTIONARY = [("plan_type", "ctrl", "control"), ("plan_type", "control", "control"), ("status", "active", "active"),
              ("status", "activo", "active"), ("status", "inactive", "inactive"), ("status", "suspended", "suspended")]


def _utc(*at):
    return dt.datetime(*at, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame(DICTIONARY + DICTIONARY[:1], "domain string, variant string, standard string")


def test_periods_of_returning_values_and_equal_timestamps(spark, dictionary):
    row = lambda at, plan, status, file="f", pos=0, city="Lima": (7, at, file, pos, plan, None, "Peru", city, status)
    versions = [
        row(_utc(2024, 1, 5), "ctrl", "active"), row(_utc(2024, 1, 5, 3), "control", "activo"),  # one standard
        row(_utc(2024, 1, 5, 4), "control", "inactive"), row(_utc(2024, 3, 1), "control", "active"),  # a status returns
        row(_utc(2024, 4, 1), "control", "inactive", "f", 1), row(_utc(2024, 4, 1), "control", "active", "f", 2),  # the last counts
        row(_utc(2024, 4, 1), "control", "suspended", "e", 9), row(_utc(2024, 5, 1), "control", "active", city=None),
        (8, _utc(2024, 2, 1), "f", 0, None, None, None, None, None)]
    found = H.customer_history(spark.createDataFrame(versions, VERSION), dictionary).orderBy("customer_id", "valid_from")
    seconds = lambda c: F.unix_seconds(c)
    rows = [tuple(r) for r in found.select("customer_id", seconds("valid_from"), seconds("valid_to"), "is_current", "status", "city", "versions").collect()]
    s = lambda *at: int(_utc(*at).timestamp())
    assert rows == [
        (7, s(2024, 1, 5), s(2024, 1, 5, 4), False, "active", "Lima", 2), (7, s(2024, 1, 5, 4), s(2024, 3, 1), False, "inactive", "Lima", 1),
        (7, s(2024, 3, 1), s(2024, 5, 1), False, "active", "Lima", 2), (7, s(2024, 5, 1), None, True, "active", None, 1),
        (8, s(2024, 2, 1), None, True, "undefined", None, 1)]


def test_churn_matches_a_plain_count(spark):
    """Random periods, some beginning exactly with a month, against looking up every customer at every month start."""
    rng, periods = random.Random(4), []
    for customer in range(60):
        starts = sorted({_utc(2024, rng.randint(1, 9), rng.choice([1, 1, 9, 20]), rng.choice([0, 0, 7])) for _ in range(rng.randint(1, 7))})
        for at, until in zip(starts, [*starts[1:], None]):
            periods.append((customer, at, until, rng.choice(["active", "active", "inactive", "suspended", "undefined"])))
    history = spark.createDataFrame(periods, "customer_id long, valid_from timestamp, valid_to timestamp, status string")
    found = {r["month"]: tuple(r)[1:4] for r in H.monthly_churn_rate(history, dt.date(2024, 11, 30)).collect()}
    at = lambda t: {c: s for c, a, b, s in periods if a <= t and (b is None or b > t)}
    expected = {}
    for month in range(1, 12):
        before, after = at(_utc(2024, month, 1)), at(_utc(2024, month + 1, 1))
        active = [c for c, s in before.items() if s == "active"]
        gone = ("inactive", "suspended")
        if active:
            expected[dt.date(2024, month, 1)] = (
                len(active), sum(after[c] in gone for c in active), sum(s in gone and after[c] == "active" for c, s in before.items()))
    assert found == expected


def test_payments_keep_the_plan_of_their_time(spark, sf001):
    found = gold.payments_by_plan_in_force(spark, sf001)
    dated = gold.cleaned_from_folder(spark, sf001).payments.filter("payment_date IS NOT NULL")
    assert found.agg(F.sum("payments")).first()[0] == dated.count()
    paid = dated.filter("status = 'paid'").agg(F.sum("amount")).first()[0]
    assert found.agg(F.sum("paid_amount")).first()[0] == paid
    assert found.groupBy("month", "plan_type", "operator").count().filter("count > 1").count() == 0


def _paths(tables, name):
    return {part: row["path"] for part, row in tables._current()[name].items()}


def test_an_upsert_leaves_other_parts_alone(spark, scratch):
    tables = KeyedTables(spark, scratch, parts=8)
    frame = lambda ids, value: spark.createDataFrame([(str(i), value) for i in ids], "id string, v string")
    tables.upsert("t", frame(range(200), "old"), "id")
    before = _paths(tables, "t")
    found = tables.upsert("t", frame([5, 900], "new"), "id")
    after = _paths(tables, "t")
    assert 1 <= sum(before[p] != after[p] for p in before) <= 2
    assert {r["v"] for r in found.filter("id IN (5, 900)").collect()} == {"new"} and found.count() == 201
    assert tables.upsert("t", frame([], "none"), "id").count() == 201 and _paths(tables, "t") == after
    assert tables.upsert("empty", frame([], "none"), "id").columns == ["id", "v"]
    assert tables.upsert("empty", frame([1], "new"), "id").count() == 1


def test_a_failed_rebuild_leaves_all_tables_as_they_were(spark, scratch):
    tables = KeyedTables(spark, scratch, parts=2)
    good = spark.range(9).withColumn("v", F.lit(1))
    tables.replace({"a": (good, "id"), "b": (good, "id")})
    broken = good.withColumn("v", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace({"a": (good.limit(1), "id"), "b": (broken, "id")})
    assert tables.read("a").count() == tables.read("b").count() == 9


def test_versions_are_compared_by_key(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id int, v string")
    row = compare_versions(frame([(1, "a"), (2, None), (3, "c"), (4, "d")]), frame([(2, None), (3, None), (4, "d"), (5, "e")]), "id").first()
    assert tuple(row) == (4, 4, 1, 1, 1)
