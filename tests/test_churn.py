"""The churn models on made-up customers whose fate is known, and on the tables of later observations."""

from __future__ import annotations

import datetime as dt
import random

from telcolake.operators.churn import CATEGORICAL, NUMERIC, churn_forecast, later_status
from telcolake.plans import gold


def test_forecast_finds_what_decides_later_status(spark):
    """Low credit scores leave later on, whatever the status is today; the made-up rows hold nothing else to learn from."""
    draw = random.Random(5)
    rows, fates = [], []
    for i in range(2000):
        score = draw.uniform(300, 850)
        numbers = {n: draw.random() for n in NUMERIC} | {"credit_score": score}
        rows.append((i, draw.choice(["active", "inactive", None]), None, *["x"] * len(CATEGORICAL), *[numbers[n] for n in NUMERIC]))
        if i % 10:
            fates.append((i, "inactive" if score < 500 else "active"))
    schema = "customer_id bigint, status string, label double, " + ", ".join(
        [f"{c} string" for c in CATEGORICAL] + [f"{n} double" for n in NUMERIC])
    features = spark.createDataFrame(rows, schema)
    later = spark.createDataFrame(fates, "customer_id bigint, later_status string")
    found = {r["customer_id"]: r for r in churn_forecast(features, later).collect()}
    assert len(found) == 2000 and found[1]["holdout_auc"] > 0.97
    assert {i for i, r in found.items() if r["split"] == "unlabelled"} == set(range(0, 2000, 10))
    again = churn_forecast(features.repartition(5), later.repartition(3)).collect()
    assert {r["customer_id"]: r["split"] for r in again} == {i: r["split"] for i, r in found.items()}


def test_last_known_status_counts(spark):
    day = lambda month: dt.date(2025, month, 28)
    seen = [(1, day(7), "Active"), (1, day(8), " BAJA "), (1, day(8), " BAJA "), (1, day(9), None),
            (2, day(9), "active"), (2, day(7), "baja"), (3, day(7), "?")]
    words = [("status", "baja", "inactive"), ("status", "active", "active")]
    found = later_status(spark.createDataFrame(seen, "customer_id bigint, observed_on date, status string"),
                         spark.createDataFrame(words, "domain string, variant string, standard string"))
    assert {tuple(r) for r in found.collect()} == {(1, "inactive"), (2, "active")}


def test_forecast_over_tables_beats_chance(spark, sf001):
    rows = gold.churn_forecast(spark, sf001).collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert rows[0]["holdout_auc"] > 0.6
