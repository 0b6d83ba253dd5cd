"""Reports, approximate marts, identity links and incremental refreshes against brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telcolake.functions.text import contact_email_key, contact_phone_key
from telcolake.operators import reports as R
from telcolake.operators.identity import linked_customer_identities
from telcolake.operators.relational import look_up, most_frequent
from telcolake.operators.incremental import upsert_by_key
from telcolake.plans import cleaned, gold
from telcolake.plans.common import cleaned_from_folder
from telcolake.sources.tables import TableFolder


def test_top_k_orders_and_ranks(spark, sf001):
    mart = gold.revenue_by_location(spark, sf001)
    got = gold.top_cities_by_revenue(spark, sf001).orderBy("rank").collect()
    rows = sorted(mart.collect(), key=lambda r: (-r["total_revenue"], r["country"] is None, r["country"] or "",
                                                   r["city"] is None, r["city"] or ""))[:5]
    assert [(r["country"], r["city"]) for r in got] == [(r["country"], r["city"]) for r in rows]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]


def test_shares_sum_to_about_100(spark, sf001):
    shares = gold.age_group_shares_by_plan(spark, sf001).groupBy("plan_type").agg(F.sum("share").alias("s")).collect()
    assert all(abs(float(r["s"]) - 100) <= 0.05 for r in shares)


def test_summaries_follow_their_marts(spark, sf001):
    months = gold.new_customers_over_time(spark, sf001).collect()
    s = gold.monthly_acquisition_summary(spark, sf001).first()
    best = max(months, key=lambda r: (r[1], r[0]))
    worst = min(months, key=lambda r: (r[1], -r[0].toordinal()))
    assert (s["max_month"], s["max_count"]) == (best[0], best[1])
    assert (s["min_month"], s["min_count"]) == (worst[0], worst[1])
    assert s["avg_per_month"] == pytest.approx(sum(r[1] for r in months) / len(months))
    pend = gold.customers_with_pending_payments(spark, sf001).collect()
    p = gold.pending_payments_summary(spark, sf001).first()
    counts = defaultdict(int)
    for r in pend:
        counts[r["pending_payments_count"]] += 1
    assert p["customers"] == len(pend)
    assert p["mode_pending_count"] == min(k for k, v in counts.items() if v == max(counts.values()))


def test_correlation_matches_numpy(spark, sf001):
    import numpy as np

    rows = [r for r in gold.credit_score_payment_behavior(spark, sf001).collect() if r["credit_score"] is not None]
    x = np.array([r["credit_score"] for r in rows], dtype=float)
    y = np.array([r["pagos_fallidos"] / r["total_pagos"] for r in rows])
    got = gold.credit_score_failure_correlation(spark, sf001).first()
    assert got["n"] == len(rows)
    assert got["pearson_r"] == pytest.approx(float(np.corrcoef(x, y)[0, 1]), abs=1e-9)


def test_correlation_is_null_for_constant_sides(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert R.pearson_correlation(df, F.col("x"), F.col("y")).first()["pearson_r"] is None


def test_approximate_reach_is_within_five_percent(spark, sf001):
    c = cleaned_from_folder(spark, sf001)
    exact = {(r[0], r[1]): r[2] for r in c.customers.join(c.devices.filter("brand IS NOT NULL"), "customer_id")
             .groupBy("country", "brand").agg(F.count_distinct("customer_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in R.approx_device_brand_reach(c.customers, c.devices).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approximate_quartiles_are_within_rank_tolerance(spark, sf001):
    c = cleaned_from_folder(spark, sf001)
    facts = c.customers.join(c.billing.filter("monthly_bill_usd IS NOT NULL"), "customer_id")
    values = defaultdict(list)
    for r in facts.select("plan_type", "operator", "monthly_bill_usd").collect():
        values[(r[0], r[1])].append(r[2])
    for r in R.approx_revenue_quantiles_by_plan_operator(c.customers, c.billing).collect():
        vals = sorted(values[(r["plan_type"], r["operator"])])
        n = len(vals)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert any(abs(k - q * n) <= tol for k in ranks), (name, r, n)


def test_identity_components_match_union_find(spark, sf001):
    customers = TableFolder(spark, sf001).customers
    edges = customers.select("customer_id", contact_email_key(F.col("email")).alias("e"),
                             contact_phone_key(F.col("phone_number")).alias("p")).collect()
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    owner = {}
    for r in edges:
        find(r["customer_id"])
        for key in (("e", r["e"]), ("p", r["p"])):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(r["customer_id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = r["customer_id"]
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    expected = {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}
    got = {r["customer_id"]: (r["component_id"], r["component_size"]) for r in linked_customer_identities(customers).collect()}
    assert got == expected


def test_identity_chain_links_transitively(spark):
    rows = [(1, "a@x.co", "1111111"), (2, "a@x.co", "2222222"), (3, "b@x.co", "222-2222"), (4, "c@x.co", "123"),
            (5, " C@X.CO ", None)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone_number string")
    got = {r[0]: (r[1], r[2]) for r in linked_customer_identities(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_incremental_refresh_equals_manual_two_runs(spark, sf001):
    from telcolake.operators import cleaned as T

    folder = TableFolder(spark, sf001)
    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    src, cust, d = folder.customer_billing, folder.customers, folder.variant_dictionaries
    early = T.billing_cleaned(src.filter(F.col("ingestion_timestamp") < cut),
                              T.customers_cleaned(cust.filter(F.col("ingestion_timestamp") < cut), d))
    bound = early.agg(F.max("ingestion_timestamp")).first()[0]
    late = T.billing_cleaned(src.filter(F.col("ingestion_timestamp") > bound), T.customers_cleaned(cust, d))
    expected = upsert_by_key(early, late, "billing_id").collect()
    got = cleaned.incremental_billing_refresh(spark, sf001).collect()
    assert sorted(got) == sorted(expected)
    assert len({r["billing_id"] for r in got}) == len(got)


def test_cleaned_layer_build_counts_and_checks(spark, sf001, scratch):
    counts = {r[0]: r[1] for r in cleaned.build_cleaned_layer(spark, sf001, warehouse_root=scratch).collect()}
    full = cleaned_from_folder(spark, sf001).by_name()
    assert counts == {k: v.count() for k, v in full.items()}
    report = cleaned.quality_report_cleaned(spark, sf001, report_root=scratch + "/report").collect()
    assert len(report) == 22 and all(r["passed"] for r in report)
    silver = {(r[0], r[1], r[2]): r for r in cleaned.quality_report_silver(spark, sf001, report_root=scratch + "/s").collect()}
    assert not silver[("customers", "customer_id", "unique")]["passed"]


def test_churn_classifier_scores_every_customer(spark, sf001):
    out = gold.churn_status_classifier(spark, sf001)
    rows = out.collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids)) == cleaned.customers_cleaned(spark, sf001).count()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    splits = {r["split"] for r in rows}
    assert {"train", "holdout"} <= splits
    assert all((r["label"] is None) == (r["split"] == "unlabelled") for r in rows)
    auc = rows[0]["holdout_auc"]
    assert auc is not None and 0.0 <= auc <= 1.0
    train = [r for r in rows if r["split"] == "train"]
    accuracy = sum((r["predicted_churn"] == (r["label"] == 1.0)) for r in train) / len(train)
    base_rate = sum(r["label"] for r in train) / len(train)
    assert accuracy >= max(base_rate, 1 - base_rate) - 0.02


def test_identity_long_chain_converges(spark):
    n = 300
    rows = [(i, f"e{i - i % 2}@x.co", f"{1000000 + i + i % 2}") for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone_number string")
    got = {r[0]: (r[1], r[2]) for r in linked_customer_identities(df).collect()}
    assert got == {i: (0, n) for i in range(n)}


def test_lookup_spreads_common_keys(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, 7).otherwise(F.col("id") % 50).alias("k"))
    table = spark.createDataFrame([(i, i * 10) for i in range(40)], "k bigint, value bigint")
    found = look_up(rows, table, "k", most_frequent(rows, "k", 3))
    expected = {(i, k, k * 10 if k < 40 else None) for i in range(3000) for k in [7 if i < 2000 else i % 50]}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == 3000
    assert [r["k"] for r in most_frequent(rows, "k", 1).collect()] == [7]


def test_one_contact_shared_by_most_customers(spark):
    rows = [(i, "shared@x.co" if i % 3 else f"e{i}@x.co", f"{1000000 + i // 2}") for i in range(1, 3000)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone_number string")
    got = {r[0]: (r[1], r[2]) for r in linked_customer_identities(df).collect()}
    assert got == {i: (1, 2999) for i in range(1, 3000)}
