"""Whole-layer jobs write exactly the rows of their single-table jobs."""

from __future__ import annotations

from telcolake.operators import gold as G
from telcolake.plans import gold
from telcolake.sources.storage import Warehouse


def test_gold_layer_counts_match_marts(spark, sf001, scratch):
    counts = {r[0]: r[1] for r in gold.build_gold_layer(spark, sf001, warehouse_root=scratch).collect()}
    assert set(counts) == set(G.MARTS)
    for name in ("arpu_by_plan_type", "revenue_stats_by_plan_operator", "service_combinations",
                 "customers_with_pending_payments", "device_brand_by_country_operator"):
        assert getattr(gold, name)(spark, sf001).count() == counts[name], name
    stored = Warehouse(spark, scratch).read("gold", "arpu_by_plan_type").collect()
    assert sorted(stored) == sorted(gold.arpu_by_plan_type(spark, sf001).collect())
