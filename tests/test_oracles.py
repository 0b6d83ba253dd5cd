"""Each job with SQL of its own matches that SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from telcolake.plans import bronze, cleaned, gold
from telcolake.plans.sql import oracle_queries
from telcolake.sources.tables import DICTIONARY_TABLES, LANDING_TABLES, TYPED_TABLES

TABLES = LANDING_TABLES + DICTIONARY_TABLES + TYPED_TABLES

JOBS = {
    "changed_deliveries": bronze.changed_landed_deliveries,
    "mapping_seed_check": bronze.checked_mapping_seed,
    "customers_cleaned": cleaned.customers_cleaned,
    "billing_cleaned": cleaned.billing_cleaned,
    "payments_cleaned": cleaned.payments_cleaned,
    "services_cleaned": cleaned.services_cleaned,
    "devices_cleaned": cleaned.devices_cleaned,
    "duplicate_customer_versions": cleaned.duplicate_customer_versions,
    "orphan_child_rows": cleaned.orphan_child_rows,
    "unaccepted_service_values": cleaned.unaccepted_service_values,
    "unaccepted_plan_values": cleaned.unaccepted_plan_values,
    "customers_dropped_by_cleaning": cleaned.customers_dropped_by_cleaning,
    "customer_360": gold.customer_360,
    "unique_combination_report": cleaned.unique_combination_report,
    "customer_history": gold.customer_history,
    "monthly_churn_rate": gold.monthly_churn_rate,
    "churn_trend_by_registration_month": gold.churn_trend_by_registration_month,
}
for _name in gold.G.MARTS:
    JOBS[_name] = getattr(gold, _name)
for _name in ("top_service_bundles", "top_cities_by_revenue", "top_revenue_segments", "top_cities_by_customers",
              "top_plan_operator_pairs", "revenue_by_country", "customers_by_country", "monthly_acquisition_summary",
              "operator_acquisition_summary", "pending_payments_summary", "credit_segment_shares",
              "age_group_shares_by_plan", "age_group_shares_by_country_operator", "credit_score_failure_correlation"):
    JOBS[_name] = getattr(gold, _name)

SQL = oracle_queries()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = JOBS[name](spark, tables_dir)
    rows = df.collect()
    expected = duckdb_rows(SQL[name], tables_dir, TABLES)
    problem = diff(rows, expected, df.columns)
    assert not problem, problem
    if folder == "sf001" and name not in ("customers_dropped_by_cleaning",):
        assert rows, "expected rows at this scale"
