"""Mart and report jobs over the cleaned tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcolake.operators import gold as G
from telcolake.operators import churn as Ch
from telcolake.operators import history as H
from telcolake.operators import reports as R
from telcolake.operators.identity import linked_customer_identities as link_identities
from telcolake.plans.common import CleanedTables, cleaned_from_folder, run_concurrently
from telcolake.plans.silver import table_counts
from telcolake.sources.storage import Warehouse, new_workspace
from telcolake.sources.tables import TableFolder


def build_mart(name: str, cleaned: CleanedTables) -> DataFrame:
    """Mart ``name`` over the cleaned tables."""
    builder, inputs = G.MARTS[name]
    available = cleaned.mart_inputs()
    return builder(*[available[i] for i in inputs])


def _mart(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return build_mart(name, cleaned_from_folder(spark, tables_dir))

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} mart over a folder's typed tables."
    return job


arpu_by_plan_type = _mart("arpu_by_plan_type")
revenue_by_location = _mart("revenue_by_location")
revenue_by_segment = _mart("revenue_by_segment")
revenue_stats_by_plan_operator = _mart("revenue_stats_by_plan_operator")
revenue_by_service_combo = _mart("revenue_by_service_combo")
customer_distribution_by_location = _mart("customer_distribution_by_location")
age_distribution_by_plan = _mart("age_distribution_by_plan")
age_by_country_operator = _mart("age_by_country_operator")
customer_status_distribution = _mart("customer_status_distribution")
segment_by_credit_score = _mart("segment_by_credit_score")
new_customers_over_time = _mart("new_customers_over_time")
customer_acquisition_by_operator = _mart("customer_acquisition_by_operator")
device_brand_popularity = _mart("device_brand_popularity")
device_brand_by_plan = _mart("device_brand_by_plan")
device_brand_by_country_operator = _mart("device_brand_by_country_operator")
service_popularity = _mart("service_popularity")
service_combinations = _mart("service_combinations")
credit_score_payment_behavior = _mart("credit_score_payment_behavior")
payment_issues_stats = _mart("payment_issues_stats")
customers_with_pending_payments = _mart("customers_with_pending_payments")


def write_gold_layer(cleaned: CleanedTables, warehouse: Warehouse, concurrency: int = 4) -> dict:
    """Replace each of the twenty mart tables, sorted as published; return them read back.

    Callers should pass cleaned tables read from storage, so that every mart
    scans them instead of recomputing the cleaning. Marts are independent, so up
    to ``concurrency`` of them are submitted as Spark jobs at once.
    """
    names = list(G.MARTS)
    written = run_concurrently(lambda n: warehouse.replace("gold", n, build_mart(n, cleaned)), names, concurrency)
    return dict(zip(names, written))


def read_cleaned(warehouse: Warehouse) -> CleanedTables:
    """The cleaned tables as written in ``warehouse``."""
    r = lambda n: warehouse.read("cleaned", n)
    return CleanedTables(
        customers=r("customers_cleaned"), billing=r("billing_cleaned"), location=r("location_cleaned"),
        payments=r("payments_cleaned"), services=r("services_cleaned"), devices=r("devices_cleaned"),
    )


def build_gold_layer(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the cleaned tables once, then all twenty marts from them; one row per mart."""
    warehouse = Warehouse(spark, warehouse_root or new_workspace(spark, "gold"))
    cleaned = cleaned_from_folder(spark, tables_dir).by_name()
    run_concurrently(lambda n: warehouse.replace("cleaned", n, cleaned[n]), list(cleaned))
    written = write_gold_layer(read_cleaned(warehouse), warehouse)
    return table_counts(written)


# Report roll-ups of the marts.

def top_service_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = revenue_by_service_combo(spark, tables_dir).select("services_combination", "total_revenue", "customers")
    return R.top_k(mart, "total_revenue", 5, ["services_combination"])


def top_cities_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_k(revenue_by_location(spark, tables_dir), "total_revenue", 5, ["country", "city"])


def top_revenue_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_k(revenue_by_segment(spark, tables_dir), "total_revenue", 5,
                   ["age_range", "plan_type", "credit_score_range"])


def top_cities_by_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_k(customer_distribution_by_location(spark, tables_dir), "customer_count", 5, ["country", "city"])


def top_plan_operator_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_k(revenue_stats_by_plan_operator(spark, tables_dir), "avg_revenue", 5, ["plan_type", "operator"])


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_country(revenue_by_location(spark, tables_dir))


def customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customers_by_country(customer_distribution_by_location(spark, tables_dir))


def monthly_acquisition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_acquisition_summary(new_customers_over_time(spark, tables_dir))


def operator_acquisition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.operator_acquisition_summary(customer_acquisition_by_operator(spark, tables_dir))


def pending_payments_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pending_payments_summary(customers_with_pending_payments(spark, tables_dir))


def credit_segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.share_within_group(segment_by_credit_score(spark, tables_dir), [], "customer_count")


def age_group_shares_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.share_within_group(age_distribution_by_plan(spark, tables_dir), ["plan_type"], "customer_count")


def age_group_shares_by_country_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.share_within_group(age_by_country_operator(spark, tables_dir), ["country", "operator"], "customer_count")


# Profile, trend and approximate reports.

def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cleaned_from_folder(spark, tables_dir)
    return R.customer_360(c.customers, c.billing, c.devices, c.services, c.payments)


def credit_score_failure_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.credit_score_failure_correlation(credit_score_payment_behavior(spark, tables_dir))


def churn_trend_by_registration_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.churn_trend_by_registration_month(cleaned_from_folder(spark, tables_dir).customers)


def approx_device_brand_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cleaned_from_folder(spark, tables_dir)
    return R.approx_device_brand_reach(c.customers, c.devices)


def approx_revenue_quantiles_by_plan_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cleaned_from_folder(spark, tables_dir)
    return R.approx_revenue_quantiles_by_plan_operator(c.customers, c.billing)


def linked_customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_identities(TableFolder(spark, tables_dir).customers)


def churn_status_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability for every cleaned customer from a classifier fitted on known statuses."""
    c = cleaned_from_folder(spark, tables_dir)
    features = Ch.churn_features(c.customers, c.billing, c.devices, c.services, c.payments)
    return Ch.churn_status_classifier(features)


def churn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned customer's probability of being found inactive or suspended later, learned from later observations."""
    c, folder = cleaned_from_folder(spark, tables_dir), TableFolder(spark, tables_dir)
    features = Ch.churn_features(c.customers, c.billing, c.devices, c.services, c.payments)
    return Ch.churn_forecast(features, Ch.later_status(folder.status_observations, folder.variant_dictionaries))


# History.

def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of equal plan, carrier, place and status of each customer of a folder."""
    folder = TableFolder(spark, tables_dir)
    return H.customer_history(folder.customers, folder.variant_dictionaries)


def monthly_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers lost and won back in each month, from their status history."""
    return H.monthly_churn_rate(customer_history(spark, tables_dir))


def payments_by_plan_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly payment amounts by the plan and carrier in force at each payment."""
    return H.payments_by_plan_in_force(cleaned_from_folder(spark, tables_dir).payments, customer_history(spark, tables_dir))
