"""The twenty business marts over the cleaned tables.

Inputs are the cleaned customer dimension ``customers`` and its children
``billing``, ``devices``, ``services`` and ``payments``. Percentages and means
are exact decimals rounded half away from zero. Every mart aggregates with
partial (map-side) aggregation; marts that combine two aggregates join them on
their grouping keys, after both are reduced.
"""

from __future__ import annotations

import datetime as _dt

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.functions.dates import month_start, null_outside_dates
from telcolake.functions.numbers import exact_mean, exact_share
from telcolake.operators.cleaning import assign_bands
from telcolake.operators.relational import customer_billing_facts, customer_device_facts


def arpu_by_plan_type(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Mean bill per billing row for each plan type, 2 places; highest first."""
    facts = customer_billing_facts(customers, billing)
    return (
        facts.groupBy("plan_type")
        .agg(F.sum("monthly_bill_usd").alias("_total"), F.count("monthly_bill_usd").alias("_n"))
        .select("plan_type", exact_mean(F.col("_total"), F.col("_n")).alias("arpu"))
        .orderBy(F.desc("arpu"))
    )


def revenue_by_location(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Total billed revenue per country and city; highest first."""
    facts = customer_billing_facts(customers, billing)
    return (
        facts.groupBy("country", "city")
        .agg(F.sum("monthly_bill_usd").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


def revenue_by_segment(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Total billed revenue by age range, plan type and credit score range; highest first."""
    facts = customer_billing_facts(customers, billing).withColumns(
        {
            "age_range": assign_bands(F.col("age"), rules.AGE_RANGE_BANDS, rules.AGE_RANGE_DEFAULT),
            "credit_score_range": assign_bands(
                F.col("credit_score"), rules.CREDIT_SCORE_RANGE_BANDS, rules.CREDIT_SCORE_RANGE_DEFAULT
            ),
        }
    )
    return (
        facts.groupBy("age_range", "plan_type", "credit_score_range")
        .agg(F.sum("monthly_bill_usd").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


def exact_median(df: DataFrame, keys: list, value: str, out: str = "median", mean: str = "mean") -> DataFrame:
    """Exact median and mean of ``value`` per group; for even counts the median lies between the two middle values.

    Values are first counted per (group, value) with partial aggregation, so a
    group's work is bounded by its distinct values, not its rows. A running count
    over the sorted distinct values then finds the middle positions.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = counts.withColumns(
        {
            "_upto": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum("_c").over(Window.partitionBy(*keys)),
            "_total": F.sum(F.col(value) * F.col("_c")).over(Window.partitionBy(*keys)),
        }
    ).withColumn("_from", F.col("_upto") - F.col("_c"))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    covers_lo = (F.col("_from") <= lo) & (lo < F.col("_upto"))
    covers_hi = (F.col("_from") <= hi) & (hi < F.col("_upto"))
    v = F.col(value).cast("double")
    return (
        ranked.filter(covers_lo | covers_hi)
        .groupBy(*keys)
        .agg(
            F.max(F.when(covers_lo, v)).alias("_lo"),
            F.max(F.when(covers_hi, v)).alias("_hi"),
            (F.max("_total").cast("double") / F.max("_n")).alias(mean),
        )
        .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(out), mean)
    )


def revenue_stats_by_plan_operator(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Unrounded mean and exact median bill per plan type and carrier; sorted by keys."""
    keys = ["plan_type", "operator"]
    stats = exact_median(
        customer_billing_facts(customers, billing), keys, "monthly_bill_usd", "median_revenue", mean="avg_revenue")
    return stats.select(*keys, "avg_revenue", "median_revenue").orderBy(*keys)


def service_sets(services: DataFrame) -> DataFrame:
    """Each customer's ascending sorted array of distinct service types.

    The sets are merged with partial aggregation; a set is bounded by the number
    of accepted service types, whatever the number of rows behind it.
    """
    return services.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("service_type")).alias("services_combination")
    )


def revenue_by_service_combo(services: DataFrame, billing: DataFrame) -> DataFrame:
    """Revenue per exact set of services, using each customer's highest bill; highest first."""
    bills = (
        billing.filter(F.col("monthly_bill_usd").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("monthly_bill_usd").alias("_bill"))
    )
    joined = service_sets(services).join(bills, "customer_id", "inner")
    return (
        joined.groupBy("services_combination")
        .agg(
            F.sum("_bill").alias("total_revenue"),
            (F.sum("_bill").cast("double") / F.count("_bill")).alias("avg_revenue"),
            F.count(F.lit(1)).alias("customers"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def customer_distribution_by_location(customers: DataFrame) -> DataFrame:
    """Customers per country and city, both known; largest first."""
    return (
        customers.filter(F.col("country").isNotNull() & F.col("city").isNotNull())
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.desc("customer_count"))
    )


def _with_age_group(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("age").isNotNull()).withColumn(
        "age_group", assign_bands(F.col("age"), rules.AGE_GROUP_BANDS)
    )


def age_distribution_by_plan(customers: DataFrame) -> DataFrame:
    """Customers by plan type and age group; sorted by keys."""
    return (
        _with_age_group(customers)
        .groupBy("plan_type", "age_group")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("plan_type", "age_group")
    )


def age_by_country_operator(customers: DataFrame) -> DataFrame:
    """Customers by country, carrier and age group; sorted by keys."""
    return (
        _with_age_group(customers)
        .groupBy("country", "operator", "age_group")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("country", "operator", "age_group")
    )


def customer_status_distribution(customers: DataFrame, known: tuple = rules.KNOWN_STATUSES) -> DataFrame:
    """Count and share of customers per known status; 'undefined' is left out of the total too."""
    counts = (
        customers.filter(F.col("status").isin(*known))
        .groupBy(F.col("status").alias("customer_status"))
        .agg(F.count(F.lit(1)).alias("count_status"))
    )
    total = counts.agg(F.sum("count_status").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "customer_status", "count_status", exact_share(F.col("count_status"), F.col("_total")).alias("percentage")
    ).orderBy(F.desc("percentage"))


def segment_by_credit_score(customers: DataFrame) -> DataFrame:
    """Customers per credit segment; largest first."""
    return (
        customers.withColumn(
            "credit_segment",
            assign_bands(F.col("credit_score"), rules.CREDIT_SEGMENT_BANDS, rules.CREDIT_SEGMENT_DEFAULT),
        )
        .groupBy("credit_segment")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.desc("customer_count"))
    )


def _registrations(customers: DataFrame, as_of: _dt.date) -> DataFrame:
    d = null_outside_dates(F.col("registration_date"), rules.EARLIEST_PLAUSIBLE_DATE, as_of)
    return customers.filter(d.isNotNull()).withColumn("mes_anio", month_start(F.col("registration_date")))


def new_customers_over_time(customers: DataFrame, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """New customers per registration month; months without any are absent."""
    return (
        _registrations(customers, as_of)
        .groupBy("mes_anio")
        .agg(F.count(F.lit(1)).alias("total_nuevos_clientes"))
        .orderBy("mes_anio")
    )


def customer_acquisition_by_operator(customers: DataFrame, as_of: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """New customers per registration month and carrier."""
    return (
        _registrations(customers, as_of)
        .groupBy("mes_anio", "operator")
        .agg(F.count(F.lit(1)).alias("total_nuevos_clientes"))
        .orderBy("mes_anio", "operator")
    )


def device_brand_popularity(devices: DataFrame) -> DataFrame:
    """Distinct customers per known device brand; largest first."""
    return (
        devices.filter(F.col("brand").isNotNull())
        .select("brand", "customer_id")
        .distinct()
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("user_count"))
        .orderBy(F.desc("user_count"))
    )


def _brand_reach(customers: DataFrame, devices: DataFrame, keys: list) -> DataFrame:
    """Distinct owners per (keys, brand) and their share of the keys' distinct device owners.

    Both counts come from one pass over the facts; a group's total is its row without a brand.
    """
    facts = customer_device_facts(customers, devices)
    for k in keys:
        facts = facts.filter(F.col(k).isNotNull())
    reach = facts.groupingSets([[*keys, "brand"], keys], *keys, "brand").agg(
        F.count_distinct("customer_id").alias("user_count"))
    owners = F.max(F.when(F.col("brand").isNull(), F.col("user_count"))).over(Window.partitionBy(*keys))
    return reach.withColumn("_owners", owners).filter(F.col("brand").isNotNull()).select(
        *keys, "brand", "user_count", exact_share(F.col("user_count"), F.col("_owners")).alias("percentage")
    )


def device_brand_by_plan(customers: DataFrame, devices: DataFrame) -> DataFrame:
    """Brand reach within each plan type; a customer with several brands counts for each."""
    return _brand_reach(customers, devices, ["plan_type"])


def device_brand_by_country_operator(customers: DataFrame, devices: DataFrame) -> DataFrame:
    """Brand reach within each country and carrier."""
    return _brand_reach(customers, devices, ["country", "operator"])


def service_popularity(services: DataFrame) -> DataFrame:
    """Service rows per service type; a customer seen in several versions counts once per version."""
    return (
        services.groupBy("service_type")
        .agg(F.count(F.lit(1)).alias("service_count"))
        .orderBy(F.desc("service_count"))
    )


def service_combinations(services: DataFrame) -> DataFrame:
    """Customers per exact set of services; most common first."""
    return (
        service_sets(services)
        .groupBy("services_combination")
        .agg(F.count(F.lit(1)).alias("combination_count"))
        .orderBy(F.desc("combination_count"))
    )


def credit_score_payment_behavior(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment failure rate per customer with at least one payment, with the credit score."""
    per_customer = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_pagos"),
        F.count_if(F.col("status") == F.lit("failed")).alias("pagos_fallidos"),
    )
    return customers.select("customer_id", "credit_score").join(per_customer, "customer_id", "inner").select(
        "customer_id",
        "credit_score",
        "total_pagos",
        "pagos_fallidos",
        exact_share(F.col("pagos_fallidos"), F.col("total_pagos")).alias("pct_pagos_fallidos"),
    )


def payment_issues_stats(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: customers with a failed or amount-less payment, all customers, and the share."""
    issues = payments.filter((F.col("status") == F.lit("failed")) | F.col("amount").isNull()).agg(
        F.count_distinct("customer_id").alias("customers_with_issues")
    )
    total = customers.agg(F.count_distinct("customer_id").alias("total_customers"))
    return issues.crossJoin(total).select(
        "customers_with_issues",
        "total_customers",
        exact_share(F.col("customers_with_issues"), F.col("total_customers")).alias("percentage_with_issues"),
    )


def customers_with_pending_payments(payments: DataFrame) -> DataFrame:
    """Customers owing pending payments above 0: count, total and latest date; largest total first."""
    return (
        payments.filter((F.col("status") == F.lit("pending")) & (F.col("amount") > 0))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("pending_payments_count"),
            F.sum("amount").alias("total_pending_amount"),
            F.max("payment_date").alias("last_pending_payment_date"),
        )
        .orderBy(F.desc("total_pending_amount"))
    )


# Mart name -> (builder, inputs it takes), in the order the marts are published.
MARTS = {
    "arpu_by_plan_type": (arpu_by_plan_type, ("customers", "billing")),
    "revenue_by_location": (revenue_by_location, ("customers", "billing")),
    "revenue_by_segment": (revenue_by_segment, ("customers", "billing")),
    "revenue_stats_by_plan_operator": (revenue_stats_by_plan_operator, ("customers", "billing")),
    "revenue_by_service_combo": (revenue_by_service_combo, ("services", "billing")),
    "customer_distribution_by_location": (customer_distribution_by_location, ("customers",)),
    "age_distribution_by_plan": (age_distribution_by_plan, ("customers",)),
    "age_by_country_operator": (age_by_country_operator, ("customers",)),
    "customer_status_distribution": (customer_status_distribution, ("customers",)),
    "segment_by_credit_score": (segment_by_credit_score, ("customers",)),
    "new_customers_over_time": (new_customers_over_time, ("customers",)),
    "customer_acquisition_by_operator": (customer_acquisition_by_operator, ("customers",)),
    "device_brand_popularity": (device_brand_popularity, ("devices",)),
    "device_brand_by_plan": (device_brand_by_plan, ("customers", "devices")),
    "device_brand_by_country_operator": (device_brand_by_country_operator, ("customers", "devices")),
    "service_popularity": (service_popularity, ("services",)),
    "service_combinations": (service_combinations, ("services",)),
    "credit_score_payment_behavior": (credit_score_payment_behavior, ("customers", "payments")),
    "payment_issues_stats": (payment_issues_stats, ("customers", "payments")),
    "customers_with_pending_payments": (customers_with_pending_payments, ("payments",)),
}


def mart_controls(marts: dict) -> DataFrame:
    """``table_name, row_count, control_total`` per mart, to compare one publication with another.

    The total sums all counts and amounts, NULLs as 0; customer ids are neither.
    """
    def controls(name: str, mart: DataFrame) -> DataFrame:
        summed = [c for c, kind in mart.dtypes if (kind == "bigint" or kind.startswith("decimal")) and c != "customer_id"]
        total = sum((F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)") for c in summed), F.lit(0))
        return mart.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,2)").alias("control_total")).select(
            F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [controls(name, mart) for name, mart in marts.items()])
