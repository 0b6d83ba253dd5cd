"""Report roll-ups over the marts, and profile and trend reports over the cleaned tables.

Roll-ups read an already aggregated mart, whose size is bounded by its
grouping keys, not by the data behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.functions.numbers import exact_share


def top_k(mart: DataFrame, metric: str, k: int, tie_break: list) -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``tie_break`` ascending (NULLs last), ranked 1..k.

    The limit is the feature; Spark computes a top-k per partition before merging.
    """
    order = [F.col(metric).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    top = mart.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def revenue_by_country(revenue_by_location: DataFrame) -> DataFrame:
    """City revenue summed per country."""
    return revenue_by_location.groupBy("country").agg(
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue")
    )


def customers_by_country(distribution_by_location: DataFrame) -> DataFrame:
    """City customer counts summed per country."""
    return distribution_by_location.groupBy("country").agg(F.sum("customer_count").alias("customer_count"))


def monthly_acquisition_summary(new_customers: DataFrame) -> DataFrame:
    """Mean registrations per observed month, and the busiest and quietest months.

    Ties go to the latest month. One row; NULL fields when there are no months.
    """
    m = F.col("mes_anio")
    n = F.col("total_nuevos_clientes")
    agg = new_customers.agg(
        F.avg(n).alias("avg_per_month"),
        F.max(F.struct(n.alias("c"), m.alias("m"))).alias("_max"),
        F.min(F.struct(n.alias("c"), (-F.unix_date(m)).alias("d"))).alias("_min"),
    )
    return agg.select(
        "avg_per_month",
        F.col("_max.m").alias("max_month"),
        F.col("_max.c").alias("max_count"),
        F.date_from_unix_date(-F.col("_min.d")).alias("min_month"),
        F.col("_min.c").alias("min_count"),
    )


def operator_acquisition_summary(acquisition: DataFrame) -> DataFrame:
    """Total, monthly mean and monthly peak of new customers per carrier."""
    n = F.col("total_nuevos_clientes")
    return acquisition.groupBy("operator").agg(
        F.sum(n).alias("total_new"), F.avg(n).alias("avg_per_month"), F.max(n).alias("peak_month_count")
    )


def pending_payments_summary(pending: DataFrame) -> DataFrame:
    """Headline figures on customers with pending payments.

    The most frequent pending count is reported both as its mode (smallest on
    ties) and as the maximum, since both readings are in use.
    """
    return pending.agg(
        F.count(F.lit(1)).alias("customers"),
        F.max("total_pending_amount").alias("max_total_pending"),
        F.max("last_pending_payment_date").alias("latest_pending_date"),
        F.max("pending_payments_count").alias("max_pending_count"),
        F.mode("pending_payments_count", deterministic=True).alias("mode_pending_count"),
    )


def share_within_group(mart: DataFrame, keys: list, measure: str, out: str = "share") -> DataFrame:
    """Each row's exact percentage of the ``measure`` total of rows with the same ``keys``.

    NULL keys are equal. With no keys the total is over the whole mart, a one-row
    aggregate broadcast to every row. A mart has one row per group, so a window
    partition holds at most the groups that share its keys.
    """
    if not keys:
        total = mart.agg(F.sum(measure).alias("_total"))
        return mart.crossJoin(F.broadcast(total)).withColumn(
            out, exact_share(F.col(measure), F.col("_total"))
        ).drop("_total")
    w = Window.partitionBy(*[F.col(k) for k in keys])
    return mart.withColumn(out, exact_share(F.col(measure), F.sum(measure).over(w)))


def pearson_correlation(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """One row: ``n`` and the sample Pearson correlation, NULL when n < 2 or a side is constant."""
    pairs = df.select(x.cast("double").alias("_x"), y.cast("double").alias("_y"))
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("_x", "_y").alias("_cov"),
        F.var_samp("_x").alias("_vx"),
        F.var_samp("_y").alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.select("n", F.when(ok, r).alias("pearson_r"))


def credit_score_failure_correlation(behavior: DataFrame) -> DataFrame:
    """Correlation between credit score and payment failure rate over customers with a score."""
    scored = behavior.filter(F.col("credit_score").isNotNull())
    return pearson_correlation(
        scored, F.col("credit_score"), F.col("pagos_fallidos").cast("double") / F.col("total_pagos")
    )


def churn_trend_by_registration_month(customers: DataFrame, churned: tuple = rules.CHURNED_STATUSES) -> DataFrame:
    """Share of customers no longer active, per registration month."""
    return (
        customers.filter(F.col("registration_date").isNotNull())
        .groupBy(F.trunc("registration_date", "month").alias("mes_anio"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("status").isin(*churned)).alias("churned"),
        )
        .withColumn("churn_pct", exact_share(F.col("churned"), F.col("customers")))
        .orderBy("mes_anio")
    )


def customer_360(
    customers: DataFrame, billing: DataFrame, devices: DataFrame, services: DataFrame, payments: DataFrame
) -> DataFrame:
    """One profile row per cleaned customer with billing, device, service and payment behaviour.

    Each child is reduced to one row per customer (partial aggregation; brand and
    service sets are bounded by their vocabularies) before the one-to-one joins.
    """
    bills = billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bill_rows"), F.max("monthly_bill_usd").alias("max_bill")
    )
    brands = devices.filter(F.col("brand").isNotNull()).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("brand")).alias("brands")
    )
    svc = services.groupBy("customer_id").agg(F.sort_array(F.collect_set("service_type")).alias("services"))
    pay = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == F.lit("failed")).alias("failed_payments"),
        F.sum(F.when((F.col("status") == F.lit("pending")) & (F.col("amount") > 0), F.col("amount"))).alias(
            "pending_amount"
        ),
    )
    base = customers.select("customer_id", "plan_type", "operator", "country", "city", "status", "credit_score")
    joined = base.join(bills, "customer_id", "left").join(brands, "customer_id", "left")
    joined = joined.join(svc, "customer_id", "left").join(pay, "customer_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        "customer_id", "plan_type", "operator", "country", "city", "status", "credit_score",
        F.coalesce("bill_rows", F.lit(0).cast("long")).alias("bill_rows"),
        "max_bill",
        F.coalesce("brands", empty).alias("brands"),
        F.coalesce("services", empty).alias("services"),
        F.coalesce("payments", F.lit(0).cast("long")).alias("payments"),
        F.coalesce("failed_payments", F.lit(0).cast("long")).alias("failed_payments"),
        F.col("pending_amount").cast("decimal(22,2)").alias("pending_amount"),
    )


def approx_device_brand_reach(customers: DataFrame, devices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per country and brand with HyperLogLog++ sketches.

    Sketches merge across partitions, so memory per group stays fixed however many
    rows it has; ``rsd`` is the relative standard deviation of the estimate.
    """
    facts = customers.select("customer_id", "country").join(
        devices.filter(F.col("brand").isNotNull()).select("customer_id", "brand"), "customer_id", "inner"
    )
    return facts.groupBy("country", "brand").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_users")
    )


def approx_revenue_quantiles_by_plan_operator(
    customers: DataFrame, billing: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate bill quartiles per plan type and carrier, with the exact row count.

    Quantile sketches keep memory per group bounded; a rank error of about
    ``1 / accuracy`` of the group size.
    """
    facts = customers.select("customer_id", "plan_type", "operator").join(
        billing.filter(F.col("monthly_bill_usd").isNotNull()).select("customer_id", "monthly_bill_usd"),
        "customer_id",
        "inner",
    )
    q = F.percentile_approx("monthly_bill_usd", [0.25, 0.5, 0.75], accuracy)
    return facts.groupBy("plan_type", "operator").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "plan_type",
        "operator",
        "n",
        F.col("_q")[0].cast("decimal(12,2)").alias("q25"),
        F.col("_q")[1].cast("decimal(12,2)").alias("q50"),
        F.col("_q")[2].cast("decimal(12,2)").alias("q75"),
    )
