"""Plan shape and partitioning invariants of the jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from telcolake.plans import bronze, cleaned, gold


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [
    bronze.validate_landed_records, cleaned.customers_cleaned, cleaned.devices_cleaned,
    gold.revenue_stats_by_plan_operator, gold.device_brand_by_country_operator, gold.customer_360,
])
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(gold.arpu_by_plan_type(spark, sf001))
    billing_scan = [line for line in plan.splitlines() if "customer_billing.parquet" in line]
    assert billing_scan and all("credit_limit" not in line for line in billing_scan)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    jobs = [cleaned.customers_cleaned, cleaned.payments_cleaned, gold.revenue_stats_by_plan_operator,
            gold.service_combinations]
    before = [sorted(map(str, j(spark, sf001).collect())) for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = [sorted(map(str, j(spark, sf001).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
