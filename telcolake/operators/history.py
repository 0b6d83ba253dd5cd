"""Customer history: periods in which plan, carrier, place and status held, and churn from them.

Periods are built from neighbouring record versions. Neighbours are compared within a customer's day first; then only one
row per customer and day is ordered over the whole customer. So a customer with a large share of all versions is
spread over tasks by day, and no task sorts more of a customer than a day of versions or a row per day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.functions.numbers import exact_share
from telcolake.operators.cleaning import CUSTOMER_STANDARDIZERS, standardize
from telcolake.operators.relational import LATEST_ORDER, keep_latest

HISTORY_COLUMNS = ("plan_type", "operator", "country", "city", "status")
LOST_STATUSES = ("inactive", "suspended")
_MICROS_PER_DAY = 86_400_000_000


def _day(instant: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY))


def customer_history(customers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per period of equal standardised plan, carrier, country, city and status of a customer.

    Every record version counts, whatever its e-mail or age; of versions with one timestamp only the last does. A
    period ends where the next begins; the current one has no end. A value that returns later starts a new period.
    ``versions`` counts the versions of a period.
    """
    narrow = customers.select("customer_id", *HISTORY_COLUMNS, *LATEST_ORDER)
    versions = keep_latest(narrow, ["customer_id", "ingestion_timestamp"])
    known = standardize(versions, dictionary, [s for s in CUSTOMER_STANDARDIZERS if s.column in HISTORY_COLUMNS])
    rows = known.select("customer_id", _day(F.col("ingestion_timestamp")).alias("day"),
                        F.col("ingestion_timestamp").alias("at"), F.struct(*HISTORY_COLUMNS).alias("state"))

    in_day = Window.partitionBy("customer_id", "day").orderBy("at")
    over_days = Window.partitionBy("customer_id").orderBy("day")
    rows = rows.withColumns({"nth": F.row_number().over(in_day), "previous": F.lag(F.struct("state")).over(in_day)})
    days = rows.groupBy("customer_id", "day").agg(
        F.max(F.struct("at", "state"))["state"].alias("last_state"), F.count(F.lit(1)).alias("n"))
    days = days.select(
        "customer_id", "day", F.lag(F.struct(F.col("last_state").alias("state"))).over(over_days).alias("day_before"),
        (F.sum("n").over(over_days) - F.col("n")).alias("n_before"))

    # ``previous`` is a struct around the state, so that no earlier version differs from one without values.
    before = F.coalesce("previous", "day_before")
    starts = rows.join(days, ["customer_id", "day"]).filter(
        before.isNull() | ~before["state"].eqNullSafe(F.col("state"))).select(
        "customer_id", "day", "state", F.struct("at", (F.col("n_before") + F.col("nth")).alias("nth")).alias("start"))
    starts = starts.withColumn("next_in_day", F.lead("start").over(Window.partitionBy("customer_id", "day").orderBy("start")))
    later = starts.groupBy("customer_id", "day").agg(F.min("start").alias("first")).select(
        "customer_id", "day", F.lead("first").over(over_days).alias("next_day"))
    totals = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total"))
    following = F.coalesce("next_in_day", "next_day")
    return starts.join(later, ["customer_id", "day"]).join(totals, "customer_id").select(
        "customer_id", F.col("start.at").alias("valid_from"), following["at"].alias("valid_to"),
        following.isNull().alias("is_current"), *[F.col(f"state.{c}").alias(c) for c in HISTORY_COLUMNS],
        (F.coalesce(following["nth"], F.col("total") + 1) - F.col("start.nth")).cast("long").alias("versions"))


def _month(micros: Column) -> Column:
    """The number of an instant's month in UTC, counted from year 0."""
    date = F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.year(date) * 12 + F.month(date) - 1


def monthly_churn_rate(history: DataFrame, last_month: _dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per month up to ``last_month``: customers active at its start, and those lost and won back by its end.

    Lost customers are inactive or suspended at the month's end, returned ones were at its start; changes undone within
    a month do not count. Each period becomes the range of month starts that it covers, so no row per month or day is
    made: the active are counted where ranges begin and end, and only customers whose status differs between two
    covering periods are looked at for a change. Months without active customers are left out.
    """
    end = last_month.year * 12 + last_month.month  # the start of the month after the last
    covered = history.select(
        "customer_id", "status", (_month(F.unix_micros("valid_from") - 1) + 1).alias("first"),
        F.least(F.coalesce(_month(F.unix_micros("valid_to") - 1), F.lit(end)), F.lit(end)).alias("last"),
    ).filter("first <= last")
    lost, active = F.col("status").isin(*LOST_STATUSES), F.col("status") == "active"

    edges = covered.filter(active & (F.col("first") < end)).select(F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("change")))).alias("edge")).select("edge.*")
    # A customer has one such row per month at most.
    following = F.lead("status").over(Window.partitionBy("customer_id").orderBy("first"))
    changes = covered.withColumn("next_status", following).select(
        F.col("last").alias("month"), F.lit(0).alias("change"),
        (active & F.col("next_status").isin(*LOST_STATUSES)).cast("int").alias("lost"),
        (lost & (F.col("next_status") == "active")).cast("int").alias("returned"),
    ).filter("lost + returned > 0")
    by_month = edges.withColumns({"lost": F.lit(0), "returned": F.lit(0)}).unionByName(changes).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("change", "lost", "returned")])
    every = by_month.agg(F.min("month").alias("first")).select(F.explode(F.sequence("first", F.lit(end - 1))).alias("month"))
    # From here on there is one row per month.
    months = every.join(by_month, "month", "left").withColumn(
        "active_at_start", F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("month")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return months.filter("active_at_start > 0").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        F.col("active_at_start").cast("long").alias("active_at_start"), count("lost"), count("returned"),
        exact_share(F.coalesce("lost", F.lit(0)), F.col("active_at_start")).alias("churn_pct"))


def payments_by_plan_in_force(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly paid, pending and failed amounts by the plan and carrier that held when each payment was made.

    Payments before a customer's first period count under that one; payments without a date are left out. Payments are
    summed by customer, date and status before they meet the periods.
    """
    amount = lambda status: F.sum(F.when(F.col("status") == status, F.col("amount"))).alias(f"{status}_amount")
    statuses = ("paid", "pending", "failed")
    daily = payments.filter(F.col("payment_date").isNotNull()).groupBy("customer_id", "payment_date").agg(
        F.count(F.lit(1)).alias("payments"), *map(amount, statuses))
    first = history.groupBy("customer_id").agg(F.min("valid_from").alias("first_from"))
    periods = history.join(first, "customer_id").select(
        "customer_id", "plan_type", "operator", F.unix_micros("valid_to").alias("until"),
        F.when(F.col("valid_from") > F.col("first_from"), F.unix_micros("valid_from")).alias("since"))
    at = F.unix_date("payment_date").cast("long") * _MICROS_PER_DAY
    in_force = (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (F.col("until") > at))
    return daily.join(periods, "customer_id").filter(in_force).groupBy(
        F.trunc("payment_date", "month").alias("month"), "plan_type", "operator").agg(
        F.sum("payments").alias("payments"),
        *[F.coalesce(F.sum(f"{s}_amount"), F.lit(0)).cast("decimal(38,2)").alias(f"{s}_amount") for s in statuses])
