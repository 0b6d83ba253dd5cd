"""Accounting for landed records: where each one ended up between its delivery and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.functions import json as J
from telcolake.operators.cleaned import kept_by_dimension
from telcolake.operators.silver import has_customer_shape

# The newest record of a customer is the greatest by these columns.
_ORDER = ("landed_at", "source_file_name", "record_pos", "delivery_id")


def record_outcomes(validated: DataFrame, parsed_col: str) -> DataFrame:
    """What decides each record's fate, in a few narrow columns.

    ``customer_id`` is NULL for records that give no typed row; ``keeps_customer`` tells whether the dimension would keep
    the customer if this were the newest record.
    """
    v = F.col(parsed_col)
    typed = F.col("record_validated") & has_customer_shape(v)
    email = F.lower(J.string_value(J.get(v, "email")))
    return validated.select(
        *_ORDER, "record_validated", F.when(typed, J.get_as(v, "customer_id", "bigint")).alias("customer_id"),
        F.coalesce(kept_by_dimension(email, J.get_as(v, "age", "int")), F.lit(False)).alias("keeps_customer"))


def reconcile_deliveries(deliveries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per delivery: its records, and how many were rejected, left untyped, superseded, dropped or are current.

    The five counts add up to ``records``. Of copies of a customer's newest record one counts as newest, so ``current``
    over all deliveries is the number of customers in the dimension. Both groupings reduce rows before they shuffle, so
    neither a large delivery nor a customer with very many records gathers in one task.
    """
    typed = F.col("customer_id").isNotNull()
    counts = outcomes.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("record_validated")).alias("rejected"),
        F.count_if(F.col("record_validated") & ~typed).alias("untyped"), F.count_if(typed).alias("typed"))
    newest = outcomes.filter(typed).groupBy("customer_id").agg(F.max(F.struct(*_ORDER, "keeps_customer")).alias("r"))
    placed = newest.groupBy(F.col("r.delivery_id").alias("delivery_id")).agg(
        F.count_if("r.keeps_customer").alias("current"), F.count_if(~F.col("r.keeps_customer")).alias("dropped"))
    joined = deliveries.select("delivery_id", "source_file_name").join(counts, "delivery_id", "left").join(
        placed, "delivery_id", "left").fillna(0, ["records", "rejected", "untyped", "typed", "current", "dropped"])
    return joined.select(
        "delivery_id", "source_file_name", "records", "rejected", "untyped",
        (F.col("typed") - F.col("current") - F.col("dropped")).alias("superseded"), "dropped", "current")
