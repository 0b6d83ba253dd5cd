"""Churn classifier: predict which customers are, or will later be found, inactive or suspended.

Features come from the cleaned tables, each child reduced to one row per
customer before the joins: profile (age, credit score, plan, carrier, country),
billing (rows, highest and mean bill, data allowance), devices (distinct
brands), services (distinct types) and payments (count, failure and pending
shares). A logistic regression from Spark ML is fitted on a training split of
the customers whose status is known and scored on every customer; the held-out
split measures it. The forecast learns from statuses observed after the features'
time, so it tells who is likely to leave, not who has left.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolake import rules
from telcolake.operators.cleaning import standardize_statuses
from telcolake.sources.storage import stored

CATEGORICAL = ("plan_type", "operator", "country")
NUMERIC = (
    "age", "credit_score", "bill_rows", "max_bill", "mean_bill", "mean_data_gb", "brands", "services",
    "payments", "failed_share", "pending_share",
)


def churned(status: Column) -> Column:
    """1.0 for inactive or suspended, 0.0 for active, NULL for any other status."""
    return F.when(status.isin(*rules.CHURNED_STATUSES), F.lit(1.0)).when(status == F.lit("active"), F.lit(0.0))


def churn_features(
    customers: DataFrame, billing: DataFrame, devices: DataFrame, services: DataFrame, payments: DataFrame
) -> DataFrame:
    """One row per cleaned customer with the classifier's features and its label.

    ``label`` is 1.0 for inactive or suspended, 0.0 for active, NULL when the
    status is unknown. Missing numbers are 0 with the count columns telling
    absence apart.
    """
    bills = billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bill_rows"),
        F.max("monthly_bill_usd").cast("double").alias("max_bill"),
        F.avg(F.col("monthly_bill_usd").cast("double")).alias("mean_bill"),
        F.avg("monthly_data_gb").alias("mean_data_gb"),
    )
    brands = devices.filter(F.col("brand").isNotNull()).select("customer_id", "brand").distinct().groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("brands"))
    svc = services.select("customer_id", "service_type").distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("services"))
    pay = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.when(F.col("status") == "failed", 1.0).otherwise(0.0)).alias("failed_share"),
        F.avg(F.when(F.col("status") == "pending", 1.0).otherwise(0.0)).alias("pending_share"),
    )
    base = customers.select(
        "customer_id", "status", *CATEGORICAL,
        F.col("age").cast("double").alias("age"), F.col("credit_score").cast("double").alias("credit_score"),
    )
    joined = base
    for part in (bills, brands, svc, pay):
        joined = joined.join(part, "customer_id", "left")
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    filled.update({c: F.coalesce(F.col(c), F.lit("unknown")) for c in CATEGORICAL})
    return joined.withColumns(filled).withColumn("label", churned(F.col("status")))


def churn_pipeline(reg_param: float = 0.01, max_iter: int = 50, categories: tuple = CATEGORICAL) -> Pipeline:
    """Index and one-hot encode the categories, assemble the features, fit a logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categories]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categories],
                            outputCols=[f"{c}_vec" for c in categories], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_vec" for c in categories], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def churn_status_classifier(features: DataFrame, holdout_fraction: float = 0.2, seed: int = 42,
                            categories: tuple = CATEGORICAL) -> DataFrame:
    """Fit on a training split of labelled customers and score every customer.

    Columns: ``customer_id``, ``status``, ``label`` (NULL when unknown),
    ``churn_probability``, ``predicted_churn``, ``split`` (``train``, ``holdout``
    or ``unlabelled``) and ``holdout_auc``, the area under the ROC curve on the
    held-out customers (the same on every row). A hash of the id decides the split,
    so a customer stays on its side however the input is partitioned.
    """
    drawn = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(10_000)) < holdout_fraction * 10_000
    split = F.when(F.col("label").isNull(), "unlabelled").when(drawn, "holdout").otherwise("train")
    features = stored(features.withColumn("split", split), "churn-features")
    holdout = features.filter("split = 'holdout'")
    model = churn_pipeline(categories=categories).fit(features.filter("split = 'train'"))
    scored_holdout = model.transform(holdout)
    auc = None
    if scored_holdout.limit(1).count():
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            scored_holdout)
    return model.transform(features).select(
        "customer_id", "status", "label",
        vector_to_array("probability")[1].alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
        "split",
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def later_status(observations: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``customer_id, later_status``: the status in which each customer was last found, unknown ones left out."""
    known = standardize_statuses(observations, dictionary).filter(churned(F.col("status")).isNotNull())
    last = known.groupBy("customer_id").agg(F.max(F.struct("observed_on", "status")).alias("last"))
    return last.select("customer_id", F.col("last.status").alias("later_status"))


def churn_forecast(features: DataFrame, later: DataFrame, holdout_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """How likely each customer is to be found inactive or suspended later on; columns as ``churn_status_classifier``.

    ``label`` comes from ``later``, observed after everything that ``features`` hold. The status at the features' time
    is one more feature. Customers who were not observed are scored too.
    """
    labelled = features.drop("label").join(later, "customer_id", "left").withColumns(
        {"label": churned(F.col("later_status")), "status": F.coalesce("status", F.lit("unknown"))})
    return churn_status_classifier(labelled, holdout_fraction, seed, (*CATEGORICAL, "status"))
