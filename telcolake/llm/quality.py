"""A quality classifier that weighs what a document's text says against what its site is known for.

The text classifier gives each document evidence for good quality. Sites are judged by all their documents: a path's
mean is shrunk towards its host's, and a host's towards the mean of all, the more so the fewer documents there are.
How strongly is estimated from how much sites differ (empirical Bayes). A document's own evidence is left out of its
site's, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.common import chosen_rows, stored
from telcolake.llm.exact_dedup import row_key
from telcolake.llm.text_model import MAX_LABELLED, class_probabilities, fit_classes, labelled_sample, with_figures
from telcolake.sources.tables import read_table

_EDGE = 1e-4


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), p))
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame) -> float:
    """How many documents the prior of a group is worth, by the method of moments over ``n, total, squares``.

    Groups that hardly differ beyond chance get a strong prior, groups that differ much a weak one.
    """
    row = groups.agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("total") * F.col("total") / F.col("n")).alias("between"),
        F.sum(F.col("n") * F.col("n")).alias("n2")).first()
    if not row["n"] or row["groups"] < 2 or row["n"] <= row["groups"]:
        return 10.0
    within = max(1e-6, (row["squares"] - row["between"]) / (row["n"] - row["groups"]))
    spread = row["between"] - row["total"] ** 2 / row["n"] - (row["groups"] - 1) * within
    variance = spread / (row["n"] - row["n2"] / row["n"])
    return min(1e4, max(1.0, within / variance)) if variance > 0 else 1e4


def quality_scores(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                   least: float = 0.5, max_labelled: int = MAX_LABELLED, carried: tuple = ()) -> DataFrame:
    """``doc_id, text_quality, host_quality, path_quality, quality, kept`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). ``host`` and ``path`` name the columns that place a document;
    NULL is a site of its own. Documents are kept if ``quality`` is at least ``least``. Without labels of both
    kinds nothing speaks against a document, and all stay. Empty and NULL texts are judged as texts without words.
    Columns of ``docs`` named in ``carried`` follow.
    """
    rows = stored(with_figures(docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), "text", *carried)), "quality-figures")
    sample = rows.join(F.broadcast(labelled_sample(labels, F.col("quality"), max_labelled)), "doc_id")
    weights, intercepts = fit_classes(sample.select("figures", "label"), 2)
    judged = rows.withColumn("text_quality", class_probabilities(F.col("figures"), weights, intercepts)[1])

    p = F.col("text_quality")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")]
    paths = stored(judged.groupBy("host", "path").agg(*sums), "quality-paths")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    overall = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    of_host, of_path = prior_strength(hosts), prior_strength(paths)

    sites = paths.select("host", "path", F.col("n").alias("path_n"), F.col("total").alias("path_total")).join(
        hosts.select(F.col("host").alias("_host"), F.col("n").alias("host_n"), F.col("total").alias("host_total")),
        F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    sites = sites.select(F.struct("host", "path").alias("site"), "path_n", "path_total", "host_n", "host_total")
    host_quality = (of_host * overall + F.col("host_total") - p) / (of_host + F.col("host_n") - 1)
    path_quality = (of_path * F.col("host_quality") + F.col("path_total") - p) / (of_path + F.col("path_n") - 1)
    return (
        judged.withColumn("site", F.struct("host", "path")).join(sites, "site")
        .withColumn("host_quality", host_quality)
        .withColumn("path_quality", path_quality)
        .withColumn("_log_odds", _log_odds(p) - _log_odds(F.lit(overall)) + _log_odds(F.col("path_quality")))
        .withColumn("quality", 1 / (1 + F.exp(-F.col("_log_odds"))))
        .select("doc_id", "text_quality", "host_quality", "path_quality", "quality", (F.col("quality") >= least).alias("kept"), *carried)
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, one row per ``doc_id`` and text."""
    keyed = docs.select("doc_id", "source", "lang", "text", row_key().alias("key"))
    return chosen_rows(docs, row_key(), quality_scores(keyed, labels, carried=("key",)).filter("kept"), F.col("key"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the folder's ``documents``, learned from ``labels``; a source is a host, its languages are its paths."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
