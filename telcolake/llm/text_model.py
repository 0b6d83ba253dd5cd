"""A softmax classifier of documents over a few figures per text, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a classifier is fitted on, at most; taken by a hash of the id.
MAX_LABELLED = 20_000
CHANCE = 4.0
_SYMBOLS = b"#$%&*|!{}<>[]=~^_\\/+@"
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"


def text_figures(text: str | None, lexicon: dict | None = None, classes: int = 0) -> list:
    """Figures of a whole text: number of words, their variety and length, and shares of kinds of characters.

    With a ``lexicon`` of word weights by class, the sum of the weights of the text's distinct words follows.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    distinct = set(words)
    n, size = len(words), max(1, len(raw))
    share = lambda kind: math.sqrt((len(raw) - len(raw.translate(None, kind))) / size)
    figures = [math.log1p(n), math.log1p(len(distinct)), len(distinct) / max(1, n), math.log1p(size / max(1, n)),
               share(_SYMBOLS), share(_CAPITALS), share(_DIGITS)]
    if lexicon is not None:
        sums = np.zeros(classes)
        for word in distinct & lexicon.keys():
            sums += lexicon[word]
        figures += np.clip(sums, -20, 20).tolist()
    return figures


def with_figures(docs: DataFrame, lexicon: dict | None = None, classes: int = 0) -> DataFrame:
    """``docs`` with ``figures array<double>`` and the number of ``words`` of each text, without the text."""
    @F.pandas_udf("array<double>")
    def figures(texts: pd.Series) -> pd.Series:
        return pd.Series([text_figures(t, lexicon, classes) for t in texts])

    rest = [c for c in docs.columns if c != "text"]
    return docs.select(*rest, figures("text").alias("figures")).withColumn(
        "words", F.round(F.expm1(F.col("figures")[0])).cast("long"))


def labelled_sample(labels: DataFrame, label: Column, most: int = MAX_LABELLED) -> DataFrame:
    """At most ``most`` rows ``doc_id, label`` with both set, chosen by a hash of the id."""
    rows = labels.select("doc_id", label.cast("int").alias("label")).dropna()
    return rows.orderBy(F.xxhash64("doc_id"), "label").limit(most)


def lexicon_of(texts: DataFrame, classes: int, words: int = 400) -> dict:
    """For each class the ``words`` words that mark it best, with their log odds in every class.

    ``texts`` are labelled rows ``text, label``; a word counts once per text. Words that a class has no oftener than
    chance would give, within ``CHANCE`` standard deviations, say nothing about new texts and are left out.
    """
    split = F.array_distinct(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[\x20\x09-\x0D]+"))
    of_class = [F.count(F.when(F.col("label") == k, 1)).alias(f"n{k}") for k in range(classes)]
    total = [v or 0 for v in texts.agg(*of_class).first()]
    counts = texts.select("label", F.explode(split).alias("word")).filter("word != ''").groupBy("word").agg(*of_class)
    everything, seen = max(1, sum(total)), sum(F.col(f"n{k}") for k in range(classes))
    chosen: dict = {}
    for k in range(classes):
        excess = (F.col(f"n{k}") - seen * total[k] / everything) / F.sqrt(seen * max(total[k], 1) / everything + 1)
        for row in counts.filter(excess > CHANCE).orderBy(excess.desc(), "word").limit(words).collect():
            inside = [(row[f"n{j}"] + 0.5) / (total[j] + 1) for j in range(classes)]
            outside = [(sum(row[1:]) - row[f"n{j}"] + 0.5) / (sum(total) - total[j] + 1) for j in range(classes)]
            chosen[row["word"].encode().lower()] = np.log(np.array(inside) / np.array(outside))
    return chosen


def fit_classes(rows: DataFrame, classes: int):
    """Weights and intercepts of a softmax regression of ``label`` on ``figures``; all 0 without two classes."""
    present = sorted(r["label"] for r in rows.select("label").distinct().limit(classes + 1).collect())
    width = len((rows.select("figures").first() or [[]])[0])
    weights, intercepts = np.zeros((classes, width)), np.zeros(classes)
    if len(present) < 2:
        return weights, intercepts
    # Classes without rows are left out of the fit, where their intercepts would be infinite, and are never likely.
    place = F.array_position(F.array(*map(F.lit, present)), F.col("label")) - 1
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(
        rows.select(array_to_vector("figures").alias("features"), place.cast("double").alias("label")))
    intercepts[:] = -30.0
    weights[present], intercepts[present] = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    return weights, intercepts


def class_probabilities(figures: Column, weights: np.ndarray, intercepts: np.ndarray) -> list:
    """One probability column per class."""
    scores = [F.lit(float(b)) + sum((figures[j] * float(w) for j, w in enumerate(own)), F.lit(0.0))
              for own, b in zip(weights, intercepts)]
    return [1 / sum((F.exp(F.least(other - own, F.lit(50.0))) for other in scores), F.lit(0.0)) for own in scores]
