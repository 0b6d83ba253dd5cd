"""Rates at which documents enter a mixture whose domains have given shares of all tokens.

Documents need not belong to one domain: a classifier trained on labelled rows gives each a probability for every
domain, and its tokens count towards all of them in proportion. The rates start at 1 and follow the projected
gradient of the squared difference between the expected tokens per domain and their targets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.common import stored
from telcolake.llm.exact_dedup import row_key
from telcolake.llm.text_model import (
    MAX_LABELLED, class_probabilities, fit_classes, labelled_sample, lexicon_of, with_figures)
from telcolake.llm.tokens import tokenizer, tokenizer_file
from telcolake.sources.tables import read_table

# Shares of the mixture's tokens by domain.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
AT_ONCE = 1000  # texts whose tokens are counted at once


def reviewed_domain() -> Column:
    """Number of the domain in ``TARGETS`` that a row of reviewers' labels stands for."""
    return F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 1, 0).when(F.col("quality") == 0, 1)


def token_counts(tokenizer_path: str):
    """A function of a text column that counts its token ids and the end id that follows them."""
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        texts = [t if isinstance(t, str) else "" for t in texts]
        return pd.Series([len(ids) + 1 for at in range(0, len(texts), AT_ONCE)
                          for ids in tokenizer(tokenizer_path).encode(texts[at:at + AT_ONCE])], dtype="int64")

    return counted


def domain_posteriors(docs: DataFrame, labels: DataFrame, label: Column, domains: int, tokenizer_path: str,
                      max_labelled: int = MAX_LABELLED, carried: tuple = ()) -> DataFrame:
    """``doc_id, tokens, posterior``: the probability of each domain for every document, as an array.

    ``tokens`` counts ids of the tokenizer file at ``tokenizer_path``, so texts without spaces weigh what they should.
    Columns of ``docs`` named in ``carried`` follow.
    """
    sample = F.broadcast(labelled_sample(labels, label, max_labelled))
    lexicon = lexicon_of(stored(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label"), "mix-sample"), domains)
    counted = docs.select("doc_id", "text", token_counts(tokenizer_path)("text").alias("tokens"), *carried)
    rows = stored(with_figures(counted, lexicon, domains), "mix-figures")
    weights, intercepts = fit_classes(rows.join(sample, "doc_id").select("figures", "label"), domains)
    return rows.select("doc_id", "tokens", F.array(*class_probabilities(F.col("figures"), weights, intercepts)).alias("posterior"), *carried)


def _rate(steps: list, posterior: Column) -> Column:
    """The rate after projected steps; each lowers it by the posterior's share of the step, to 0 at least."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*[F.lit(float(g)) for g in step]) for step in steps])
    dot = lambda step: F.aggregate(F.zip_with(step, posterior, lambda g, p: g * p), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - dot(step)))


def mixing_rates(posteriors: DataFrame, targets: list, tolerance: float = 1e-3, most_steps: int = 40) -> DataFrame:
    """``posteriors`` with a nonnegative ``rate`` per document, and whether the rates are ``on_target``.

    The mixture is as large as the corpus allows for its best supplied domain at rate 1. Each step is one sum over
    all documents; rates follow from the few steps taken, so they are never stored in between. A step is scaled by
    how domains overlap in the documents whose rate is above 0, as only those still answer to it, and is halved if
    it leads away from the targets. Stops when every domain is within ``tolerance`` of its target, or no longer
    nears it because no nonnegative rates reach it; ``on_target`` is then false. Empty tables give empty results.
    """
    k, p, tokens, rate = len(targets), F.col("posterior"), F.col("tokens"), F.col("rate")
    share = np.array(targets, float) / sum(targets)
    answering = F.when(rate > 0, tokens).otherwise(0)
    sums = [F.sum(tokens * rate * p[i]) for i in range(k)] + [F.sum(answering * p[i] * p[j]) for i in range(k) for j in range(k)]
    goal, steps, last, halved, on_target = None, [], np.inf, 0, False
    for _ in range(most_steps):
        found = posteriors.select("tokens", "posterior", _rate(steps, p).alias("rate")).agg(*sums).first()
        if found[0] is None:
            break
        now, overlap = np.array(found[:k], float), np.array(found[k:], float).reshape(k, k)
        if goal is None:
            best = int(np.argmax(np.where(share > 0, now, -1)))
            goal = share * now[best] / share[best]
        if np.abs(now - goal).max() <= tolerance * share[share > 0].min() * goal.sum():
            on_target = True
            break
        distance = np.linalg.norm(now - goal)
        if distance < 0.999 * last:
            steps.append(np.linalg.pinv(overlap, rcond=1e-9) @ (now - goal))
            last, halved = distance, 0
        elif halved < 5:
            steps[-1], halved = steps[-1] / 2, halved + 1
        else:
            steps.pop()
            break
    return posteriors.withColumns({"rate": _rate(steps, p), "on_target": F.lit(on_target)})


def drawn(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as its ``rate`` says; ``rated`` has the rates by ``key``, made of id and text.

    The whole part of a rate gives so many copies, and the rest is the chance of one more, drawn by a hash of the key.
    """
    draw = F.pmod(F.xxhash64(F.lit("mix"), F.col("_key")), F.lit(1 << 30)) / float(1 << 30)
    rates = rated.groupBy(F.col("key").alias("_key")).agg(F.max("rate").alias("_rate"))
    copies = (F.floor("_rate") + F.when(draw < F.col("_rate") - F.floor("_rate"), 1).otherwise(0)).cast("int")
    copied = rates.select("_key", copies.alias("_copies")).filter("_copies > 0")
    return docs.withColumn("_key", row_key()).join(copied, "_key").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_key", "_copies", "_copy")


def mixed_documents(docs: DataFrame, labels: DataFrame, tokenizer_path: str) -> DataFrame:
    """The documents drawn at the rates that bring the domains' tokens to their targets."""
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    posteriors = domain_posteriors(keyed, labels, reviewed_domain(), len(TARGETS), tokenizer_path, carried=("key",))
    return drawn(docs, mixing_rates(posteriors, list(TARGETS.values())))


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain posteriors and mixing rates of the folder's ``documents``, with domains learned from ``labels``."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    found = domain_posteriors(docs, labels, reviewed_domain(), len(TARGETS), tokenizer_file("word_bpe_49k.json"))
    shares = [F.col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(TARGETS)]
    return mixing_rates(found, list(TARGETS.values())).select("doc_id", "tokens", *shares, "rate", "on_target")
