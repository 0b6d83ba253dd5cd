"""Importance resampling of documents towards the word distribution of target texts.

Every run of consecutive words is a feature and falls into one of a fixed number of buckets by its CRC. A bucket's gain
says how much more common it is in the target texts than in the documents. A document weighs the mean gain of its
features, and noise with a Gumbel distribution turns the highest scores into a random draw by weight without
replacement.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from telcolake.llm.common import stored, with_running_total
from telcolake.sources.tables import read_table

# ASCII letters and digits, and every character beyond ASCII, after capitals A to Z became small.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
REMEMBERED = 500_000  # pieces and features that a worker remembers
NOISE_RANGE = 1 << 32


class _Remembered(dict):
    """Results of a function by argument, forgotten when they become too many."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = found = self._function(key)
        return found


class FeatureBuckets:
    """The buckets of a text's features: runs of 1 to ``longest`` words, joined by one space."""

    def __init__(self, buckets: int = BUCKETS, longest: int = 1):
        split = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)
        # No word holds a space, so the pieces between spaces are split once each.
        self._words = _Remembered(lambda piece: [word for word, _ in split.pre_tokenize_str(piece)])
        self._bucket = _Remembered(lambda feature: zlib.crc32(feature.encode()) % buckets)
        self._longest = longest

    def __call__(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and a bucket for each feature."""
        lowered = (text or "").encode("utf-8", "replace").lower().decode()  # of bytes, only A to Z have small forms
        words = [word for piece in lowered.split(" ") for word in self._words[piece]]
        line = " ".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts, found = ends - lengths, []
        for more in range(min(self._longest, len(words))):
            found += [self._bucket[line[a:b]] for a, b in zip(starts[:len(starts) - more].tolist(), ends[more:].tolist())]
        return len(words), np.array(found, np.uint32)


def with_buckets(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """``texts`` without ``text``, with ``n_words``, ``n_features`` and the features' ``buckets`` in one binary value."""
    of_text = FeatureBuckets(buckets, longest)

    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def counted(batch: pd.Series) -> pd.DataFrame:
        rows = [of_text(text) for text in batch]
        return pd.DataFrame({"n_words": [n for n, _ in rows], "n_features": [len(x) for _, x in rows],
                             "buckets": [x.tobytes() for _, x in rows]})

    rest = [c for c in texts.columns if c != "text"]
    return texts.select(*rest, counted("text").alias("_found")).select(*rest, "_found.*")


def bucket_counts(bucketed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows lie in each bucket; tasks count their own rows before the shuffle."""
    def count(frames):
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["buckets"]), np.uint32), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    found = np.zeros(buckets, np.int64)
    counts = bucketed.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counts.collect():  # one row per bucket at most
        found[bucket] = n
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents, rounded down."""
    every, wanted, size = int(documents.sum()), int(target.sum()), len(documents)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (every + size) / ((s + 1) * (wanted + size))))
        for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable made from a hash of the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / NOISE_RANGE
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
              buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; rows with a ``rank`` are drawn.

    ``target`` has the ``text`` of what the draw should resemble. ``percent`` of the documents with at least
    ``least_words`` words are drawn, the number rounded down: those with the highest scores, equal ones by ``doc_id``.
    NULL and empty texts have no features and weight 0. A NULL ``doc_id`` has noise of its own and comes first among
    equal scores; repeated rows are ranked one after another. Empty tables give empty results.
    """
    found = stored(with_buckets(docs.select("doc_id", "text"), buckets, longest), "feature-buckets", "zstd")
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(with_buckets(target.select("text"), buckets, longest), buckets))

    @F.pandas_udf("long")
    def weight(values: pd.Series) -> pd.Series:
        rows = [gains[np.frombuffer(x, np.uint32)] for x in values]
        return pd.Series([int(x.sum()) // max(1, len(x)) for x in rows], dtype="int64")

    eligible = (F.col("n_words") >= least_words).cast("long")
    scored = stored(found.select("doc_id", "n_features", weight("buckets").alias("weight"), eligible.alias("_eligible"))
                    .withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "document-scores")
    drawn = (scored.agg(F.sum("_eligible")).first()[0] or 0) * percent // 100
    order = [F.col("_eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    return with_running_total(scored, order, "_eligible", "_before").select(
        "doc_id", "n_features", "weight", "score",
        F.when((F.col("_eligible") == 1) & (F.col("_before") < drawn), F.col("_before") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the folder's ``documents``, drawn towards the words of ``benchmark``."""
    return resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
