"""Importance resampling against a plain version, with features of one word and of several."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telcolake.llm.importance import resampled
from telcolake.sources.tables import read_table


def plain(docs, target, percent, least_words, buckets, longest):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    own = [(doc_id, *features(text)) for doc_id, text in docs]
    s, t = Counter(b for _, _, x in own for b in x), Counter(b for text in target for b in features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = []
    for doc_id, words, found in own:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words])
    enough = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(enough[:len(enough) * percent // 100])}
    return sorted((tuple(r[:4]) + (ranks.get(id(r)),) for r in rows), key=str)


@pytest.mark.parametrize("longest, percent, buckets", [(1, 10, 10_000), (3, 35, 50)])
def test_matches_a_plain_version(spark, sf0001, longest, percent, buckets):
    docs, target = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "benchmark")
    found = resampled(docs, target, percent=percent, buckets=buckets, longest=longest).collect()
    expected = plain([(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in target.collect()], percent, 20, buckets, longest)
    assert sorted(map(tuple, found), key=str) == expected


def test_odd_rows(spark, odd_docs, no_docs):
    target = spark.createDataFrame([("One two",), (None,), ("",)], "text string").withColumn("n_words", F.lit("x"))
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    found = resampled(odd_docs, target, percent=50, least_words=2).collect()
    ranks = sorted(r["rank"] for r in found if r["rank"])
    expected = plain(rows, ["One two", None, ""], 50, 2, 10_000, 1)
    # Which of several rows with one id and score has which rank is open.
    strip = lambda some: sorted((tuple(r)[:4] for r in some), key=str)
    assert strip(found) == strip(expected) and ranks == sorted(r[4] for r in expected if r[4])
    assert resampled(no_docs, target).count() == 0
    assert resampled(odd_docs, target.filter("false")).count() == len(rows)
