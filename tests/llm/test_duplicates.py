"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from conftest import ODD_ROWS
from telcolake.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from telcolake.llm.simhash import linked_in_node, near_duplicates, near_links, simhash, without_near_duplicates
from telcolake.operators.identity import connected_components


def _groups():
    groups: dict = {}
    for doc_id, text, *_ in ODD_ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return groups


def test_exact_duplicates_match_brute_force_even_if_hashes_collide(spark, odd_docs, no_docs):
    expected = sorted(
        (str(d), str(min((x for x in ids if x is not None), default=None)), len(ids)) for ids in _groups().values() for d in ids)
    for content_hash in (F.md5, lambda text: F.substring(F.md5(text), 1, 0), lambda text: F.lit("same")):
        rows = exact_duplicates(odd_docs, content_hash).collect()
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in rows) == expected
    assert exact_duplicates(no_docs).count() == 0


def test_one_row_of_each_text_stays_whole(odd_docs):
    left = without_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len(_groups())


def test_simhash_counts_shingles_by_hand():
    assert simhash(None) == simhash(" \n") == 0
    assert simhash("The cat") == simhash("the   CAT\n") != 0
    assert simhash("a b c") == 0xFFFFFFFFFFFFFFFF & simhash("A B C")


def test_links_match_all_pairs(spark):
    """Few bits vary, so that nodes overflow and are divided."""
    rng = random.Random(5)
    base = rng.getrandbits(64)
    prints = sorted({base ^ sum(1 << rng.randrange(0, 64, 5) for _ in range(rng.randrange(6))) for _ in range(700)})
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                root[top(b)] = top(a)
    expected = {frozenset(p for p in prints if top(p) == t) for t in set(map(top, prints))}
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2, node_size=40)
    rows = connected_components(links, node="fingerprint", via="via").collect()
    found: dict = {}
    for r in rows:
        found.setdefault(r["component_id"], set()).add(r["fingerprint"] % (1 << 64))
    assert {frozenset(x) for x in found.values()} == {x for x in expected if len(x) > 1}
    inside = linked_in_node(np.array(prints, np.uint64), 2)
    assert len(set(inside.tolist())) == len(expected)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD_ROWS)
    assert {r["component_id"] for r in rows if r["fingerprint"] == 0} == {5}
    assert without_near_duplicates(odd_docs).filter("doc_id = 3").count() == 0
    assert near_duplicates(no_docs).count() == 0
