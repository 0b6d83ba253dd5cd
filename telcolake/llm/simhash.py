"""Near-duplicate documents by SimHash, found through a hierarchical index in Gray order.

Upper nodes of the index are masked bit patterns: fingerprints that agree on the masked bits share a node. Two
fingerprints that differ in at most ``distance`` bits agree on at least one of ``distance + 1`` blocks, so they meet
below one of those nodes. A node too large for one task is divided in the same way by the bits that its mask leaves
open, until each node is small; there are at most 2^bits fingerprints below a mask, so this ends. Inside a node the
fingerprints lie in Gray order, where neighbours share most bits. Runs of them are summarised by the bits on which
they agree, and two runs are compared only if those bits differ in few enough places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.common import chosen_rows, stored
from telcolake.llm.exact_dedup import row_key
from telcolake.operators.identity import connected_components
from telcolake.sources.tables import read_table

# Fingerprints compared within one node.
NODE_SIZE = 2_000
RUN = 32


def simhash(text: str | None, words: int = 3) -> int:
    """64-bit SimHash over shingles of lower-cased words, repeats included; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(x) for x in zip(*(found[i:] for i in range(words)))] or [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(shingles))
    bits, step = np.zeros(64, np.int64), 1 << 16
    for at in range(0, len(hashes), step):
        bits += np.unpackbits(hashes[at:at + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3, carried: tuple = ()) -> DataFrame:
    """``doc_id`` and the SimHash of each whole text as a signed long, then the columns named in ``carried``."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"), *carried)


def blocks(mask: int, parts: int) -> list:
    """The bits that ``mask`` leaves open, in ``parts`` masks of about equal size."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [sum(1 << b for b in free[len(free) * i // parts:len(free) * (i + 1) // parts]) for i in range(parts)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _below(nodes: DataFrame, masks: list, parts: int) -> DataFrame:
    """The members of ``nodes`` under each node's own divisions."""
    children = F.create_map(*[x for m in masks for x in (
        F.lit(_signed(m)), F.array(*[F.lit(_signed(m | b)) for b in blocks(m, parts)]))])
    return nodes.select("fingerprint", F.explode(children[F.col("mask")]).alias("mask")).distinct()


def linked_in_node(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each of one node's fingerprints, the position of one that stands for all it is linked to here."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):  # the place of each bit pattern in Gray order
        rank ^= rank >> np.uint64(shift)
    order = np.argsort(rank, kind="stable")
    codes = prints[order]
    starts = np.arange(0, len(codes), RUN)
    all_set, any_set = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    agreed = ~(all_set ^ any_set)
    root = np.arange(len(codes))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, start in enumerate(starts):
        apart = np.bitwise_count((all_set[i:] ^ all_set[i]) & agreed[i:] & agreed[i])
        for j in i + np.flatnonzero(apart <= distance):
            mine, other = codes[start:start + RUN], codes[starts[j]:starts[j] + RUN]
            for a, b in zip(*np.nonzero(np.bitwise_count(mine[:, None] ^ other[None, :]) <= distance)):
                a, b = top(start + a), top(starts[j] + b)
                root[max(a, b)] = min(a, b)
    found = np.empty(len(codes), np.int64)
    found[order] = order[[top(i) for i in range(len(codes))]]
    return found


def near_links(prints: DataFrame, distance: int, node_size: int = NODE_SIZE) -> DataFrame:
    """``(fingerprint, via)`` rows: fingerprints that share a ``via`` are linked, and all links are covered.

    ``prints`` holds distinct fingerprints. A node's members are linked through one of them, so their number grows
    with the fingerprints, never with the pairs.
    """
    parts = distance + 1
    level = stored(prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(b)) for b in blocks(0, parts)])).alias("mask")), "nodes")
    small = None
    while True:
        node = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("pattern")
        level = level.select("fingerprint", "mask", node)
        sizes = level.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        sizes = stored(sizes, "node-sizes")
        fits = level.join(sizes.filter(F.col("size") <= node_size), ["mask", "pattern"]).select("fingerprint", "mask", "pattern")
        small = fits if small is None else small.unionByName(fits)
        large = sizes.filter(F.col("size") > node_size)
        masks = [r["mask"] % (1 << 64) for r in large.select("mask").distinct().collect()]  # at most parts^level
        if not masks:
            break
        level = stored(_below(level.join(large, ["mask", "pattern"], "left_semi"), masks, parts), "nodes")

    def link(frames):
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            new = (frame[["mask", "pattern"]].diff() != 0).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            rest = frame.iloc[starts[-1]:]  # the last node may go on in the next batch
            yield from _linked(frame, starts)
        if rest is not None:
            yield from _linked(rest, np.array([0, len(rest)]))

    def _linked(frame, starts):
        prints = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        rows = []
        for a, b in zip(starts[:-1], starts[1:]):
            own = prints[a:b]
            if b - a == 2:  # most nodes
                if int(np.uint64(own[0]) ^ np.uint64(own[1])).bit_count() <= distance:
                    rows += [(own[0], own[0]), (own[1], own[0])]
                continue
            to = linked_in_node(own, distance)
            linked = np.bincount(to, minlength=len(own))[to] > 1
            rows += zip(own[linked], own[to[linked]])
        yield pd.DataFrame(np.array(rows, np.uint64).reshape(-1, 2).view(np.int64), columns=["fingerprint", "via"])

    return (
        small.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
        .select("mask", "pattern", "fingerprint").mapInPandas(link, "fingerprint long, via long").distinct()
    )


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` with the ``component`` of each fingerprint and its smallest ``doc_id`` as ``component_id``."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(distinct, distance), node="fingerprint", via="via")
    classes = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component_id", "fingerprint")).drop("component_id")
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    Documents whose SimHashes differ in at most ``distance`` bits are linked; ``component_id`` is the smallest
    ``doc_id`` reachable over links. Texts without words have fingerprint 0 and are linked like any other.
    NULL ids never name a component, unless it has no other. Repeated rows stay.
    """
    return _grouped(stored(fingerprints(docs, words), "simhash"), distance).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The documents with one left of each near-duplicate component: the one with the smallest ``doc_id``.

    Where texts of a component share that id, or none has one, the smallest hash decides.
    """
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    prints = stored(fingerprints(keyed, words, ("key",)), "simhash")
    first = _grouped(prints, distance).groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "key")).alias("first"))
    return chosen_rows(docs, row_key(), first, F.col("first.key"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the folder's ``documents``, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
