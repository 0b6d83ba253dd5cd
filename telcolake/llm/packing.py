"""Packing documents into token sequences of a fixed length.

Documents become pieces of at most the sequence length. Which pieces share a sequence depends on their lengths
alone, so the plan is made from the number of pieces of each length, a table no longer than the sequence length.
Every piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.llm.common import stored
from telcolake.llm.tokens import tokenizer, tokenizer_file
from telcolake.sources.tables import read_table

END_ID = 0
ROWS = 1000  # documents handled at once

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
PLACE_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """The documents' token ids with an end id, cut into pieces of ``capacity`` ids where they are longer.

    A NULL or empty text is its end id alone. ``ids_crc32`` is the checksum of a piece's ids as little-endian
    32-bit integers; ``ids`` has these bytes, or NULL unless ``with_ids``.
    """
    def cut(frames):
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                part, rows = frame.iloc[at:at + ROWS], []
                texts = [t if isinstance(t, str) else "" for t in part["text"]]
                for doc_id, ids in zip(part["doc_id"], tokenizer(tokenizer_path).encode(texts)):
                    ids = np.append(ids, END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own), own.tobytes() if with_ids else None))
                made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                yield made.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECE_SCHEMA)


def fix_dominating_sets(counts: dict, capacity: int) -> list:
    """Sets of one or two lengths that some best packing contains, as ``(lengths, times)``; ``counts`` shrinks.

    Martello and Toth's dominance: for the longest piece left, a set that contains it is fixed when every other
    feasible set with it could be exchanged for that one without needing more sequences. That holds for the piece
    alone when nothing fits beside it, and for the piece with the longest partner that fits when the partner
    fills the gap, when no two pieces fit together, or when it is as long as any two that do and no three fit.
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for longest in sorted(counts, reverse=True):
            while counts.get(longest):
                gap = capacity - longest
                counts[longest] -= 1  # the piece itself is no partner
                left = sorted(x for x, n in counts.items() if n and x <= gap)
                small = [x for x in left[:3] for _ in range(min(3, counts[x]))][:3]
                counts[longest] += 1
                if not left:
                    times, chosen = counts[longest], (longest,)
                else:
                    partner = left[-1]
                    dominates = partner == gap or len(small) < 2 or sum(small[:2]) > gap or (
                        (len(small) < 3 or sum(small) > gap) and partner >= _largest_pair(left, counts, gap))
                    if not dominates:
                        break
                    times = counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner])
                    chosen = (longest, partner)
                    # Without a perfect fit the partner was judged by what is left now, so fix one set at a time
                    # where a length runs out; equal sets stay dominating as long as both lengths remain.
                for x in chosen:
                    counts[x] -= times
                fixed.append((chosen, times))
                changed = True
    return fixed


def _largest_pair(lengths: list, counts: dict, gap: int) -> int:
    """The largest sum of two different pieces that fits in the gap; ``lengths`` ascend."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        both = lengths[low] + lengths[high]
        if both > gap:
            high -= 1
        else:
            if low < high or counts[lengths[low]] > 1:
                best = max(best, both)
            low += 1
    return best


def best_fit(counts: dict, capacity: int, places: list, ranks: dict, sequences: int) -> int:
    """Best-fit decreasing over lengths with counts; adds to ``places`` and returns the number of sequences.

    Sequences with equal room are kept as ranges, so the work depends on the number of lengths, not of pieces.
    """
    room: dict = {}
    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            gap = min((r for r in room if r >= length), default=capacity)
            each = gap // length
            if room.get(gap):
                first, number = room[gap].pop()
            else:
                first, number = sequences, -(-left // each)
                sequences += number
            full = min(number, left // each)
            if not full:
                full, each = 1, left
            places.append((length, ranks.get(length, 0), ranks.get(length, 0) + full * each, first, each, capacity - gap))
            ranks[length] = ranks.get(length, 0) + full * each
            left -= full * each
            if full < number:
                room.setdefault(gap, []).append((first + full, number - full))
            if gap - each * length:
                room.setdefault(gap - each * length, []).append((first, full))
            room = {r: x for r, x in room.items() if x}
    return sequences


def plan_places(counts: dict, capacity: int) -> list:
    """Where pieces go, by length and rank: rows of ``PLACE_SCHEMA``. Fixes dominating sets, then packs the rest.

    Best fit alone sometimes needs fewer sequences, since fixed sets take short pieces away; the better plan counts.
    """
    rest, places, ranks, sequences = dict(counts), [], {}, 0
    for lengths, times in fix_dominating_sets(rest, capacity):
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            places.append((length, rank, rank + times, sequences, 1, offset))
            ranks[length] = rank + times
            offset += length
        sequences += times
    sequences = best_fit(rest, capacity, places, ranks, sequences)
    plain: list = []
    return plain if best_fit(counts, capacity, plain, {}, 0) < sequences else places


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` at which each lies in its sequence, without gaps.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns stay. Repeated rows are packed
    as pieces of their own. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    # The number of a row has its task in the upper bits.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces", "zstd")
    narrow = pieces.select("_row", "length", F.shiftright("_row", 33).alias("_part"))
    by_part = narrow.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = by_part.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_shift"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan_places(counts, capacity), PLACE_SCHEMA)

    # The rank among pieces of one length is counted within each stored part, so a common length is no hot group.
    within = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = narrow.withColumn("_at", F.row_number().over(within) - 1).join(shifts, ["length", "_part"])
    rank = F.col("_shift") + F.col("_at")
    run = rank - F.col("first_rank")
    placed = (
        ranked.join(F.broadcast(places.withColumnRenamed("length", "_length")),  # bounded by the lengths
                    (F.col("length") == F.col("_length")) & (rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select("_row", (F.col("first_sequence") + F.floor(run / F.col("per_sequence"))).alias("sequence_id"),
                (F.col("first_offset") + run % F.col("per_sequence") * F.col("length")).alias("offset")))
    # Only here do the ids move, once.
    return pieces.join(placed, "_row").drop("_row")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the folder's ``documents`` lies in sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packed(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False).drop("ids"))
