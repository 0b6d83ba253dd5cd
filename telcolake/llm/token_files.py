"""Token ids of documents in compressed files: canonical Huffman codes of limited length, decoded from a table.

A folder holds two Parquet tables. ``codebook`` has the code length of every id that occurs, from which the codes
follow. ``blocks`` has one row per document, in ascending order of ``doc_id`` within and across files: the number of
ids, their codes as bits, and the bit at which every 256th code begins. Each document is read on its own, and decoding
goes on at all of these bits at once.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.common import stored, with_running_total
from telcolake.llm.tokens import tokenizer, tokenizer_file
from telcolake.sources.storage import new_workspace
from telcolake.sources.tables import read_table

END_ID = 0
LONGEST = 20  # bits of a code; the decoding table has 2^LONGEST entries
SEGMENT = 256
ROWS = 1500  # documents handled at once


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code lengths of at most ``longest`` bits that need the fewest bits for symbols with these counts.

    Package-merge: at each level the symbols are merged with pairs of the level below, and the cheapest entries
    of the last level say how long each code is.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.int64)[order]
    levels, merged = [], weights
    for _ in range(longest):
        levels.append(merged)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        at = np.argsort(both, kind="stable")
        merged, symbol = both[at], at < n
        levels[-1] = symbol
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    symbols = [np.ones(n, bool), *levels[:-1]]  # at each level, which entries are symbols and not pairs
    for level in reversed(symbols):
        own = int(level[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    found = np.empty(n, np.int64)
    found[order] = lengths
    return found


class Codebook:
    """Canonical codes for ids with given code lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        spans = 1 << (self.longest - self.lengths)  # entries of the decoding table that begin with each code
        codes = (np.cumsum(spans) - spans) >> (self.longest - self.lengths)
        self.spans = spans
        size = int(self.ids.max(initial=0)) + 1
        self.code, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[self.ids], self.bits[self.ids] = codes, self.lengths

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' codes as bits in whole 32-bit words, and the first bit of each segment."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        # A code begins in one word and may end in the next; the bits of different codes never overlap, so sums do.
        placed = self.code[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
        word, size = starts >> 5, int(ends[-1] + 31 >> 5) + 1 if len(ids) else 1
        words = np.bincount(word, (placed >> np.uint64(32)).astype(float), size)
        words += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(float), size + 1)[:size]
        return words.astype(">u4").tobytes(), starts[::SEGMENT]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The id and code length for every pattern of ``longest`` bits."""
        if not hasattr(self, "_table"):
            self._table = np.repeat(self.ids, self.spans).astype(np.uint32), np.repeat(self.lengths, self.spans).astype(np.uint8)
        return self._table

    def decode(self, blocks: list, segments: list, counts: np.ndarray) -> list:
        """The ids of each block."""
        ids, lengths = self.table()
        words = np.frombuffer(b"".join([*blocks, bytes(8)]), ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        first_bit = np.cumsum([0, *map(len, blocks)])[:-1] * 8
        number = np.array([len(s) for s in segments], np.int64)
        at = np.concatenate([np.asarray(s, np.int64) for s in segments]) + np.repeat(first_bit, number)
        begin = np.cumsum(number) - number
        place = np.arange(len(at)) - np.repeat(begin, number)
        left = np.minimum(SEGMENT, np.repeat(counts, number) - place * SEGMENT)
        found = np.empty((len(at), SEGMENT), np.uint32)
        order = np.argsort(-left, kind="stable")  # segments that end early drop out from the right
        at, active = at[order], np.searchsorted(-left[order], -np.arange(SEGMENT), side="left")
        for i in range(SEGMENT):
            now = at[:active[i]]
            if not len(now):
                break
            seen = pairs[now >> 5] << (now & 31).astype(np.uint64) >> np.uint64(64 - self.longest)
            found[order[:active[i]], i] = ids[seen]
            now += lengths[seen]
        found = found.reshape(-1)
        return [found[b * SEGMENT:b * SEGMENT + n] for b, n in zip(begin, counts)]


def id_type(tokenizer_path: str) -> str:
    """The smallest type that holds every id of a tokenizer."""
    return "<u2" if tokenizer(tokenizer_path).vocabulary <= 1 << 16 else "<u4"


def token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text with the end id, as integers of ``id_type`` in one value.

    A NULL or empty text has the end id alone. One more row per task has ``counts`` instead: how often each id occurs
    in the task, as 64-bit integers. So nothing is read again only to count it.
    """
    kind = id_type(tokenizer_path)

    def encode(frames):
        total = np.zeros(0, np.int64)
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                part = frame.iloc[at:at + ROWS]
                found = tokenizer(tokenizer_path).encode([t if isinstance(t, str) else "" for t in part["text"]])
                found = [np.append(x, END_ID).astype(kind) for x in found]
                own = np.bincount(np.concatenate(found), minlength=len(total))
                own[:len(total)] += total
                total = own
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(), "ids": [x.tobytes() for x in found], "counts": None})
        yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "ids": None, "counts": [total.tobytes()]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, "doc_id long, ids binary, counts binary")


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs, from the tasks' own counts."""
    def count(frames):
        total = np.zeros(0, np.int64)
        for frame in frames:
            for counts in frame["counts"]:
                own = np.frombuffer(counts, np.int64).copy()
                if len(own) < len(total):
                    own, total = total, own
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen.astype("i4"), "n": total[seen]})

    counts = tokens.filter("counts IS NOT NULL").select("counts")
    return counts.mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Write the token ids of ``docs`` to a new ``folder``. Rows that repeat an id follow one another."""
    spark = docs.sparkSession
    tokens = stored(token_ids(docs, tokenizer_path), "token-ids", "zstd")
    counts = id_counts(tokens).toPandas().sort_values("id")  # no longer than the tokenizer's vocabulary
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(
        pd.DataFrame({"id": ids, "bits": lengths}), "id int, bits int").coalesce(1).write.parquet(f"{folder}/codebook")
    book, kind = Codebook(ids, lengths), id_type(tokenizer_path)
    tokens = tokens.filter("ids IS NOT NULL").select("doc_id", "ids")

    # Each file takes a range of ids. The ranges are set beforehand, so that nothing is encoded only to find them.
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = tokens.agg(F.percentile_approx("doc_id", [i / files for i in range(1, files)] or [1.0], 100_000)).first()[0]
    ends = np.array(ends or [], np.int64)

    def encode(frames):
        for frame in frames:
            coded = [book.encode(np.frombuffer(x, kind)) for x in frame["ids"]]
            number = np.searchsorted(ends, frame["doc_id"].fillna(np.iinfo(np.int64).min).astype("int64"))
            yield pd.DataFrame({
                "file": number.astype("i4"), "doc_id": frame["doc_id"].astype("Int64"), "n_tokens": frame["ids"].map(len) // np.dtype(kind).itemsize,
                "bits": [b for b, _ in coded], "segments": [s for _, s in coded]})

    coded = tokens.mapInPandas(encode, "file int, doc_id long, n_tokens long, bits binary, segments array<long>")
    coded.repartitionById(len(ends) + 1, "file").drop("file").sortWithinPartitions("doc_id").write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids_crc32, ids`` of the documents in a folder of token files.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers; ``ids`` is NULL unless ``with_ids``.
    """
    rows = spark.read.parquet(f"{folder}/codebook").toPandas()
    ids, lengths = rows["id"].to_numpy(np.int64), rows["bits"].to_numpy(np.int64)
    books: list = []

    def decode(frames):
        if not books:
            books.append(Codebook(ids, lengths))
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                part = frame.iloc[at:at + ROWS]
                found = books[0].decode(part["bits"].to_list(), part["segments"].to_list(), part["n_tokens"].to_numpy())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(), "n_tokens": part["n_tokens"].to_numpy(),
                    "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in found],
                    "ids": [x.astype("i4") if with_ids else None for x in found]})

    blocks = spark.read.parquet(f"{folder}/blocks")
    return blocks.mapInPandas(decode, "doc_id long, n_tokens long, ids_crc32 long, ids array<int>")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the folder's ``documents`` to token files, read them back, and tell where each document's ids lie."""
    folder = new_workspace(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    found = stored(read_token_files(spark, folder, with_ids=False).drop("ids"), "token-places")
    return with_running_total(found, ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")
