"""One JSON array file of any size, cut into its elements by many tasks.

Spark splits the file at commas, wherever they stand. Whether a comma ends an element depends on the quotes and brackets
before it, so a first pass notes what each split leaves open, and a second one cuts the elements. Elements that cross a
split are joined from their pieces.

A file is accepted only if every element turns out to be one JSON value: pieces that cover the whole file between its outer
brackets, each of them a value, are what makes it an array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BLANK = " \t\r\n"
_SPLIT_SETTINGS = ("maxPartitionBytes", "openCostInBytes", "maxPartitionNum")


class NotAnArrayError(ValueError):
    """The file is not one whole JSON array."""


def _between_commas(spark: SparkSession, path: str) -> DataFrame:
    """The file's texts between commas, in order within each split; ``split`` is where in the file the split starts."""
    return spark.read.text(path, lineSep=",").select(
        F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("text"))


def _by_split(batches):
    """``(split, texts)`` for each batch's rows of one split."""
    for batch in batches:
        splits, texts = batch.column("split").to_numpy(), batch.column("text").to_pylist()
        starts = [0, *(np.flatnonzero(np.diff(splits)) + 1), len(texts)]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield int(splits[a]), texts[a:b]


def open_after(texts: list, quoted: bool) -> tuple:
    """After each text: whether a string is open, and how many more brackets have opened than closed since the first.

    ``quoted`` tells whether a string is open before the first text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.arange(len(data))
    unslashed = np.maximum.accumulate(np.where(data == ord("\\"), -1, at))
    slashes = at - 1 - np.append(-1, unslashed)[:-1]  # backslashes in a row right before each byte
    strings = (np.cumsum((data == ord('"')) & (slashes % 2 == 0)) + quoted) % 2 == 1
    steps = np.isin(data, list(b"[{")).astype(np.int64) - np.isin(data, list(b"]}"))
    depth = np.cumsum(np.where(strings, 0, steps))
    ends = np.cumsum([len(t) for t in texts])
    return np.append(quoted, strings)[ends].astype(bool), np.append(0, depth)[ends]


def _left_open(batches):
    """Per split: its bytes, and what it leaves open if it starts outside a string and if it starts inside one."""
    totals: dict = {}
    for split, texts in _by_split(batches):
        size, outside, depth_outside, inside, depth_inside = totals.get(split, (0, False, 0, True, 0))
        (q0, d0), (q1, d1) = open_after(texts, outside), open_after(texts, inside)
        totals[split] = (size + sum(map(len, texts)) + len(texts), bool(q0[-1]), depth_outside + int(d0[-1]),
                         bool(q1[-1]), depth_inside + int(d1[-1]))
    rows = [(split, *found) for split, found in totals.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(_LEFT_OPEN.names, r)) for r in rows], schema=_LEFT_OPEN)


_LEFT_OPEN = pa.schema([("split", pa.int64()), ("size", pa.int64()), ("quoted", pa.bool_()), ("depth", pa.int64()),
                        ("quoted_inside", pa.bool_()), ("depth_inside", pa.int64())])
_PIECES = pa.schema([("split", pa.int64()), ("n", pa.int64()), ("ended", pa.bool_()), ("text", pa.binary())])


def _cut_elements(starts: dict):
    """Cut each split at the commas between elements, given what is open where it starts.

    ``n`` counts the elements that ended before the piece in its split; ``ended`` is false for what the split leaves over.
    """
    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    def cut(batches):
        current, left, n, quoted, depth = None, [], 0, False, 0
        for split, texts in _by_split(batches):
            if split != current:
                if left:
                    yield batch([(current, n, False, b",".join(left))])
                current, left, n = split, [], 0
                quoted, depth = starts[split]
            strings, depths = open_after(texts, quoted)
            rows, done = [], 0
            for end in np.flatnonzero(~strings & (depth + depths == 1)) + 1:
                rows.append((split, n, True, b",".join(left + texts[done:end])))
                left, done, n = [], end, n + 1
            left += texts[done:]
            quoted, depth = bool(strings[-1]), depth + int(depths[-1])
            if rows:
                yield batch(rows)
        if left:
            yield batch([(current, n, False, b",".join(left))])

    return cut


def _same_splits(spark: SparkSession) -> SparkSession:
    """A session that splits a file the same way every time, even if executors come or go between two passes."""
    pinned = spark.newSession()
    for name in _SPLIT_SETTINGS:
        value = spark.conf.get(f"spark.sql.files.{name}", None)
        if value is not None:
            pinned.conf.set(f"spark.sql.files.{name}", value)
    pinned.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return pinned


def split_json_array_file(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """``record_pos`` (from 0, long) and ``raw`` of every element of the uncompressed array file at ``path``.

    ``raw`` is the element's own text without white space around it. Pieces are written to the new folder ``staging``.
    Raises ``NotAnArrayError`` when the file breaks off or goes on after the array; whether each element is a JSON value
    is for the caller to check.
    """
    reader = _same_splits(spark)
    # One small row per split comes to the driver, which tracks a task for each of them anyway.
    splits = _between_commas(reader, path).mapInArrow(_left_open, _schema(_LEFT_OPEN)).orderBy("split").collect()
    starts, quoted, depth = {}, False, 0
    for s in splits:
        starts[s["split"]] = quoted, depth
        depth += s["depth_inside"] if quoted else s["depth"]
        quoted = s["quoted_inside"] if quoted else s["quoted"]
    # The reader drops a comma at the very end, and a byte order mark at the start.
    length = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    if quoted or depth or sum(s["size"] for s in splits) - 1 not in (length, (length or 0) - 3):
        raise NotAnArrayError(f"{path} is not one whole JSON array")
    _between_commas(reader, path).mapInArrow(_cut_elements(starts), _schema(_PIECES)).write.parquet(staging)
    return _joined_pieces(spark.read.parquet(staging))


def _schema(arrow: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in arrow)


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    """Number the elements through the file, join those that cross splits, and take off the outer brackets."""
    counts = pieces.groupBy("split").agg(F.count_if("ended").alias("elements"))  # one row per split
    before = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("split", F.coalesce(F.sum("elements").over(before), F.lit(0)).alias("first"))
    last = counts.agg(F.sum("elements")).first()[0]
    placed = pieces.join(first, "split").select(
        (F.col("first") + F.col("n")).alias("record_pos"), "split", "n", "ended", F.col("text").cast("string").alias("raw"))
    whole = F.col("ended") & (F.col("n") > 0)
    crossing = placed.filter(~whole).groupBy("record_pos").agg(F.array_sort(F.collect_list(F.struct("split", "raw"))).alias("p"))
    raw = F.btrim("raw", F.lit(_BLANK))
    opened = F.when(F.col("record_pos") > 0, raw).when(raw.startswith("["), F.substr(raw, F.lit(2)))
    elements = placed.filter(whole).select("record_pos", "raw").unionByName(
        crossing.select("record_pos", F.array_join("p.raw", ",").alias("raw"))).withColumn("raw", opened)
    closed = F.when(F.col("record_pos") < last, F.col("raw")).when(
        F.col("raw").endswith("]"), F.left(F.col("raw"), F.length("raw") - 1))
    elements = elements.select("record_pos", F.btrim(closed, F.lit(_BLANK)).alias("raw"))
    return elements.filter(F.col("raw").isNull() | (F.col("raw") != "")) if last == 0 else elements
