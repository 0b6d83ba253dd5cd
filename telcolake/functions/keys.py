"""Deterministic keys and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def _as_text(col: Column) -> Column:
    return col.cast("string")


def surrogate_key(*cols: Column) -> Column:
    """MD5 hex of the values as one JSON array of texts.

    NULL is written as JSON null and every value is quoted, so distinct tuples
    always give distinct texts, whatever separators the values contain.
    """
    return F.md5(F.to_json(F.array(*[_as_text(c) for c in cols])))


def timestamp_micros(col: Column) -> Column:
    """Microseconds since the epoch: a time-zone independent form of a timestamp for keys."""
    return F.unix_micros(col.cast(TimestampType()))


def pipe_key(*cols: Column) -> Column:
    """MD5 hex of the values joined by '|' with NULL written as empty text."""
    return F.md5(F.concat_ws("|", *[F.coalesce(_as_text(c), F.lit("")) for c in cols]))
