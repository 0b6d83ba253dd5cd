"""Exact JSON values: content digests and field types of any one JSON text.

Spark's own JSON types round some numbers and refuse objects that repeat a key. Where every value counts as written, texts
are read by Python's JSON parser in Arrow batches instead: numbers stay exact at any depth, and of a repeated key the
last value counts.
"""

from __future__ import annotations

import hashlib
import json
from json.encoder import encode_basestring_ascii

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Number(str):
    """A number in its one written form."""


def _number(text: str) -> _Number:
    """Equal numbers give equal texts: 100, 100.0 and 1e2 are all ``1e2``."""
    mantissa, _, power = text.lower().partition("e")
    whole, _, fraction = mantissa.partition(".")
    digits = (whole + fraction).lstrip("-0")
    short = digits.rstrip("0")
    if not short:
        return _Number("0")
    exponent = int(power or 0) - len(fraction) + len(digits) - len(short)
    return _Number(f"{'-' if text[0] == '-' else ''}{short}e{exponent}")


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=_number, parse_float=_number, parse_constant=_refuse)


def _written(value) -> str:
    """The one written form of a parsed value: keys sorted, no spacing, numbers as in ``_number``."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return encode_basestring_ascii(value)
    if isinstance(value, dict):
        return "{" + ",".join([f"{encode_basestring_ascii(k)}:{_written(value[k])}" for k in sorted(value)]) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    return {None: "null", True: "true", False: "false"}[value]


def value_digest(text: str | None) -> str | None:
    """SHA-256 of a text's JSON value; None if it is not exactly one JSON value or nested too deeply to read."""
    try:
        return hashlib.sha256(_written(_DECODER.decode(text)).encode()).hexdigest()
    except (TypeError, ValueError, RecursionError):
        return None


_TYPES = {_Number: "number", str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def field_types(text: str | None) -> list | None:
    """The top-level keys of a JSON object with their values' types; None if the text is not one object."""
    try:
        value = _DECODER.decode(text)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return [{"field": k.encode("utf-8", "replace").decode(), "json_type": _TYPES[type(v)]} for k, v in value.items()]


def json_digest(raw: Column) -> Column:
    """``value_digest`` of a column."""
    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(value_digest)

    return digest(raw)


def json_field_types(raw: Column) -> Column:
    """``field_types`` of a column, as an array of ``field`` and ``json_type``."""
    @F.pandas_udf("array<struct<field:string,json_type:string>>")
    def types(texts: pd.Series) -> pd.Series:
        return texts.map(field_types)

    return types(raw)


def _has_value(text: str | None, field: str, wanted: set) -> bool | None:
    """Whether an object's ``field`` is a number or string whose written form is wanted; None if the text is no object."""
    try:
        value = _DECODER.decode(text)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    found = value.get(field)
    return isinstance(found, str) and _written(found) in wanted


def names_customer(ids: list, field: str = "customer_id"):
    """A column function: whether a JSON object's ``field`` is one of ``ids``, as a number or as text.

    NULL for texts that are not one JSON object. Of a repeated key the last value counts.
    """
    wanted = {_written(form) for i in ids for form in (_number(str(i)), str(i))}

    @F.pandas_udf("boolean")
    def named(texts: pd.Series) -> pd.Series:
        return pd.Series([_has_value(t, field, wanted) for t in texts], dtype="object")

    return named
