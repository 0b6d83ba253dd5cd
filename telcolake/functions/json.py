"""Variant (parsed JSON) column expressions.

Records are parsed once into a ``VARIANT`` column, which keeps what a struct
cannot: the JSON type of every value, and the difference between an absent key
(SQL NULL) and a JSON ``null`` (variant null, type ``VOID``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(raw: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not one JSON value.

    Text with a repeated object key is rejected too. The parser itself ignores what follows a value, so the text is
    read as the first element of an array whose second and last element is a mark. The mark is a digest of the text,
    which the text itself cannot hold.
    """
    mark = F.md5(raw)
    closed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',"'), mark, F.lit('"]')))

    def only(v: Column) -> Column:
        marked = (F.try_variant_get(v, "$[1]", "string") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(marked, F.try_variant_get(v, "$[0]", "variant"))

    return F.transform(F.array(closed), only)[0]


def with_parsed(df, raw_col: str, out: str):
    """``df`` with JSON text ``raw_col`` parsed once into variant column ``out``.

    The parse is a one-element ``explode`` rather than a projection. Spark never
    pushes a filter below a generator, so a later filter on a rule over ``out``
    (such as keeping valid records) stays where it is written instead of being
    pushed down to the scan with the parse copied into every rule reference.
    """
    cols = [c for c in df.columns if c != out]
    return df.select(*cols, F.explode(F.array(parse(F.col(raw_col)))).alias(out))


def get(v: Column, name: str) -> Column:
    """The sub-value at key ``name`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def get_as(v: Column, name: str, sql_type: str) -> Column:
    """The value at key ``name`` cast to ``sql_type``; NULL when absent or not castable."""
    return F.try_variant_get(v, f"$.{name}", sql_type)


def json_type(v: Column) -> Column:
    """The value's type name as reported by ``schema_of_variant``; NULL for SQL NULL."""
    return F.schema_of_variant(v)


def type_is_string(t: Column) -> Column:
    return t == F.lit("STRING")


def type_is_null(t: Column) -> Column:
    return t == F.lit("VOID")


def type_is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def type_is_array(t: Column) -> Column:
    return t.startswith("ARRAY")


def type_is_object(t: Column) -> Column:
    return t.startswith("OBJECT")


def type_is_integer(t: Column, v: Column) -> Column:
    """A number without a fraction: ``25`` and ``25.0`` pass, ``25.5`` and ``true`` fail."""
    as_double = F.try_variant_get(v, "$", "double")
    return (
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
        | (t.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)))
    )


def is_array(v: Column) -> Column:
    """True when the variant is a JSON array; cheaper than deriving its full schema."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_object_text(raw: Column) -> Column:
    """True when JSON text starts with '{' after white space, so a parsed value is an object."""
    return raw.rlike(r"^[ \t\r\n]*\{")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def container_type_matches(v: Column, accepted: tuple) -> Column:
    """Type check for properties that may be arrays: never derives the schema of a container.

    Accepts ``array``, ``null``, ``string`` and ``number`` names.
    """
    cond = F.lit(False)
    for name in accepted:
        if name == "array":
            cond = cond | is_array(v)
        elif name == "null":
            cond = cond | is_json_null(v)
        else:
            t = F.when(~is_array(v), json_type(v))
            cond = cond | type_matches(t, v, (name,))
    return F.coalesce(cond, F.lit(False))


def type_matches(t: Column, v: Column, accepted: tuple) -> Column:
    """True when the JSON type ``t`` of value ``v`` is one of the ``accepted`` names."""
    checks = {
        "string": lambda: type_is_string(t),
        "null": lambda: type_is_null(t),
        "number": lambda: type_is_number(t),
        "integer": lambda: type_is_integer(t, v),
        "array": lambda: type_is_array(t),
        "object": lambda: type_is_object(t),
        "boolean": lambda: t == F.lit("BOOLEAN"),
    }
    cond = F.lit(False)
    for name in accepted:
        cond = cond | checks[name]()
    return F.coalesce(cond, F.lit(False))


def to_text(v: Column) -> Column:
    """Compact JSON text of a variant with object keys sorted, nested ones too."""
    return F.to_json(v)


def decimal_value(v: Column, precision: int = 12, scale: int = 2) -> Column:
    """A JSON number, or text that is a plain decimal number, rounded half away from zero.

    Other text, booleans, objects and null give NULL.
    """
    from telcolake.functions.numbers import decimal_from_text

    t = json_type(v)
    as_number = F.try_variant_get(v, "$", f"decimal({precision},{scale})")
    as_text = decimal_from_text(F.try_variant_get(v, "$", "string"), precision, scale)
    return F.when(type_is_number(t), as_number).when(type_is_string(t), as_text)


def string_value(v: Column) -> Column:
    """The text of a JSON string; NULL for other types."""
    return F.when(type_is_string(json_type(v)), F.try_variant_get(v, "$", "string"))
