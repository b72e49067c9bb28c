"""Strictly typed access to parsed JSON (variant) values.

Feeds send ids as strings or numbers, flags as booleans or text, and sometimes
objects where text is expected. These accessors never coerce: a text field must
be a JSON string, a flag must be the literal ``true``, and an id may be a string
or a number but never a boolean. Types are read with ``schema_of_variant``,
which is cheap on scalars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.keys import ColumnLike, _col

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|DOUBLE|FLOAT)$"


def parse(c: ColumnLike) -> Column:
    """Parse JSON text into a variant; NULL for invalid JSON.

    The parser stops after the first value, so the text is read as the only
    element of an array: anything after the value makes it invalid.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit("]")))
    return F.when(at(wrapped, "$[1]").isNull(), at(wrapped, "$[0]"))


def at(value: Column, path: str) -> Column:
    """The variant at a JSON path such as ``$.location.name``; NULL if absent
    or if any step on the way is not an object."""
    return F.try_variant_get(value, path, "variant")


def json_type(value: Column) -> Column:
    """Variant type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def text(value: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string (any, "" included), else NULL."""
    item = at(value, path)
    return F.when(json_type(item) == "STRING", F.try_variant_get(item, "$", "string"))


def nonempty_text(value: Column, path: str) -> Column:
    """Like :func:`text`, but "" also counts as missing."""
    return F.nullif(text(value, path), F.lit(""))


def first_text(value: Column, *paths: str) -> Column:
    """The first path holding a JSON string other than "" (an "a, else b" chain)."""
    return F.coalesce(*[nonempty_text(value, p) for p in paths])


def is_true(value: Column, path: str) -> Column:
    """True only when the value at ``path`` is the JSON literal ``true``; never NULL."""
    item = at(value, path)
    flag = F.when(json_type(item) == "BOOLEAN", F.try_variant_get(item, "$", "boolean"))
    return F.coalesce(flag, F.lit(False))


def integer(value: Column, path: str) -> Column:
    """The value at ``path`` as a BIGINT when it is a JSON integer, else NULL."""
    item = at(value, path)
    return F.when(json_type(item).rlike(_INTEGER_TYPES), F.try_variant_get(item, "$", "bigint"))


def number(value: Column, path: str) -> Column:
    """The value at ``path`` as a DOUBLE when it is a JSON number, else NULL."""
    item = at(value, path)
    return F.when(json_type(item).rlike(_NUMBER_TYPES), F.try_variant_get(item, "$", "double"))


def identifier(value: Column, path: str) -> Column:
    """An id as text: a JSON string as is, a number as text with integral values
    written without a fraction (``12.0`` gives ``12``); booleans and other types
    give NULL."""
    item = at(value, path)
    kind = json_type(item)
    as_text = F.try_variant_get(item, "$", "string")
    whole = F.try_variant_get(item, "$", "decimal(38,0)")
    number = F.try_variant_get(item, "$", "double")
    integral = whole.isNotNull() & (number == F.floor(number))
    return (
        F.when(kind == "STRING", as_text)
        .when(kind.rlike(_INTEGER_TYPES), as_text)
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
              F.when(integral, whole.cast("string")).otherwise(as_text))
    )


def to_text(value: Column) -> Column:
    """The variant as compact JSON text."""
    return F.to_json(value)
