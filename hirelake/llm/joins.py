"""Joins that choose their strategy by the measured size of one side."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 << 20


def _width(field: T.StructField) -> Column:
    """About how many bytes a value takes: eight, and the text of those that vary in length."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType | T.BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(field.dataType, T.ArrayType | T.MapType | T.StructType):
        return F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0)) + 8
    return F.lit(8)


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``rows``, marked for broadcast if they are at most ``most`` and ``most_bytes`` long; beyond that a shuffle join takes over."""
    width = reduce(add, map(_width, rows.schema), F.lit(0))
    n, size = rows.limit(most + 1).agg(F.count("*"), F.sum(width)).first()
    return F.broadcast(rows) if n <= most and (size or 0) <= most_bytes else rows
