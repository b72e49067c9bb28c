"""Which fields and value types the feeds send, and in which runs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def value_types(body: str) -> Counter[tuple[str, str]]:
    """How often each (path, type) occurs in a JSON text, at any depth; nothing if it is invalid or too deep to parse."""
    try:
        waiting = [("", json.loads(body, parse_int=float, parse_constant=_refuse))]
    except (ValueError, RecursionError):
        return Counter()
    found: Counter[tuple[str, str]] = Counter()
    while waiting:
        path, value = waiting.pop()
        found[path.removeprefix("."), _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", item) for key, item in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", item) for item in value]
    return found


def feed_schema(pages: DataFrame) -> DataFrame:
    """Every path and value type that a source's pages hold, with pages, occurrences, and first and last run.

    ``""`` is the whole body, a key adds a dot and itself, an array element ``[]``.
    Bodies are summed up where they are read; repeated fetches fall together after that.
    """

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(fetch_id, source, run_id, path.encode("utf-8", "replace").decode(), kind, n)
                    for fetch_id, source, run_id, body in frame.itertuples(index=False)
                    for (path, kind), n in value_types(body).items()]
            yield pd.DataFrame(rows, columns=["fetch_id", "source", "run_id", "path", "value_type", "n"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    schema = f"fetch_id {kinds['fetch_id']}, source string, run_id {kinds['run_id']}, path string, value_type string, n long"
    arrived = pages.where(F.col("body").isNotNull() & F.col("error").isNull()).select("fetch_id", "source", "run_id", "body")
    per_page = arrived.mapInPandas(summed, schema).groupBy("fetch_id", "source", "path", "value_type").agg(
        F.max("n").alias("n"), F.min("run_id").alias("run_id"))
    return per_page.groupBy("source", "path", "value_type").agg(
        F.count("*").alias("pages"), F.sum("n").alias("occurrences"), F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
