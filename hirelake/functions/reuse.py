"""Building large column expressions once per Spark application."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def once_per_application(build: Callable[[], T]) -> Callable[[], T]:
    """Memoise an argument-free expression builder for the running application.

    Column expressions are unresolved and immutable, so one list can serve every
    DataFrame of the application; building a few hundred expressions costs a
    round trip to the JVM each. A new application (a new SparkContext) builds
    them again.
    """
    cache: dict[tuple, T] = {}

    @functools.wraps(build)
    def cached() -> T:
        context = SparkContext._active_spark_context
        key = (context.applicationId, context.startTime) if context is not None else None
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]

    return cached
