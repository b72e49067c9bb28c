"""Freeing the shuffle files of finished steps."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator of several checkpointed steps hold the shuffle files of one step at a time.

    By default Spark keeps them until the driver collects garbage, so executors'
    disks fill up with files that no later step reads. The operator's first
    argument is a session or a DataFrame; its setting is put back afterwards.
    """

    @functools.wraps(operator)
    def run(first: DataFrame | SparkSession, *args: object, **named: object) -> DataFrame:
        spark = first if isinstance(first, SparkSession) else first.sparkSession
        before = spark.conf.get(_FREE)
        spark.conf.set(_FREE, "true")
        try:
            return operator(first, *args, **named)
        finally:
            spark.conf.set(_FREE, before)

    return run
