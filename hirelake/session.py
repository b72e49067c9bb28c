"""Session settings and shared working folders.

The jobs rely on four session settings: UTC as the session time zone (date
keys and timestamp text are UTC), adaptive execution (runtime coalescing and
skew splitting of shuffles), duplicate keys allowed in variant parsing
(a feed object with a repeated key keeps its last value instead of being lost),
and batches for Python limited by bytes (long texts would otherwise fill a
worker's memory with 10,000 rows at once).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on; returns the session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; jobs cut
    lineage and write their intermediate tables there. Only when it is unset (a
    local session, as in tests) is a fresh local folder made and used instead; on
    a cluster that is an error.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="hirelake-checkpoints-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder URI under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as written to a new folder under the shared checkpoint folder.

    Like a checkpoint it is computed once and cuts lineage, but Parquet takes a
    fraction of the space of a checkpoint, whose rows are not compressed.
    """
    folder = work_folder(rows.sparkSession, "stored")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
