"""Connected components: of any links, and of postings linked by shared content.

Every node starts labelled with itself. A round takes the smallest label among
a node's neighbours, passes it to the node named by the old label as well, and
then shortcuts every label to its label's label. Passing labels on to their
owners joins whole groups at a time, so the number of rounds grows with the
logarithm of the longest chain, in whatever order its ids stand. Labels are
checkpointed to the shared checkpoint folder each round, so lineage stays short
and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root


def _round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """New labels of all nodes, next to their ``old`` ones."""
    near = edges.join(labels, F.col("to") == F.col("node")).groupBy("from").agg(F.min("label").alias("near"))
    best = labels.join(near, F.col("node") == F.col("from"), "left").select(
        "node", "label", F.least("label", F.coalesce("near", "label")).alias("best"))
    own = best.select("node", F.col("label").alias("old"), F.col("best").alias("label"))
    passed_on = best.where(F.col("best") < F.col("label")).select(
        F.col("label").alias("node"), F.lit(None).alias("old"), F.col("best").alias("label"))
    spread = own.union(passed_on).groupBy("node").agg(F.max("old").alias("old"), F.min("label").alias("label"))
    jump = spread.select(F.col("node").alias("via"), F.col("label").alias("next"))
    return spread.join(jump, F.col("label") == F.col("via"), "left").select(
        "node", "old", F.least("label", F.coalesce("next", "label")).alias("label"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links``: the smallest node that can be reached.

    The first two columns of ``links`` are the linked nodes, in either order;
    links with a NULL end are ignored.
    """
    checkpoint_root(links.sparkSession)
    ends = links.toDF("from", "to", *links.columns[2:]).select("from", "to").dropna()
    edges = ends.union(ends.select("to", "from")).distinct().checkpoint()
    labels = edges.groupBy("from").agg(F.min("to").alias("label")).select(
        F.col("from").alias("node"), F.least("from", "label").alias("label"))
    while True:
        labels = _round(edges, labels).checkpoint()
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")


def posting_clusters(silver: DataFrame) -> DataFrame:
    """One row per job_id: ``cluster_id`` is the smallest job_id of its
    connected component, ``cluster_size`` the component's number of postings.

    Two postings are linked when they carry the same ``dedup_hash`` in any
    snapshot, active or not. Independent of row order.
    """
    checkpoint_root(silver.sparkSession)
    carried = silver.select("job_id", "dedup_hash").where(F.col("job_id").isNotNull()).distinct().checkpoint()
    # Linking every posting of a content to its smallest one keeps the links as few as the rows.
    first = carried.where(F.col("dedup_hash").isNotNull()).groupBy("dedup_hash").agg(F.min("job_id").alias("first"))
    components = connected_components(carried.join(first, "dedup_hash").select("job_id", "first"))
    labels = carried.select("job_id").distinct().join(components, F.col("job_id") == F.col("node"), "left").select(
        "job_id", F.coalesce("component", "job_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("job_id", "cluster_id", "cluster_size")
