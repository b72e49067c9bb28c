"""A Merkle manifest of a dataset: one hash for all of it, and a short proof for every row.

Rows are the leaves of one tree per group, in key order. Every node hashes a run
of up to 16 neighbours. A run is spread over 16 slot columns by conditional
aggregates: all columns together make the parent's hash, and all but a node's
own are its siblings. Group roots form a last tree in the same way.

Hashes are computed upwards level by level, each a sixteenth of the one below.
Then each node hands its children the siblings on its way to the root, so
every row gets its proof from its own run, without a shuffle of proofs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.shuffles import frees_shuffles
from hirelake.session import checkpoint_root

FANOUT = 16

_STEPS = "array<struct<before:string,after:string>>"


def leaf_hash(*fields: str | Column) -> Column:
    """SHA-256 of some columns, each written as its size in bytes, a colon and its value; ``-`` if NULL."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's up to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0 in the given order, and the tree's ``size``.

    Nodes are sorted in ranges, so a tree of any size is shared among tasks;
    only the number of nodes per range and tree is summed up over ranges.
    """
    at = F.monotonically_increasing_id()
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.shiftright(at, 33).alias("range"), at.alias("at")).checkpoint()
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    by_tree = Window.partitionBy("tree")
    starts = counts.select("tree", "range", "first", F.sum("n").over(by_tree).alias("size"), (
        F.sum("n").over(by_tree.orderBy("range")) - F.col("n")).alias("start"))
    return ranged.join(starts, ["tree", "range"]).withColumn("place", F.col("start") + F.col("at") - F.col("first")).drop(
        "range", "at", "first", "start")


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per run of siblings: its nodes in slot columns, and the parent's ``hash``.

    ``nodes`` has tree, size, place and the struct ``node`` with at least a hash.
    What is left alone in its tree is its own parent.
    """
    slots = [f"slot{i}" for i in range(fanout)]
    wide = nodes.groupBy("tree", "size", F.floor(F.col("place") / fanout).alias("parent")).agg(
        *(F.first(F.when(F.col("place") % fanout == i, F.col("node")), ignorenulls=True).alias(s) for i, s in enumerate(slots)))
    joined = F.concat(*(F.coalesce(f"{s}.hash", F.lit("")) for s in slots))
    return wide.select("tree", "size", "parent", F.array(*slots).alias("slots"), F.when(
        F.col("size") == 1, F.col("slot0.hash")).otherwise(F.sha2(joined, 256)).alias("hash"))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The runs of every level, up to the one whose parents are the roots."""
    most = nodes.agg(F.max("size")).first()[0] or 1
    levels = []
    while not levels or most > 1:
        levels.append(_runs(nodes, fanout).checkpoint())
        nodes = levels[-1].select("tree", F.ceil(F.col("size") / fanout).alias("size"), F.col("parent").alias("place"),
                                  F.struct("hash").alias("node"))
        most = -(-most // fanout)
    return levels


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """(tree, place, node, path and what else ``paths`` has) of the lowest nodes.

    ``paths`` has one row per tree with the path from its root on.
    """
    paths, others = paths.withColumn("place", F.lit(0).cast("long")), [c for c in paths.columns if c not in ("tree", "path")]
    for runs in reversed(levels):
        met = runs.join(paths.withColumnRenamed("place", "parent"), ["tree", "parent"])
        nodes = met.select("*", F.posexplode("slots").alias("slot", "node")).where("node is not null")
        hashes = F.transform("slots", lambda s: s["hash"])
        step = F.struct(F.array_join(F.slice(hashes, F.lit(1), F.col("slot")), "").alias("before"),
                        F.array_join(F.slice(hashes, F.col("slot") + 2, F.size("slots")), "").alias("after"))
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path"))
        paths = nodes.select("tree", (F.col("parent") * F.size("slots") + F.col("slot")).alias("place"), "node", path.alias("path"), *others)
        levels_left = runs is not levels[0]
        paths = paths.drop("node") if levels_left else paths
    return paths


@frees_shuffles
def merkle_manifest(rows: DataFrame, leaf: Column, key: str = "doc_id", group: str = "source", carry: dict[str, Column] | None = None,
                    fanout: int = FANOUT) -> DataFrame:
    """One row per input row: key, ``leaf``, ``subroot``, ``root`` and ``path``, and the columns of ``carry``.

    ``leaf`` computes a row's hash. Leaves of a group ascend by key, NULL first,
    and by hash where keys repeat; groups stand in byte order, NULL first. The
    ``path`` lists the siblings before and after the node on each level up to
    the root of all: see :func:`fold` and :func:`proof_hash`. Columns named in
    ``carry`` are computed beside the leaf. An empty table has an empty manifest.
    """
    checkpoint_root(rows.sparkSession)
    carry = carry or {}
    # Written so that no name is NULL and names keep the order of their groups.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("hash"), F.struct(
        *(value.alias(name) for name, value in carry.items()), F.lit(0).alias("_")).alias("carried"))
    below = _levels(_placed(leaves, ["key", "hash"]).select(
        "tree", "size", "place", F.struct("key", "hash", "carried").alias("node")), fanout)
    subroots = below[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    above = _levels(_placed(subroots, ["name"]).select("tree", "size", "place", F.struct("name", "hash").alias("node")), fanout)
    whole = above[-1].select("tree", F.col("hash").alias("root"), F.array().cast(_STEPS).alias("path"))
    groups = _descend(above, whole).select(F.col("node.name").alias("tree"), F.col("node.hash").alias("subroot"), "root", "path")
    return _descend(below, groups.checkpoint()).select(
        F.col("node.key").alias(key), F.col("node.hash").alias("leaf"), "subroot", "root", "path",
        *(F.col(f"node.carried.{name}").alias(name) for name in carry))
