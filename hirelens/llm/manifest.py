"""A Merkle manifest of a dataset: proves that a row is part of it, unchanged.

Each row is a leaf.  The leaves of a source, in order, form a tree in which up to 16 neighbours share a parent,
and the roots of all sources form one more tree, whose root stands for the whole dataset.  A row's witness
lists its siblings on the way up, so the root can be computed again from the row and its witness alone.

Trees grow by appending.  A new node gets its witness at once, incomplete while its siblings and parents are
still missing, and each later sibling completes the witnesses before it.  On Spark, aligned blocks of 256
nodes are such trees; their roots are appended to the next tree in the same way, until one node is left.
Then the witnesses of the blocks are handed down to their leaves.

Edge cases: null and empty values differ.  Rows with a null source form a source of their own, the first one.
Rows that share an id are ordered by their digests.  A table without rows gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hirelens.session import scratch_path

WIDTH = 16  # nodes with the same parent
BLOCK = WIDTH ** 2  # nodes that one step appends to one tree
DIGEST = 64  # hexadecimal digits
WITNESS = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a node and its witness."""
    return F.aggregate(witness, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


class Run:
    """Neighbours with the same parent, which is known once the run is full."""

    def __init__(self) -> None:
        self.digests: list[str] = []
        self.parent: tuple[Run, int] | None = None


class OpenTree:
    """A tree that grows to the right, with a witness for every node."""

    def __init__(self) -> None:
        self.open = [Run()]  # the last run of each level

    def append(self, digest: str, level: int = 0) -> tuple[Run, int]:
        """Add a node; its run and its place there are its witness, which later nodes complete."""
        if level == len(self.open):
            self.open.append(Run())
        run = self.open[level]
        run.digests.append(digest)
        place = len(run.digests) - 1
        if place == WIDTH - 1:
            self._close(level)
        return run, place

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], Run()
        run.parent = self.append(sha256("".join(run.digests).encode()).hexdigest(), level + 1)

    def finish(self, height: int) -> str:
        """Close the runs that are not full, up to the root at this height."""
        for level in range(height):
            if self.open[level].digests:
                self._close(level)
        return self.open[height].digests[0]


def tree_height(nodes: int) -> int:
    """How often runs become parents until one node is left, but not above a block's root."""
    return next((height for height in range(2) if nodes <= WIDTH ** height), 2)


def siblings(witness: tuple[Run, int], height: int, texts: dict[Run, str]) -> list[tuple[str, str]]:
    """What stands left and right of a node and of its parents, from the bottom up."""
    levels = []
    for _ in range(height):
        run, place = witness
        if run not in texts:
            texts[run] = "".join(run.digests)
        levels.append((texts[run][:DIGEST * place], texts[run][DIGEST * (place + 1):]))
        witness = run.parent
    return levels


@F.pandas_udf(StringType())
def block_root(digests: pd.Series, total: pd.Series) -> pd.Series:
    """The root of each block of a tree with ``total`` nodes at this level."""

    def root(block: list[str], nodes: int) -> str:
        tree = OpenTree()
        for digest in block:
            tree.append(digest)
        return tree.finish(tree_height(nodes))

    return pd.Series([root(*block) for block in zip(digests, total, strict=True)], dtype="object")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with the ``total`` of their ``tree`` and their ``index`` there, by a distributed sort."""
    stored = scratch_path(nodes.sparkSession, "manifest-order")
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("row_number", F.monotonically_increasing_id()).write.parquet(stored))
    shard = F.shiftright("row_number", 33).alias("shard")  # the part of the sorted table, in order
    rows = nodes.sparkSession.read.parquet(stored).select("*", shard)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "shard").agg(F.min("row_number").alias("first"), F.count("*").alias("size"))
    shifts = parts.select("tree", "shard", F.sum("size").over(tree).alias("total"),
                          (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(shifts, ["tree", "shard"]).withColumn("index", F.col("row_number") + F.col("shift")).drop(
        "row_number", "shift", "shard")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of (tree, total, index, digest, ...) with their roots, stored."""
    spark = nodes.sparkSession
    stored = scratch_path(spark, "manifest-blocks")
    rest = [name for name in nodes.columns if name not in ("tree", "total", "index")]
    blocks = nodes.groupBy("tree", F.floor(F.col("index") / BLOCK).alias("block"), "total").agg(
        F.sort_array(F.collect_list(F.struct("index", *rest))).alias("nodes"))
    blocks.withColumn("root", block_root(F.col("nodes.digest"), "total")).write.parquet(stored)
    return spark.read.parquet(stored)


def _hand_down(blocks: DataFrame) -> DataFrame:
    """The nodes of each block, whose witnesses go on with that of the block (``upper``)."""
    nodes = blocks.schema["nodes"].dataType.elementType
    result = StructType([blocks.schema["tree"], *nodes.fields]).add("subroot", "string").add(
        "witness", blocks.schema["upper"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in enumerate(batch.column("nodes")):
                tree, total, subroot, upper = (batch.column(name)[at].as_py()
                                               for name in ("tree", "total", "subroot", "upper"))
                rows = block.values
                grown, height = OpenTree(), tree_height(total)
                witnesses = [grown.append(digest) for digest in rows.field("digest").to_pylist()]
                grown.finish(height)
                above, texts = [(level["left"], level["right"]) for level in upper], {}
                levels = [siblings(witness, height, texts) + above for witness in witnesses]
                flat = [level for witness in levels for level in witness]
                steps = pa.StructArray.from_arrays([pa.array([x[side] for x in flat], pa.string()) for side in (0, 1)],
                                                   ["left", "right"])
                ends = range(0, len(flat) + 1, height + len(above)) if flat else [0] * (len(rows) + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(rows), pa.string()), *rows.flatten(),
                     pa.array([subroot] * len(rows), pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)], result.names)

    return blocks.select("tree", "total", "subroot", "upper", "nodes").mapInArrow(run, result)


def grow(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The blocks of each level of each ``tree``, from (tree, digest, ...); the last level holds the roots.

    ``order`` names the columns that order the leaves of a tree.  No tree is null.
    """
    levels = [_blocks(_placed(leaves, order))]
    while not levels[-1].where(F.col("total") > BLOCK).isEmpty():
        levels.append(_blocks(levels[-1].select(
            "tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("index"),
            F.col("root").alias("digest"))))
    return levels


def with_witnesses(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves of grown trees with their ``witness`` and the root of their tree as ``subroot``.

    ``roots`` has (tree, subroot, upper) for each tree; witnesses go on with ``upper``.
    """
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        found = _hand_down(blocks.join(above, ["tree", "block"]))
        above = found.select("tree", F.col("index").alias("block"), "subroot", F.col("witness").alias("upper"))
    return found


def manifest(documents: DataFrame, copy: str = "text") -> DataFrame:
    """The place of each document in the dataset's tree.

    Returns doc_id, ``leaf``, ``subroot`` (its source's root), ``root`` (the dataset's), ``witness`` (its siblings
    up to the root) and ``copy_leaf``: the leaf of the same row with column ``copy`` for its text.
    """
    spark = documents.sparkSession
    row = [documents[name] for name in ("doc_id", "source", "lang", "n_chars")]
    text, other = documents["text"], documents[copy]
    staged = scratch_path(spark, "manifest-leaves")
    documents.select(
        F.coalesce(F.concat(F.lit("="), documents["source"]), F.lit("")).alias("tree"),  # a null source sorts first
        documents["doc_id"].alias("doc_id"), leaf_digest(*row, text).alias("digest"),
        F.when(~text.eqNullSafe(other), leaf_digest(*row, other)).alias("other")  # an equal copy has an equal leaf
    ).write.parquet(staged)
    sources = grow(spark.read.parquet(staged), ["doc_id", "digest"])
    subroots = sources[-1].select("tree", F.col("root").alias("digest"))
    whole = grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"])
    top = whole[-1].select("tree", F.col("root").alias("subroot"), F.array().cast(WITNESS).alias("upper"))
    places = with_witnesses(whole, top).select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), F.col("witness").alias("upper"))
    root = [row["subroot"] for row in top.collect()]  # one, or none without documents
    return with_witnesses(sources, places).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root[0] if root else None).alias("root"), "witness",
        F.coalesce("other", "digest").alias("copy_leaf"))


def verified_copies(documents: DataFrame, copy: str) -> DataFrame:
    """Whether column ``copy`` holds each document's text unchanged, judged by its witness and the root."""
    found = manifest(documents, copy).withColumn("folded_root", fold(F.col("copy_leaf"), F.col("witness")))
    passed = F.array_join(F.transform("witness", lambda level: F.concat(level["left"], level["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(passed, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
