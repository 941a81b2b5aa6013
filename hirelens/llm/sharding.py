"""Shards of bounded size by extendible hashing.

A row's hash names its shard: the directory maps prefixes of its bits to shards.  Only a shard above the byte
limit is split, on one more bit, until every shard fits.  The splits are decided on byte sums per prefix, so
rows are read once for the first 16 bits, and again only where those don't suffice.

Edge cases: a null value counts no bytes.  A row above the limit gets a shard of its own.  Rows that are equal
in all hashed columns share all bits; if together they exceed the limit, they are dealt out to numbered shards.  An
empty table has no shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import checkpointed

FIRST_BITS = 16
ALL_BITS = 63
SHARD_BYTES = 32 << 20
DOCUMENT_KEY = ("doc_id", "text")


def _prefix(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits)


def _directory(sized: DataFrame, bits: int, known_bits: int, max_bytes: int) -> DataFrame:
    """Per prefix of ``bits`` bits: the fewest bits that name a shard within the limit, null if there are none.

    ``sized`` has a row's ``hash`` and ``bytes``; shards with up to ``known_bits`` bits are known to be too large.
    """
    cells = sized.groupBy(_prefix(F.col("hash"), bits).alias("prefix")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
    depths = (cells.withColumn("depth", F.explode(F.sequence(F.lit(known_bits), F.lit(bits))))
              .withColumn("bucket", F.expr(f"shiftrightunsigned(prefix, {bits} - depth)")))
    buckets = (depths.groupBy("depth", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
               .where((F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1)).drop("rows"))
    return (depths.join(buckets, ["depth", "bucket"], "left").groupBy("prefix")
            .agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "shard_bytes"))).alias("shard"),
                 F.max("bytes").alias("bytes")))


def assign_shards(rows: DataFrame, size: Column, max_bytes: int = SHARD_BYTES,
                  key: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with three more columns: ``shard``, the bits that name it, and ``shard_bytes``.

    ``size`` gives the bytes of a row.  Existing columns of these names are replaced.  The columns in ``key`` are
    hashed, by default all; with a key, a row's shard doesn't depend on which other columns there are.
    """
    columns = [name for name in rows.columns if name not in ("shard", "shard_bits", "shard_bytes")]
    row = F.struct(*[rows[name] for name in columns]).alias("row")
    hashed = rows.select(row, F.xxhash64(*[rows[name] for name in key or columns]).alias("hash"),
                         F.coalesce(size, F.lit(0)).cast("long").alias("bytes"))
    waiting, placed = hashed.select("hash", "bytes"), hashed.withColumn("found", F.lit(None).cast(
        "struct<depth: int, shard_bytes: bigint>"))
    bits, known_bits = FIRST_BITS, 0
    while True:
        directory = checkpointed(_directory(waiting, bits, known_bits, max_bytes))
        names = directory.select(F.col("prefix").alias("at"), F.col("shard").alias("deeper"))
        if bits <= FIRST_BITS:  # so few prefixes that the rows needn't be shuffled to find theirs
            names = F.broadcast(names)
        placed = (placed.join(names, _prefix(F.col("hash"), bits) == F.col("at"), "left")
                  .withColumn("found", F.coalesce("found", "deeper")).drop("at", "deeper"))
        large = directory.where("shard is null")
        largest = large.agg(F.max("bytes")).first()[0]
        if largest is None or bits == ALL_BITS:
            break
        waiting = waiting.join(large.select("prefix"), _prefix(F.col("hash"), bits) == F.col("prefix"), "left_semi")
        known_bits, bits = bits + 1, min(ALL_BITS, bits + 4 + math.ceil(math.log2(largest / max_bytes + 1)))
    number = F.lit("")
    if largest is not None:
        placed, number = _deal_out_equal_rows(placed, max_bytes)
    depth = F.coalesce("found.depth", F.lit(ALL_BITS))
    name = F.right(F.lpad(F.bin(_prefix(F.col("hash"), ALL_BITS)), ALL_BITS, "0"), F.lit(ALL_BITS))
    return placed.select("row.*", F.concat(F.lit("s"), F.substring(name, F.lit(1), depth), number).alias("shard"),
                         depth.alias("shard_bits"), F.coalesce("found.shard_bytes", "bytes").alias("shard_bytes"))


def _deal_out_equal_rows(placed: DataFrame, max_bytes: int) -> tuple[DataFrame, Column]:
    """Number the shards of rows that share all bits: they are counted, then written out again one by one."""
    each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("bytes", F.lit(1))))
    equal = placed.where("found is null").groupBy("row", "hash", "bytes").count()
    dealt = (equal.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)))
             .select("row", "hash", F.least(each, F.col("count") - F.floor(F.col("copy") / each) * each)
                     .cast("long").alias("copies"), "bytes", F.floor(F.col("copy") / each).alias("part"))
             .select("row", "hash", (F.col("copies") * F.col("bytes")).alias("bytes"),
                     F.lit(None).cast("struct<depth: int, shard_bytes: bigint>").alias("found"),
                     F.concat(F.lit("-"), F.xxhash64("row", F.lit(1)).cast("string"), F.lit("-"),
                              F.col("part").cast("string")).alias("part")))
    return placed.where("found is not null").withColumn("part", F.lit("")).unionByName(dealt), F.col("part")


def write_shards(rows: DataFrame, folder: str, size: Column, max_bytes: int = SHARD_BYTES,
                 key: Sequence[str] | None = None) -> None:
    """Write each shard into a subfolder of a new folder, by one task: its size is bounded."""
    (assign_shards(rows, size, max_bytes, key).drop("shard_bits", "shard_bytes").repartition("shard")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, dealt out by shard, with at most 32 MB of text in each.  A shard's rows lie in one partition."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_bytes", F.octet_length("text"))
    return assign_shards(documents, F.col("n_bytes"), key=DOCUMENT_KEY).repartition("shard")
