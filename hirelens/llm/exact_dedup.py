"""Exact deduplication by an exchange of compressed fingerprints.

Blocks of documents send the fingerprints of their texts to owners, each of which holds one range
of fingerprints.  They travel sorted and Golomb-coded, a few bits apiece.  An owner answers every
block with a bitmap of those that other blocks sent too.  Only the texts of such suspects are then
shuffled and compared byte for byte.

Edge cases: a null text counts as empty, and empty texts equal each other.  A null id never stays
if an equal text has an id.  Of rows that repeat both id and text, one stays at most.  Many copies
of one text cost one fingerprint a block, and are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.copies import drop_copies
from hirelens.session import checkpointed

FINGERPRINT_BITS = 60
BLOCK_ROWS_BITS = 17  # documents in a block: 131,072
OWNER_ROWS = 1 << 20  # about as many fingerprints for each owner


def golomb_encode(values: np.ndarray, start: int, span_bits: int) -> tuple[int, bytes, bytes]:
    """Code sorted distinct integers from ``start`` to ``start + 2**span_bits``.

    Each gap is divided by a power of two near the mean gap.  Quotients are coded in unary and
    remainders with a fixed number of bits.  Returns that number and both bit strings.
    """
    gaps = np.diff(values, prepend=np.int64(start))
    width = max(0, span_bits - max(1, len(values)).bit_length())
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    remainders = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(remainders.astype(np.uint8)).tobytes()


def golomb_decode(width: int, unary: bytes, remainders: bytes, start: int) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=len(ends) * width).reshape(-1, width)
    gaps = (quotients << width) + (bits.astype(np.int64) << np.arange(width)).sum(axis=1, dtype=np.int64)
    return start + np.cumsum(gaps)


MESSAGE = pa.schema([("block", pa.int64()), ("owner", pa.int64()), ("width", pa.int32()),
                     ("unary", pa.binary()), ("remainders", pa.binary())])
REPLY = pa.schema([("block", pa.int64()), ("owner", pa.int64()), ("repeated", pa.binary())])


def _send(owner_bits: int):
    span = FINGERPRINT_BITS - owner_bits

    def messages(block: int, fingerprints: list[np.ndarray]) -> pa.RecordBatch:
        values = np.unique(np.concatenate(fingerprints))
        owners, starts = np.unique(values >> span, return_index=True)
        coded = [(block, int(owner), *golomb_encode(part, int(owner) << span, span))
                 for owner, part in zip(owners, np.split(values, starts[1:]), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*coded, strict=True), MESSAGE.types,
                                                                          strict=True)], schema=MESSAGE)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            blocks, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            for one in np.unique(blocks):
                if one != block and held:
                    yield messages(block, held)
                    held = []
                block = int(one)
                held.append(values[blocks == one])
        if held:
            yield messages(block, held)

    return send


def _answer(owner_bits: int):
    span = FINGERPRINT_BITS - owner_bits

    def answer(messages: pa.Table) -> pa.Table:
        rows = messages.to_pylist()
        parts = [golomb_decode(r["width"], r["unary"], r["remainders"], r["owner"] << span) for r in rows]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        repeated = values[counts > 1]
        maps = [np.packbits(np.isin(part, repeated)).tobytes() for part in parts]
        return pa.table([[r["block"] for r in rows], [r["owner"] for r in rows], maps], schema=REPLY)

    return answer


def _mark(owner_bits: int, schema: pa.Schema):
    span = FINGERPRINT_BITS - owner_bits

    def mark(documents: pa.Table, replies: pa.Table) -> pa.Table:
        """The documents of a block whose fingerprint occurs again, here or in another block."""
        fingerprints = documents["fingerprint"].to_numpy()
        values, counts = np.unique(fingerprints, return_counts=True)
        repeated = counts > 1
        for reply in replies.to_pylist():
            first, last = np.searchsorted(values >> span, [reply["owner"], reply["owner"] + 1])
            bits = np.unpackbits(np.frombuffer(reply["repeated"], np.uint8), count=last - first)
            repeated[first:last] |= bits.astype(bool)
        found = documents.filter(pa.array(np.isin(fingerprints, values[repeated])))
        return found.select(schema.names).cast(schema)

    return mark


def suspects(digests: DataFrame) -> DataFrame:
    """Ids of the rows of (block, fingerprint, doc_id) whose fingerprint occurs more than once."""
    owner_bits = max(5, (digests.count() // OWNER_ROWS).bit_length())
    sent = digests.select("block", "fingerprint").mapInArrow(
        _send(owner_bits), "block long, owner long, width int, unary binary, remainders binary")
    replies = sent.groupBy("owner").applyInArrow(_answer(owner_bits), "block long, owner long, repeated binary")
    return digests.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        _mark(owner_bits, pa.schema([("doc_id", pa.int64())])), "doc_id long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): the id that stays, how many rows share the text, and its SHA-256.

    Exactly one row of each group is ``kept``, even if several have the id that stays.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2("text", 256)
    digests = checkpointed(texts.select(
        "doc_id", digest.alias("text_sha256"),
        F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long").alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"))
        .withColumn("block", F.shiftright("row", BLOCK_ROWS_BITS)))
    again = suspects(digests.drop("row")).distinct().withColumnRenamed("doc_id", "suspect")
    groups = checkpointed(
        texts.join(again, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
        .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(digest.alias("text_sha256"), "keep_id", "group_size"))
    keepers = (digests.join(groups, "text_sha256").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("text_sha256", "keep_id", "group_size").agg(F.min("row").alias("keep_row")))
    return (digests.join(keepers, "text_sha256", "left")
            .select("doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256"))


def without_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each group of equal texts: one with the largest id."""
    copies = (exact_duplicates(documents).where("not kept")
              .select("doc_id", "text_sha256", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("one_stays"))
              .distinct())
    return drop_copies(documents, copies)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
