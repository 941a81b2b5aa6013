"""Files of token ids in byte-aligned variable-length coding.

Ids are replaced by their rank in frequency, so that the commonest 256 take one byte each and nearly all
others two.  Every four ranks share a control byte with their lengths.  Control bytes lie apart from the data
bytes, so a reader turns them into lengths with one table lookup and then picks all ranks at once.

A folder of token files holds two Parquet tables.  ``ids`` has a row per document in ascending order of
``doc_id``: its shard, its start within the shard, its number of ids, and the two byte strings.  ``ranks`` has
the token id at each rank.

Edge cases: a null or empty text is one end id.  Documents with a null id come first.  Rows that share an id
lie next to each other, in the order of their ids' checksums.  An empty table gives empty files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.tokens import ByteEncoder, byte_file
from hirelens.session import scratch_path

END_OF_DOCUMENT = 0
BLOCK = 1 << 16  # ids coded at once, a multiple of four
BATCH_BYTES = 1 << 24
LIGHT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# The lengths, from one to four bytes, of the four ranks behind each control byte, and the bits they fill.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of some ranks."""
    control, data = [], []
    for at in range(0, len(ranks), BLOCK):
        block = ranks[at:at + BLOCK].astype("<u4")
        lengths = np.searchsorted(MASKS[1:], block) + 1
        fields = np.zeros((-(-len(block) // 4), 4), np.uint8)
        fields.ravel()[:len(block)] = lengths - 1
        control.append(np.bitwise_or.reduce(fields << np.array([0, 2, 4, 6], np.uint8), axis=1).tobytes())
        data.append(block.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes())
    return b"".join(control), b"".join(data)


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``encode_ranks`` coded."""
    ranks = np.empty(count, np.uint32)
    padded = data + bytes(4)
    every = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))  # four bytes from each position on
    fields = np.frombuffer(control, np.uint8)
    start = 0
    for at in range(0, count, BLOCK):
        lengths = LENGTHS[fields[at // 4:(at + BLOCK) // 4]].ravel()[:count - at]
        ends = start + np.cumsum(lengths, dtype=np.int64)
        ranks[at:at + BLOCK] = every[ends - lengths] & MASKS[lengths]
        start = int(ends[-1])
    return ranks


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from rows whose byte strings may be long."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, bytes))
        if size > BATCH_BYTES:
            yield _batch(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def coded_ids(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The ids of each row of (doc_id, text), the end id included, coded as if each id were its own rank."""
    schema = pa.schema([("doc_id", pa.int64()), ("checksum", pa.int64()), ("n_tokens", pa.int64()),
                        ("control", pa.binary()), ("data", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(*batch.columns, strict=True):
                    ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    yield doc_id.as_py(), zlib.crc32(ids), len(ids), *encode_ranks(ids)

        yield from _in_batches(rows(), schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, checksum long, n_tokens long, control binary, data binary")


def frequency_ranks(coded: DataFrame) -> DataFrame:
    """(rank, token_id, count) of all ids in rows of (n_tokens, control, data), the commonest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for size, control, data in zip(*batch.columns, strict=True):
                found = np.bincount(decode_ranks(control.as_py(), data.as_py(), size.as_py()), minlength=len(totals))
                found[:len(totals)] += totals
                totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["token_id", "count"])

    totals = coded.select("n_tokens", "control", "data").mapInArrow(count, "token_id long, count long").groupBy(
        "token_id").agg(F.sum("count").alias("count"))
    # One row for each id of the vocabulary, so one task can number them.
    by_count = Window.orderBy(F.desc("count"), "token_id")
    return totals.select((F.row_number().over(by_count) - 1).alias("rank"), "token_id", "count")


def write_token_files(documents: DataFrame, folder: str, vocabulary: str) -> None:
    """Encode each row of (doc_id, text) and write token files into a new folder."""
    spark = documents.sparkSession
    staged = scratch_path(spark, "token-ids")
    coded_ids(documents, vocabulary).write.options(**LIGHT).parquet(staged)
    coded = spark.read.parquet(staged)
    frequency_ranks(coded).write.parquet(f"{folder}/ranks")
    ranked = _ranked_ids(spark, folder)
    ranks = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    ranks[ranked] = np.arange(len(ranked), dtype=np.uint32)
    schema = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("control", pa.binary()), ("data", pa.binary())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            start = 0
            for batch in batches:
                for shard, doc_id, count, control, data in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                    yield shard, doc_id, start, count, *encode_ranks(ranks[decode_ranks(control, data, count)])
                    start += count

        yield from _in_batches(rows(), schema)

    order = ["doc_id", "checksum"]
    rows = (coded.repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.spark_partition_id().alias("shard"), "doc_id", "n_tokens", "control", "data"))
    (rows.mapInArrow(code, "shard int, doc_id long, start long, n_tokens long, control binary, data binary")
     .write.options(**LIGHT).parquet(f"{folder}/ids"))


def _ranked_ids(spark: SparkSession, folder: str) -> np.ndarray:
    """The token id at each rank: at most as many as the vocabulary has."""
    rows = spark.read.parquet(f"{folder}/ranks").select("rank", "token_id").collect()
    return np.array([token for _, token in sorted(rows)], np.int64)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document: ``start`` counts the ids of all documents before it."""
    files = spark.read.parquet(f"{folder}/ids")
    ranked = _ranked_ids(spark, folder).astype("<u4")
    schema = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for *place, control, data in zip(*batch.columns, strict=True):
                    place = [x.as_py() for x in place]
                    yield *place, ranked[decode_ranks(control.as_py(), data.as_py(), place[-1])].tobytes()

        yield from _in_batches(rows(), schema)

    documents = files.select("shard", "doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        decode, "shard int, doc_id long, start long, n_tokens long, ids binary")
    # A row for each shard, so one task can add them up and each executor can hold them.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files, read these back, and return each document's place and checksum."""
    files = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files, vocabulary or byte_file())
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
