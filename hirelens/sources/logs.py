"""Raw EVM log sources.

``chain_logs`` rows arrive as an exporter delivers them: out of block
order, replayed, and with reorganised logs first seen normally and later
again with ``removed`` true.  A log's identity is (block_hash, log_index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.events import EVENTS, WATCHED_CONTRACTS
from hirelens.sources.schemas import CHAIN_LOGS

LOG_COLUMNS = [f.name for f in CHAIN_LOGS.fields]
SNAPSHOT_BLOCK = 37_819_200


def log_range_scan(spark: SparkSession, path: str, from_block: int = SNAPSHOT_BLOCK,
                   head: int | None = None, confirmations: int = 1) -> DataFrame:
    """Logs with ``from_block <= block_number <= head - confirmations``, unchanged.

    Read with the declared schema; the block predicate is pushed into the
    Parquet scan, so row groups outside the range are skipped.  The head
    is one past the newest block unless it is given.
    """
    logs = spark.read.schema(CHAIN_LOGS).parquet(path)
    cond = F.col("block_number") >= F.lit(int(from_block))
    if head is None and int(confirmations) > 1:  # otherwise nothing lies beyond the range
        newest = logs.agg(F.max("block_number")).first()[0]
        head = None if newest is None else newest + 1
    if head is not None:
        cond = cond & (F.col("block_number") <= F.lit(int(head) - int(confirmations)))
    return logs.where(cond)


def topic_list(topics: str = "topics"):
    """The comma-joined topics as an array; an empty string means no topics."""
    return F.when(F.col(topics) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col(topics), ","))


def watched(logs: DataFrame) -> DataFrame:
    """Logs emitted by one of the watched contracts (address case ignored)."""
    return logs.where(F.lower(F.col("address")).isin(list(WATCHED_CONTRACTS)))


def filter_logs(logs: DataFrame) -> DataFrame:
    """Watched-contract logs whose first topic is one of the tracked event hashes."""
    topic0 = F.lower(F.get(topic_list(), 0))
    return watched(logs).where((F.col("topics") != "") & topic0.isin([t for _, t, _ in EVENTS]))


def canonical(logs: DataFrame) -> DataFrame:
    """One row per (block_hash, log_index), dropping every log ever marked removed.

    Rows equal in (block_hash, log_index, removed) are copies, so any copy
    stands for the log.  One aggregation does both the reorg check and the
    dedupe, combined map-side before its single shuffle.
    """
    others = [c for c in LOG_COLUMNS if c not in ("block_hash", "log_index")]
    grouped = (logs.groupBy("block_hash", "log_index")
               .agg(F.bool_or("removed").alias("_gone"),
                    F.any_value(F.struct(*others)).alias("_row")))
    return (grouped.where(~F.col("_gone"))
            .select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c)
                      for c in LOG_COLUMNS]))


def canonical_logs(logs: DataFrame) -> DataFrame:
    """Tracked, watched, deduplicated and reorg-free logs."""
    return canonical(filter_logs(logs))


LOG_RANGE_SCAN_SQL = """
SELECT * FROM chain_logs WHERE block_number >= 37819200
"""

FILTER_LOGS_SQL = """
SELECT * FROM chain_logs
WHERE lower(address) IN (""" + ", ".join(f"'{a}'" for a in WATCHED_CONTRACTS) + """)
  AND topics <> ''
  AND lower(split_part(topics, ',', 1)) IN (""" + ", ".join(f"'{t}'" for _, t, _ in EVENTS) + """)
"""
