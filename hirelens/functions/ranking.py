"""Ranking helpers that stay distributed.

* ``top_ranked`` answers "first k rows in this order, with their rank": a
  distributed top-k (each task keeps its k best, then one merge), and the
  rank is computed on the k survivors only.  With ``k=None`` every row is
  ranked by a range-partitioned sort plus per-partition offsets, so no
  single task ever holds the whole table.
* ``ranked_within`` ranks inside groups.  With a limit, Spark plans a
  partial per-group limit before the shuffle, so even a group holding a
  third of the rows sends at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import checkpointed

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def top_ranked(df: DataFrame, order: Sequence[Column], k: int | None,
               rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` in ``order`` with a 1-based rank, keeping rank <= k."""
    if k is not None:
        best = df.orderBy(*order).limit(int(k))
        # At most k rows remain, so a single-partition window is cheap here.
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return _rank_all(df, order, rank_col)


def _rank_all(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id()
                             .bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    # The sorted rows are read twice (counts and final pass), so pin them
    # with a reliable checkpoint: both passes must see the same partitions.
    sorted_df = checkpointed(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: the broadcast is bounded by the partition count.
    ranked = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
    return ranked.drop("_pid", "_pos", "_offset").orderBy(rank_col)


def ranked_within(df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column],
                  k: int | None, rank_col: str = "rank") -> DataFrame:
    """Per-group 1-based ranks, keeping rank <= k when k is given."""
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= int(k))
    return out
