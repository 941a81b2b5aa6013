"""Monitoring alerts raised continuously from a stream of metric samples.

Whether a rule holds at some time depends on the samples of the five minutes before.  So a batch only works out the
hours that its samples reach, late ones included, and stores the times at which a rule holds there.  These are few,
and the alerts follow from them: runs go on from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import metrics
from hirelens.session import scratch_path
from hirelens.sources.schemas import METRIC_SAMPLES
from hirelens.sources.tables import table_path
from hirelens.streaming.parts import PartStore
from hirelens.streaming.source import run_to_end, stream_source

HOUR_US = 3_600_000_000


class BreachStore(PartStore):
    """Samples by hour, and the times at which a rule holds.  The steps of its records are batches."""

    schemas = {
        "samples": "ts timestamp, metric string, labels string, value double, hour long",
        "bounds": "g_min long, g_max long",  # of the evaluation times, a row for each batch
        "points": "alert string, metric string, labels string, instance string, t long, value double, hour long, "
                  "refresh long",
        "hits": "hour long, refresh long",
    }
    partitions = {"samples": "hour"}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Handle a micro-batch of samples."""
        record = self.latest()
        if batch_id <= record.step or batch.isEmpty():
            return
        us = F.unix_micros("ts")
        parts = [*record.parts, self.write(batch.withColumn("hour", F.floor(us / HOUR_US)), "samples"),
                 self.write(metrics.grid_bounds(batch), "bounds")]
        stored = record._replace(parts=tuple(parts))
        reached = F.explode(F.array(F.floor(us / HOUR_US), F.floor((us + metrics.LOOKBACK_US) / HOUR_US)))
        hours = [row[0] for row in batch.select(reached).distinct().collect()]  # the hours a batch spans
        samples = self.read(stored, "samples").where(F.col("hour").isin({h - back for h in hours for back in (0, 1)}))
        refresh = F.lit(batch_id).cast("long").alias("refresh")
        unbounded = self.spark.createDataFrame([(-(1 << 62), 1 << 62)], self.schemas["bounds"])
        points = metrics.all_points(samples, unbounded).withColumn("hour", F.floor(F.col("t") / HOUR_US)).where(
            F.col("hour").isin(hours))
        hits = self.spark.createDataFrame([(hour,) for hour in hours], "hour long")
        self.commit(batch_id, record.buckets, [*parts, self.write(points.select("*", refresh), "points"),
                                               self.write(hits.select("hour", refresh), "hits")])

    def alerts(self) -> DataFrame:
        """All alerts so far."""
        record = self.latest()
        bounds = self.read(record, "bounds").agg(F.min("g_min").alias("g_min"), F.max("g_max").alias("g_max"))
        points = self.current(record, "points", "hour").join(F.broadcast(bounds), F.col("t").between(
            F.col("g_min"), F.col("g_max")))
        return metrics.alerts_of(points)


def metric_breach_stream(spark: SparkSession, root: str, state: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """The six monitoring alerts over the sample stream; returns the final alert table."""
    state = state or scratch_path(spark, "metric-stream")
    store = BreachStore(spark, f"{state}/breaches")
    run_to_end(stream_source(spark, table_path(root, "metric_samples"), METRIC_SAMPLES, max_files), store,
               f"{state}/checkpoint")
    return store.alerts()
