"""Streams equal their batch definitions across micro-batch splits and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirelens.operators import decode, reputation
from hirelens.sources.tables import read_table, table_path
from hirelens.streaming import monitoring
from hirelens.operators import metrics
from tests.frames import assert_rows_match, spark_rows

TABLES = ["agents", "agent_metadata", "feedback", "feedback_responses", "validations", "jobs",
          "job_submissions", "job_settlements", "job_payments", "risk_alerts", "metric_samples"]


@pytest.fixture(scope="module")
def split_root(spark, sf0001):
    """A table folder whose log export arrives as three files; the last is held back."""
    root = tempfile.mkdtemp(prefix="hirelens-split-")
    for name in TABLES:
        os.symlink(table_path(sf0001, name), table_path(root, name))
    logs = read_table(spark, sf0001, "chain_logs")
    # Arrival order differs from block order: split on a hash, not on blocks.
    parts = logs.withColumn("_part", F.pmod(F.xxhash64("tx_hash", "log_index"), F.lit(3)))
    staged = tempfile.mkdtemp(prefix="hirelens-parts-")
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{staged}/p{i}")
    target = table_path(root, "chain_logs")
    os.makedirs(target)
    files = []
    for i in range(3):
        part = [f for f in os.listdir(f"{staged}/p{i}") if f.endswith(".parquet")][0]
        files.append((f"{staged}/p{i}/{part}", f"{target}/part-{i}.parquet"))
    for src, dst in files[:2]:
        os.link(src, dst)
    return root, files[2]


def _run_twice(split_root, run):
    """Run a stream over two files, stop, deliver the third, and resume from the same state."""
    root, (src, dst) = split_root
    state = tempfile.mkdtemp(prefix="hirelens-state-")
    run(root, state)
    if not os.path.exists(dst):
        os.link(src, dst)
    return run(root, state)


def test_metric_stream_equals_batch(spark, sf0001):
    out = monitoring.metric_breach_stream(spark, sf0001)
    expected = metrics.all_breaches(read_table(spark, sf0001, "metric_samples"))
    assert_rows_match(spark_rows(out.select(*expected.columns)), spark_rows(expected))


def test_late_samples_change_their_hours_only(spark, sf001):
    """Samples arrive in three batches by hash, so each batch is late for the ones before."""
    samples = read_table(spark, sf001, "metric_samples")
    store = monitoring.BreachStore(spark, tempfile.mkdtemp(prefix="hirelens-breaches-"))
    share = F.pmod(F.xxhash64("ts"), F.lit(3))
    newest = samples.agg(F.max("ts")).first()[0]
    last = F.col("ts") >= F.lit(newest) - F.expr("interval 3 minutes")
    for number, part in enumerate([(share > 0) & ~last, (share == 0) & ~last, last]):
        store(samples.where(part), number)
        store(samples.where(part), number)  # delivered again
    assert_rows_match(spark_rows(store.alerts()), spark_rows(metrics.all_breaches(samples)))
    hits = store.read(store.latest(), "hits").groupBy("refresh").count().collect()
    assert {row["refresh"]: row["count"] for row in hits}[2] <= 2


def _full_scan(spark, index, as_of):
    from hirelens.operators import graph, risk

    jobs = index.table("jobs")
    cycles = graph.closed_trails(graph.hire_edges(jobs, index.table("agents")))
    return risk.risk_scan(risk.circular_hiring_alerts(cycles, None), risk.stalled_job_alerts(jobs, as_of),
                          risk.reputation_drop_alerts(index.table("feedback").drop("value_double")), as_of).collect()
