"""Jobs that run again into the same folder, find nothing new, or meet very large amounts."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hirelens import session
from hirelens.operators import graph, risk
from hirelens.plans import indexing, snapshot
from hirelens.sources.tables import read_table, stored_table


def test_a_refresh_replaces_the_reputation_that_readers_see(spark, sf0001, tmp_path):
    out = str(tmp_path / "agent_reputation")
    first = snapshot.agent_reputation(spark, sf0001, out).count()
    assert snapshot.agent_reputation(spark, sf0001, out).count() == first
    assert stored_table(spark, out).count() == first


def test_an_export_without_tracked_events_leaves_the_snapshot(spark, sf0001, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    jobs = read_table(spark, sf0001, "jobs")
    jobs.write.parquet(f"{folder}/jobs.parquet")
    read_table(spark, sf0001, "chain_logs").limit(0).write.parquet(f"{folder}/chain_logs.parquet")
    for _ in range(2):
        merged = indexing.merge_jobs(spark, folder, out)
        assert merged.select(jobs.columns).exceptAll(jobs).isEmpty() and merged.count() == jobs.count()
    assert read_table(spark, out, "jobs").count() == jobs.count()


def test_confirmations_count_from_the_newest_block(spark, sf0001):
    logs = read_table(spark, sf0001, "chain_logs")
    newest = logs.agg(F.max("block_number")).first()[0]
    found = indexing.log_range_scan(spark, sf0001, confirmations=1000)
    assert found.count() == logs.where(F.col("block_number") <= newest + 1 - 1000).count() < logs.count()
    assert indexing.log_range_scan(spark, sf0001, confirmations=10**9).isEmpty()


def test_totals_beyond_38_digits_rank_first(spark):
    most = "9" * 38
    rows = [(1, 1, 2, most), (2, 1, 2, most), (3, 2, 1, most), (4, 1, 3, "5"), (5, 3, 1, "5"), (6, 3, 2, "0")]
    edges = spark.createDataFrame(rows, "job_id long, src long, dst long, budget string").withColumn(
        "budget", F.col("budget").cast("decimal(38,0)"))
    flows = [(r["src"], r["dst"]) for r in graph.value_flow(edges).orderBy("rank").collect()]
    assert flows == [(1, 2), (2, 1), (1, 3), (3, 1)]
    alerts = risk.circular_hiring_alerts(graph.hiring_cycles(edges, limit=None), limit=None).collect()
    assert {a["related_agent_ids"]: a["severity"] for a in alerts}["1,2"] == "high"


def test_a_cluster_needs_a_shared_folder():
    unset = SimpleNamespace(sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077"),
                            conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(unset)
