"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

from hirelens.operators import decode, graph, reputation, risk
from hirelens.plans import indexing
from hirelens.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_block_range_is_pushed_into_the_scan(spark, sf001):
    df = indexing.log_range_scan(spark, sf001, from_block=37_900_000, head=38_000_000)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters" in plan and "block_number" in plan.split("PushedFilters")[1][:300]


def test_graph_joins_are_equi_joins(spark, sf001):
    agents, jobs = read_table(spark, sf001, "agents"), read_table(spark, sf001, "jobs")
    for df in (graph.hire_edges(jobs, agents), graph.supply_chain(agents, jobs)):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_decoding_runs_no_python(spark, sf001):
    plan = plan_of(decode.decode_chain_logs(read_table(spark, sf001, "chain_logs")))
    assert "EvalPython" not in plan


def test_decoding_scans_and_shuffles_once(spark, sf001):
    plan = plan_of(decode.decode_chain_logs(read_table(spark, sf001, "chain_logs")))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_newest_k_per_agent_limits_before_the_shuffle(spark, sf001):
    fb, agents = read_table(spark, sf001, "feedback"), read_table(spark, sf001, "agents")
    for df in (reputation.recent_feedback(fb, agents), risk.reputation_drop_alerts(fb)):
        assert "WindowGroupLimit" in optimized_of(df)
