"""Leaderboard metrics beyond the default, compared with SQL run by DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hirelens.operators import reputation
from hirelens.plans import snapshot
from hirelens.sources.schemas import AGENTS, FEEDBACK, JOB_PAYMENTS, JOBS
from tests.frames import assert_df_matches_sql

METRIC_SQL = {
    "jobs_completed": """
        SELECT a.agent_id, coalesce(c.n, 0)::DOUBLE AS metric_value
        FROM agents a LEFT JOIN (SELECT lower(provider) AS owner, count(*) AS n FROM jobs
                                 WHERE status = 'Completed' GROUP BY 1) c
          ON c.owner = a.owner_address""",
    "payments_released": """
        SELECT a.agent_id, coalesce(p.total, 0)::DOUBLE AS metric_value
        FROM agents a LEFT JOIN (SELECT recipient, sum(amount) AS total FROM job_payments
                                 WHERE kind = 'payment_released' GROUP BY 1) p
          ON p.recipient = a.owner_address""",
    "avg_value": """
        SELECT agent_id, avg(value::DOUBLE / power(10, value_decimals)) AS metric_value
        FROM feedback WHERE NOT is_revoked AND agent_id IN (SELECT agent_id FROM agents)
        GROUP BY agent_id""",
}


@pytest.mark.parametrize("metric", sorted(METRIC_SQL))
def test_leaderboard_metric(spark, sf001, duck001, metric):
    sql = f"""
        SELECT * FROM (
          SELECT CAST(row_number() OVER (ORDER BY metric_value DESC, agent_id) AS INTEGER) AS rank,
                 agent_id, metric_value, '{metric}' AS metric_label
          FROM ({METRIC_SQL[metric]})) WHERE rank <= 20"""
    assert_df_matches_sql(snapshot.leaderboard(spark, sf001, metric=metric), duck001, sql)


def test_totals_beyond_the_decimal_range(spark):
    huge = Decimal(10 ** 38 - 1)
    agents = spark.createDataFrame([(1, "0xa", None, None, None), (2, "0xb", None, None, None)], AGENTS)
    payments = spark.createDataFrame(
        [(i, "payment_released", owner, amount, "0x", 1, None) for i, (owner, amount) in enumerate(
            [("0xa", huge), ("0xa", huge), ("0xb", huge)])], JOB_PAYMENTS)
    none = spark.createDataFrame([], FEEDBACK), spark.createDataFrame([], JOBS)
    ranked = reputation.leaderboard(agents, *none, payments, "payments_released").collect()
    assert [(row["agent_id"], row["metric_value"]) for row in ranked] == [(1, 2e38), (2, 1e38)]
    row = reputation.economy_metrics(agents, none[1], payments, none[0]).first()
    assert row["total_agents"] == 2 and row["value_settled"] is None
    assert reputation.economy_metrics(agents, none[1], payments.limit(0), none[0]).first()["value_settled"] == 0
