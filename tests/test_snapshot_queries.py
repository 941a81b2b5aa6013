"""Snapshot queries compared with their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from hirelens.operators import checks, escrow, graph, lookups, reputation, risk
from hirelens.plans import indexing, snapshot
from hirelens.sources import logs
from tests.frames import assert_df_matches_sql

CASES = [
    ("agent_reputation", snapshot.agent_reputation, reputation.AGENT_REPUTATION_SQL),
    ("agent_profiles", snapshot.agent_profiles, reputation.AGENT_PROFILES_SQL),
    ("recent_feedback", snapshot.recent_feedback, reputation.RECENT_FEEDBACK_SQL),
    ("filter_agents", snapshot.filter_agents, reputation.FILTER_AGENTS_SQL),
    ("top_agents", snapshot.top_agents, reputation.TOP_AGENTS_SQL),
    ("reputation_tiers", snapshot.reputation_tiers, reputation.REPUTATION_TIERS_SQL),
    ("leaderboard", snapshot.leaderboard, reputation.LEADERBOARD_SQL),
    ("new_agents", snapshot.new_agents, reputation.NEW_AGENTS_SQL),
    ("trending_agents", snapshot.trending_agents, reputation.TRENDING_AGENTS_SQL),
    ("economy_metrics", snapshot.economy_metrics, reputation.ECONOMY_METRICS_SQL),
    ("distinct_clients_approx", snapshot.distinct_clients_approx,
     reputation.DISTINCT_CLIENTS_EXACT_SQL),
    ("reputation_drop_alerts", snapshot.reputation_drop_alerts, risk.REPUTATION_DROP_ALERTS_SQL),
    ("stalled_job_alerts", snapshot.stalled_job_alerts, risk.STALLED_JOB_ALERTS_SQL),
    ("hire_edges", snapshot.hire_edges, graph.HIRE_EDGES_SQL),
    ("agent_vertices", snapshot.agent_vertices, graph.AGENT_VERTICES_SQL),
    ("supply_chain", snapshot.supply_chain, graph.SUPPLY_CHAIN_SQL),
    ("supply_chain_summary", snapshot.supply_chain_summary, graph.SUPPLY_CHAIN_SUMMARY_SQL),
    ("trusted_network", snapshot.trusted_network, graph.TRUSTED_NETWORK_SQL),
    ("degree_centrality", snapshot.degree_centrality, graph.DEGREE_CENTRALITY_SQL),
    ("value_flow", snapshot.value_flow, graph.VALUE_FLOW_SQL),
    ("filter_jobs", snapshot.filter_jobs, lookups.FILTER_JOBS_SQL),
    ("job_lookup", snapshot.job_lookup, lookups.JOB_LOOKUP_SQL),
    ("jobs_by_budget", snapshot.jobs_by_budget, lookups.JOBS_BY_BUDGET_SQL),
    ("paginate_jobs", snapshot.paginate_jobs, lookups.PAGINATE_JOBS_SQL),
    ("paginate_agents", snapshot.paginate_agents, lookups.PAGINATE_AGENTS_SQL),
    ("paginate_feedback", snapshot.paginate_feedback, lookups.PAGINATE_FEEDBACK_SQL),
    ("agent_clusters", snapshot.agent_clusters, graph.AGENT_CLUSTERS_SQL),
    ("agent_dashboard", snapshot.agent_dashboard, escrow.AGENT_DASHBOARD_SQL),
    ("escrow_value_chain", snapshot.escrow_value_chain, escrow.ESCROW_VALUE_CHAIN_SQL),
    ("revenue_history", snapshot.revenue_history, escrow.REVENUE_HISTORY_SQL),
    ("alert_details", snapshot.alert_details, lookups.ALERT_DETAILS_SQL),
    ("filter_alerts", snapshot.filter_alerts, lookups.FILTER_ALERTS_SQL),
    ("circular_hiring_report", snapshot.circular_hiring_report, lookups.CIRCULAR_HIRING_REPORT_SQL),
    ("replayed_history_rows", snapshot.replayed_history_rows, checks.REPLAYED_HISTORY_ROWS_SQL),
    ("payment_reconciliation", snapshot.payment_reconciliation, escrow.PAYMENT_RECONCILIATION_SQL),
    ("escrow_job_stats", snapshot.escrow_job_stats, escrow.ESCROW_JOB_STATS_SQL),
    ("escrow_supply_chain", snapshot.escrow_supply_chain, escrow.ESCROW_SUPPLY_CHAIN_SQL),
    ("stream_unit_price", snapshot.stream_unit_price, escrow.STREAM_UNIT_PRICE_SQL),
    ("service_revenue", snapshot.service_revenue, escrow.SERVICE_REVENUE_SQL),
    ("verified_reputation", snapshot.verified_reputation, reputation.VERIFIED_REPUTATION_SQL),
    ("provider_performance", snapshot.provider_performance, reputation.PROVIDER_PERFORMANCE_SQL),
    ("composite_reputation", snapshot.composite_reputation, escrow.COMPOSITE_REPUTATION_SQL),
    ("log_range_scan", indexing.log_range_scan, logs.LOG_RANGE_SCAN_SQL),
    ("filter_logs", indexing.filter_logs, logs.FILTER_LOGS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, run, sql):
    assert_df_matches_sql(run(spark, sf001), duck001, sql)
