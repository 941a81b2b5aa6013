"""Jobs over a folder of snapshot tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) plus the query's parameters with their
defaults, and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import checks, escrow, graph, lookups, metrics, reputation, risk, services
from hirelens.session import checkpointed, path_exists, scratch_path
from hirelens.sources.tables import Tables, store_table, table_path


def _persisted(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write ``df`` as the newest version of a table, by default a new one, and return the stored rows."""
    return store_table(df, out or table_path(scratch_path(spark, "tables"), name))


# --- reputation and rankings -------------------------------------------------

def agent_reputation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refresh the reputation table from feedback and return it."""
    t = Tables(spark, root)
    return _persisted(spark, reputation.agent_reputation(t.feedback), "agent_reputation", out)


def agent_profiles(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = Tables(spark, root)
    return reputation.agent_profiles(t.agents, t.feedback, ids)


def agent_metadata_entries(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = Tables(spark, root)
    return reputation.agent_metadata_entries(t.agent_metadata, t.agents, ids)


def recent_feedback(spark: SparkSession, root: str, ids=None, first: int | None = 20) -> DataFrame:
    t = Tables(spark, root)
    return reputation.recent_feedback(t.feedback, t.agents, ids, first)


def filter_agents(spark: SparkSession, root: str, tags=None, min_avg=None, min_count=None,
                  first: int | None = 20) -> DataFrame:
    t = Tables(spark, root)
    return reputation.filter_agents(t.agents, t.feedback, tags, min_avg, min_count, first)


def top_agents(spark: SparkSession, root: str, first: int | None = 20, by_metric=None) -> DataFrame:
    t = Tables(spark, root)
    return reputation.top_agents(t.agents, t.feedback, first, by_metric)


def reputation_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reputation.reputation_tiers(t.agents, t.feedback)


def search_agents(spark: SparkSession, root: str, query: str = "amber") -> DataFrame:
    t = Tables(spark, root)
    return reputation.search_agents(t.agents, t.agent_metadata, query)


def leaderboard(spark: SparkSession, root: str, metric: str = "feedback_count",
                first: int | None = 20) -> DataFrame:
    t = Tables(spark, root)
    return reputation.leaderboard(t.agents, t.feedback, t.jobs, t.job_payments, metric, first)


def new_agents(spark: SparkSession, root: str, limit: int | None = 10) -> DataFrame:
    return reputation.new_agents(Tables(spark, root).agents, limit)


def trending_agents(spark: SparkSession, root: str, as_of=reputation.DEFAULT_AS_OF,
                    timeframe: str = "24h", limit: int | None = 10) -> DataFrame:
    t = Tables(spark, root)
    return reputation.trending_agents(t.feedback, t.agents, as_of, timeframe, limit)


def distinct_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    return reputation.distinct_clients_approx(Tables(spark, root).feedback)


def economy_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reputation.economy_metrics(t.agents, t.jobs, t.job_payments, t.feedback)


# --- hiring graph ------------------------------------------------------------

def hire_edges(spark: SparkSession, root: str, since=None, out: str | None = None) -> DataFrame:
    """Write the edges table and return it."""
    t = Tables(spark, root)
    return _persisted(spark, graph.hire_edges(t.jobs, t.agents, since), "hire_edges", out)


def agent_vertices(spark: SparkSession, root: str, since=None, out: str | None = None) -> DataFrame:
    """Write the vertices table and return it."""
    t = Tables(spark, root)
    return _persisted(spark, graph.agent_vertices(t.agents, t.feedback, since), "agent_vertices", out)


def supply_chain(spark: SparkSession, root: str, ids=None, limit: int | None = 200) -> DataFrame:
    t = Tables(spark, root)
    return graph.supply_chain(t.agents, t.jobs, ids, limit)


def supply_chain_summary(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = Tables(spark, root)
    return graph.supply_chain_summary(graph.supply_chain(t.agents, t.jobs, ids, 200))


def supply_chain_deep(spark: SparkSession, root: str, ids=None, depth: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return graph.supply_chain_deep(t.agents, t.jobs, ids, depth)


def supply_chain_summary_deep(spark: SparkSession, root: str, ids=None, depth: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return graph.supply_chain_summary_deep(t.agents, t.jobs, ids, depth)


def agent_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return graph.agent_clusters(t.agents, t.jobs)


def hiring_cycles(spark: SparkSession, root: str, limit: int | None = 100) -> DataFrame:
    t = Tables(spark, root)
    return graph.hiring_cycles(graph.hire_edges(t.jobs, t.agents), limit=limit)


def trusted_network(spark: SparkSession, root: str, ids=None, limit: int | None = 20) -> DataFrame:
    t = Tables(spark, root)
    return graph.trusted_network(graph.hire_edges(t.jobs, t.agents), t.feedback, ids, limit)


def degree_centrality(spark: SparkSession, root: str, limit: int | None = 50) -> DataFrame:
    t = Tables(spark, root)
    return graph.degree_centrality(t.agents, graph.hire_edges(t.jobs, t.agents), limit)


def value_flow(spark: SparkSession, root: str, limit: int | None = 100) -> DataFrame:
    t = Tables(spark, root)
    return graph.value_flow(graph.hire_edges(t.jobs, t.agents), limit)


# --- risk --------------------------------------------------------------------

def circular_hiring_alerts(spark: SparkSession, root: str, limit: int | None = 100) -> DataFrame:
    t = Tables(spark, root)
    cycles = graph.closed_trails(graph.hire_edges(t.jobs, t.agents))
    return risk.circular_hiring_alerts(cycles, limit).drop("cycle_agents")


def stalled_job_alerts(spark: SparkSession, root: str, as_of=risk.DEFAULT_AS_OF) -> DataFrame:
    return risk.stalled_job_alerts(Tables(spark, root).jobs, as_of)


def reputation_drop_alerts(spark: SparkSession, root: str, recent: int = 10, min_count: int = 15,
                           factor: float = 0.7) -> DataFrame:
    return risk.reputation_drop_alerts(Tables(spark, root).feedback, recent, min_count, factor)


def risk_scan(spark: SparkSession, root: str, as_of=risk.DEFAULT_AS_OF,
              cycle_limit: int | None = 100) -> DataFrame:
    """All three detectors at ``as_of`` in the stored alert shape."""
    t = Tables(spark, root)
    cycles = graph.closed_trails(graph.hire_edges(t.jobs, t.agents))
    return risk.risk_scan(risk.circular_hiring_alerts(cycles, cycle_limit),
                          risk.stalled_job_alerts(t.jobs, as_of),
                          risk.reputation_drop_alerts(t.feedback), as_of)


def new_alerts(spark: SparkSession, root: str, as_of=risk.DEFAULT_AS_OF) -> DataFrame:
    """Scan candidates at ``as_of`` whose dedup key is not stored yet."""
    return risk.new_alerts(risk_scan(spark, root, as_of), Tables(spark, root).risk_alerts)


def risk_scan_job(spark: SparkSession, root: str, as_of=risk.DEFAULT_AS_OF,
                  alerts_out: str | None = None) -> DataFrame:
    """Scan at ``as_of`` and append unseen alerts to the alert table.

    The stored alerts are copied to ``alerts_out`` (default: a fresh folder
    under the checkpoint location) on first use and new rows are appended
    there; stored rows are never rewritten.  Returns the appended rows.
    """
    t = Tables(spark, root)
    target = alerts_out or table_path(scratch_path(spark, "alerts"), "risk_alerts")
    if not path_exists(spark, target):
        t.risk_alerts.write.parquet(target)
    stored = spark.read.parquet(target)
    fresh = risk.new_alerts(risk_scan(spark, root, as_of), stored)
    rows = fresh.select(risk.alert_id().alias("id"), "kind", "agent_id", "job_id",
                        "related_agent_ids", "severity", "details", "detected_at", "dedup_key")
    staged = scratch_path(spark, "alerts-batch")
    rows.write.parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(target)
    return appended


# --- lookups -------------------------------------------------------------------

def job_lookup(spark: SparkSession, root: str, ids=None) -> DataFrame:
    return lookups.job_lookup(Tables(spark, root).jobs, ids)


def filter_jobs(spark: SparkSession, root: str, status=None, client=None, provider=None,
                first: int | None = 20) -> DataFrame:
    return lookups.filter_jobs(Tables(spark, root).jobs, status, client, provider, first)


def jobs_by_budget(spark: SparkSession, root: str, min_budget=None, max_budget=None, status=None,
                   client=None, provider=None, first: int | None = 20) -> DataFrame:
    return lookups.jobs_by_budget(Tables(spark, root).jobs, min_budget, max_budget, status, client,
                                  provider, first)


def paginate_jobs(spark: SparkSession, root: str, status=None, client=None, provider=None,
                  first: int = 20, after: str | None = None) -> DataFrame:
    return lookups.paginate_jobs(Tables(spark, root).jobs, status, client, provider, first, after)


def paginate_agents(spark: SparkSession, root: str, tags=None, min_avg=None, min_count=None,
                    first: int = 20, after: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return lookups.paginate_agents(reputation.matching_agents(t.agents, t.feedback, tags, min_avg, min_count),
                                   first, after)


def paginate_feedback(spark: SparkSession, root: str, agent_id: int | None = None, first: int = 20,
                      after: str | None = None) -> DataFrame:
    return lookups.paginate_feedback(Tables(spark, root).feedback, agent_id, first, after)


def registered_services(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the services of agents' on-chain files, and the unreadable files beside them; return the services."""
    out = out or scratch_path(spark, "services")
    files = checkpointed(services.registration_files(Tables(spark, root).agents))
    store_table(services.unreadable_files(files), table_path(out, "unreadable_files"))
    return store_table(services.registered_services(files), table_path(out, "registered_services"))


def job_details(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = Tables(spark, root)
    return lookups.job_details(t.jobs, t.agents, t.job_submissions, t.job_settlements,
                               t.job_payments, ids)


def agent_activity(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = Tables(spark, root)
    return lookups.agent_activity(t.agents, t.validations, t.jobs, ids)


def feedback_threads(spark: SparkSession, root: str, ids=None) -> DataFrame:
    t = Tables(spark, root)
    return lookups.feedback_threads(t.feedback, t.agents, t.feedback_responses, ids)


def alert_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lookups.alert_details(t.risk_alerts, t.agents, t.jobs)


def filter_alerts(spark: SparkSession, root: str, agent_id=None, kind=None, severity=None,
                  first: int | None = 50) -> DataFrame:
    return lookups.filter_alerts(Tables(spark, root).risk_alerts, agent_id, kind, severity, first)


def circular_hiring_report(spark: SparkSession, root: str, first: int | None = 50) -> DataFrame:
    return lookups.circular_hiring_report(Tables(spark, root).risk_alerts, first)


# --- integrity -----------------------------------------------------------------

def _snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    names = ("agents", "agent_metadata", "feedback", "feedback_responses", "validations", "jobs",
             "job_submissions", "job_settlements", "job_payments", "risk_alerts")
    return {n: t.get(n) for n in names}


def snapshot_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.snapshot_constraint_check(_snapshot(spark, root))


def replayed_history_rows(spark: SparkSession, root: str) -> DataFrame:
    return checks.replayed_history_rows(_snapshot(spark, root))


# --- monitoring ----------------------------------------------------------------

def sustained_breaches(spark: SparkSession, root: str) -> DataFrame:
    return metrics.sustained_breaches(Tables(spark, root).metric_samples)


def ratio_breaches(spark: SparkSession, root: str) -> DataFrame:
    return metrics.ratio_breaches(Tables(spark, root).metric_samples)


def error_rate_breaches(spark: SparkSession, root: str) -> DataFrame:
    return metrics.error_rate_breaches(Tables(spark, root).metric_samples)


# --- the earlier escrow protocol, and payments -----------------------------------

def _escrow_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(table_path(root, name)) for name in names]


def escrow_job_stats(spark: SparkSession, root: str) -> DataFrame:
    return escrow.escrow_job_stats(*_escrow_tables(spark, root, "quotes", "escrows", "milestones"))


def composite_reputation(spark: SparkSession, root: str, as_of: str = "2026-07-01T00:00:00Z") -> DataFrame:
    agents, = _escrow_tables(spark, root, "escrow_agents")
    return escrow.composite_reputation(agents, escrow_job_stats(spark, root), F.lit(as_of).cast("timestamp"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return escrow.payment_reconciliation(t.jobs, t.job_payments)


def agent_dashboard(spark: SparkSession, root: str, as_of: str = "2026-07-01T00:00:00Z") -> DataFrame:
    return escrow.agent_dashboard(*_escrow_tables(spark, root, "escrow_agents"), composite_reputation(spark, root, as_of),
                                  *_escrow_tables(spark, root, "quotes", "escrows"))


def escrow_value_chain(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every order's subcontracts, and the quotes of parent loops beside them; return the subcontracts."""
    out = out or scratch_path(spark, "value-chain")
    quotes, escrows = _escrow_tables(spark, root, "quotes", "escrows")
    trees = escrow.subcontract_trees(quotes)
    store_table(trees.where(F.col("root_quote_id").isNull()).select("quote_id"), table_path(out, "looped_quotes"))
    return store_table(escrow.escrow_value_chain(quotes, escrows, trees), table_path(out, "escrow_value_chain"))


def revenue_history(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    t = Tables(spark, root)
    return escrow.revenue_history(t.job_payments, t.agents, period)


def escrow_supply_chain(spark: SparkSession, root: str) -> DataFrame:
    return escrow.escrow_supply_chain(*_escrow_tables(spark, root, "quotes", "escrows", "milestones"))


def stream_unit_price(spark: SparkSession, root: str, as_of: str = "2026-07-01T00:00:00Z") -> DataFrame:
    return escrow.stream_unit_price(*_escrow_tables(spark, root, "quotes", "escrows"), F.lit(as_of).cast("timestamp"))


def service_revenue(spark: SparkSession, root: str) -> DataFrame:
    return escrow.service_revenue(*_escrow_tables(spark, root, "escrow_agents", "quotes", "escrows"))


def verified_reputation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reputation.verified_reputation(t.agents, t.feedback, t.jobs)


def provider_performance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reputation.provider_performance(t.agents, t.jobs, t.job_submissions)
