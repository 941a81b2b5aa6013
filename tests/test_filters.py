"""Optional filters and parameters, compared with SQL run by DuckDB."""

from __future__ import annotations

from hirelens.plans import snapshot
from tests.frames import assert_df_matches_sql

JOB_COLS = "job_id, client, provider, evaluator, hook, budget, expired_at, status, created_at, updated_at"


def _ranked_jobs(where: str, first: int = 20) -> str:
    return f"""SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY created_at DESC, job_id DESC) AS INTEGER) AS rank, {JOB_COLS}
        FROM jobs WHERE {where}) WHERE rank <= {first}"""


def test_status_filter_ignores_case(spark, sf001, duck001):
    df = snapshot.filter_jobs(spark, sf001, status="FUNDED", first=None)
    assert_df_matches_sql(df, duck001, _ranked_jobs("status = 'Funded'", 10 ** 9))


def test_client_and_provider_filters(spark, sf001, duck001):
    client, provider = duck001.sql("SELECT client, provider FROM jobs WHERE provider IS NOT NULL "
                                   "ORDER BY job_id LIMIT 1").fetchall()[0]
    df = snapshot.filter_jobs(spark, sf001, client=client.upper(), first=5)
    assert_df_matches_sql(df, duck001, _ranked_jobs(f"lower(client) = '{client.lower()}'", 5))
    df = snapshot.filter_jobs(spark, sf001, provider=provider, first=5)
    assert_df_matches_sql(df, duck001, _ranked_jobs(f"lower(provider) = '{provider.lower()}'", 5))


def test_budget_bounds_are_inclusive_and_exact(spark, sf001, duck001):
    lo, hi = duck001.sql("SELECT min(budget)::VARCHAR, max(budget)::VARCHAR FROM jobs "
                         "WHERE budget > 0").fetchall()[0]
    df = snapshot.jobs_by_budget(spark, sf001, min_budget=int(lo), max_budget=int(hi), first=None)
    assert_df_matches_sql(df, duck001, _ranked_jobs(f"budget BETWEEN {lo} AND {hi}", 10 ** 9))


def test_trending_timeframes(spark, sf001, duck001):
    for frame, interval in (("1h", "1 hour"), ("7d", "7 days"), ("30d", "30 days")):
        sql = f"""SELECT * FROM (
            SELECT CAST(row_number() OVER (ORDER BY c.n DESC, c.agent_id) AS INTEGER) AS rank,
                   c.agent_id, a.owner_address, c.n AS feedback_in_window
            FROM (SELECT agent_id, count(*) AS n FROM feedback
                  WHERE NOT is_revoked
                    AND created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL '{interval}'
                    AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
                  GROUP BY agent_id) c LEFT JOIN agents a USING (agent_id)) WHERE rank <= 10"""
        assert_df_matches_sql(snapshot.trending_agents(spark, sf001, timeframe=frame), duck001, sql)


def test_alert_filters(spark, sf001, duck001):
    df = snapshot.filter_alerts(spark, sf001, kind="STALLED_JOB", severity="High", first=None)
    sql = """SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id DESC) AS INTEGER) AS rank, *
        FROM risk_alerts WHERE lower(kind) = 'stalled_job' AND lower(severity) = 'high')"""
    assert_df_matches_sql(df, duck001, sql)


def test_keyset_page_after_a_cursor(spark, sf001, duck001):
    first_page = snapshot.paginate_jobs(spark, sf001, first=20).collect()
    cursor = first_page[-1].cursor
    page = snapshot.paginate_jobs(spark, sf001, first=20, after=cursor)
    total = duck001.sql("SELECT count(*) FROM jobs").fetchall()[0][0]
    sql = f"""SELECT epoch_us(created_at) || ':' || job_id AS cursor,
                     {total} > 40 AS has_next, true AS has_previous, {total} AS total_count, {JOB_COLS}
              FROM jobs ORDER BY created_at DESC, job_id DESC LIMIT 20 OFFSET 20"""
    assert_df_matches_sql(page, duck001, sql)
    assert all(r.has_next for r in first_page) and not any(r.has_previous for r in first_page)
