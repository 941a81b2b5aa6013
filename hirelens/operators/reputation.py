"""Reputation, agent lookups and rankings.

A feedback row's score is ``value / 10^value_decimals``.  Reputation counts
and averages only non-revoked rows.  All aggregations here are plain
``groupBy`` aggregates, which Spark combines map-side before the shuffle, so
an agent that receives a large share of all feedback costs no more than any
other key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import score, ts_literal, utc_text
from hirelens.functions.ranking import ranked_within, top_ranked

DEFAULT_AS_OF = "2026-07-01 00:00:00"


def id_filter(df: DataFrame, ids, column: str) -> DataFrame:
    """Keep rows whose ``column`` is among ``ids``.

    ``ids`` is None (keep all), an iterable of ids, or a DataFrame with that
    column.  Repeated ids count once; the semi join never multiplies rows.
    """
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(column)).distinct()
    else:
        values = sorted({int(v) for v in ids})
        wanted = df.sparkSession.createDataFrame([(v,) for v in values], f"{column} bigint")
    return df.join(wanted, column, "left_semi")


def agent_reputation(feedback: DataFrame) -> DataFrame:
    """Per agent with any feedback: count and mean score of non-revoked rows."""
    active = ~F.col("is_revoked")
    return (feedback
            .groupBy("agent_id")
            .agg(F.count_if(active).alias("feedback_count"),
                 F.avg(F.when(active, score())).alias("avg_value")))


def agent_reputation_of_values(feedback: DataFrame) -> DataFrame:
    """Reputation over folded feedback, scoring the raw integer value as a double.

    Folded rows carry ``value_double``, which stays exact in range even when
    ``value`` exceeds 38 digits and is NULL.
    """
    active = ~F.col("is_revoked")
    s = score("value_double", "value_decimals")
    return (feedback.groupBy("agent_id")
            .agg(F.count_if(active).alias("feedback_count"),
                 F.avg(F.when(active, s)).alias("avg_value")))


AGENT_REPUTATION_SQL = """
SELECT agent_id,
       count(*) FILTER (WHERE NOT is_revoked) AS feedback_count,
       avg(value::DOUBLE / power(10, value_decimals)) FILTER (WHERE NOT is_revoked) AS avg_value
FROM feedback GROUP BY agent_id
"""


def with_reputation(agents: DataFrame, feedback: DataFrame, null_mean: float | None = None) -> DataFrame:
    """Agents left-joined to their reputation; missing counts become 0."""
    rep = agent_reputation(feedback)
    out = agents.join(rep, "agent_id", "left").withColumn(
        "feedback_count", F.coalesce(F.col("feedback_count"), F.lit(0).cast("bigint")))
    if null_mean is not None:
        out = out.withColumn("avg_value", F.coalesce(F.col("avg_value"), F.lit(float(null_mean))))
    return out


def agent_profiles(agents: DataFrame, feedback: DataFrame, ids=None) -> DataFrame:
    """Requested agents with all their columns plus reputation."""
    chosen = id_filter(agents, ids, "agent_id")
    return with_reputation(chosen, feedback).select(
        "agent_id", "owner_address", "agent_uri", "first_seen_at", "updated_at",
        "feedback_count", "avg_value")


AGENT_PROFILES_SQL = """
SELECT a.agent_id, a.owner_address, a.agent_uri, a.first_seen_at, a.updated_at,
       coalesce(r.feedback_count, 0) AS feedback_count, r.avg_value
FROM agents a LEFT JOIN (""" + AGENT_REPUTATION_SQL + """) r USING (agent_id)
"""


def _known(rows: DataFrame, agents: DataFrame, ids) -> DataFrame:
    """Rows of the requested agents; by default every agent of ``agents`` (others are dropped)."""
    if ids is None:
        return rows.join(agents.select("agent_id").distinct(), "agent_id", "left_semi")
    return id_filter(rows, ids, "agent_id")


def agent_metadata_entries(agent_metadata: DataFrame, agents: DataFrame, ids=None) -> DataFrame:
    """One sorted list of (key, value, updated_at) per requested agent."""
    chosen = _known(agent_metadata, agents, ids)
    entry = F.struct("metadata_key", "metadata_value", "updated_at")
    return (chosen.groupBy("agent_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("entries")))


def recent_feedback(feedback: DataFrame, agents: DataFrame, ids=None,
                    first: int | None = 20) -> DataFrame:
    """The newest feedback rows of each requested agent, revoked ones included."""
    chosen = _known(feedback, agents, ids)
    order = [F.col("created_at").desc(), F.col("block_number").desc(),
             F.col("client_address").asc(), F.col("feedback_index").asc()]
    ranked = ranked_within(chosen, ["agent_id"], order, first)
    return ranked.select("agent_id", "client_address", "feedback_index", "rank", "value",
                         "value_decimals", score().alias("score"), "tag1", "tag2",
                         "is_revoked", "created_at")


RECENT_FEEDBACK_SQL = """
SELECT * FROM (
  SELECT agent_id, client_address, feedback_index,
         CAST(row_number() OVER (PARTITION BY agent_id ORDER BY created_at DESC, block_number DESC,
                                 client_address, feedback_index) AS INTEGER) AS rank,
         value, value_decimals, value::DOUBLE / power(10, value_decimals) AS score,
         tag1, tag2, is_revoked, created_at
  FROM feedback WHERE agent_id IN (SELECT agent_id FROM agents)) WHERE rank <= 20
"""


def matching_agents(agents: DataFrame, feedback: DataFrame, tags: Iterable[str] | None = None,
                    min_avg: float | None = None, min_count: int | None = None) -> DataFrame:
    """Agents passing optional tag / mean / count filters, with their feedback count and mean."""
    cands = with_reputation(agents.select("agent_id", "owner_address"), feedback)
    if tags is not None:
        tag_list = list(tags)
        tagged = feedback.where(F.col("tag1").isin(tag_list) | F.col("tag2").isin(tag_list))
        cands = cands.join(tagged.select("agent_id").distinct(), "agent_id", "left_semi")
    if min_avg is not None:
        cands = cands.where(F.col("avg_value") >= F.lit(float(min_avg)))
    if min_count is not None:
        cands = cands.where(F.col("feedback_count") >= F.lit(int(min_count)))
    return cands


def filter_agents(agents: DataFrame, feedback: DataFrame, tags: Iterable[str] | None = None,
                  min_avg: float | None = None, min_count: int | None = None,
                  first: int | None = 20) -> DataFrame:
    """The agents of ``matching_agents``, most-rated first."""
    order = [F.col("feedback_count").desc(), F.col("agent_id").asc()]
    return top_ranked(matching_agents(agents, feedback, tags, min_avg, min_count), order, first).select(
        "rank", "agent_id", "owner_address", "feedback_count", "avg_value")


FILTER_AGENTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY feedback_count DESC, agent_id) AS INTEGER) AS rank,
         agent_id, owner_address, feedback_count, avg_value
  FROM (""" + AGENT_PROFILES_SQL + """)) WHERE rank <= 20
"""


def top_agents(agents: DataFrame, feedback: DataFrame, first: int | None = 20,
               by_metric: str | None = None) -> DataFrame:
    """All agents by count, then mean (NULLs last), then id.  ``by_metric`` is ignored."""
    cands = with_reputation(agents.select("agent_id"), feedback)
    order = [F.col("feedback_count").desc(), F.col("avg_value").desc_nulls_last(),
             F.col("agent_id").asc()]
    return top_ranked(cands, order, first).select("rank", "agent_id", "feedback_count", "avg_value")


TOP_AGENTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY feedback_count DESC, avg_value DESC NULLS LAST, agent_id)
              AS INTEGER) AS rank, agent_id, feedback_count, avg_value
  FROM (""" + AGENT_PROFILES_SQL + """)) WHERE rank <= 20
"""


def reputation_tiers(agents: DataFrame, feedback: DataFrame, evidence_high: int = 50,
                     evidence_medium: int = 5, quality_high: float = 0.7,
                     quality_medium: float = 0.4) -> DataFrame:
    """Evidence and quality tiers per agent, plus the mean clamped to [0, 1]."""
    rep = with_reputation(agents.select("agent_id"), feedback)
    n, mean = F.col("feedback_count"), F.col("avg_value")
    evidence = (F.when(n >= evidence_high, "high").when(n >= evidence_medium, "medium")
                .otherwise("low"))
    quality = (F.when(mean.isNull(), F.lit(None).cast("string"))
               .when(mean >= quality_high, "high").when(mean >= quality_medium, "medium")
               .otherwise("low"))
    shade = F.least(F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return rep.select("agent_id", "feedback_count", "avg_value",
                      evidence.alias("evidence_tier"), quality.alias("quality_tier"),
                      shade.alias("shade"))


REPUTATION_TIERS_SQL = """
SELECT agent_id, feedback_count, avg_value,
       CASE WHEN feedback_count >= 50 THEN 'high' WHEN feedback_count >= 5 THEN 'medium' ELSE 'low' END
         AS evidence_tier,
       CASE WHEN avg_value IS NULL THEN NULL WHEN avg_value >= 0.7 THEN 'high'
            WHEN avg_value >= 0.4 THEN 'medium' ELSE 'low' END AS quality_tier,
       least(greatest(coalesce(avg_value, 0.0), 0.0), 1.0) AS shade
FROM (""" + AGENT_PROFILES_SQL + """)
"""


def search_agents(agents: DataFrame, agent_metadata: DataFrame, query: str = "amber") -> DataFrame:
    """Agents whose id, owner, URI or UTF-8 metadata contains ``query``, ignoring case."""
    if not query:
        raise ValueError("query must be a non-empty string")
    needle = F.lower(F.lit(query))
    direct = (F.lower(F.col("agent_id").cast("string")).contains(needle)
              | F.coalesce(F.lower(F.col("owner_address")).contains(needle), F.lit(False))
              | F.coalesce(F.lower(F.col("agent_uri")).contains(needle), F.lit(False)))
    text = F.col("metadata_value").cast("string")
    meta_hits = (agent_metadata
                 .where(F.is_valid_utf8(text) & F.lower(text).contains(needle))
                 .select("agent_id").distinct())
    by_meta = agents.join(meta_hits, "agent_id", "left_semi")
    return (agents.where(direct).unionByName(by_meta).distinct()
            .select("agent_id", "owner_address", "agent_uri", "first_seen_at", "updated_at"))


LEADERBOARD_METRICS = ("feedback_count", "avg_value", "jobs_completed", "payments_released")


def leaderboard(agents: DataFrame, feedback: DataFrame, jobs: DataFrame,
                job_payments: DataFrame, metric: str = "feedback_count",
                first: int | None = 20) -> DataFrame:
    """Agents ranked by one metric, as (rank, agent, value as double, metric name)."""
    if metric not in LEADERBOARD_METRICS:
        raise ValueError(f"metric must be one of {LEADERBOARD_METRICS}")
    base = agents.select("agent_id", "owner_address")
    if metric in ("feedback_count", "avg_value"):
        rep = with_reputation(base, feedback)
        values = rep.select("agent_id", F.col(metric).cast("double").alias("metric_value"))
        if metric == "avg_value":
            values = values.where(F.col("metric_value").isNotNull())
    elif metric == "jobs_completed":
        per_owner = (jobs.where(F.col("status") == "Completed")
                     .groupBy(F.lower(F.col("provider")).alias("owner_address"))
                     .agg(F.count(F.lit(1)).cast("double").alias("metric_value")))
        values = base.join(per_owner, "owner_address", "left").select(
            "agent_id", F.coalesce("metric_value", F.lit(0.0)).alias("metric_value"))
    else:
        per_owner = (job_payments.where(F.col("kind") == "payment_released")
                     .groupBy(F.col("recipient").alias("owner_address"))
                     .agg(F.coalesce(F.try_sum("amount").cast("double"), F.sum(F.col("amount").cast("double")))
                          .alias("total")))  # beyond 38 digits only the second sum exists
        values = base.join(per_owner, "owner_address", "left").select(
            "agent_id", F.coalesce("total", F.lit(0.0)).alias("metric_value"))
    order = [F.col("metric_value").desc(), F.col("agent_id").asc()]
    return (top_ranked(values, order, first)
            .select("rank", "agent_id", "metric_value", F.lit(metric).alias("metric_label")))


LEADERBOARD_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY metric_value DESC, agent_id) AS INTEGER) AS rank,
         agent_id, metric_value, 'feedback_count' AS metric_label
  FROM (SELECT agent_id, feedback_count::DOUBLE AS metric_value FROM (""" + AGENT_PROFILES_SQL + """)))
WHERE rank <= 20
"""


def new_agents(agents: DataFrame, limit: int | None = 10) -> DataFrame:
    """The most recently registered agents."""
    order = [F.col("first_seen_at").desc(), F.col("agent_id").desc()]
    return top_ranked(agents, order, limit).select(
        "rank", "agent_id", "owner_address", "agent_uri", "first_seen_at", "updated_at")


NEW_AGENTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY first_seen_at DESC, agent_id DESC) AS INTEGER) AS rank,
         agent_id, owner_address, agent_uri, first_seen_at, updated_at FROM agents)
WHERE rank <= 10
"""

TIMEFRAMES = {"1h": 3600, "24h": 86400, "7d": 7 * 86400, "30d": 30 * 86400}


def trending_agents(feedback: DataFrame, agents: DataFrame, as_of=DEFAULT_AS_OF,
                    timeframe: str = "24h", limit: int | None = 10) -> DataFrame:
    """Agents with the most non-revoked feedback in ``(as_of - timeframe, as_of]``."""
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"timeframe must be one of {sorted(TIMEFRAMES)}")
    end = ts_literal(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(TIMEFRAMES[timeframe]))
    counts = (feedback.where(~F.col("is_revoked") & (F.col("created_at") > start)
                             & (F.col("created_at") <= end))
              .groupBy("agent_id").agg(F.count(F.lit(1)).alias("feedback_in_window")))
    named = counts.join(agents.select("agent_id", "owner_address"), "agent_id", "left")
    order = [F.col("feedback_in_window").desc(), F.col("agent_id").asc()]
    return top_ranked(named, order, limit).select(
        "rank", "agent_id", "owner_address", "feedback_in_window")


TRENDING_AGENTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY c.n DESC, c.agent_id) AS INTEGER) AS rank,
         c.agent_id, a.owner_address, c.n AS feedback_in_window
  FROM (SELECT agent_id, count(*) AS n FROM feedback
        WHERE NOT is_revoked AND created_at > TIMESTAMPTZ '2026-06-30 00:00:00+00'
          AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
        GROUP BY agent_id) c
  LEFT JOIN agents a USING (agent_id))
WHERE rank <= 10
"""


def distinct_clients_approx(feedback: DataFrame) -> DataFrame:
    """Distinct clients per agent over non-revoked rows, as a double.

    A 16k-register HyperLogLog misses small sets by one client often enough
    to break a 5 percent bound at ten clients, so the count is exact: a
    two-level aggregate whose first shuffle is keyed by (agent, client),
    which spreads a hot agent's clients over every partition; the second
    level counts pre-deduplicated pairs per agent, combined map-side.
    """
    pairs = (feedback.where(~F.col("is_revoked"))
             .select("agent_id", "client_address").distinct())
    return (pairs.groupBy("agent_id")
            .agg(F.count(F.lit(1)).cast("double").alias("distinct_clients")))


DISTINCT_CLIENTS_EXACT_SQL = """
SELECT agent_id, count(DISTINCT client_address)::DOUBLE AS distinct_clients
FROM feedback WHERE NOT is_revoked GROUP BY agent_id
"""


def economy_metrics(agents: DataFrame, jobs: DataFrame, job_payments: DataFrame,
                    feedback: DataFrame) -> DataFrame:
    """One row: agents, jobs by outcome, value settled (null beyond 38 digits) and mean feedback score."""
    status = F.col("status")
    agent_part = agents.agg(F.count(F.lit(1)).alias("total_agents"))
    job_part = jobs.agg(F.count(F.lit(1)).alias("total_jobs"),
                        F.count_if(status == "Completed").alias("completed_jobs"),
                        F.count_if(status == "Rejected").alias("rejected_jobs"),
                        F.count_if(status == "Expired").alias("expired_jobs"))
    pay_part = (job_payments.where(F.col("kind").isin("payment_released", "evaluator_fee"))
                .agg(F.when(F.count("amount") == 0, F.lit(0).cast("decimal(38,0)"))
                     .otherwise(F.try_sum("amount")).cast("decimal(38,0)").alias("value_settled")))
    fb_part = feedback.where(~F.col("is_revoked")).agg(F.avg(score()).alias("avg_feedback"))
    # Each side is a single global aggregate row, so these joins are 1 x 1.
    return (agent_part.crossJoin(job_part).crossJoin(pay_part).crossJoin(fb_part)
            .select("total_agents", "total_jobs", "completed_jobs", "rejected_jobs",
                    "expired_jobs", "value_settled", "avg_feedback"))


ECONOMY_METRICS_SQL = """
SELECT (SELECT count(*) FROM agents) AS total_agents,
       (SELECT count(*) FROM jobs) AS total_jobs,
       (SELECT count(*) FROM jobs WHERE status = 'Completed') AS completed_jobs,
       (SELECT count(*) FROM jobs WHERE status = 'Rejected') AS rejected_jobs,
       (SELECT count(*) FROM jobs WHERE status = 'Expired') AS expired_jobs,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(38,0) FROM job_payments
          WHERE kind IN ('payment_released', 'evaluator_fee')) AS value_settled,
       (SELECT avg(value::DOUBLE / power(10, value_decimals)) FROM feedback WHERE NOT is_revoked)
          AS avg_feedback
"""


VERIFIED_REPUTATION_SQL = """
WITH f AS (
    SELECT f.agent_id, value::DOUBLE / power(10, value_decimals) AS score, lower(client_address) = lower(owner_address) AS own,
           EXISTS (SELECT 1 FROM jobs j WHERE j.budget > 0 AND lower(j.client) = lower(f.client_address)
                   AND lower(j.provider) = lower(a.owner_address) AND j.created_at <= f.created_at) AS verified
    FROM feedback f LEFT JOIN agents a USING (agent_id) WHERE NOT is_revoked)
SELECT agent_id, count(*) AS feedback_count, avg(score) AS avg_value, count(*) FILTER (WHERE verified) AS verified_count,
       avg(score) FILTER (WHERE verified) AS verified_avg_value, count(*) FILTER (WHERE own) AS own_count
FROM f GROUP BY agent_id
"""


def verified_reputation(agents: DataFrame, feedback: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per agent, its reputation from all feedback and from clients who had paid its owner for a job before.

    Only the first job of each client and provider matters, so a pair with many jobs is one row of the join.
    """
    hired = jobs.where(F.col("budget") > 0).groupBy(
        F.lower("client").alias("client"), F.lower("provider").alias("owner")).agg(F.min("created_at").alias("hired_at"))
    owners = agents.select("agent_id", F.lower("owner_address").alias("owner"))
    rows = (feedback.where(~F.col("is_revoked"))
            .select("agent_id", F.lower("client_address").alias("client"), "created_at", score().alias("score"))
            .join(owners, "agent_id", "left").join(hired, ["client", "owner"], "left"))
    verified = F.coalesce(F.col("hired_at") <= F.col("created_at"), F.lit(False))
    return rows.groupBy("agent_id").agg(
        F.count("*").alias("feedback_count"), F.avg("score").alias("avg_value"),
        F.count_if(verified).alias("verified_count"), F.avg(F.when(verified, F.col("score"))).alias("verified_avg_value"),
        F.count_if(F.coalesce(F.col("client") == F.col("owner"), F.lit(False))).alias("own_count"))


PROVIDER_PERFORMANCE_SQL = """
WITH s AS (SELECT job_id, min(submitted_at) AS submitted_at FROM job_submissions GROUP BY job_id),
m AS (
    SELECT agent_id, date_trunc('month', created_at)::DATE AS month, count(*) AS jobs,
           count(*) FILTER (WHERE status = 'Completed') AS completed,
           count(*) FILTER (WHERE status IN ('Rejected', 'Expired')) AS failed,
           avg((epoch_us(submitted_at) - epoch_us(created_at)) / 1e6) AS avg_response_seconds
    FROM agents JOIN jobs ON lower(provider) = lower(owner_address) LEFT JOIN s USING (job_id) GROUP BY ALL)
SELECT agent_id, month, jobs, completed, failed, completed / nullif(completed + failed, 0) AS success_rate,
       sum(completed) OVER w / nullif(sum(completed + failed) OVER w, 0) AS success_rate_to_date, avg_response_seconds
FROM m WINDOW w AS (PARTITION BY agent_id ORDER BY month)
"""


def provider_performance(agents: DataFrame, jobs: DataFrame, job_submissions: DataFrame) -> DataFrame:
    """Per agent and UTC month, the jobs of its owner: how many succeeded, so far too, and how fast they were answered.

    Jobs are summed up per owner first, so agents that share one don't multiply them.
    """
    answered = job_submissions.groupBy("job_id").agg(F.min("submitted_at").alias("submitted_at"))
    seconds = (F.unix_micros("submitted_at") - F.unix_micros("created_at")) / F.lit(1e6)
    months = jobs.join(answered, "job_id", "left").groupBy(
        F.lower("provider").alias("owner"), F.trunc(utc_text(F.col("created_at"), "yyyy-MM-dd").cast("date"), "month")
        .alias("month")).agg(
        F.count("*").alias("jobs"), F.count_if(F.col("status") == "Completed").alias("completed"),
        F.count_if(F.col("status").isin("Rejected", "Expired")).alias("failed"), F.avg(seconds).alias("avg_response_seconds"))
    so_far = Window.partitionBy("owner").orderBy("month")  # one row per month, however busy the owner

    def rate(completed: Column, failed: Column) -> Column:
        return completed / F.when(completed + failed > 0, completed + failed)

    completed, failed = F.col("completed"), F.col("failed")
    return (months.withColumn("so_far", rate(F.sum(completed).over(so_far), F.sum(failed).over(so_far)))
            .join(agents.select("agent_id", F.lower("owner_address").alias("owner")), "owner")
            .select("agent_id", "month", "jobs", "completed", "failed", rate(completed, failed).alias("success_rate"),
                    F.col("so_far").alias("success_rate_to_date"), "avg_response_seconds"))
