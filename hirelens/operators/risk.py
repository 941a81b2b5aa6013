"""Risk detectors and alert bookkeeping.

Three detectors produce candidate alerts, each with a ``dedup_key``:

* circular hiring: funded hiring cycles, one alert per distinct agent set;
* stalled jobs: funded or submitted jobs past their expiry;
* reputation drops: an agent's ten newest scores well below its lifetime mean.

``new_alerts`` keeps only candidates whose key is not stored yet, so a scan
can run any number of times and stored alerts never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import score, ts_literal, utc_text
from hirelens.functions.ranking import ranked_within, top_ranked

DEFAULT_AS_OF = "2026-07-01 00:00:00"
DAY_MICROS = 86_400_000_000
ONE_TOKEN = 10 ** 18

ALERT_COLUMNS = ["dedup_key", "kind", "agent_id", "job_id", "related_agent_ids", "severity",
                 "details", "detected_at"]


def reputation_drop_alerts(feedback: DataFrame, recent: int = 10, min_count: int = 15,
                           factor: float = 0.7) -> DataFrame:
    """Agents whose newest ``recent`` scores average below ``factor`` x lifetime mean."""
    active = feedback.where(~F.col("is_revoked")).select(
        "agent_id", "client_address", "feedback_index", "created_at", "block_number",
        score().alias("score"))
    lifetime = (active.groupBy("agent_id")
                .agg(F.count(F.lit(1)).alias("feedback_count"),
                     F.avg("score").alias("lifetime_avg"))
                .where(F.col("feedback_count") >= min_count))
    order = [F.col("created_at").desc(), F.col("block_number").desc(),
             F.col("client_address").asc(), F.col("feedback_index").asc()]
    # A rank filter lets Spark cut each agent to ``recent`` rows per map task
    # before the shuffle, so the hub agent's feedback never lands in one task.
    newest = ranked_within(active, ["agent_id"], order, recent)
    recent_avg = newest.groupBy("agent_id").agg(F.avg("score").alias("recent_avg"))
    joined = lifetime.join(recent_avg, "agent_id")
    drop = joined.where(F.col("recent_avg") < F.lit(factor) * F.col("lifetime_avg"))
    ratio = F.lit(1.0) - F.try_divide(F.col("recent_avg"), F.col("lifetime_avg"))
    severity = (F.when((F.col("lifetime_avg") == 0) | (ratio >= 0.5), "high")
                .otherwise("medium"))
    return drop.select(
        F.concat(F.lit("reputation_drop:"), F.col("agent_id").cast("string"), F.lit(":"),
                 F.col("feedback_count").cast("string")).alias("dedup_key"),
        F.lit("reputation_drop").alias("kind"), "agent_id", severity.alias("severity"),
        "recent_avg", "lifetime_avg", F.lit(recent).cast("int").alias("recent_count"),
        "feedback_count")


REPUTATION_DROP_ALERTS_SQL = """
WITH active AS (
  SELECT agent_id, client_address, feedback_index, created_at, block_number,
         value::DOUBLE / power(10, value_decimals) AS score
  FROM feedback WHERE NOT is_revoked),
life AS (SELECT agent_id, count(*) AS feedback_count, avg(score) AS lifetime_avg
         FROM active GROUP BY agent_id HAVING count(*) >= 15),
ranked AS (SELECT agent_id, score, row_number() OVER (PARTITION BY agent_id
             ORDER BY created_at DESC, block_number DESC, client_address, feedback_index) AS rn
           FROM active),
rec AS (SELECT agent_id, avg(score) AS recent_avg FROM ranked WHERE rn <= 10 GROUP BY agent_id)
SELECT 'reputation_drop:' || l.agent_id || ':' || l.feedback_count AS dedup_key,
       'reputation_drop' AS kind, l.agent_id,
       CASE WHEN l.lifetime_avg = 0 OR 1 - r.recent_avg / l.lifetime_avg >= 0.5 THEN 'high'
            ELSE 'medium' END AS severity,
       r.recent_avg, l.lifetime_avg, 10 AS recent_count, l.feedback_count
FROM life l JOIN rec r USING (agent_id)
WHERE r.recent_avg < 0.7 * l.lifetime_avg
"""


def stalled_job_alerts(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Funded or submitted jobs past expiry, graded by whole 24-hour days late."""
    now = ts_literal(as_of)
    late = jobs.where(F.col("status").isin("Funded", "Submitted")
                      & F.col("expired_at").isNotNull() & (F.col("expired_at") < now))
    days = F.floor((F.unix_micros(now) - F.unix_micros(F.col("expired_at"))) / F.lit(DAY_MICROS))
    late = late.withColumn("days_stalled", days.cast("bigint"))
    severity = (F.when(F.col("days_stalled") >= 7, "high")
                .when(F.col("days_stalled") >= 2, "medium").otherwise("low"))
    return late.select(
        F.concat(F.lit("stalled_job:"), F.col("job_id").cast("string")).alias("dedup_key"),
        F.lit("stalled_job").alias("kind"), "job_id",
        F.lit(None).cast("bigint").alias("agent_id"), severity.alias("severity"),
        "status", "budget", "expired_at", "days_stalled")


STALLED_JOB_ALERTS_SQL = """
SELECT 'stalled_job:' || job_id AS dedup_key, 'stalled_job' AS kind, job_id,
       CAST(NULL AS BIGINT) AS agent_id,
       CASE WHEN d >= 7 THEN 'high' WHEN d >= 2 THEN 'medium' ELSE 'low' END AS severity,
       status, budget, expired_at, d AS days_stalled
FROM (SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(expired_at))
                           / 86400000000) AS BIGINT) AS d
      FROM jobs
      WHERE status IN ('Funded', 'Submitted') AND expired_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')
"""


def circular_hiring_alerts(cycles: DataFrame, limit: int | None = 100) -> DataFrame:
    """One alert per distinct agent set of the given cycles, keeping its best cycle.

    ``cycles`` holds (root, length, agents, value) rows.  Each cycle is needed
    from its smallest agent only; other rotations change nothing.
    """
    distinct_ids = F.array_distinct(F.col("agents"))
    keyed = cycles.select(
        "root", "length", "agents", "value",
        F.concat(F.lit("circular_hiring:"),
                 F.array_join(F.array_sort(F.transform(distinct_ids, lambda x: x.cast("string"))),
                              ",")).alias("dedup_key"),
        F.array_join(F.transform(F.array_sort(distinct_ids), lambda x: x.cast("string")), ",")
        .alias("related_agent_ids"))
    # Best cycle per key in one map-side-combinable aggregate: the smallest
    # (-value, root, length, agents) is the greatest value with its ties broken.
    winners = (keyed.groupBy("dedup_key", "related_agent_ids")
               .agg(F.min(F.struct((-F.col("value")).alias("neg_value"), "root", "length",
                                   "agents", "value")).alias("c")))
    alerts = winners.select(
        "dedup_key", F.lit("circular_hiring").alias("kind"),
        F.col("c.root").alias("agent_id"), F.lit(None).cast("bigint").alias("job_id"),
        "related_agent_ids",
        F.when(F.col("c.value").isNull() | (F.col("c.value") > F.lit(ONE_TOKEN).cast("decimal(38,0)")), "high")
        .otherwise("medium").alias("severity"),
        F.col("c.length").cast("int").alias("cycle_length"),
        F.col("c.value").alias("cycle_value"),
        F.col("c.agents").alias("cycle_agents"))
    order = [F.col("cycle_value").desc_nulls_first(), F.col("dedup_key").asc()]
    return top_ranked(alerts, order, limit).drop("rank")


def _iso(ts_col) -> F.Column:
    return utc_text(ts_col)


def risk_scan(circular: DataFrame, stalled: DataFrame, drops: DataFrame,
              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gather the three detectors' candidates into the stored alert shape."""
    now = ts_literal(as_of)
    c = circular.select(
        "dedup_key", "kind", "agent_id", "job_id", "related_agent_ids", "severity",
        F.to_json(F.struct(F.col("cycle_length").alias("cycleLength"),
                           F.col("cycle_value").cast("double").alias("cycleValue"),
                           F.array_sort(F.array_distinct("cycle_agents")).alias("cycleAgents")))
        .alias("details"))
    s = stalled.select(
        "dedup_key", "kind", "agent_id", "job_id",
        F.lit(None).cast("string").alias("related_agent_ids"), "severity",
        F.to_json(F.struct(F.col("status").alias("status"),
                           F.col("budget").cast("string").alias("budget"),
                           _iso(F.col("expired_at")).alias("expiredAt"),
                           F.col("days_stalled").alias("daysStalled"))).alias("details"))
    d = drops.select(
        "dedup_key", "kind", "agent_id", F.lit(None).cast("bigint").alias("job_id"),
        F.lit(None).cast("string").alias("related_agent_ids"), "severity",
        F.to_json(F.struct(F.col("recent_avg").alias("recentAvg"),
                           F.col("lifetime_avg").alias("lifetimeAvg"),
                           F.col("recent_count").alias("recentCount"),
                           F.col("feedback_count").alias("feedbackCount"))).alias("details"))
    return (c.unionByName(s).unionByName(d)
            .withColumn("detected_at", now)
            .select(*ALERT_COLUMNS))


def new_alerts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose dedup key is not stored yet; stored alerts always win."""
    return candidates.join(stored.select("dedup_key").distinct(), "dedup_key", "left_anti")


def alert_id(dedup_key_col: str = "dedup_key") -> F.Column:
    """A 64-bit id fixed by the dedup key alone: a non-negative hash of it.

    Stored ids count up from 1, so keeping hash ids at or above 2^62 keeps
    them apart from any stored sequence.
    """
    h = F.xxhash64(F.col(dedup_key_col))
    return F.pmod(h, F.lit((1 << 62) - 1).cast("bigint")) + F.lit(1 << 62).cast("bigint")
