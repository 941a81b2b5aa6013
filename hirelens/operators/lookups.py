"""Job and alert lookups, filters, pages and nested detail views.

Detail views aggregate each child table to one array per parent first and
only then join, so a parent with many children never multiplies rows and
arrays are built by map-side-combinable ``collect_list`` aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import score
from hirelens.functions.ranking import top_ranked
from hirelens.operators.reputation import AGENT_PROFILES_SQL, id_filter

JOB_COLUMNS = ["job_id", "client", "provider", "evaluator", "hook", "budget", "expired_at",
               "status", "created_at", "updated_at"]
ALERT_COLUMNS = ["id", "kind", "agent_id", "job_id", "related_agent_ids", "severity", "details",
                 "detected_at", "dedup_key"]


def job_lookup(jobs: DataFrame, ids=None) -> DataFrame:
    """Job rows for a batch of ids; unknown ids give no row."""
    return id_filter(jobs, ids, "job_id").select(*JOB_COLUMNS)


JOB_LOOKUP_SQL = """
SELECT job_id, client, provider, evaluator, hook, budget, expired_at, status, created_at, updated_at
FROM jobs
"""


def _job_filters(jobs: DataFrame, status=None, client=None, provider=None) -> DataFrame:
    out = jobs
    if status is not None:
        out = out.where(F.lower(F.col("status")) == F.lower(F.lit(status)))
    if client is not None:
        out = out.where(F.lower(F.col("client")) == F.lower(F.lit(client)))
    if provider is not None:
        out = out.where(F.lower(F.col("provider")) == F.lower(F.lit(provider)))
    return out


def _newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("job_id").desc()]


def filter_jobs(jobs: DataFrame, status=None, client=None, provider=None,
                first: int | None = 20) -> DataFrame:
    """Jobs passing optional status/client/provider filters, newest first."""
    chosen = _job_filters(jobs, status, client, provider)
    return top_ranked(chosen, _newest_first(), first).select("rank", *JOB_COLUMNS)


FILTER_JOBS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, job_id DESC) AS INTEGER) AS rank, *
  FROM jobs) WHERE rank <= 20
"""


def jobs_by_budget(jobs: DataFrame, min_budget: int | None = None, max_budget: int | None = None,
                   status=None, client=None, provider=None, first: int | None = 20) -> DataFrame:
    """filter_jobs with inclusive exact budget bounds."""
    chosen = _job_filters(jobs, status, client, provider)
    if min_budget is not None:
        chosen = chosen.where(F.col("budget") >= F.lit(str(int(min_budget))).cast("decimal(38,0)"))
    if max_budget is not None:
        chosen = chosen.where(F.col("budget") <= F.lit(str(int(max_budget))).cast("decimal(38,0)"))
    return top_ranked(chosen, _newest_first(), first).select("rank", *JOB_COLUMNS)


JOBS_BY_BUDGET_SQL = FILTER_JOBS_SQL

PAGINATE_JOBS_SQL = """
SELECT epoch_us(created_at) || ':' || job_id AS cursor,
       (SELECT count(*) FROM jobs) > 20 AS has_next, false AS has_previous,
       (SELECT count(*) FROM jobs) AS total_count,
       job_id, client, provider, evaluator, hook, budget, expired_at, status, created_at, updated_at
FROM jobs ORDER BY created_at DESC, job_id DESC LIMIT 20
"""


def _page(rows: DataFrame, order: dict[str, bool], first: int, after: str | None, columns: list[str]) -> DataFrame:
    """One page of rows strictly after a cursor, with cursors, page flags and the total.

    ``order`` names the columns that order the rows, true for descending; together they are unique.  A cursor
    joins a row's values in them by colons, times as microseconds.  The page is a distributed
    top-(first+1): the look-ahead row tells whether more follow.
    """
    types = dict(rows.dtypes)
    keys = [(F.unix_micros(name) if types[name] == "timestamp" else F.col(name)).cast("string") for name in order]
    past = F.lit(True)
    if after is not None:
        past = F.lit(False)
        for (name, descending), value in reversed(list(zip(order.items(), after.split(":")))):
            bound = F.timestamp_micros(F.lit(int(value))) if types[name] == "timestamp" else F.lit(value).cast(types[name])
            beyond = F.col(name) < bound if descending else F.col(name) > bound
            past = beyond | ((F.col(name) == bound) & past)
    counts = rows.agg(F.count("*").alias("total_count"), F.count_if(~past).alias("_before"))
    page = top_ranked(rows.where(past), [F.desc(name) if down else F.asc(name) for name, down in order.items()],
                      int(first) + 1, "_place")
    page = page.withColumn("has_next", F.max("_place").over(Window.partitionBy()) > int(first))  # first + 1 rows
    return page.where(F.col("_place") <= int(first)).crossJoin(counts).select(  # the counts are one row
        F.concat_ws(":", *keys).alias("cursor"), "has_next",
        (F.col("_before") > 0).alias("has_previous"), "total_count", *columns)


def paginate_jobs(jobs: DataFrame, status=None, client=None, provider=None, first: int = 20,
                  after: str | None = None) -> DataFrame:
    """One page of the jobs passing optional filters, newest first."""
    return _page(_job_filters(jobs, status, client, provider), {"created_at": True, "job_id": True}, first, after,
                 JOB_COLUMNS)


PAGINATE_AGENTS_SQL = """
SELECT feedback_count || ':' || agent_id AS cursor, count(*) OVER () > 20 AS has_next,
       false AS has_previous, count(*) OVER () AS total_count, agent_id, owner_address, feedback_count, avg_value
FROM (""" + AGENT_PROFILES_SQL + """) ORDER BY feedback_count DESC, agent_id LIMIT 20
"""


def paginate_agents(rated: DataFrame, first: int = 20, after: str | None = None) -> DataFrame:
    """One page of agents with their feedback counts and means, most-rated first."""
    return _page(rated, {"feedback_count": True, "agent_id": False}, first, after,
                 ["agent_id", "owner_address", "feedback_count", "avg_value"])


PAGINATE_FEEDBACK_SQL = """
SELECT concat_ws(':', epoch_us(created_at), block_number, agent_id, client_address, feedback_index) AS cursor,
       count(*) OVER () > 20 AS has_next, false AS has_previous, count(*) OVER () AS total_count, agent_id,
       client_address, feedback_index, value::DOUBLE / power(10, value_decimals) AS score, tag1, tag2, is_revoked,
       created_at
FROM feedback ORDER BY created_at DESC, block_number DESC, agent_id, client_address, feedback_index LIMIT 20
"""


def paginate_feedback(feedback: DataFrame, agent_id: int | None = None, first: int = 20,
                      after: str | None = None) -> DataFrame:
    """One page of feedback, revoked entries included, newest first, of one agent or all."""
    rows = feedback if agent_id is None else feedback.where(F.col("agent_id") == int(agent_id))
    order = {"created_at": True, "block_number": True, "agent_id": False, "client_address": False,
             "feedback_index": False}
    return _page(rows.withColumn("score", score()), order, first, after,
                 ["agent_id", "client_address", "feedback_index", "score", "tag1", "tag2", "is_revoked", "created_at"])


def _lowest_owner(agents: DataFrame, alias: str) -> DataFrame:
    """For each owner address, the lowest agent id owning it."""
    return (agents.groupBy(F.col("owner_address").alias(f"_{alias}_addr"))
            .agg(F.min("agent_id").alias(f"{alias}_agent_id")))


def job_details(jobs: DataFrame, agents: DataFrame, job_submissions: DataFrame,
                job_settlements: DataFrame, job_payments: DataFrame, ids=None) -> DataFrame:
    """Each job with its party agents, submissions, last settlement and payments."""
    chosen = id_filter(jobs, ids, "job_id").select(*JOB_COLUMNS)
    subs = (id_filter(job_submissions, ids, "job_id").distinct()
            .groupBy("job_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("submitted_at").alias("submitted_at_"), F.col("deliverable").alias("deliverable_"))))
                 .alias("_subs")))
    subs = subs.select("job_id", F.transform("_subs", lambda s: F.struct(
        s["deliverable_"].alias("deliverable"), s["submitted_at_"].alias("submitted_at"))).alias("submissions"))
    last = (id_filter(job_settlements, ids, "job_id").distinct()
            .groupBy("job_id")
            .agg(F.min(F.struct((-F.col("block_number")).alias("nb"),
                                (-F.unix_micros("created_at")).alias("nc"),
                                F.col("tx_hash"), F.col("kind"),
                                F.struct("kind", "actor", "reason", "created_at").alias("s")))
                 .alias("_best"))
            .select("job_id", F.col("_best.s").alias("last_settlement")))
    # Greatest (block_number, created_at), then smallest tx_hash and kind: one min aggregate.
    pays = (id_filter(job_payments, ids, "job_id").distinct()
            .groupBy("job_id")
            .agg(F.array_sort(F.collect_list(F.struct("block_number", "kind", "recipient", "amount")))
                 .alias("_pays")))
    pays = pays.select("job_id", F.transform("_pays", lambda p: F.struct(
        p["kind"].alias("kind"), p["recipient"].alias("recipient"), p["amount"].alias("amount"),
        p["block_number"].alias("block_number"))).alias("payments"))
    c = _lowest_owner(agents, "client")
    p = _lowest_owner(agents, "provider")
    out = (chosen.join(c, F.col("client") == F.col("_client_addr"), "left")
           .join(p, F.col("provider") == F.col("_provider_addr"), "left")
           .join(subs, "job_id", "left").join(last, "job_id", "left").join(pays, "job_id", "left"))
    sub_type = "array<struct<deliverable:string,submitted_at:timestamp>>"
    pay_type = "array<struct<kind:string,recipient:string,amount:decimal(38,0),block_number:bigint>>"
    return out.select(
        *JOB_COLUMNS, "client_agent_id", "provider_agent_id",
        F.coalesce("submissions", F.array().cast(sub_type)).alias("submissions"),
        "last_settlement",
        F.coalesce("payments", F.array().cast(pay_type)).alias("payments"))


def agent_activity(agents: DataFrame, validations: DataFrame, jobs: DataFrame, ids=None) -> DataFrame:
    """Each agent with its validation requests and the jobs its owner is party to."""
    chosen = id_filter(agents, ids, "agent_id").select("agent_id", "owner_address")
    vals = (id_filter(validations, ids, "agent_id").groupBy("agent_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                "requested_at", "request_hash", "validator_address", "response", "responded_at")))
                 .alias("_v")))
    vals = vals.select("agent_id", F.transform("_v", lambda v: F.struct(
        v["request_hash"].alias("request_hash"), v["validator_address"].alias("validator_address"),
        v["response"].alias("response"), v["requested_at"].alias("requested_at"),
        v["responded_at"].alias("responded_at"))).alias("validations"))
    hired, hiring = jobs, jobs
    if ids is not None:  # a busy owner's list of jobs is built only if wanted
        owners = chosen.select("owner_address").distinct()
        hiring = jobs.join(owners, F.col("client") == F.col("owner_address"), "left_semi")
        hired = jobs.join(owners, F.col("provider") == F.col("owner_address"), "left_semi")
    as_client = (hiring.groupBy(F.col("client").alias("owner_address"))
                 .agg(F.array_sort(F.collect_set("job_id")).alias("jobs_as_client")))
    as_provider = (hired.where(F.col("provider").isNotNull())
                   .groupBy(F.col("provider").alias("owner_address"))
                   .agg(F.array_sort(F.collect_set("job_id")).alias("jobs_as_provider")))
    out = (chosen.join(vals, "agent_id", "left").join(as_client, "owner_address", "left")
           .join(as_provider, "owner_address", "left"))
    v_type = ("array<struct<request_hash:string,validator_address:string,response:smallint,"
              "requested_at:timestamp,responded_at:timestamp>>")
    return out.select(
        "agent_id", "owner_address",
        F.coalesce("validations", F.array().cast(v_type)).alias("validations"),
        F.coalesce("jobs_as_client", F.array().cast("array<bigint>")).alias("jobs_as_client"),
        F.coalesce("jobs_as_provider", F.array().cast("array<bigint>")).alias("jobs_as_provider"))


def feedback_threads(feedback: DataFrame, agents: DataFrame, feedback_responses: DataFrame,
                     ids=None) -> DataFrame:
    """Feedback rows with their agent's owner and their ordered, deduplicated responses."""
    key = ["agent_id", "client_address", "feedback_index"]
    chosen = id_filter(feedback, ids, "agent_id")
    replies = (id_filter(feedback_responses, ids, "agent_id").distinct()
               .groupBy(*key)
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col("created_at").alias("c"), F.col("responder").alias("r"),
                   F.col("response_uri").alias("u"), F.col("response_hash").alias("h")))).alias("_r")))
    replies = replies.select(*key, F.transform("_r", lambda x: F.struct(
        x["r"].alias("responder"), x["u"].alias("response_uri"), x["h"].alias("response_hash"),
        x["c"].alias("created_at"))).alias("responses"))
    r_type = ("array<struct<responder:string,response_uri:string,response_hash:string,"
              "created_at:timestamp>>")
    out = (chosen.join(agents.select("agent_id", "owner_address"), "agent_id", "left")
           .join(replies, key, "left"))
    score = F.col("value").cast("double") / F.pow(F.lit(10.0), F.col("value_decimals").cast("double"))
    return out.select(*key, "owner_address", score.alias("score"), "is_revoked", "created_at",
                      F.coalesce("responses", F.array().cast(r_type)).alias("responses"))


def alert_details(risk_alerts: DataFrame, agents: DataFrame, jobs: DataFrame) -> DataFrame:
    """Stored alerts with their agent's owner and URI and their job's status, parties, budget."""
    a = agents.select("agent_id", "owner_address", "agent_uri")
    j = jobs.select("job_id", "status", "client", "provider", "budget")
    return (risk_alerts.join(a, "agent_id", "left").join(j, "job_id", "left")
            .select(*ALERT_COLUMNS, "owner_address", "agent_uri", "status", "client", "provider",
                    "budget"))


ALERT_DETAILS_SQL = """
SELECT r.id, r.kind, r.agent_id, r.job_id, r.related_agent_ids, r.severity, r.details, r.detected_at,
       r.dedup_key, a.owner_address, a.agent_uri, j.status, j.client, j.provider, j.budget
FROM risk_alerts r LEFT JOIN agents a ON a.agent_id = r.agent_id LEFT JOIN jobs j ON j.job_id = r.job_id
"""


def filter_alerts(risk_alerts: DataFrame, agent_id: int | None = None, kind: str | None = None,
                  severity: str | None = None, first: int | None = 50) -> DataFrame:
    """Stored alerts matching optional filters, newest first."""
    out = risk_alerts
    if agent_id is not None:
        out = out.where(F.col("agent_id") == F.lit(int(agent_id)))
    if kind is not None:
        out = out.where(F.lower(F.col("kind")) == F.lower(F.lit(kind)))
    if severity is not None:
        out = out.where(F.lower(F.col("severity")) == F.lower(F.lit(severity)))
    order = [F.col("detected_at").desc(), F.col("id").desc()]
    return top_ranked(out, order, first).select("rank", *ALERT_COLUMNS)


FILTER_ALERTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id DESC) AS INTEGER) AS rank, *
  FROM risk_alerts) WHERE rank <= 50
"""

CIRCULAR_HIRING_REPORT_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, id DESC) AS INTEGER) AS rank, *
  FROM risk_alerts WHERE lower(kind) = 'circular_hiring') WHERE rank <= 50
"""


def circular_hiring_report(risk_alerts: DataFrame, first: int | None = 50) -> DataFrame:
    """The stored circular-hiring alerts, newest first."""
    return filter_alerts(risk_alerts, kind="circular_hiring", first=first)
