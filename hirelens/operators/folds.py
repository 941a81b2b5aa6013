"""Folding decoded events into the state and history tables.

Rules shared by every fold:

* events apply in ``ord`` = (block_number, log_index) order, whatever order
  they arrived in, and only once per log (the input is canonical);
* an event counts only if its parent row exists before it: in the snapshot,
  or created by an earlier event (``birth`` below is that creating ord;
  NULL means "in the snapshot", i.e. before every log);
* a column takes the value of the latest event that sets it, so each fold
  is a ``groupBy(key)`` of ``max_by``/``min_by`` aggregates, which Spark
  combines map-side: a hot key never gathers its events in one task.

Because the creating event itself sets every column it initialises, the
latest setter of a column is never earlier than the row's birth; that lets
most folds skip a join back to the birth ord.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import ZERO_ADDRESS, ord_col
from hirelens.functions.events import JOB_STATUS, PAYMENT_KIND, SETTLEMENT_KIND
from hirelens.operators.decode import field, field_bytes, field_decimal, field_long, \
    field_seconds_ts



def _events(events: DataFrame, names) -> DataFrame:
    names = [names] if isinstance(names, str) else list(names)
    return events.where(F.col("event_name").isin(names)).withColumn("ord", ord_col())


def existed_before(birth: Column, in_snapshot: Column, at: Column | None = None) -> Column:
    """True when a parent born at ``birth`` (or in the snapshot) exists at ``at``."""
    at = F.col("ord") if at is None else at
    return in_snapshot | (birth.isNotNull() & (birth < at))


# --- births ------------------------------------------------------------------

def agent_births(agents: DataFrame, events: DataFrame) -> DataFrame:
    """(agent_id, birth, in_snapshot): when each agent came to exist."""
    reg = (_events(events, "Registered").select(field_long("agentId").alias("agent_id"), "ord")
           .groupBy("agent_id").agg(F.min("ord").alias("birth")))
    snap = agents.select("agent_id", F.lit(True).alias("in_snapshot")).distinct()
    return (reg.join(snap, "agent_id", "full")
            .select("agent_id", "birth", F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot")))


def job_births(jobs: DataFrame, events: DataFrame) -> DataFrame:
    created = (_events(events, "JobCreated").select(field_long("jobId").alias("job_id"), "ord")
               .groupBy("job_id").agg(F.min("ord").alias("birth")))
    snap = jobs.select("job_id", F.lit(True).alias("in_snapshot")).distinct()
    return (created.join(snap, "job_id", "full")
            .select("job_id", "birth", F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot")))


def _with_parent(events: DataFrame, births: DataFrame, key: list[str]) -> DataFrame:
    """Events joined to their parent's birth, keeping those whose parent exists."""
    joined = events.join(births, key, "left")
    return joined.where(existed_before(F.col("birth"), F.coalesce("in_snapshot", F.lit(False))))


# --- identity ------------------------------------------------------------------

def merge_agents(agents: DataFrame, events: DataFrame) -> DataFrame:
    """Current agents: snapshot plus registrations, URI updates and transfers."""
    ev = _events(events, ["Registered", "URIUpdated", "Transfer"])
    ev = ev.where((F.col("event_name") != "Transfer") | ((F.col("topic_count") >= 4) & (field("from") != ZERO_ADDRESS)))
    ev = ev.select(
        F.coalesce(field_long("agentId"), field_long("tokenId")).alias("agent_id"), "ord",
        F.col("block_timestamp").alias("ts"), F.col("event_name").alias("e"),
        F.when(F.col("event_name") == "Registered", field("owner")).when(F.col("event_name") == "Transfer", field("to")).alias("owner"),
        F.when(F.col("event_name") == "Registered", field("agentURI")).when(F.col("event_name") == "URIUpdated", field("newURI"))
        .alias("uri"))
    is_reg = F.col("e") == "Registered"
    folded = ev.groupBy("agent_id").agg(
        F.min(F.when(is_reg, F.col("ord"))).alias("birth"),
        F.min_by("ts", F.when(is_reg, F.col("ord"))).alias("born_at"),
        F.max_by("owner", F.when(F.col("owner").isNotNull(), F.col("ord"))).alias("owner"),
        F.max(F.when(F.col("owner").isNotNull(), F.col("ord"))).alias("owner_ord"),
        F.max_by("uri", F.when(F.col("uri").isNotNull(), F.col("ord"))).alias("uri"),
        F.max(F.when(F.col("uri").isNotNull(), F.col("ord"))).alias("uri_ord"),
        F.max_by("ts", F.col("ord")).alias("last_ts"))
    snap = agents.withColumn("_snap", F.lit(True))
    m = snap.join(folded, "agent_id", "full")
    in_snap = F.coalesce("_snap", F.lit(False))
    m = m.where(in_snap | F.col("birth").isNotNull())
    return m.select(
        "agent_id",
        F.when(F.col("owner_ord").isNotNull(), F.lower("owner")).otherwise(F.col("owner_address"))
        .alias("owner_address"),
        F.when(F.col("uri_ord").isNotNull(), F.col("uri")).otherwise(F.col("agent_uri")).alias("agent_uri"),
        F.when(in_snap, F.col("first_seen_at")).otherwise(F.col("born_at")).alias("first_seen_at"),
        F.coalesce("last_ts", "updated_at").alias("updated_at"))


def merge_agent_metadata(agent_metadata: DataFrame, agents: DataFrame, events: DataFrame) -> DataFrame:
    """Latest value per (agent, key) from MetadataSet events of existing agents."""
    births = agent_births(agents, events)
    ev = _events(events, "MetadataSet").select(
        field_long("agentId").alias("agent_id"), field("metadataKey").alias("metadata_key"),
        field_bytes("metadataValue").alias("value"), F.col("block_timestamp").alias("ts"), "ord")
    ev = _with_parent(ev, births, ["agent_id"])
    latest = ev.groupBy("agent_id", "metadata_key").agg(
        F.max_by(F.struct("value", "ts"), F.col("ord")).alias("v"))
    m = agent_metadata.join(latest, ["agent_id", "metadata_key"], "full")
    has = F.col("v").isNotNull()
    return m.select(
        "agent_id", "metadata_key",
        F.when(has, F.col("v.value")).otherwise(F.col("metadata_value")).alias("metadata_value"),
        F.when(has, F.col("v.ts")).otherwise(F.col("updated_at")).alias("updated_at"))


# --- reputation ------------------------------------------------------------------

FEEDBACK_KEY = ["agent_id", "client_address", "feedback_index"]


def _feedback_events(agents: DataFrame, events: DataFrame) -> DataFrame:
    """NewFeedback events of existing agents and all revocations, keyed by feedback key."""
    births = agent_births(agents, events)
    new = _events(events, "NewFeedback")
    new = new.select(
        field_long("agentId").alias("agent_id"), field("clientAddress").alias("client_address"),
        field_long("feedbackIndex").alias("feedback_index"), "ord", F.lit(True).alias("is_new"),
        F.struct(
            field_decimal("value").alias("value"),
            field("value").cast("double").alias("value_double"),
            field_long("valueDecimals").cast("smallint").alias("value_decimals"),
            field("tag1").alias("tag1"), field("tag2").alias("tag2"),
            field("endpoint").alias("endpoint"), field("feedbackURI").alias("feedback_uri"),
            field("feedbackHash").alias("feedback_hash"), F.col("tx_hash"),
            F.col("block_number"), F.col("block_timestamp").alias("created_at")).alias("row"))
    new = _with_parent(new, births, ["agent_id"]).drop("birth", "in_snapshot")
    rev = _events(events, "FeedbackRevoked").select(
        field_long("agentId").alias("agent_id"), field("clientAddress").alias("client_address"),
        field_long("feedbackIndex").alias("feedback_index"), "ord", F.lit(False).alias("is_new"),
        F.lit(None).cast(new.schema["row"].dataType).alias("row"))
    return new.unionByName(rev)


def feedback_key_births(feedback: DataFrame, agents: DataFrame, events: DataFrame) -> DataFrame:
    """(key, birth, in_snapshot) for every feedback key that exists by the end."""
    fe = _feedback_events(agents, events).where(F.col("is_new"))
    first = fe.groupBy(*FEEDBACK_KEY).agg(F.min("ord").alias("birth"))
    snap = feedback.select(*FEEDBACK_KEY, F.lit(True).alias("in_snapshot")).distinct()
    return (first.join(snap, FEEDBACK_KEY, "full")
            .select(*FEEDBACK_KEY, F.when(F.col("in_snapshot").isNull(), F.col("birth")).alias("birth"),
                    F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot")))


def merge_feedback(feedback: DataFrame, agents: DataFrame, events: DataFrame) -> DataFrame:
    """Current feedback: first insert per key wins; a later revocation sticks."""
    fe = _feedback_events(agents, events)
    per_key = fe.groupBy(*FEEDBACK_KEY).agg(
        F.min(F.when(F.col("is_new"), F.col("ord"))).alias("ins_ord"),
        F.min_by("row", F.when(F.col("is_new"), F.col("ord"))).alias("row"),
        F.max(F.when(~F.col("is_new"), F.col("ord"))).alias("rev_ord"))
    snap = feedback.withColumn("_snap", F.lit(True))
    m = snap.join(per_key, FEEDBACK_KEY, "full")
    in_snap = F.coalesce("_snap", F.lit(False))
    m = m.where(in_snap | F.col("ins_ord").isNotNull())
    revoked_now = F.col("rev_ord").isNotNull() & (in_snap | (F.col("rev_ord") > F.col("ins_ord")))

    def pick(name: str, snap_col: Column | None = None) -> Column:
        snap_value = F.col(name) if snap_col is None else snap_col
        return F.when(in_snap, snap_value).otherwise(F.col(f"row.{name}")).alias(name)

    return m.select(
        *FEEDBACK_KEY, pick("value"), pick("value_double", F.col("value").cast("double")),
        pick("value_decimals"), pick("tag1"), pick("tag2"), pick("endpoint"), pick("feedback_uri"),
        pick("feedback_hash"),
        (F.when(in_snap, F.col("is_revoked")).otherwise(F.lit(False)) | revoked_now).alias("is_revoked"),
        pick("tx_hash"), pick("block_number"), pick("created_at"))


def append_feedback_responses(feedback_responses: DataFrame, feedback: DataFrame, agents: DataFrame,
                              events: DataFrame) -> DataFrame:
    """History plus one row per response whose feedback exists before it."""
    births = feedback_key_births(feedback, agents, events)
    ev = _events(events, "ResponseAppended").select(
        field_long("agentId").alias("agent_id"), field("clientAddress").alias("client_address"),
        field_long("feedbackIndex").alias("feedback_index"), field("responder").alias("responder"),
        field("responseURI").alias("response_uri"), field("responseHash").alias("response_hash"),
        F.col("block_timestamp").alias("created_at"), "ord")
    new = _with_parent(ev, births, FEEDBACK_KEY)
    cols = [f.name for f in feedback_responses.schema.fields]
    return feedback_responses.unionByName(new.select(*cols))


# --- validation ------------------------------------------------------------------

def request_births(validations: DataFrame, agents: DataFrame, events: DataFrame) -> DataFrame:
    births = agent_births(agents, events)
    req = _events(events, "ValidationRequest").select(
        field("requestHash").alias("request_hash"), field_long("agentId").alias("agent_id"), "ord")
    req = _with_parent(req, births, ["agent_id"])
    first = req.groupBy("request_hash").agg(F.min("ord").alias("birth"))
    snap = validations.select("request_hash", F.lit(True).alias("in_snapshot")).distinct()
    return (first.join(snap, "request_hash", "full")
            .select("request_hash", F.when(F.col("in_snapshot").isNull(), F.col("birth")).alias("birth"),
                    F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot")))


def merge_validations(validations: DataFrame, agents: DataFrame, events: DataFrame,
                      births: DataFrame | None = None) -> DataFrame:
    """First request per hash wins; the latest later response fills the response fields.

    ``births`` (agent_id, birth, in_snapshot) may be given when ``events``
    holds only validation events; by default it is derived from them.
    """
    births = agent_births(agents, events) if births is None else births
    req = _events(events, "ValidationRequest").select(
        field("requestHash").alias("request_hash"), field_long("agentId").alias("agent_id"), "ord",
        F.struct(field("validatorAddress").alias("validator_address"),
                 field_long("agentId").alias("agent_id"), field("requestURI").alias("request_uri"),
                 F.col("block_timestamp").alias("requested_at")).alias("req"))
    req = _with_parent(req, births, ["agent_id"]).drop("birth", "in_snapshot", "agent_id")
    resp = _events(events, "ValidationResponse").select(
        field("requestHash").alias("request_hash"), "ord",
        F.struct(field_long("response").cast("smallint").alias("response"),
                 field("responseURI").alias("response_uri"), field("responseHash").alias("response_hash"),
                 field("tag").alias("tag"), F.col("block_timestamp").alias("responded_at")).alias("resp"))
    both = (req.withColumn("resp", F.lit(None).cast(resp.schema["resp"].dataType))
            .unionByName(resp.withColumn("req", F.lit(None).cast(req.schema["req"].dataType))))
    per_hash = both.groupBy("request_hash").agg(
        F.min(F.when(F.col("req").isNotNull(), F.col("ord"))).alias("req_ord"),
        F.min_by("req", F.when(F.col("req").isNotNull(), F.col("ord"))).alias("req"),
        F.max(F.when(F.col("resp").isNotNull(), F.col("ord"))).alias("resp_ord"),
        F.max_by("resp", F.when(F.col("resp").isNotNull(), F.col("ord"))).alias("resp"))
    snap = validations.withColumn("_snap", F.lit(True))
    m = snap.join(per_hash, "request_hash", "full")
    in_snap = F.coalesce("_snap", F.lit(False))
    m = m.where(in_snap | F.col("req_ord").isNotNull())
    has_resp = F.col("resp_ord").isNotNull() & (in_snap | (F.col("resp_ord") > F.col("req_ord")))

    def req_col(name):
        return F.when(in_snap, F.col(name)).otherwise(F.col(f"req.{name}")).alias(name)

    def resp_col(name):
        return (F.when(has_resp, F.col(f"resp.{name}"))
                .when(in_snap, F.col(name)).otherwise(F.lit(None)).alias(name))

    return m.select("request_hash", req_col("validator_address"), req_col("agent_id"),
                    req_col("request_uri"), resp_col("response"), resp_col("response_uri"),
                    resp_col("response_hash"), resp_col("tag"), req_col("requested_at"),
                    resp_col("responded_at"))


# --- escrow ------------------------------------------------------------------------

def _nonzero(addr: Column) -> Column:
    return F.when(addr != ZERO_ADDRESS, addr)


def merge_jobs(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Current jobs: first creation wins, then the latest event per column."""
    names = list(JOB_STATUS) + ["ProviderSet", "BudgetSet"]
    ev = _events(events, names)
    status = F.lit(None).cast("string")
    for name, st in JOB_STATUS.items():
        if name != "JobCreated":
            status = F.when(F.col("event_name") == name, F.lit(st)).otherwise(status)
    ev = ev.select(
        field_long("jobId").alias("job_id"), "ord", F.col("block_timestamp").alias("ts"),
        (F.col("event_name") == "JobCreated").alias("is_create"),
        F.when(F.col("event_name") == "JobCreated", F.struct(
            field("client").alias("client"), _nonzero(field("provider")).alias("provider"),
            field("evaluator").alias("evaluator"), _nonzero(field("hook")).alias("hook"),
            field_seconds_ts("expiredAt").alias("expired_at"))).alias("created"),
        F.when(F.col("event_name") == "ProviderSet", field("provider")).alias("provider"),
        (F.col("event_name") == "ProviderSet").alias("sets_provider"),
        F.when(F.col("event_name").isin("BudgetSet", "JobFunded"), field_decimal("amount")).alias("amount"),
        F.col("event_name").isin("BudgetSet", "JobFunded").alias("sets_budget"),
        status.alias("status"))
    setter = ~F.col("is_create")
    per_job = ev.groupBy("job_id").agg(
        F.min(F.when(F.col("is_create"), F.col("ord"))).alias("birth"),
        F.min_by(F.struct("created", "ts"), F.when(F.col("is_create"), F.col("ord"))).alias("c"),
        F.max(F.when(F.col("sets_provider"), F.col("ord"))).alias("p_ord"),
        F.max_by("provider", F.when(F.col("sets_provider"), F.col("ord"))).alias("p"),
        F.max(F.when(F.col("sets_budget"), F.col("ord"))).alias("b_ord"),
        F.max_by("amount", F.when(F.col("sets_budget"), F.col("ord"))).alias("b"),
        F.max(F.when(F.col("status").isNotNull(), F.col("ord"))).alias("s_ord"),
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("ord"))).alias("s"),
        F.max(F.when(setter, F.col("ord"))).alias("u_ord"),
        F.max_by("ts", F.when(setter, F.col("ord"))).alias("u"))
    snap = jobs.withColumn("_snap", F.lit(True))
    m = snap.join(per_job, "job_id", "full")
    in_snap = F.coalesce("_snap", F.lit(False))
    m = m.where(in_snap | F.col("birth").isNotNull())

    def after(ord_name: str) -> Column:
        return F.col(ord_name).isNotNull() & (in_snap | (F.col(ord_name) > F.col("birth")))

    def created(name: str) -> Column:
        return F.when(in_snap, F.col(name)).otherwise(F.col(f"c.created.{name}"))

    return m.select(
        "job_id", created("client").alias("client"),
        F.when(after("p_ord"), F.col("p")).otherwise(created("provider")).alias("provider"),
        created("evaluator").alias("evaluator"), created("hook").alias("hook"),
        F.when(after("b_ord"), F.col("b"))
        .otherwise(F.when(in_snap, F.col("budget")).otherwise(F.lit(0).cast("decimal(38,0)")))
        .alias("budget"),
        created("expired_at").alias("expired_at"),
        F.when(after("s_ord"), F.col("s"))
        .otherwise(F.when(in_snap, F.col("status")).otherwise(F.lit("Open"))).alias("status"),
        F.when(in_snap, F.col("created_at")).otherwise(F.col("c.ts")).alias("created_at"),
        F.when(after("u_ord"), F.col("u"))
        .otherwise(F.when(in_snap, F.col("updated_at")).otherwise(F.col("c.ts"))).alias("updated_at"))


def _job_children(events: DataFrame, jobs: DataFrame, names) -> DataFrame:
    births = job_births(jobs, events)
    ev = _events(events, names).withColumn("job_id", field_long("jobId"))
    return _with_parent(ev, births, ["job_id"])


def append_job_submissions(job_submissions: DataFrame, jobs: DataFrame, events: DataFrame) -> DataFrame:
    new = _job_children(events, jobs, "JobSubmitted").select(
        "job_id", field("deliverable").alias("deliverable"),
        F.col("block_timestamp").alias("submitted_at"))
    return job_submissions.unionByName(new)


def settlement_rows(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Settlement events of existing jobs, with their log position."""
    kind = F.lit(None).cast("string")
    for name, k in SETTLEMENT_KIND.items():
        kind = F.when(F.col("event_name") == name, F.lit(k)).otherwise(kind)
    return _job_children(events, jobs, list(SETTLEMENT_KIND)).select(
        "job_id", kind.alias("kind"),
        F.when(F.col("event_name") == "JobCompleted", field("evaluator")).when(F.col("event_name") == "JobRejected", field("rejector"))
        .alias("actor"),
        F.when(F.col("event_name") != "JobExpired", field("reason")).alias("reason"),
        "tx_hash", "block_number", "log_index", F.col("block_timestamp").alias("created_at"))


def append_job_settlements(job_settlements: DataFrame, jobs: DataFrame, events: DataFrame) -> DataFrame:
    new = settlement_rows(events, jobs).drop("log_index")
    return job_settlements.unionByName(new)


def append_job_payments(job_payments: DataFrame, jobs: DataFrame, events: DataFrame) -> DataFrame:
    kind = F.lit(None).cast("string")
    recipient = F.lit(None).cast("string")
    for name, (k, who) in PAYMENT_KIND.items():
        kind = F.when(F.col("event_name") == name, F.lit(k)).otherwise(kind)
        recipient = F.when(F.col("event_name") == name, field(who)).otherwise(recipient)
    new = _job_children(events, jobs, list(PAYMENT_KIND)).select(
        "job_id", kind.alias("kind"), recipient.alias("recipient"),
        field_decimal("amount").alias("amount"), "tx_hash", "block_number",
        F.col("block_timestamp").alias("created_at"))
    return job_payments.unionByName(new)
