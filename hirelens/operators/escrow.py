"""Results of the earlier escrow protocol, and what jobs of the current one still owe or overpaid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hirelens.functions.columns import utc_text
from hirelens.session import checkpointed

APPROVED, ACTIVE, COMPLETED, DISPUTED = 2, 1, 2, 4
DISPUTE_STATES = (3, 4)
AMOUNT = "decimal(38,0)"

ESCROW_JOB_STATS_SQL = """
SELECT q.provider_agent_id, count(*) AS total_jobs, count(*) FILTER (WHERE e.status = 2) AS completed_jobs,
       count(*) FILTER (WHERE e.status = 4) AS disputed_jobs,
       avg((epoch_us(m.approved_at) - epoch_us(e.opened_at)) / 1e6) AS avg_resolution_seconds
FROM escrows e JOIN quotes q USING (quote_id)
LEFT JOIN milestones m ON m.escrow_id = e.escrow_id AND m.status = 2
GROUP BY q.provider_agent_id
"""

COMPOSITE_REPUTATION_SQL = """
WITH s AS (""" + ESCROW_JOB_STATS_SQL + """),
a AS (SELECT *, list_filter(bond_slash_events, lambda x: x.created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY
             AND x.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') AS recent FROM escrow_agents)
SELECT agent_id, greatest(0, least(5, 0.5 * coalesce(completed_jobs, 0) + (coalesce(disputed_jobs, 0) = 0)::INT
         + CASE WHEN len(recent) = 0 THEN 1.5 ELSE -len(recent) END
         + CASE WHEN bond_staked > 100000000000000000000 THEN 1 ELSE 0.5 END
         + CASE WHEN avg_resolution_seconds < 3600 THEN 0.5 ELSE 0 END))::DOUBLE AS reputation_score,
       coalesce(total_jobs, 0) AS total_jobs, coalesce(completed_jobs, 0) AS completed_jobs,
       coalesce(disputed_jobs, 0) AS disputed_jobs, len(recent) AS slash_count_90d,
       coalesce(list_sum(list_transform(recent, lambda x: coalesce(x.amount, 0))), 0)::DECIMAL(38,0) AS total_slashed,
       bond_staked, bond_available, last_heartbeat_at, is_active
FROM a LEFT JOIN s ON s.provider_agent_id = a.agent_id
"""

PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT job_id, coalesce(sum(amount) FILTER (WHERE kind = 'payment_released'), 0) AS released,
                  coalesce(sum(amount) FILTER (WHERE kind = 'evaluator_fee'), 0) AS fees,
                  coalesce(sum(amount) FILTER (WHERE kind = 'refund'), 0) AS refunded
           FROM (SELECT DISTINCT * FROM job_payments) GROUP BY job_id),
r AS (SELECT coalesce(j.job_id, p.job_id) AS job_id, status,
             CASE WHEN status IN ('Completed', 'Rejected', 'Expired') THEN budget ELSE 0 END AS due,
             coalesce(released, 0) AS released, coalesce(fees, 0) AS fees, coalesce(refunded, 0) AS refunded
      FROM jobs j FULL JOIN p ON p.job_id = j.job_id)
SELECT job_id, status, due::DECIMAL(38,0) AS due, released::DECIMAL(38,0) AS released, fees::DECIMAL(38,0) AS fees,
       refunded::DECIMAL(38,0) AS refunded, (due - released - fees - refunded)::DECIMAL(38,0) AS difference
FROM r WHERE due - released - fees - refunded <> 0
"""


def escrow_job_stats(quotes: DataFrame, escrows: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per provider, its escrows by outcome and the mean seconds until a milestone was approved.

    An escrow counts once for each approved milestone, and once without any.
    """
    approved = milestones.where(F.col("status") == APPROVED).select("escrow_id", "approved_at")
    rows = (escrows.join(quotes.select("quote_id", "provider_agent_id"), "quote_id")
            .join(approved, "escrow_id", "left"))
    seconds = (F.unix_micros("approved_at") - F.unix_micros("opened_at")) / F.lit(1e6)
    return rows.groupBy("provider_agent_id").agg(
        F.count("*").alias("total_jobs"), F.count_if(F.col("status") == COMPLETED).alias("completed_jobs"),
        F.count_if(F.col("status") == DISPUTED).alias("disputed_jobs"), F.avg(seconds).alias("avg_resolution_seconds"))


def composite_reputation(escrow_agents: DataFrame, stats: DataFrame, as_of: Column) -> DataFrame:
    """A score from 0 to 5 per agent: completed jobs, disputes, slashes of the last 90 days, bond and speed."""
    recent = F.filter("bond_slash_events", lambda x: (x["created_at"] <= as_of)
                      & (x["created_at"] > as_of - F.expr("INTERVAL 90 DAYS")))
    slashed = F.aggregate("recent", F.lit(0).cast(AMOUNT), lambda total, x: F.try_add(
        total, F.coalesce(x["amount"], F.lit(0))).cast(AMOUNT))
    rows = (escrow_agents.join(stats, escrow_agents["agent_id"] == stats["provider_agent_id"], "left")
            .withColumn("recent", recent)
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("total_jobs", "completed_jobs", "disputed_jobs")})
            .withColumns({"slash_count_90d": F.size("recent").cast("bigint"), "total_slashed": slashed}))
    score = (0.5 * F.col("completed_jobs") + F.when(F.col("disputed_jobs") == 0, 1.0).otherwise(0.0)
             + F.when(F.col("slash_count_90d") == 0, 1.5).otherwise(-F.col("slash_count_90d"))
             + F.when(F.col("bond_staked") > F.lit(str(10**20)).cast(AMOUNT), 1.0).otherwise(0.5)
             + F.when(F.col("avg_resolution_seconds") < 3600, 0.5).otherwise(0.0))
    return rows.select("agent_id", F.greatest(F.lit(0.0), F.least(F.lit(5.0), score)).alias("reputation_score"),
                       "total_jobs", "completed_jobs", "disputed_jobs", "slash_count_90d", "total_slashed",
                       "bond_staked", "bond_available", "last_heartbeat_at", "is_active")


def payment_reconciliation(jobs: DataFrame, job_payments: DataFrame) -> DataFrame:
    """Jobs whose payouts differ from what was due: above 0 money is still held, below 0 too much was paid.

    Replayed payments count once.  A sum beyond 38 digits is null, and its job is reported.
    """
    kinds = {"released": "payment_released", "fees": "evaluator_fee", "refunded": "refund"}
    paid = job_payments.distinct().groupBy("job_id").agg(
        F.lit(True).alias("paid"),
        *[F.try_sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(F.lit(0).cast(AMOUNT))).alias(name)
          for name, kind in kinds.items()])
    rows = jobs.select("job_id", "status", "budget").join(paid, "job_id", "full")
    due = F.when(F.col("status").isin("Completed", "Rejected", "Expired"), F.col("budget")).otherwise(F.lit(0))
    rows = rows.select("job_id", "status", due.cast(AMOUNT).alias("due"),
                       *[F.when(F.col("paid").isNull(), F.lit(0).cast(AMOUNT)).otherwise(F.col(name).cast(AMOUNT))
                         .alias(name) for name in kinds])
    left = F.col("due")
    for name in kinds:
        left = F.try_subtract(left, F.col(name))
    return rows.withColumn("difference", left.cast(AMOUNT)).where(F.coalesce(F.col("difference") != 0, F.lit(True)))


AGENT_DASHBOARD_SQL = """
WITH active AS (SELECT provider_agent_id, count(*) AS n FROM escrows JOIN quotes USING (quote_id)
                WHERE escrows.status = 1 GROUP BY provider_agent_id)
SELECT a.agent_id, a.role, a.bond_staked, a.bond_available, a.is_active, a.first_seen_at, a.last_heartbeat_at,
       c.reputation_score, c.completed_jobs, c.disputed_jobs,
       coalesce(len(list_distinct(list_transform(a.services, lambda x: x.service_id))), 0) AS service_count,
       coalesce(n, 0) AS active_escrows
FROM escrow_agents a JOIN (""" + COMPOSITE_REPUTATION_SQL + """) c ON c.agent_id = a.agent_id
LEFT JOIN active ON provider_agent_id = a.agent_id
"""


def agent_dashboard(escrow_agents: DataFrame, reputation: DataFrame, quotes: DataFrame, escrows: DataFrame) -> DataFrame:
    """Each agent's bond, reputation, number of services and escrows in progress."""
    active = (escrows.where(F.col("status") == ACTIVE).join(quotes.select("quote_id", "provider_agent_id"), "quote_id")
              .groupBy(F.col("provider_agent_id").alias("agent_id")).agg(F.count("*").alias("active_escrows")))
    services = F.size(F.array_distinct(F.array_compact(F.col("services")["service_id"])))
    return (escrow_agents.withColumn("service_count", F.coalesce(F.when(F.col("services").isNotNull(), services), F.lit(0)))
            .join(reputation.select("agent_id", "reputation_score", "completed_jobs", "disputed_jobs"), "agent_id")
            .join(active, "agent_id", "left")
            .select("agent_id", "role", "bond_staked", "bond_available", "is_active", "first_seen_at",
                    "last_heartbeat_at", "reputation_score", "completed_jobs", "disputed_jobs",
                    F.col("service_count").cast("bigint").alias("service_count"),
                    F.coalesce("active_escrows", F.lit(0)).cast("bigint").alias("active_escrows")))


ESCROW_VALUE_CHAIN_SQL = """
WITH RECURSIVE tree AS (
  SELECT quote_id, quote_id AS root_quote_id, 0 AS depth, [quote_id] AS path FROM quotes
  WHERE parent_quote_id IS NULL OR parent_quote_id NOT IN (SELECT quote_id FROM quotes)
  UNION ALL
  SELECT q.quote_id, t.root_quote_id, t.depth + 1, list_append(t.path, q.quote_id)
  FROM tree t JOIN quotes q ON q.parent_quote_id = t.quote_id),
below AS (SELECT quote_id, count(*) - 1 AS subcontracts FROM (SELECT unnest(path) AS quote_id FROM tree) GROUP BY quote_id),
r AS (SELECT quote_id, count(*) AS escrows, sum(total_released) AS paid,
             sum(coalesce(list_sum(list_transform(payment_streams, lambda x: x.amount)), 0)) AS metered,
             min(opened_at) AS started_at, CASE WHEN count(*) = count(closed_at) THEN max(closed_at) END AS finished_at,
             bool_or(status IN (3, 4)) AS disputed
      FROM escrows GROUP BY quote_id)
SELECT q.quote_id, root_quote_id, depth, parent_quote_id, client_agent_id, provider_agent_id, currency, subcontracts,
       coalesce(escrows, 0) AS escrows, coalesce(paid, 0)::DECIMAL(38,0) AS paid,
       coalesce(metered, 0)::DECIMAL(38,0) AS metered, started_at, finished_at, coalesce(disputed, false) AS disputed
FROM quotes q JOIN tree USING (quote_id) JOIN below USING (quote_id) LEFT JOIN r USING (quote_id)
"""


def subcontract_trees(quotes: DataFrame) -> DataFrame:
    """(quote_id, root_quote_id, depth, subcontracts) per quote; a null root for those on or below a parent loop.

    Each round doubles the distance looked upwards, so a chain of a million
    levels takes 20 rounds.  ``up`` is the quote that far above, null past
    the root; ``size`` counts the quotes less than that far below, itself
    included.
    """
    known = quotes.select(F.col("quote_id").alias("up"), F.lit(True).alias("known"))
    trees = (quotes.select("quote_id", F.col("parent_quote_id").alias("up")).join(known, "up", "left")
             .select("quote_id", F.when(F.col("known"), F.col("up")).alias("up"),
                     F.when(F.col("known").isNull(), F.col("quote_id")).alias("root"),
                     F.when(F.col("known").isNull(), 0).cast("bigint").alias("depth"),
                     F.lit(1).cast("bigint").alias("size")))
    trees, distance, rooted = checkpointed(trees), 1, None
    # Chains have no gaps: if a round reaches no further root, only loops are left.
    while rooted != (rooted := trees.where(F.col("root").isNotNull()).count()):
        above = trees.select(F.col("quote_id").alias("up"), F.col("up").alias("next"), F.col("root").alias("up_root"),
                             F.col("depth").alias("up_depth"))
        below = (trees.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("quote_id"))
                 .agg(F.sum("size").alias("more")))
        trees = checkpointed(trees.join(above, "up", "left").join(below, "quote_id", "left").select(
            "quote_id", F.col("next").alias("up"), F.coalesce("root", "up_root").alias("root"),
            F.coalesce("depth", F.col("up_depth") + distance).alias("depth"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")))
        distance *= 2
    return trees.select("quote_id", F.col("root").alias("root_quote_id"), F.col("depth").cast("int").alias("depth"),
                        (F.col("size") - 1).alias("subcontracts"))


def escrow_value_chain(quotes: DataFrame, escrows: DataFrame, trees: DataFrame) -> DataFrame:
    """Each quote's place in its order's tree of subcontracts, with its payments, times and disputes."""
    zero = F.lit(0).cast(AMOUNT)
    results = escrows.withColumn("metered", _metered()).groupBy("quote_id").agg(
        F.count("*").alias("escrows"), F.try_sum(F.coalesce("total_released", zero)).cast(AMOUNT).alias("paid"),
        F.try_sum("metered").cast(AMOUNT).alias("metered"), F.min("opened_at").alias("started_at"),
        F.when(F.count("*") == F.count("closed_at"), F.max("closed_at")).alias("finished_at"),
        F.bool_or(F.coalesce(F.col("status").isin(*DISPUTE_STATES), F.lit(False))).alias("disputed"))
    none = F.col("escrows").isNull()
    return (quotes.join(trees.where(F.col("root_quote_id").isNotNull()), "quote_id").join(results, "quote_id", "left")
            .select("quote_id", "root_quote_id", "depth", "parent_quote_id", "client_agent_id", "provider_agent_id",
                    "currency", "subcontracts", F.coalesce("escrows", F.lit(0)).cast("bigint").alias("escrows"),
                    F.when(none, zero).otherwise(F.col("paid")).alias("paid"),
                    F.when(none, zero).otherwise(F.col("metered")).alias("metered"), "started_at", "finished_at",
                    F.coalesce("disputed", F.lit(False)).alias("disputed")))


REVENUE_HISTORY_SQL = """
WITH r AS (SELECT lower(recipient) AS earner, date_trunc('month', created_at)::DATE AS period_start,
                  sum(amount)::DECIMAL(38,0) AS revenue, count(DISTINCT job_id) AS jobs
           FROM (SELECT DISTINCT * FROM job_payments) WHERE kind IN ('payment_released', 'evaluator_fee') GROUP BY 1, 2),
o AS (SELECT lower(owner_address) AS earner, min(agent_id) AS agent_id FROM agents GROUP BY 1)
SELECT r.earner, r.period_start, o.agent_id, r.revenue, r.jobs, coalesce(p.revenue, 0)::DECIMAL(38,0) AS previous_revenue,
       (sum(r.revenue) OVER (PARTITION BY r.earner ORDER BY r.period_start))::DECIMAL(38,0) AS lifetime_revenue
FROM r LEFT JOIN o ON o.earner = r.earner
LEFT JOIN r p ON p.earner = r.earner AND p.period_start = r.period_start - INTERVAL 1 MONTH
"""


def revenue_history(job_payments: DataFrame, agents: DataFrame, period: str = "month") -> DataFrame:
    """Revenue per earner and UTC month or day, with the period before and all periods so far.

    Replayed payments count once and refunds don't.  A total beyond 38 digits is null.
    """
    if period not in ("month", "day"):
        raise ValueError("period is 'month' or 'day'")
    day = utc_text(F.col("created_at"), "yyyy-MM-dd").cast("date")
    start = day if period == "day" else F.trunc(day, "month")
    totals = (job_payments.where(F.col("kind").isin("payment_released", "evaluator_fee")).distinct()
              .groupBy(F.lower("recipient").alias("earner"), start.alias("period_start"))
              .agg(F.try_sum(F.coalesce("amount", F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias("revenue"),
                   F.count_distinct("job_id").alias("jobs")))
    owners = agents.groupBy(F.lower("owner_address").alias("earner")).agg(F.min("agent_id").alias("agent_id"))
    in_time = Window.partitionBy("earner").orderBy("period_start")  # one row per period, however busy the earner
    before = F.date_sub("period_start", 1) if period == "day" else F.add_months("period_start", -1)
    lost = F.count_if(F.col("revenue").isNull()).over(in_time) > 0
    return totals.join(owners, "earner", "left").select(
        "earner", "period_start", "agent_id", "revenue", "jobs",
        F.when(F.lag("period_start").over(in_time) == before, F.lag("revenue").over(in_time))
        .otherwise(F.lit(0).cast(AMOUNT)).alias("previous_revenue"),
        F.when(~lost, F.try_sum("revenue").over(in_time)).cast(AMOUNT).alias("lifetime_revenue"))


ESCROW_SUPPLY_CHAIN_SQL = """
SELECT e.escrow_id, e.status AS escrow_status, total_locked, total_released, e.currency, opened_at, closed_at,
       client_agent_id, provider_agent_id, service_id, parent_quote_id, total_amount,
       milestone_index, m.status AS milestone_status, m.amount AS milestone_amount, submitted_at, approved_at, approved_by
FROM escrows e JOIN quotes q USING (quote_id) LEFT JOIN milestones m USING (escrow_id)
"""


def escrow_supply_chain(quotes: DataFrame, escrows: DataFrame, milestones: DataFrame) -> DataFrame:
    """Each milestone of each escrow with both parties and the order that its quote serves.

    An escrow without milestones has one row.
    """
    order = quotes.select("quote_id", "client_agent_id", "provider_agent_id", "service_id", "parent_quote_id",
                          "total_amount")
    steps = milestones.select("escrow_id", "milestone_index", F.col("status").alias("milestone_status"),
                              F.col("amount").alias("milestone_amount"), "submitted_at", "approved_at", "approved_by")
    deals = escrows.select("escrow_id", "quote_id", F.col("status").alias("escrow_status"), "total_locked",
                           "total_released", "currency", "opened_at", "closed_at")
    return deals.join(order, "quote_id").drop("quote_id").join(steps, "escrow_id", "left")


STREAM_UNIT_PRICE_SQL = """
SELECT provider_agent_id, avg(p.amount::DOUBLE / nullif(p.unit_count, 0)::DOUBLE) AS avg_unit_price
FROM (SELECT quote_id, unnest(payment_streams) AS p FROM escrows) JOIN quotes USING (quote_id)
WHERE p.created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY
  AND p.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY provider_agent_id
"""


def stream_unit_price(quotes: DataFrame, escrows: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Per provider, the mean price of a metered unit over the payments of the last days.

    Every payment weighs the same, whatever its number of units.  One without units has no price.
    """
    payments = escrows.select("quote_id", F.inline("payment_streams")).where(
        (F.col("created_at") > as_of - F.make_dt_interval(F.lit(days))) & (F.col("created_at") <= as_of))
    units = F.col("unit_count").cast("double")
    price = F.col("amount").cast("double") / F.when(units != 0, units)
    # Escrows have few payments each, so the providers are looked up for the payments, not the other way round.
    return payments.select("quote_id", price.alias("price")).join(
        quotes.select("quote_id", "provider_agent_id"), "quote_id").groupBy("provider_agent_id").agg(
        F.avg("price").alias("avg_unit_price"))



SERVICE_REVENUE_SQL = """
WITH listed AS (SELECT agent_id, unnest(services) AS s, generate_subscripts(services, 1) AS place FROM escrow_agents),
offers AS (SELECT s.service_id AS service_id, arg_min(s, (agent_id, place)) AS s FROM listed GROUP BY 1)
SELECT s.name AS service_name, s.pricing_model AS pricing_model, e.currency, count(*) AS escrows,
       count(DISTINCT provider_agent_id) AS providers, coalesce(sum(total_released), 0)::DECIMAL(38,0) AS paid,
       coalesce(sum(list_sum(list_transform(payment_streams, lambda x: coalesce(x.amount, 0)))), 0)::DECIMAL(38,0) AS metered
FROM escrows e JOIN quotes q USING (quote_id) LEFT JOIN offers o USING (service_id)
GROUP BY ALL
"""


def _metered() -> Column:
    """All metered payments of an escrow; null beyond 38 digits."""
    zero = F.lit(0).cast(AMOUNT)
    amounts = F.coalesce(F.col("payment_streams")["amount"], F.array().cast(f"array<{AMOUNT}>"))
    return F.aggregate(amounts, zero, lambda total, x: F.try_add(total, F.coalesce(x, zero)).cast(AMOUNT))


def service_revenue(escrow_agents: DataFrame, quotes: DataFrame, escrows: DataFrame) -> DataFrame:
    """Revenue by service name, pricing model and currency; escrows of unlisted services form a group without name.

    Of services with the same id, that of the smallest agent counts, and the first in its list.
    """
    listed = escrow_agents.select("agent_id", F.posexplode("services").alias("place", "service"))
    offers = listed.groupBy("service.service_id").agg(F.min_by("service", F.struct("agent_id", "place")).alias("service"))
    order = quotes.select("quote_id", "service_id", "provider_agent_id").join(offers, "service_id", "left")
    rows = escrows.select("quote_id", "currency", F.coalesce("total_released", F.lit(0).cast(AMOUNT)).alias("released"),
                          _metered().alias("metered")).join(order, "quote_id")

    def total(name: str) -> Column:
        return F.when(F.count(name) == F.count("*"), F.try_sum(name)).cast(AMOUNT)

    return rows.groupBy(F.col("service.name").alias("service_name"), F.col("service.pricing_model").alias("pricing_model"),
                        "currency").agg(
        F.count("*").alias("escrows"), F.count_distinct("provider_agent_id").alias("providers"),
        total("released").alias("paid"), total("metered").alias("metered"))
