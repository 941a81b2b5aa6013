"""Streaming change feeds over the log stream, and the alert feed.

A log feed stores the decoded events of each micro-batch and works out the feed rows of the jobs or agents they
concern, from the events of these alone.  So replays emit nothing twice, removed logs vanish, and late logs land in
order.  The final table equals the batch definition in ``hirelens.operators.feeds``.

Each query function drains the given log export (available-now trigger),
keeps its state and checkpoint in a fresh folder under the session's
checkpoint location, and returns the feed table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirelens.functions.events import AGENT_EVENTS, ESCROW_EVENTS, FEEDBACK_EVENTS, TOPIC0
from hirelens.operators import feeds
from hirelens.session import scratch_path
from hirelens.sources.logs import topic_list
from hirelens.sources.schemas import CHAIN_LOGS, RISK_ALERTS
from hirelens.sources.tables import read_table, table_path
from hirelens.streaming.event_store import EventStore
from hirelens.streaming.parts import PartStore
from hirelens.streaming.source import run_to_end, stream_source


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SNAPSHOTS = {"agents": "agent_id", "jobs": "job_id", "feedback": "agent_id"}
EVENTS_OF = {"job_id": ESCROW_EVENTS, "agent_id": AGENT_EVENTS + FEEDBACK_EVENTS}
COMPACT_EVERY = 100


class LogFeed(PartStore):
    """The rows of one feed, by job or agent (``key``).  The steps of its records are those of its events.

    ``build`` makes the rows from snapshot tables and events.
    """

    def __init__(self, spark: SparkSession, root: str, state: str, key: str,
                 build: Callable[[dict[str, DataFrame], DataFrame], DataFrame]):
        super().__init__(spark, f"{state}/rows")
        self.root, self.key, self.build = root, key, build
        self.events = EventStore(spark, f"{state}/events")
        empty = spark.createDataFrame([], self.events.schemas["events"])
        self.columns = build(self._snapshots(None), empty).schema
        self.schemas = {"rows": StructType([*self.columns, StructField("refresh", LongType())]),
                        "hits": f"{key} long, refresh long"}

    def _snapshots(self, ids: DataFrame | None) -> dict[str, DataFrame]:
        """The snapshot tables a feed needs, of some jobs or agents or of all."""
        tables = {name: read_table(self.spark, self.root, name) for name, key in SNAPSHOTS.items() if key == self.key}
        return {name: rows if ids is None else rows.join(ids, self.key, "left_semi") for name, rows in tables.items()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Handle a micro-batch of raw logs."""
        topic = F.lower(F.get(topic_list(), 0))
        if self.events.add(batch.where(topic.isin([TOPIC0[name] for name in EVENTS_OF[self.key]])), batch_id) \
                and (batch_id + 1) % COMPACT_EVERY == 0:
            self.events.compact(superseded=False)
        record, stored = self.latest(), self.events.latest()
        if record.step == stored.number:
            return
        refresh = F.lit(stored.number).cast("long").alias("refresh")
        if record.step < 0:  # the first batch concerns all there is
            rows = self.build(self._snapshots(None), self.events.events(stored))
            self.commit(stored.number, record.buckets, [self.write(rows.select("*", refresh), "rows")])
            return
        changed = self.events.changed_since(self.events.record(record.step), stored).select("entity").distinct()
        hits = self.write(changed.select(F.col("entity").cast("long").alias(self.key), refresh), "hits")
        ids = self.read(record._replace(parts=(hits,)), "hits").select(self.key)
        events = self.events.events(stored, ids.select(F.col(self.key).cast("string").alias("entity")))
        rows = self.build(self._snapshots(ids), events).select("*", refresh)
        self.commit(stored.number, record.buckets, [*record.parts, hits, self.write(rows, "rows")])

    def rows(self) -> DataFrame:
        return self.current(self.latest(), "rows", self.key).select(*self.columns.names)


def _log_feed(spark: SparkSession, root: str, name: str, build, key: str, state: str | None = None,
              max_files: int | None = None) -> DataFrame:
    """Run one log feed to the end of the export and return its table."""
    state = state or scratch_path(spark, f"feed-{name}")
    feed = LogFeed(spark, root, state, key, build)
    run_to_end(stream_source(spark, table_path(root, "chain_logs"), CHAIN_LOGS, max_files), feed, f"{state}/checkpoint")
    return feed.rows()


def job_status_feed(spark: SparkSession, root: str, job_id: int | None = None, **kw) -> DataFrame:
    """A job's status and budget each time a canonical log changes its status."""
    return _log_feed(spark, root, "job_status_feed",
                     lambda s, e: feeds.job_status_feed(s["jobs"], e, job_id), "job_id", **kw)


def feedback_feed(spark: SparkSession, root: str, agent_id: int | None = None, **kw) -> DataFrame:
    """Each newly inserted feedback entry."""
    return _log_feed(spark, root, "feedback_feed",
                     lambda s, e: feeds.feedback_feed(s["feedback"], s["agents"], e, agent_id),
                     "agent_id", **kw)


def new_agent_feed(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Each agent at its first registration."""
    return _log_feed(spark, root, "new_agent_feed",
                     lambda s, e: feeds.new_agent_feed(s["agents"], e), "agent_id", **kw)


def agent_update_feed(spark: SparkSession, root: str, agent_id: int | None = None, **kw) -> DataFrame:
    """An agent's owner and URI after each registration, URI update or transfer."""
    return _log_feed(spark, root, "agent_update_feed",
                     lambda s, e: feeds.agent_update_feed(s["agents"], e, agent_id), "agent_id", **kw)


def new_job_feed(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Each escrow job at its creation."""
    return _log_feed(spark, root, "new_job_feed",
                     lambda s, e: feeds.new_job_feed(s["jobs"], e), "job_id", **kw)


def settlement_feed(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Each job completion, rejection or expiry."""
    return _log_feed(spark, root, "settlement_feed",
                     lambda s, e: feeds.settlement_feed(s["jobs"], e), "job_id", **kw)


def trending_agents_stream(spark: SparkSession, root: str, **kw) -> DataFrame:
    """New feedback per agent in sliding 24-hour windows advancing hourly."""
    return _log_feed(spark, root, "trending_agents_stream",
                     lambda s, e: feeds.trending_windows(s["feedback"], s["agents"], e),
                     "agent_id", **kw)


def alert_feed(spark: SparkSession, root: str, agent_id: int | None = None,
               state: str | None = None) -> DataFrame:
    """Every stored alert on 'alerts:*' and on its agent's channel, once per channel.

    A plain Structured Streaming query: the stream of appended alert rows
    is fanned out to channels and deduplicated on (channel, id) in the
    state store; the Parquet sink and the checkpoint make it exactly once
    across restarts.  The ids of all alerts so far stay in the state store,
    which keeps them on disk (RocksDB), not in the executors' memory.
    """
    state = state or scratch_path(spark, "alert-feed")
    alerts = stream_source(spark, table_path(root, "risk_alerts"), RISK_ALERTS)
    channels = F.array(F.lit("alerts:*"),
                       F.when(F.col("agent_id").isNotNull(),
                              F.concat(F.lit("alerts:"), F.col("agent_id").cast("string"))))
    fanned = alerts.select(F.explode(F.filter(channels, lambda c: c.isNotNull())).alias("channel"),
                           "id", "dedup_key", "kind", "severity",
                           F.to_json(F.struct(*[F.col(c) for c in RISK_ALERTS.fieldNames()])).alias("payload"))
    if agent_id is not None:
        fanned = fanned.where(F.col("channel") == F.lit(f"alerts:{int(agent_id)}"))
    deduped = fanned.dropDuplicates(["channel", "id"])
    out = f"{state}/feed"
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        query = (deduped.writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return spark.read.schema("channel string, id bigint, dedup_key string, kind string, "
                             "severity string, payload string").parquet(out)
