"""Hire edges and agent vertices that follow the log index, worked out again only where something changed.

An edge joins a job to the agents of its client and its provider.  So it changes if the job does, or if an address
gets or loses an agent.  A refresh looks up the jobs hit by either, folds only these, and stores their edges; older
edges of the same jobs no longer count.  Jobs are found by their number or by the addresses of their parties, each
in buckets, so a small batch reads a few buckets and not all jobs.  Likewise, a vertex changes with its agent or the
agent's feedback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hirelens.functions.events import ESCROW_EVENTS
from hirelens.operators import folds, graph, reputation
from hirelens.sources.schemas import FEEDBACK, JOBS
from hirelens.sources.tables import read_table
from hirelens.streaming.event_store import EventStore, bucket
from hirelens.streaming.parts import PartStore, Record

EDGE = "src long, dst long, job_id long, budget decimal(38, 0), status string, at timestamp"
MOVES = ("Registered", "Transfer")  # give an agent an owner


class HiringGraph(PartStore):
    """The edges and vertices below one folder.  The steps of its records are numbers of the index's records."""

    schemas = {
        "edges": f"{EDGE}, refresh long",
        "hits": "job_id long, refresh long",  # the jobs whose edges a refresh replaced
        "vertices": "agent_id long, owner_address string, feedback_count long, avg_value double, refresh long",
        "agents": "agent_id long, refresh long",  # the agents whose vertices a refresh replaced
        "parties": "address string, job_id long, bucket int",
        # Of the snapshot:
        "jobs": StructType([*JOBS, StructField("bucket", IntegerType())]),
        "feedback": StructType([*FEEDBACK, StructField("bucket", IntegerType())]),
    }
    partitions = {"jobs": "bucket", "parties": "bucket", "feedback": "bucket"}

    def __init__(self, events: EventStore, root: str, folder: str, rebuild_after: int = 100):
        super().__init__(events.spark, folder, events.buckets)
        self.events, self.root, self.rebuild_after = events, root, rebuild_after

    def refresh(self) -> None:
        """Bring the edges up to the newest batch of the index."""
        record, index = self.latest(), self.events.latest()
        if record.number >= 0 and record.step == index.number:
            return
        earlier = self.events.record(record.step) if record.step >= 0 else Record(-1, -1, index.buckets, ())
        changed = None
        if record.number >= 0 and earlier and len(record.of("hits")) < self.rebuild_after:
            changed = self.events.changed_since(earlier, index)
        if changed is None:
            self._build(index)
        else:
            self._update(record, index, changed)

    def edges(self) -> DataFrame:
        """The current edges, as ``hire_edges`` gives them for the current tables."""
        return self.current(self.latest(), "edges", "job_id").select("src", "dst", "job_id", "budget", "status", "at")

    def vertices(self) -> DataFrame:
        """The current vertices, as ``agent_vertices`` gives them for the current tables."""
        return self.current(self.latest(), "vertices", "agent_id", "agents")

    def jobs_changed_since(self, step: int) -> DataFrame | None:
        """The jobs whose edges changed after a step; None if all edges were built anew since."""
        record = self.latest()
        if self.read(record, "vertices").where(F.col("refresh") <= step).isEmpty():
            return None
        return self.read(record, "hits").where(F.col("refresh") > step).select("job_id").distinct()

    def _build(self, index: Record) -> None:
        """All edges and vertices anew."""
        events = self.events.events(index)
        jobs, agents, feedback = (read_table(self.spark, self.root, name) for name in ("jobs", "agents", "feedback"))
        current = folds.merge_jobs(jobs, events)
        first = F.lit(index.number).cast("long").alias("refresh")
        vertices = self.write(self._vertices(agents, feedback, events).select("*", first), "vertices")
        owners = self.read(index._replace(parts=(vertices,)), "vertices")

        def kept(rows: DataFrame, key: str) -> DataFrame:
            return rows.withColumn("bucket", bucket(F.col(key).cast("string"), index.buckets))

        self.commit(index.number, index.buckets, [
            vertices, self.write(graph.hire_edges(current, owners).select("*", first), "edges"),
            self.write(self._parties(current, index.buckets), "parties"), self.write(kept(jobs, "job_id"), "jobs"),
            self.write(kept(feedback, "agent_id"), "feedback")])

    def _vertices(self, agents: DataFrame, feedback: DataFrame, events: DataFrame) -> DataFrame:
        """Vertices from snapshot agents, their feedback and their events."""
        scores = reputation.agent_reputation_of_values(folds.merge_feedback(feedback, agents, events))
        return folds.merge_agents(agents, events).join(scores, "agent_id", "left").select(
            "agent_id", "owner_address", F.coalesce("feedback_count", F.lit(0)).alias("feedback_count"),
            F.coalesce("avg_value", F.lit(0.0)).alias("avg_value"))

    def _parties(self, jobs: DataFrame, buckets: int) -> DataFrame:
        return graph.job_parties(jobs).select(F.col("addr").alias("address"), "job_id", bucket(F.col("addr"), buckets)
                                              .alias("bucket"))

    def _in_buckets(self, rows: DataFrame, keys: DataFrame, key: str, buckets: int) -> DataFrame:
        """The rows with one of the keys, read from the keys' buckets only."""
        hit = keys.select(bucket(F.col(key).cast("string"), buckets)).distinct().collect()  # one for each bucket
        return rows.where(F.col("bucket").isin([row[0] for row in hit])).join(keys, key, "left_semi")

    def _update(self, record: Record, index: Record, changed: DataFrame) -> None:
        refresh = F.lit(index.number).cast("long").alias("refresh")
        escrow = F.col("event_name").isin(*ESCROW_EVENTS)
        changed_jobs = changed.where(escrow).select(F.col("entity").cast("long").alias("job_id")).distinct()
        entities = changed.where(F.col("event_name").isin(*MOVES, "NewFeedback", "FeedbackRevoked")).select(
            "entity").distinct()
        agents = self.write(entities.select(F.col("entity").cast("long").alias("agent_id"), refresh), "agents")
        ids = self.read(record._replace(parts=(agents,)), "agents").select("agent_id")
        feedback = self._in_buckets(self.read(record, "feedback"), ids, "agent_id", record.buckets).drop("bucket")
        found = self._vertices(read_table(self.spark, self.root, "agents").join(ids, "agent_id", "left_semi"), feedback,
                               self.events.events(index, entities))
        parts = [*record.parts, agents, self.write(found.select("*", refresh), "vertices")]
        stored = record._replace(parts=tuple(parts))
        moved = changed.where(F.col("event_name").isin(*MOVES)).select(F.col("entity").cast("long").alias("agent_id"))
        addresses = self.read(stored, "vertices").join(moved, "agent_id", "left_semi").select(
            F.lower("owner_address").alias("address")).distinct()  # of all their owners so far
        met = self._in_buckets(self.read(record, "parties"), addresses, "address", record.buckets).select("job_id")
        hits = self.write(changed_jobs.unionByName(met).distinct().select("job_id", refresh), "hits")
        hit = self.read(record._replace(parts=(hits,)), "hits").select("job_id")
        jobs = folds.merge_jobs(
            self._in_buckets(self.read(record, "jobs"), hit, "job_id", record.buckets).drop("bucket"),
            self.events.events(index, hit.select(F.col("job_id").cast("string").alias("entity"))))
        current = self.current(stored, "vertices", "agent_id", "agents")
        new_parties = self._parties(jobs.join(changed_jobs, "job_id", "left_semi"), record.buckets)
        self.commit(index.number, record.buckets, [
            *parts, hits, self.write(graph.hire_edges(jobs, current).select("*", refresh), "edges"),
            self.write(new_parties, "parties")])
