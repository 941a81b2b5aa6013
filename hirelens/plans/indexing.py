"""Batch indexing jobs: raw logs to decoded events to the nine state tables.

The decoded events are written once, partitioned by event name, so each
fold scans only the events it applies; undecodable logs go to a quarantine
table next to them.  Every job takes the folder of snapshot tables and an
optional output folder (a fresh folder under the checkpoint location by
default) and returns the table it wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import decode, folds, orphans, reputation
from hirelens.session import scratch_path
from hirelens.sources import logs as log_source
from hirelens.sources.tables import Tables, read_table, store_table, stored_table, table_path


def _out(spark: SparkSession, out: str | None) -> str:
    return out or scratch_path(spark, "index")


def _store(df: DataFrame, folder: str, name: str, partition_by=None) -> DataFrame:
    return store_table(df, table_path(folder, name), partition_by)


def decode_logs(spark: SparkSession, logs: DataFrame, folder: str) -> DataFrame:
    """Write the decoded events and the quarantine table; return the stored events."""
    classified = decode.classify(logs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _store(decode.rejected_logs_from(classified), folder, "rejected_logs")
        events = _store(decode.decoded_events(classified), folder, "events", ["event_name"])
    finally:
        classified.unpersist()
    return events


def _events(spark: SparkSession, root: str, folder: str) -> DataFrame:
    return decode_logs(spark, read_table(spark, root, "chain_logs"), folder)


# --- raw log scans ---------------------------------------------------------------

def log_range_scan(spark: SparkSession, root: str, from_block: int = log_source.SNAPSHOT_BLOCK,
                   head: int | None = None, confirmations: int = 1) -> DataFrame:
    return log_source.log_range_scan(spark, table_path(root, "chain_logs"), from_block, head,
                                     confirmations)


def filter_logs(spark: SparkSession, root: str) -> DataFrame:
    return log_source.filter_logs(read_table(spark, root, "chain_logs"))


def decode_chain_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the log export; writes ``events`` and ``rejected_logs`` under ``out``."""
    events = _events(spark, root, _out(spark, out))
    return events.select(*decode.DECODED_COLUMNS)


def rejected_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _out(spark, out)
    _events(spark, root, folder)
    return stored_table(spark, table_path(folder, "rejected_logs"))


# --- folds -----------------------------------------------------------------------

def _fold_job(spark, root, out, name, build) -> DataFrame:
    folder = _out(spark, out)
    events = _events(spark, root, folder)
    return _store(build(Tables(spark, root), events), folder, name)


def merge_agents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "agents", lambda t, e: folds.merge_agents(t.agents, e))


def merge_agent_metadata(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "agent_metadata",
                     lambda t, e: folds.merge_agent_metadata(t.agent_metadata, t.agents, e))


def merge_feedback(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "feedback",
                     lambda t, e: folds.merge_feedback(t.feedback, t.agents, e))


def append_feedback_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "feedback_responses",
                     lambda t, e: folds.append_feedback_responses(t.feedback_responses, t.feedback,
                                                                  t.agents, e))


def merge_validations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "validations",
                     lambda t, e: folds.merge_validations(t.validations, t.agents, e))


def merge_jobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "jobs", lambda t, e: folds.merge_jobs(t.jobs, e))


def append_job_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "job_submissions",
                     lambda t, e: folds.append_job_submissions(t.job_submissions, t.jobs, e))


def append_job_settlements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "job_settlements",
                     lambda t, e: folds.append_job_settlements(t.job_settlements, t.jobs, e))


def append_job_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _fold_job(spark, root, out, "job_payments",
                     lambda t, e: folds.append_job_payments(t.job_payments, t.jobs, e))


FOLDS = {
    "agents": lambda t, e: folds.merge_agents(t.agents, e),
    "agent_metadata": lambda t, e: folds.merge_agent_metadata(t.agent_metadata, t.agents, e),
    "feedback": lambda t, e: folds.merge_feedback(t.feedback, t.agents, e),
    "feedback_responses": lambda t, e: folds.append_feedback_responses(
        t.feedback_responses, t.feedback, t.agents, e),
    "validations": lambda t, e: folds.merge_validations(t.validations, t.agents, e),
    "jobs": lambda t, e: folds.merge_jobs(t.jobs, e),
    "job_submissions": lambda t, e: folds.append_job_submissions(t.job_submissions, t.jobs, e),
    "job_settlements": lambda t, e: folds.append_job_settlements(t.job_settlements, t.jobs, e),
    "job_payments": lambda t, e: folds.append_job_payments(t.job_payments, t.jobs, e),
}


def index_logs(spark: SparkSession, root: str, out: str | None = None) -> str:
    """The full batch index: events, quarantine, the nine tables and reputation.

    Returns the output folder, which then holds a complete table set.
    """
    folder = _out(spark, out)
    events = _events(spark, root, folder)
    t = Tables(spark, root)
    for name, build in FOLDS.items():
        _store(build(t, events), folder, name)
    merged_feedback = stored_table(spark, table_path(folder, "feedback"))
    _store(reputation.agent_reputation_of_values(merged_feedback), folder, "agent_reputation")
    return folder


def index_logs_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the full batch index and report the rows of every table it wrote.

    One decode feeds all nine folds; the result lists (table_name, rows) for
    the events, the quarantine, the nine tables and reputation.
    """
    from functools import reduce

    folder = index_logs(spark, root, out)
    names = ["events", "rejected_logs", *FOLDS, "agent_reputation"]
    partitioned = {"events": "event_name string"}
    parts = [stored_table(spark, table_path(folder, n), partitioned.get(n)).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


# --- reports ---------------------------------------------------------------------

def orphan_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _out(spark, out)
    events = _events(spark, root, folder)
    t = Tables(spark, root)
    return orphans.orphan_events(t.agents, t.feedback, t.validations, t.jobs, events)


def reputation_as_of(spark: SparkSession, root: str, at_block: int | None = None,
                     out: str | None = None) -> DataFrame:
    """Reputation as it stood at ``at_block`` (default: the newest logged block)."""
    folder = _out(spark, out)
    events = _events(spark, root, folder)
    if at_block is not None:
        events = events.where(F.col("block_number") <= F.lit(int(at_block)))
    t = Tables(spark, root)
    merged = folds.merge_feedback(t.feedback, t.agents, events)
    return reputation.agent_reputation_of_values(merged)
