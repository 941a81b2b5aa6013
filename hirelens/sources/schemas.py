"""Declared schemas for every stored table.

Tables are always read with these schemas, never inferred, so a bad file
fails at the scan rather than changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(38, 0)
TS = T.TimestampType()
STR = T.StringType()
LONG = T.LongType()
SHORT = T.ShortType()
BOOL = T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AGENTS = _schema(("agent_id", LONG), ("owner_address", STR), ("agent_uri", STR),
                 ("first_seen_at", TS), ("updated_at", TS))

AGENT_METADATA = _schema(("agent_id", LONG), ("metadata_key", STR),
                         ("metadata_value", T.BinaryType()), ("updated_at", TS))

FEEDBACK = _schema(("agent_id", LONG), ("client_address", STR), ("feedback_index", LONG),
                   ("value", DEC), ("value_decimals", SHORT), ("tag1", STR), ("tag2", STR),
                   ("endpoint", STR), ("feedback_uri", STR), ("feedback_hash", STR),
                   ("is_revoked", BOOL), ("tx_hash", STR), ("block_number", LONG),
                   ("created_at", TS))

FEEDBACK_RESPONSES = _schema(("agent_id", LONG), ("client_address", STR),
                             ("feedback_index", LONG), ("responder", STR),
                             ("response_uri", STR), ("response_hash", STR), ("created_at", TS))

VALIDATIONS = _schema(("request_hash", STR), ("validator_address", STR), ("agent_id", LONG),
                      ("request_uri", STR), ("response", SHORT), ("response_uri", STR),
                      ("response_hash", STR), ("tag", STR), ("requested_at", TS),
                      ("responded_at", TS))

JOBS = _schema(("job_id", LONG), ("client", STR), ("provider", STR), ("evaluator", STR),
               ("hook", STR), ("budget", DEC), ("expired_at", TS), ("status", STR),
               ("created_at", TS), ("updated_at", TS))

JOB_SUBMISSIONS = _schema(("job_id", LONG), ("deliverable", STR), ("submitted_at", TS))

JOB_SETTLEMENTS = _schema(("job_id", LONG), ("kind", STR), ("actor", STR), ("reason", STR),
                          ("tx_hash", STR), ("block_number", LONG), ("created_at", TS))

JOB_PAYMENTS = _schema(("job_id", LONG), ("kind", STR), ("recipient", STR), ("amount", DEC),
                       ("tx_hash", STR), ("block_number", LONG), ("created_at", TS))

RISK_ALERTS = _schema(("id", LONG), ("kind", STR), ("agent_id", LONG), ("job_id", LONG),
                      ("related_agent_ids", STR), ("severity", STR), ("details", STR),
                      ("detected_at", TS), ("dedup_key", STR))

CHAIN_LOGS = _schema(("address", STR), ("topics", STR), ("data", STR), ("tx_hash", STR),
                     ("block_number", LONG), ("block_hash", STR), ("log_index", LONG),
                     ("removed", BOOL), ("block_timestamp", TS))

METRIC_SAMPLES = _schema(("ts", TS), ("metric", STR), ("labels", STR), ("value", T.DoubleType()))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "agents": AGENTS,
    "agent_metadata": AGENT_METADATA,
    "feedback": FEEDBACK,
    "feedback_responses": FEEDBACK_RESPONSES,
    "validations": VALIDATIONS,
    "jobs": JOBS,
    "job_submissions": JOB_SUBMISSIONS,
    "job_settlements": JOB_SETTLEMENTS,
    "job_payments": JOB_PAYMENTS,
    "risk_alerts": RISK_ALERTS,
    "chain_logs": CHAIN_LOGS,
    "metric_samples": METRIC_SAMPLES,
}

# The nine tables the log indexer keeps current.
STATE_TABLES = ("agents", "agent_metadata", "feedback", "feedback_responses", "validations",
                "jobs", "job_submissions", "job_settlements", "job_payments")
