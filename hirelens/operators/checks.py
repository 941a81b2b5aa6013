"""Integrity reports over a loaded snapshot.

Every rule is an aggregate or an anti join; rows are counted, never
dropped, so a bad load can be inspected before it is used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = [
    ("agents", ["agent_id"]),
    ("agent_metadata", ["agent_id", "metadata_key"]),
    ("feedback", ["agent_id", "client_address", "feedback_index"]),
    ("validations", ["request_hash"]),
    ("jobs", ["job_id"]),
    ("risk_alerts", ["id"]),
    ("risk_alerts", ["dedup_key"]),
]

PARENTS = [
    ("agent_metadata", ["agent_id"], "agents", ["agent_id"]),
    ("feedback", ["agent_id"], "agents", ["agent_id"]),
    ("validations", ["agent_id"], "agents", ["agent_id"]),
    ("risk_alerts", ["agent_id"], "agents", ["agent_id"]),
    ("feedback_responses", ["agent_id", "client_address", "feedback_index"], "feedback",
     ["agent_id", "client_address", "feedback_index"]),
    ("job_submissions", ["job_id"], "jobs", ["job_id"]),
    ("job_settlements", ["job_id"], "jobs", ["job_id"]),
    ("job_payments", ["job_id"], "jobs", ["job_id"]),
    ("risk_alerts", ["job_id"], "jobs", ["job_id"]),
]

# Allowed values of the enumerated columns, as stored (case-sensitive).
ALLOWED = [
    ("job_settlements", "kind", ("completed", "rejected", "expired")),
    ("job_payments", "kind", ("payment_released", "evaluator_fee", "refund")),
    ("risk_alerts", "kind", ("circular_hiring", "stalled_job", "reputation_drop")),
    ("risk_alerts", "severity", ("low", "medium", "high")),
]


def _row(table: str, rule: str, cols: list[str], n_col) -> list:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.lit(",".join(cols)).alias("columns"), n_col.cast("bigint").alias("n")]


def _without_parent(tables: dict[str, DataFrame], table: str, cols: list[str], parent: str,
                    pcols: list[str]) -> DataFrame:
    """The rows of a table whose reference names no row of the parent table."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    refs = tables[table].where(present).select(*cols)
    keys = tables[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)]).distinct()
    return refs.join(keys, cols, "left_anti")


def missing_parents(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, missing_parents) for each given table that refers to another given one."""
    rules = [rule for rule in PARENTS if rule[0] in tables and rule[2] in tables]
    return reduce(DataFrame.unionByName, [_without_parent(tables, *rule).agg(F.count("*").alias("missing_parents")).select(
        F.lit(rule[0]).alias("table_name"), "missing_parents") for rule in rules])


def snapshot_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, columns) with a positive violation count."""
    parts = []
    for table, cols in KEYS:
        df = tables[table]
        parts.append(df.agg(*_row(table, "duplicate_key", cols,
                                  F.count(F.lit(1)) - F.count_distinct(*[F.col(c) for c in cols]))))
    for table, cols, parent, pcols in PARENTS:
        missing = _without_parent(tables, table, cols, parent, pcols)
        parts.append(missing.agg(*_row(table, "missing_parent", cols, F.count(F.lit(1)))))
    for table, col, allowed in ALLOWED:
        df = tables[table]
        bad = F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)))
        parts.append(df.agg(*_row(table, "bad_value", [col], bad)))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("n") > 0)


HISTORY_TABLES = ("feedback_responses", "job_submissions", "job_settlements", "job_payments")


def replayed_history_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per history table: distinct rows seen more than once, and extra copies."""
    parts = []
    for name in HISTORY_TABLES:
        df = tables[name]
        # groupBy treats NULL as equal to NULL, as row equality here requires.
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.count_if(F.col("_n") > 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_copies")))
    return reduce(DataFrame.unionByName, parts)


REPLAYED_HISTORY_ROWS_SQL = """
SELECT 'feedback_responses' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_rows,
       coalesce(sum(n - 1), 0)::BIGINT AS extra_copies
FROM (SELECT count(*) AS n FROM feedback_responses GROUP BY ALL_COLUMNS_FR)
UNION ALL
SELECT 'job_submissions', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM job_submissions GROUP BY job_id, deliverable, submitted_at)
UNION ALL
SELECT 'job_settlements', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM job_settlements
      GROUP BY job_id, kind, actor, reason, tx_hash, block_number, created_at)
UNION ALL
SELECT 'job_payments', count(*) FILTER (WHERE n > 1), coalesce(sum(n - 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM job_payments
      GROUP BY job_id, kind, recipient, amount, tx_hash, block_number, created_at)
""".replace("ALL_COLUMNS_FR", "agent_id, client_address, feedback_index, responder, response_uri, "
                              "response_hash, created_at")
