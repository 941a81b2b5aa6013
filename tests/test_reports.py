"""Alerts, constraint checks and metadata lists compared with plain Python over the same tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from hirelens.operators import risk
from hirelens.plans import snapshot
from hirelens.session import scratch_path
from hirelens.sources.tables import read_table, table_path
from hirelens.streaming import feeds
from tests.frames import assert_rows_match, duck_rows, spark_rows
from tests.test_graph import brute_cycles


def rows(spark, folder, name):
    return [row.asDict() for row in read_table(spark, folder, name).collect()]


def published(alerts: list[dict]) -> list[tuple]:
    return [(channel, a["id"], a["dedup_key"], a["kind"], a["severity"]) for a in alerts
            for channel in ["alerts:*"] + [f"alerts:{a['agent_id']}"] * (a["agent_id"] is not None)]


def test_alert_feed_publishes_once_across_a_restart(spark, sf001, tmp_path):
    stored = read_table(spark, sf001, "risk_alerts")
    folder = table_path(str(tmp_path), "risk_alerts")
    stored.where("id % 2 = 0").write.parquet(folder)
    state = scratch_path(spark, "alerts")
    first = feeds.alert_feed(spark, str(tmp_path), state=state).drop("payload")
    alerts = rows(spark, sf001, "risk_alerts")
    assert_rows_match(spark_rows(first), published([a for a in alerts if a["id"] % 2 == 0]))
    stored.write.mode("append").parquet(folder)  # half of them for the second time
    found = feeds.alert_feed(spark, str(tmp_path), state=state)
    assert_rows_match(spark_rows(found.drop("payload")), published(alerts))
    payloads = {json.loads(row["payload"])["id"] for row in found.collect()}
    assert payloads == {a["id"] for a in alerts}


@pytest.fixture(scope="module")
def candidates(spark, sf0001):
    """(dedup_key, kind, severity) of every alert due at the snapshot's time."""
    from tests.conftest import duck_for

    owners = defaultdict(list)
    for agent in rows(spark, sf0001, "agents"):
        owners[agent["owner_address"].lower()].append(agent["agent_id"])
    edges = [(source, target, job["job_id"], int(job["budget"])) for job in rows(spark, sf0001, "jobs")
             for source in owners[job["client"].lower()] for target in owners[(job["provider"] or "").lower()]]
    best: dict[str, int] = {}
    for _, _, agents, value in brute_cycles(edges, max_len=8):
        key = "circular_hiring:" + ",".join(sorted({str(a) for a in agents}))
        best[key] = max(best.get(key, 0), value)
    found = [(key, "circular_hiring", "high" if value > 10 ** 18 else "medium") for key, value in best.items()]
    found = sorted(found, key=lambda x: (-best[x[0]], x[0]))[:100]  # the scan's default
    duck = duck_for(sf0001)
    for sql in (risk.STALLED_JOB_ALERTS_SQL, risk.REPUTATION_DROP_ALERTS_SQL):
        found += duck_rows(duck, f"SELECT dedup_key, kind, severity FROM ({sql})")[1]
    return found


def test_scan_finds_all_alerts_and_stores_only_new_ones(spark, sf0001, candidates, tmp_path):
    columns = ["dedup_key", "kind", "severity"]
    assert_rows_match(spark_rows(snapshot.risk_scan(spark, sf0001).select(*columns)), candidates)
    stored = {a["dedup_key"]: a for a in rows(spark, sf0001, "risk_alerts")}
    fresh = [row for row in candidates if row[0] not in stored]
    assert_rows_match(spark_rows(snapshot.new_alerts(spark, sf0001).select(*columns)), fresh)
    target = str(tmp_path / "alerts")
    appended = snapshot.risk_scan_job(spark, sf0001, alerts_out=target)
    assert_rows_match(spark_rows(appended.select(*columns)), fresh)
    assert snapshot.risk_scan_job(spark, sf0001, alerts_out=target).count() == 0
    after = [row.asDict() for row in spark.read.parquet(target).collect()]
    assert len(after) == len({row["id"] for row in after}) == len(stored) + len(fresh)
    assert all(row == stored[row["dedup_key"]] for row in after if row["dedup_key"] in stored)


def test_metadata_entries_are_sorted_by_key(spark, sf001):
    expected = defaultdict(list)
    known = {agent["agent_id"] for agent in rows(spark, sf001, "agents")}
    for row in rows(spark, sf001, "agent_metadata"):
        if row["agent_id"] in known:
            expected[row["agent_id"]].append((row["metadata_key"], bytes(row["metadata_value"]), row["updated_at"]))
    found = snapshot.agent_metadata_entries(spark, sf001)
    assert_rows_match(spark_rows(found), [(agent, tuple(sorted(entries, key=lambda e: e[0].encode())))
                                          for agent, entries in expected.items()])


def test_constraint_check_counts_made_up_faults(spark, sf0001, tmp_path):
    """Half the agents and jobs are left out, and some alerts get a wrong severity."""
    tables = ("agent_metadata", "feedback", "feedback_responses", "validations", "job_submissions", "job_settlements",
              "job_payments")
    for name in tables:
        os.symlink(table_path(sf0001, name), table_path(str(tmp_path), name))
    for name, key in (("agents", "agent_id"), ("jobs", "job_id")):
        half = read_table(spark, sf0001, name).where(f"{key} % 2 = 0")
        half.unionByName(half.limit(3)).write.parquet(table_path(str(tmp_path), name))
    alerts = read_table(spark, sf0001, "risk_alerts")
    alerts.replace("high", "High", "severity").write.parquet(table_path(str(tmp_path), "risk_alerts"))
    expected = Counter({("agents", "duplicate_key", "agent_id"): 3, ("jobs", "duplicate_key", "job_id"): 3})
    for name in (*tables, "risk_alerts"):
        for row in rows(spark, str(tmp_path), name):
            for key in ("agent_id",) if name.startswith(("agent", "feedback", "valid")) else ("job_id",):
                expected[name, "missing_parent", key] += (row[key] or 0) % 2
            if name == "risk_alerts":
                expected[name, "missing_parent", "agent_id"] += (row["agent_id"] or 0) % 2
                expected[name, "bad_value", "severity"] += row["severity"] == "High"
    del expected["feedback_responses", "missing_parent", "agent_id"]  # these refer to feedback, which is whole
    found = {tuple(row)[:3]: row["n"] for row in snapshot.snapshot_constraint_check(spark, str(tmp_path)).collect()}
    whole = {tuple(row)[:3] for row in snapshot.snapshot_constraint_check(spark, sf0001).collect()}
    assert {key: n for key, n in found.items() if key not in whole} == {
        key: n for key, n in expected.items() if n and key not in whole}
