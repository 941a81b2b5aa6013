"""Nested detail views against a direct Python assembly of the same rows."""

from __future__ import annotations

from collections import defaultdict

from hirelens.plans import snapshot
from hirelens.sources.tables import read_table


def test_job_details_match_python_assembly(spark, sf001):
    agents = read_table(spark, sf001, "agents").collect()
    subs = set(tuple(r) for r in read_table(spark, sf001, "job_submissions").collect())
    sets = set(tuple(r) for r in read_table(spark, sf001, "job_settlements").collect())
    pays = set(tuple(r) for r in read_table(spark, sf001, "job_payments").collect())
    lowest = {}
    for a in agents:
        lowest[a.owner_address] = min(lowest.get(a.owner_address, a.agent_id), a.agent_id)
    by_sub, by_set, by_pay = defaultdict(list), defaultdict(list), defaultdict(list)
    for job_id, deliverable, at in subs:
        by_sub[job_id].append((deliverable, at))
    for job_id, kind, actor, reason, tx, block, at in sets:
        by_set[job_id].append((block, at, tx, kind, actor, reason))
    for job_id, kind, recipient, amount, tx, block, at in pays:
        by_pay[job_id].append((kind, recipient, amount, block))
    for r in snapshot.job_details(spark, sf001).collect():
        assert r.client_agent_id == lowest.get(r.client)
        assert r.provider_agent_id == lowest.get(r.provider)
        assert [tuple(s) for s in r.submissions] == sorted(by_sub[r.job_id], key=lambda s: (s[1], s[0]))
        want_pays = sorted(by_pay[r.job_id], key=lambda p: (p[3], p[0], p[1], p[2]))
        assert [tuple(p) for p in r.payments] == want_pays
        if by_set[r.job_id]:
            best = sorted(by_set[r.job_id], key=lambda s: (-s[0], -s[1].timestamp(), s[2], s[3]))[0]
            assert tuple(r.last_settlement) == (best[3], best[4], best[5], best[1])
        else:
            assert r.last_settlement is None


def test_agent_activity_and_feedback_threads_match_python(spark, sf001):
    agents = read_table(spark, sf001, "agents").collect()
    vals = read_table(spark, sf001, "validations").collect()
    jobs = read_table(spark, sf001, "jobs").collect()
    owner = {a.agent_id: a.owner_address for a in agents}
    for r in snapshot.agent_activity(spark, sf001).collect():
        mine = sorted(((v.requested_at, v.request_hash, v.validator_address, v.response, v.responded_at)
                       for v in vals if v.agent_id == r.agent_id), key=lambda v: (v[0], v[1]))
        assert [(v.requested_at, v.request_hash, v.validator_address, v.response, v.responded_at)
                for v in r.validations] == mine
        assert r.jobs_as_client == sorted({j.job_id for j in jobs if j.client == owner[r.agent_id]})
        assert r.jobs_as_provider == sorted({j.job_id for j in jobs if j.provider == owner[r.agent_id]})
    replies = defaultdict(set)
    for x in read_table(spark, sf001, "feedback_responses").collect():
        replies[(x.agent_id, x.client_address, x.feedback_index)].add(
            (x.created_at, x.responder, x.response_uri, x.response_hash))
    for r in snapshot.feedback_threads(spark, sf001).collect():
        want = sorted(replies[(r.agent_id, r.client_address, r.feedback_index)],
                      key=lambda t: tuple((v is None, v) for v in t))
        got = [(x.created_at, x.responder, x.response_uri, x.response_hash) for x in r.responses]
        assert got == want
        assert r.owner_address == owner.get(r.agent_id)
