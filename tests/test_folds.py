"""Event folds on a hand-worked scenario: order, parents, first and last writes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hirelens.operators import folds
from hirelens.sources.schemas import AGENTS, FEEDBACK, JOBS

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# Addresses and hashes are made up for the test.
A, B, C, D = ("0x" + c * 40 for c in "abcd")
ZERO = "0x" + "0" * 40
H = "0x" + "e" * 64
EVENT_SCHEMA = ("block_number bigint, log_index bigint, block_hash string, tx_hash string, "
                "block_timestamp timestamp, contract string, event_name string, "
                "fields map<string,string>, topic_count int")


def ts(k: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=k)


def at(k: int) -> dt.datetime:
    """The naive UTC value a collected timestamp has (the session zone is UTC)."""
    return ts(k).replace(tzinfo=None)


def ev(k: int, name: str, **fields):
    """Event k happens in block 100 + k (so also in that order); stored shuffled below."""
    return (100 + k, 0, f"0x{k:064x}", f"0x{k:064x}", ts(k), "0x0", name,
            {key: str(v) for key, v in fields.items()}, 4)


def scenario(spark):
    events = [
        ev(0, "URIUpdated", agentId=3, newURI="early", updatedBy=A),         # before agent 3 exists
        ev(1, "Registered", agentId=2, agentURI="u2", owner=B),
        ev(2, "Registered", agentId=3, agentURI="u3", owner=C),
        ev(3, "Transfer", **{"from": A, "to": C, "tokenId": 1}),              # snapshot agent 1 moves
        ev(4, "Transfer", **{"from": ZERO, "to": A, "tokenId": 2}),           # a mint changes nothing
        ev(5, "Registered", agentId=2, agentURI="u2b", owner=D),              # re-registration
        ev(6, "NewFeedback", agentId=2, clientAddress=B, feedbackIndex=1, value=50, valueDecimals=2,
           tag1="t", tag2="", endpoint="", feedbackURI="", feedbackHash=H),
        ev(7, "NewFeedback", agentId=2, clientAddress=B, feedbackIndex=1, value=99, valueDecimals=2,
           tag1="x", tag2="", endpoint="", feedbackURI="", feedbackHash=H),   # key exists: ignored
        ev(8, "FeedbackRevoked", agentId=2, clientAddress=B, feedbackIndex=1),
        ev(9, "FeedbackRevoked", agentId=2, clientAddress=B, feedbackIndex=2),  # before its feedback
        ev(10, "NewFeedback", agentId=2, clientAddress=B, feedbackIndex=2, value=-7, valueDecimals=0,
           tag1="", tag2="", endpoint="", feedbackURI="", feedbackHash=H),
        ev(11, "NewFeedback", agentId=9, clientAddress=B, feedbackIndex=1, value=1, valueDecimals=0,
           tag1="", tag2="", endpoint="", feedbackURI="", feedbackHash=H),    # unknown agent
        ev(12, "JobCreated", jobId=5, client=A, provider=ZERO, evaluator=B, expiredAt=2 ** 40, hook=ZERO),
        ev(13, "BudgetSet", jobId=5, amount=1000),
        ev(14, "JobFunded", jobId=5, client=A, amount=2000),
        ev(15, "JobCreated", jobId=5, client=D, provider=D, evaluator=D, expiredAt=1, hook=D),  # ignored
        ev(16, "JobSubmitted", jobId=6, provider=B, deliverable=H),            # unknown job
        ev(17, "ProviderSet", jobId=5, provider=ZERO),                         # zero kept as is
        ev(18, "ValidationResponse", validatorAddress=A, agentId=2, requestHash=H, response=9,
           responseURI="", responseHash=H, tag=""),                           # before its request
        ev(19, "ValidationRequest", validatorAddress=A, agentId=2, requestURI="q", requestHash=H),
        ev(20, "ValidationResponse", validatorAddress=B, agentId=3, requestHash=H, response=201,
           responseURI="r", responseHash=H, tag="late"),
    ]
    events = events[::2] + events[1::2]  # arrival order is not block order
    agents = spark.createDataFrame([(1, A, "u1", ts(-5), ts(-5))], AGENTS)
    return spark.createDataFrame(events, EVENT_SCHEMA), agents


def test_merge_agents(spark):
    events, agents = scenario(spark)
    got = {r.agent_id: r for r in folds.merge_agents(agents, events).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].owner_address, got[1].agent_uri, got[1].updated_at) == (C, "u1", at(3))
    assert (got[2].owner_address, got[2].agent_uri, got[2].first_seen_at, got[2].updated_at) == \
        (D, "u2b", at(1), at(5))
    assert (got[3].agent_uri, got[3].first_seen_at) == ("u3", at(2))


def test_merge_feedback(spark):
    events, agents = scenario(spark)
    empty = spark.createDataFrame([], FEEDBACK)
    got = {(r.agent_id, r.feedback_index): r for r in folds.merge_feedback(empty, agents, events).collect()}
    assert set(got) == {(2, 1), (2, 2)}
    assert got[(2, 1)].value == Decimal(50) and got[(2, 1)].tag1 == "t" and got[(2, 1)].is_revoked
    assert got[(2, 2)].value == Decimal(-7) and not got[(2, 2)].is_revoked
    assert got[(2, 2)].value_double == -7.0


def test_merge_jobs(spark):
    events, _ = scenario(spark)
    jobs = spark.createDataFrame([], JOBS)
    got = folds.merge_jobs(jobs, events).collect()
    assert len(got) == 1
    j = got[0]
    assert (j.job_id, j.client, j.provider, j.hook, j.status, j.budget) == (5, A, ZERO, None, "Funded",
                                                                           Decimal(2000))
    assert j.created_at == at(12) and j.updated_at == at(17)
    assert j.expired_at is None  # 2^40 seconds lies past 9999-12-31
