"""Log jobs and feeds compared with a replay of the same logs in plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelens.plans import indexing
from hirelens.sources.schemas import STATE_TABLES
from hirelens.sources.tables import read_table
from hirelens.streaming import feeds
from tests.frames import assert_rows_match, spark_rows
from tests.replay import Replay

JOBS = {"agents": indexing.merge_agents, "agent_metadata": indexing.merge_agent_metadata,
        "feedback": indexing.merge_feedback, "feedback_responses": indexing.append_feedback_responses,
        "validations": indexing.merge_validations, "jobs": indexing.merge_jobs,
        "job_submissions": indexing.append_job_submissions, "job_settlements": indexing.append_job_settlements,
        "job_payments": indexing.append_job_payments}


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return {name: [row.asDict() for row in read_table(spark, sf001, name).collect()]
            for name in (*STATE_TABLES, "chain_logs")}


@pytest.fixture(scope="module")
def replay(rows):
    done = Replay(rows)
    done.apply_all(rows["chain_logs"])
    return done


@pytest.mark.parametrize("name", JOBS)
def test_table_equals_the_replay(spark, sf001, replay, name):
    found = JOBS[name](spark, sf001)
    expected = [tuple(row.get(column) for column in found.columns) for row in replay.table(name)]
    assert_rows_match(spark_rows(found), expected)


@pytest.mark.parametrize("name", ["new_agent_feed", "agent_update_feed", "new_job_feed", "settlement_feed",
                                  "job_status_feed", "feedback_feed"])
def test_feed_equals_the_replay(spark, sf001, replay, name):
    assert replay.feeds[name]
    assert_rows_match(spark_rows(getattr(feeds, name)(spark, sf001)), replay.feeds[name])


def test_trending_windows_equal_the_replay(spark, sf001, replay):
    expected = [(start, start + dt.timedelta(hours=24), agent, count) for (start, agent), count in replay.trending().items()]
    assert_rows_match(spark_rows(feeds.trending_agents_stream(spark, sf001)), expected)


def test_reputation_at_a_block_equals_a_shorter_replay(spark, sf001, rows):
    blocks = sorted(log["block_number"] for log in rows["chain_logs"])
    middle = blocks[len(blocks) // 2]
    earlier = Replay(rows)
    removed = {(log["block_hash"], log["log_index"]) for log in rows["chain_logs"] if log["removed"]}
    earlier.apply_all([log for log in rows["chain_logs"] if log["block_number"] <= middle
                       and (log["block_hash"], log["log_index"]) not in removed])
    found = indexing.reputation_as_of(spark, sf001, at_block=middle)
    assert_rows_match(spark_rows(found), [(agent, *values) for agent, values in earlier.reputation().items()])
