"""Pages of agents and feedback: following the cursors visits every row once, in order."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.operators import lookups
from hirelens.plans import snapshot
from hirelens.sources.tables import read_table


def _walk(page, first):
    rows, after = [], None
    while True:
        got = page(first=first, after=after).collect()
        assert all(r.has_previous == (after is not None) for r in got)
        rows += got
        if not got[-1].has_next:
            assert len(rows) == got[-1].total_count
            return rows
        after = got[-1].cursor


def test_agent_pages(spark, sf0001):
    wanted = snapshot.filter_agents(spark, sf0001, min_count=2, first=None).collect()
    rows = _walk(lambda **kw: snapshot.paginate_agents(spark, sf0001, min_count=2, **kw), len(wanted) // 3 + 1)
    assert [(r.agent_id, r.feedback_count, r.avg_value) for r in rows] == [
        (r.agent_id, r.feedback_count, r.avg_value) for r in wanted]


def test_feedback_pages(spark, sf0001):
    feedback = read_table(spark, sf0001, "feedback")
    busiest = feedback.groupBy("agent_id").count().orderBy("count", ascending=False).first().agent_id
    mine = feedback.where(feedback.agent_id == busiest)
    mine = mine.unionByName(mine.withColumn("client_address", F.concat("client_address", F.lit("0"))))
    rows = _walk(lambda **kw: lookups.paginate_feedback(mine, busiest, **kw), 40)
    expected = sorted(mine.collect(), key=lambda r: (-r.created_at.timestamp(), -r.block_number, r.client_address,
                                                     r.feedback_index))
    assert [(r.client_address, r.feedback_index) for r in rows] == [
        (r.client_address, r.feedback_index) for r in expected]
