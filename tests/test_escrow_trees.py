"""Subcontract trees, revenue totals and on-chain service files on small tables made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal

from hirelens.operators import escrow, services


def test_long_chains_and_parent_loops(spark):
    parents = {i: i - 1 for i in range(2, 38)} | {1: None, 40: 999, 41: 40, 42: 40}
    loops = {50: 51, 51: 52, 52: 50, 53: 50, 54: 54}
    quotes = spark.createDataFrame(list((parents | loops).items()), "quote_id bigint, parent_quote_id bigint")
    got = {r.quote_id: (r.root_quote_id, r.depth, r.subcontracts) for r in escrow.subcontract_trees(quotes).collect()}
    assert {q for q, (root, *_) in got.items() if root is None} == set(loops)
    assert all(got[i] == (1, i - 1, 37 - i) for i in range(1, 38))
    assert (got[40], got[41], got[42]) == ((40, 0, 2), (40, 1, 0), (40, 1, 0))


def test_revenue_beyond_the_decimal_range_is_null_and_gaps_reset_the_period_before(spark):
    huge = Decimal(10 ** 38 - 1)
    rows = [(1, "payment_released", "0xA", Decimal(5), 1, 1), (1, "payment_released", "0xA", Decimal(5), 1, 1),
            (2, "refund", "0xa", Decimal(9), 1, 1), (3, "evaluator_fee", "0xa", Decimal(2), 2, 2),
            (4, "payment_released", "0xa", huge, 4, 3), (5, "payment_released", "0xa", huge, 4, 4),
            (6, "payment_released", "0xa", Decimal(1), 5, 5)]
    payments = spark.createDataFrame(
        [(j, k, r, a, str(b), b, dt.datetime(2026, m, 3, tzinfo=dt.timezone.utc)) for j, k, r, a, m, b in rows],
        "job_id bigint, kind string, recipient string, amount decimal(38,0), tx_hash string, block_number bigint, "
        "created_at timestamp")
    agents = spark.createDataFrame([(8, "0xA"), (7, "0xa")], "agent_id bigint, owner_address string")
    got = [(r.period_start.month, r.agent_id, r.revenue, r.jobs, r.previous_revenue, r.lifetime_revenue)
           for r in escrow.revenue_history(payments, agents).orderBy("period_start").collect()]
    assert got == [(1, 7, 5, 1, 0, 5), (2, 7, 2, 1, 5, 7), (4, 7, None, 2, 0, None), (5, 7, 1, 1, None, None)]


def test_services_of_readable_and_broken_files(spark):
    def link(content) -> str:
        raw = content if isinstance(content, bytes) else json.dumps(content).encode()
        return "data:application/json;base64," + base64.b64encode(raw).decode()

    good = {"name": "Zo\u00eb", "services": [{"name": "web", "endpoint": 5}, "text", {"name": "web"}]}
    links = [" DATA:application/json;base64," + link(good).split(",")[1] + "\n", link({"services": None}), link([]),
             link({"services": "x"}), link(b"{"), link(b"\xff"), "data:application/json;base64,%%", "ipfs://x", None]
    files = services.registration_files(spark.createDataFrame(list(enumerate(links)), "agent_id bigint, agent_uri string"))
    assert [tuple(r) for r in services.registered_services(files).orderBy("position").collect()] == [
        (0, 1, "Zo\u00eb", "web", None), (0, 2, "Zo\u00eb", None, None), (0, 3, "Zo\u00eb", "web", None)]
    assert {tuple(r) for r in services.unreadable_files(files).collect()} == {
        (2, "not_an_object"), (3, "bad_services"), (4, "bad_json"), (5, "bad_utf8"), (6, "bad_base64")}
