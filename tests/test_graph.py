"""Hiring-graph queries against brute force on small hand-built multigraphs."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from hirelens.operators import graph, risk

EDGE_SCHEMA = "src bigint, dst bigint, job_id bigint, budget decimal(38,0), status string, at timestamp"
T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def brute_cycles(edges, min_len=2, max_len=8):
    """Every closed trail of distinct funded edges, as (root, length, agents, value)."""
    funded = [e for e in edges if e[3] > 0]
    out = set()

    def walk(root, cur, used, verts, value):
        if len(used) >= min_len and cur == root:
            out.add((root, len(used), tuple(verts), value))
        if len(used) == max_len:
            return
        for i, (s, d, j, b) in enumerate(funded):
            if s == cur and i not in used:
                walk(root, d, used | {i}, verts + [d], value + b)

    for i, (s, d, j, b) in enumerate(funded):
        walk(s, d, {i}, [s, d], b)
    return out


def _edges(spark, rows):
    return spark.createDataFrame([(s, d, j, Decimal(b), "Completed", T0) for s, d, j, b in rows],
                                 EDGE_SCHEMA)


def _spark_cycles(spark, rows):
    df = graph.hiring_cycles(_edges(spark, rows), limit=None)
    return {(r.root, r.length, tuple(r.agents), int(r.value)) for r in df.collect()}


def test_cycles_match_brute_force_on_edge_cases(spark):
    rows = [
        (1, 2, 10, 5), (2, 1, 11, 7),                 # 2-ring
        (2, 1, 12, 7),                                 # parallel edge with equal budget
        (3, 3, 13, 1), (3, 3, 14, 2),                  # two self-hires
        (4, 4, 15, 9),                                 # one self-hire: too short alone
        (5, 6, 16, 1), (6, 5, 17, 1), (5, 7, 18, 1), (7, 5, 19, 1),  # figure of eight at 5
        (8, 9, 20, 0), (9, 8, 21, 3),                  # zero budget breaks the ring
    ]
    rows += [(100 + i, 100 + (i + 1) % 8, 30 + i, 10 ** 17) for i in range(8)]   # 8-ring
    rows += [(200 + i, 200 + (i + 1) % 9, 40 + i, 1) for i in range(9)]          # 9-ring: too long
    assert _spark_cycles(spark, rows) == brute_cycles(rows)


def test_cycles_match_brute_force_on_random_multigraphs(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 6), rng.randint(1, 6), j, rng.choice([0, 1, 2, 10 ** 18]))
            for j in range(14)]
    assert _spark_cycles(spark, rows) == brute_cycles(rows)


def test_cycles_of_a_dense_core_are_all_found(spark):
    # Each of 6 agents hires each other one, so trails may pass an agent repeatedly.
    rows = [(s, d, 10 * s + d, 1) for s in range(6) for d in range(6) if s != d]
    found = graph.closed_trails(_edges(spark, rows), max_len=5)
    expected = {c for c in brute_cycles(rows, max_len=5) if c[0] == min(c[2])}
    assert {(r.root, r.length, tuple(r.agents), int(r.value)) for r in found.collect()} == expected


def test_circular_alert_keeps_best_cycle_per_agent_set(spark):
    rows = [(1, 2, 10, 6 * 10 ** 17), (2, 1, 11, 6 * 10 ** 17), (2, 1, 12, 1)]
    cycles = graph.closed_trails(_edges(spark, rows))
    alerts = risk.circular_hiring_alerts(cycles).collect()
    assert len(alerts) == 1
    a = alerts[0]
    assert a.dedup_key == "circular_hiring:1,2"
    assert a.related_agent_ids == "1,2"
    assert int(a.cycle_value) == 12 * 10 ** 17 and a.severity == "high" and a.agent_id == 1


def test_degree_and_value_flow(spark):
    rows = [(1, 2, 10, 5), (1, 2, 11, 0), (2, 1, 12, 3), (3, 3, 13, 4)]
    edges = _edges(spark, rows)
    agents = spark.createDataFrame([(1,), (2,), (3,), (4,)], "agent_id bigint")
    deg = {r.agent_id: r.degree for r in graph.degree_centrality(agents, edges, None).collect()}
    assert deg == {1: 2, 2: 2, 3: 2, 4: 0}
    flow = [(r.src, r.dst, int(r.total_budget), r.jobs) for r in graph.value_flow(edges, None).collect()]
    assert flow == [(1, 2, 5, 2), (3, 3, 4, 1), (2, 1, 3, 1)]


def brute_deep(agents, jobs, depth):
    """Hop-by-hop breadth-first search over jobs, literally as defined."""
    out = {}
    for agent_id, owner in agents:
        hops = {}
        current = {j for j, c, p in jobs if owner in (c, p)}
        for hop in range(1, depth + 1):
            for j in current:
                hops.setdefault(j, hop)
            addrs = {x for j, c, p in jobs if j in current for x in (c, p) if x is not None}
            current = {j for j, c, p in jobs if (c in addrs or p in addrs) and j not in hops}
        for j, h in hops.items():
            out[(agent_id, j)] = h
    return out


def test_deep_supply_chain_matches_hop_by_hop_search(spark):
    # Addresses are made up for the test.
    a, b, c, d, e, f = ("0x" + ch * 40 for ch in "abcdef")
    agents = [(1, a), (2, b), (3, f), (4, b)]
    jobs = [(10, a, b), (11, b, c), (12, c, None), (13, c, d), (14, d, e), (15, e, a), (16, f, f)]
    agents_df = spark.createDataFrame(agents, "agent_id bigint, owner_address string")
    jobs_df = spark.createDataFrame([(j, cl, pr, T0) for j, cl, pr in jobs],
                                    "job_id bigint, client string, provider string, created_at timestamp")
    for depth in (1, 2, 3, 4):
        got = {(r.root_agent_id, r.job_id): r.hop
               for r in graph.supply_chain_deep(agents_df, jobs_df, depth=depth).collect()}
        assert got == brute_deep(agents, jobs, depth), depth
        sums = {r.root_agent_id: (r.agents, r.links, r.jobs)
                for r in graph.supply_chain_summary_deep(agents_df, jobs_df, depth=depth).collect()}
        owned = {owner: [i for i, o in agents if o == owner] for j, c, p in jobs for owner in (c, p)}
        for root, _ in agents:
            mine = [(cl, pr) for j, cl, pr in jobs if (root, j) in got]
            met = {root, *(i for pair in mine for addr in pair for i in owned[addr])}
            links = sum(len(owned[cl]) * len(owned[pr]) for cl, pr in mine)
            assert sums[root] == (len(met), links, len(mine)), (depth, root)


def _stored_bytes(spark) -> int:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(folder) for name in names)


def _hub(spark, agents: int):
    """Agents that have all worked for the first one, once each.  Addresses are made up for the test."""
    return (spark.range(agents).selectExpr("id AS agent_id", "concat('0xA', id) AS owner_address"),
            spark.range(1, agents).selectExpr("id AS job_id", "'0xa0' AS client", "concat('0xa', id) AS provider"))


def test_deep_summary_around_a_hub_stores_no_row_per_pair_of_agents(spark):
    before = _stored_bytes(spark)
    rows = graph.supply_chain_summary_deep(*_hub(spark, 1200)).collect()
    assert sorted(map(tuple, rows)) == [(i, 1200, 1199, 1199) for i in range(1200)]
    assert _stored_bytes(spark) - before < 1200 * 1200 * 4


def test_deep_chains_around_a_hub_store_no_row_per_pair_of_agents(spark):
    before = _stored_bytes(spark)
    rows = graph.supply_chain_deep(*_hub(spark, 1200)).groupBy("hop").count().collect()
    assert sorted(map(tuple, rows)) == [(1, 2 * 1199), (2, 1199 * 1198)]
    assert _stored_bytes(spark) - before < 1200 * 1200 * 4


def test_deep_chains_of_scattered_and_repeated_ids(spark):
    # Addresses are made up for the test.  Agent 7 is listed twice, and job 2**41 with other parties each time.
    agents = spark.createDataFrame([(7, "0xA"), (7, "0xA"), (2 ** 40 + 1, "0xb"), (-5, "0xC"), (8, "0xF")],
                                   "agent_id bigint, owner_address string")
    jobs = spark.createDataFrame([(1, "0xa", "0xB"), (2 ** 41, "0xb", "0xd"), (2 ** 41, "0xe", None), (-3, "0xe", "0xc")],
                                 "job_id bigint, client string, provider string")
    rows = graph.supply_chain_deep(agents, jobs, depth=2).collect()
    assert sorted(map(tuple, rows)) == sorted(
        2 * [(7, 1, 1), (7, 2 ** 41, 2)]
        + [(2 ** 40 + 1, 1, 1), (2 ** 40 + 1, 2 ** 41, 1), (2 ** 40 + 1, -3, 2), (-5, -3, 1), (-5, 2 ** 41, 2)])


def test_clusters_of_a_long_chain_and_of_shared_owners(spark):
    # Addresses are made up for the test.  Agents 50 and 51 share an owner without funded jobs among agents.
    agents = [(i, f"0xA{i}") for i in range(1, 40)] + [(50, "0xB"), (51, "0xb")]
    jobs = [(i, f"0xa{i}", f"0xa{i + 1}", Decimal(2)) for i in range(1, 39)]
    jobs += [(90, None, "0xB", Decimal(1)), (91, "0xB", "0xA1", Decimal(0)), (92, "0xnobody", "0xa7", Decimal(1))]
    rows = graph.agent_clusters(spark.createDataFrame(agents, "agent_id bigint, owner_address string"),
                                spark.createDataFrame(jobs, "job_id bigint, client string, provider string, "
                                                            "budget decimal(38,0)")).collect()
    assert {tuple(r) for r in rows} == {(i, 1, 39, 38, Decimal(76), 1) for i in range(1, 40)} | {
        (50, 50, 1, 0, Decimal(0), 1), (51, 51, 1, 0, Decimal(0), 1)}


def test_cycles_around_changed_jobs_are_all_found(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 30), rng.randint(1, 30), j, rng.choice([0, 1, 2])) for j in range(45)]
    rows += [(100 + i, 100 + (i + 1) % 8, 60 + i, 1) for i in range(8)] + [(200, 201, 80, 1), (201, 200, 81, 1)]
    changed = {3, 17, 29, 44, 60}
    near = graph.edges_near(_edges(spark, rows), spark.createDataFrame([(j,) for j in changed], "job_id bigint"))
    kept = {(r.src, r.dst, r.job_id, int(r.budget)) for r in near.collect()}
    assert kept < set(rows) and 80 not in {j for _, _, j, _ in kept}
    others = brute_cycles([row for row in rows if row[2] not in changed])
    assert brute_cycles(rows) - others <= brute_cycles(sorted(kept)) <= brute_cycles(rows)
