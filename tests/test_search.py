"""Agent search against a direct Python scan of the same tables."""

from __future__ import annotations

from hirelens.operators import reputation
from hirelens.sources.tables import read_table


def brute_search(agents, metadata, query):
    needle = query.lower()
    hits = set()
    for a in agents:
        fields = [str(a.agent_id), a.owner_address, a.agent_uri]
        if any(f is not None and needle in f.lower() for f in fields):
            hits.add(a.agent_id)
    known = {a.agent_id for a in agents}
    for m in metadata:
        try:
            text = bytes(m.metadata_value).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if needle in text.lower() and m.agent_id in known:
            hits.add(m.agent_id)
    return hits


def test_search_matches_python_scan(spark, sf001):
    agents_df = read_table(spark, sf001, "agents")
    meta_df = read_table(spark, sf001, "agent_metadata")
    agents, metadata = agents_df.collect(), meta_df.collect()
    for query in ("amber", "AMBER", "0x8", "ipfs", "1", "é"):
        got = {r.agent_id for r in reputation.search_agents(agents_df, meta_df, query).collect()}
        assert got == brute_search(agents, metadata, query), query
