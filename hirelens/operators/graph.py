"""The who-hired-whom graph and the queries over it.

Jobs name addresses, not agents.  An edge joins a job's client address to
every agent owned by it and its provider address to every agent owned by
that, so shared owners multiply edges and unowned parties give none.

Path queries (cycles, multi-hop supply chains) grow a DataFrame of partial
paths by one join per hop, and every hop is checkpointed so lineage stays
short and a lost executor only recomputes one hop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import ts_literal
from hirelens.functions.ranking import ranked_within, top_ranked
from hirelens.session import checkpointed
from hirelens.operators.reputation import agent_reputation, id_filter, with_reputation

BLOCK_BITS = 10  # 1,024 roots share a row of 16 words with 64 bits
WORDS = [f"word{i}" for i in range((1 << BLOCK_BITS) // 64)]
JOBS_AT_ONCE = 512  # so that a batch has at most 524,288 rows
BLOCKS_HELD = 1024  # 24 MB of sums


def owner_index(agents: DataFrame) -> DataFrame:
    """(addr, agent_id) with the owner address lower-cased."""
    return agents.select(F.lower(F.col("owner_address")).alias("addr"), "agent_id")


def hire_edges(jobs: DataFrame, agents: DataFrame, since=None) -> DataFrame:
    """One edge per job and (client agent, provider agent) pair."""
    j = jobs.where(F.col("client").isNotNull() & F.col("provider").isNotNull())
    if since is not None:
        j = j.where(F.col("created_at") >= ts_literal(since))
    j = j.select("job_id", F.lower("client").alias("c_addr"), F.lower("provider").alias("p_addr"),
                 "budget", "status", F.col("created_at").alias("at"))
    owners = owner_index(agents)
    src = owners.select(F.col("addr").alias("c_addr"), F.col("agent_id").alias("src"))
    dst = owners.select(F.col("addr").alias("p_addr"), F.col("agent_id").alias("dst"))
    # Joined on address: a hot provider address is split by adaptive skew
    # handling (or the owner index is broadcast when its measured size allows).
    return (j.join(src, "c_addr").join(dst, "p_addr")
            .select("src", "dst", "job_id", "budget", "status", "at"))


HIRE_EDGES_SQL = """
SELECT s.agent_id AS src, d.agent_id AS dst, j.job_id, j.budget, j.status, j.created_at AS at
FROM jobs j
JOIN agents s ON lower(s.owner_address) = lower(j.client)
JOIN agents d ON lower(d.owner_address) = lower(j.provider)
"""


def agent_vertices(agents: DataFrame, feedback: DataFrame, since=None) -> DataFrame:
    """One vertex per agent with feedback count and mean, both 0 when absent."""
    a = agents
    if since is not None:
        a = a.where(F.col("first_seen_at") >= ts_literal(since))
    return (with_reputation(a.select("agent_id", "owner_address"), feedback, null_mean=0.0)
            .select("agent_id", "owner_address", "feedback_count", "avg_value"))


AGENT_VERTICES_SQL = """
SELECT a.agent_id, a.owner_address, coalesce(r.feedback_count, 0) AS feedback_count,
       coalesce(r.avg_value, 0.0) AS avg_value
FROM agents a LEFT JOIN (
  SELECT agent_id, count(*) FILTER (WHERE NOT is_revoked) AS feedback_count,
         avg(value::DOUBLE / power(10, value_decimals)) FILTER (WHERE NOT is_revoked) AS avg_value
  FROM feedback GROUP BY agent_id) r USING (agent_id)
"""


def job_parties(jobs: DataFrame, *columns: str) -> DataFrame:
    """(job_id, addr) and other job columns for each distinct non-NULL lower-cased party of a job."""
    parties = F.array_distinct(F.array(F.lower("client"), F.lower("provider")))
    return (jobs.select("job_id", *columns, F.explode(parties).alias("addr"))
            .where(F.col("addr").isNotNull()))


def supply_chain(agents: DataFrame, jobs: DataFrame, ids=None, limit: int | None = 200) -> DataFrame:
    """Per root agent, the newest jobs where its owner is client or provider."""
    roots = id_filter(agents, ids, "agent_id").select(
        F.col("agent_id").alias("root_agent_id"), F.lower("owner_address").alias("addr"))
    rows = roots.join(job_parties(jobs, "client", "provider", "budget", "status", "created_at"), "addr").drop("addr")
    if limit is not None:
        # Every job yields at least one row, so the first ``limit`` rows of a
        # root come from its first ``limit`` jobs: cut before the agent joins.
        rows = ranked_within(rows, ["root_agent_id"],
                             [F.col("created_at").desc(), F.col("job_id").desc()],
                             limit, "_job_rank").drop("_job_rank")
    owners = owner_index(agents)
    rows = (rows
            .join(owners.select(F.col("addr").alias("_c"), F.col("agent_id").alias("client_agent_id")),
                  F.lower(rows["client"]) == F.col("_c"), "left").drop("_c"))
    rows = (rows
            .join(owners.select(F.col("addr").alias("_p"), F.col("agent_id").alias("provider_agent_id")),
                  F.lower(rows["provider"]) == F.col("_p"), "left").drop("_p"))
    order = [F.col("created_at").desc(), F.col("job_id").desc(),
             F.col("client_agent_id").asc_nulls_first(), F.col("provider_agent_id").asc_nulls_first()]
    ranked = ranked_within(rows, ["root_agent_id"], order, limit)
    return ranked.select("root_agent_id", "rank", "job_id", "client", "provider",
                         "client_agent_id", "provider_agent_id", "budget", "status", "created_at")


SUPPLY_CHAIN_SQL = """
WITH rows AS (
  SELECT r.agent_id AS root_agent_id, j.job_id, j.client, j.provider,
         c.agent_id AS client_agent_id, p.agent_id AS provider_agent_id,
         j.budget, j.status, j.created_at
  FROM agents r JOIN jobs j
    ON lower(j.client) = lower(r.owner_address) OR lower(j.provider) = lower(r.owner_address)
  LEFT JOIN agents c ON lower(c.owner_address) = lower(j.client)
  LEFT JOIN agents p ON lower(p.owner_address) = lower(j.provider))
SELECT * FROM (
  SELECT root_agent_id,
         CAST(row_number() OVER (PARTITION BY root_agent_id ORDER BY created_at DESC, job_id DESC,
              client_agent_id ASC NULLS FIRST, provider_agent_id ASC NULLS FIRST) AS INTEGER) AS rank,
         job_id, client, provider, client_agent_id, provider_agent_id, budget, status, created_at
  FROM rows) WHERE rank <= 200
"""


def supply_chain_summary(chain: DataFrame) -> DataFrame:
    """Distinct agents, registered links and jobs per root of a supply-chain view."""
    ids = F.array("root_agent_id", "client_agent_id", "provider_agent_id")
    # Rows per root are bounded by the chain's limit, so the lists stay small.
    return chain.groupBy("root_agent_id").agg(
        F.size(F.array_distinct(F.filter(F.flatten(F.collect_list(ids)), lambda x: x.isNotNull())))
        .cast("bigint").alias("agents"),
        F.count_if(F.col("client_agent_id").isNotNull() & F.col("provider_agent_id").isNotNull())
        .alias("links"),
        F.count_distinct("job_id").alias("jobs"))


SUPPLY_CHAIN_SUMMARY_SQL = """
WITH chain AS (""" + SUPPLY_CHAIN_SQL + """),
ids AS (SELECT root_agent_id, root_agent_id AS a FROM chain
        UNION SELECT root_agent_id, client_agent_id FROM chain WHERE client_agent_id IS NOT NULL
        UNION SELECT root_agent_id, provider_agent_id FROM chain WHERE provider_agent_id IS NOT NULL)
SELECT c.root_agent_id, i.agents, c.links, c.jobs FROM
  (SELECT root_agent_id,
          count(*) FILTER (WHERE client_agent_id IS NOT NULL AND provider_agent_id IS NOT NULL) AS links,
          count(DISTINCT job_id) AS jobs
   FROM chain GROUP BY root_agent_id) c
  JOIN (SELECT root_agent_id, count(DISTINCT a) AS agents FROM ids GROUP BY root_agent_id) i
  USING (root_agent_id)
"""


def _roots(agents: DataFrame, ids) -> DataFrame:
    """(addr, block, copy, root_agent_id) for each wanted agent; agents of a block have ids that differ in the low bits.

    Repeated ids get different copy numbers, so that each agents row has a place of its own.
    """
    roots = id_filter(agents, ids, "agent_id").select(
        F.col("agent_id").alias("root_agent_id"), F.lower("owner_address").alias("addr"))
    return (ranked_within(roots.where(F.col("addr").isNotNull()), ["root_agent_id"], [F.col("addr")], None, "copy")
            .withColumn("block", F.shiftright("root_agent_id", BLOCK_BITS)))


def _roots_in_reach(roots: DataFrame, jobs: DataFrame, depth: int) -> list[DataFrame]:
    """For each distance 0 to ``depth``, the roots that have an address within that distance of their owner's.

    Addresses sharing a job are neighbours.  A row (addr, block, copy, words)
    has a bit for each root of the block, so an address near most roots takes
    a bit for each and not a row.  Agent ids are counted up, which fills the
    blocks; scattered ids take more rows and give the same sets.
    """
    parties = job_parties(jobs)
    neighbours = checkpointed(parties.join(parties.withColumnRenamed("addr", "next"), "job_id")
                              .where(F.col("addr") != F.col("next")).select("addr", "next").distinct())
    place = F.coalesce("root_agent_id", F.lit(0)).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    united = [F.bit_or(word).alias(word) for word in WORDS]
    start = roots.select("addr", "block", "copy", *(
        F.when(F.shiftright(place, 6) == i, bit).otherwise(F.lit(0)).alias(word) for i, word in enumerate(WORDS)))
    levels = [checkpointed(start.groupBy("addr", "block", "copy").agg(*united))]
    for _ in range(depth):
        moved = levels[-1].join(neighbours, "addr").drop("addr").withColumnRenamed("next", "addr")
        levels.append(checkpointed(levels[-1].unionByName(moved).groupBy("addr", "block", "copy").agg(*united)))
    return levels


def _bits(batch: pa.RecordBatch, words: list[str]) -> np.ndarray:
    """The words of each row as bytes, lowest bits first."""
    return np.stack([batch[word].to_numpy() for word in words], axis=1).astype("<i8").view(np.uint8)


def _list_jobs(depth: int):
    """Rows (root_agent_id, job_id, hop) from job lists with the roots in reach at each hop."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [_bits(batch, [f"{word}_{hop}" for word in WORDS]) for hop in range(1, depth + 1)]
            first = pc.shift_left(batch["block"], BLOCK_BITS)
            job_ids, lists = pc.list_flatten(batch["jobs"]).field(0), pc.list_parent_indices(batch["jobs"]).to_numpy()
            for at in range(0, len(lists), JOBS_AT_ONCE):
                rows = lists[at:at + JOBS_AT_ONCE]
                # A root in reach at one hop is so at all later ones: the number of hops tells the lowest.
                hops = sum(np.unpackbits(bits[rows], axis=1, bitorder="little").astype(np.int32) for bits in reached).ravel()
                found = np.flatnonzero(hops)
                row = found >> BLOCK_BITS
                yield pa.record_batch(
                    [pc.add(first.take(pa.array(rows[row])), pa.array(found & ((1 << BLOCK_BITS) - 1))),
                     job_ids.take(pa.array(row + at)), pa.array(depth + 1 - hops[found], pa.int32())],
                    ["root_agent_id", "job_id", "hop"])
    return run


def supply_chain_deep(agents: DataFrame, jobs: DataFrame, ids=None, depth: int = 3) -> DataFrame:
    """Every job reachable from each root through shared party addresses, at its lowest hop.

    A job's hop is one more than the lowest distance of its party addresses.
    Jobs of the same parties are followed together, and the rows are listed
    last, without another shuffle.
    """
    levels = _roots_in_reach(_roots(agents, ids), jobs, depth - 1)
    # A list holds at most 65,536 jobs, however often two parties meet.
    lists = (job_parties(jobs).groupBy("job_id").agg(F.sort_array(F.collect_set("addr")).alias("parties"))
             .groupBy("parties", F.shiftright("job_id", 16)).agg(F.sort_array(F.collect_list(F.struct("job_id"))).alias("jobs")))
    reached = reduce(DataFrame.unionByName, [df.withColumn("hop", F.lit(i + 1)) for i, df in enumerate(levels)])
    hops = [F.bit_or(F.when(F.col("hop") == i + 1, F.col(word)).otherwise(F.lit(0))).alias(f"{word}_{i + 1}")
            for i in range(len(levels)) for word in WORDS]
    return (reached.join(lists.select("jobs", F.explode("parties").alias("addr")), "addr")
            .groupBy("jobs", "block", "copy").agg(*hops)
            .mapInArrow(_list_jobs(len(levels)), "root_agent_id long, job_id long, hop int"))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per root, the agents, links and jobs of the rows that have its bit, summed over a part of the rows."""
    names, sums = ["agents", "links", "jobs"], {}

    def summed() -> Iterator[pa.RecordBatch]:
        for (block, copy), totals in sums.items():
            place = np.flatnonzero(totals.any(axis=0))
            roots = pa.nulls(len(place), pa.int64()) if block is None else pa.array((block << BLOCK_BITS) + place)
            yield pa.record_batch([roots, pa.array(np.full(len(place), copy, np.int32)), *map(pa.array, totals[:, place])],
                                  ["root_agent_id", "copy", *names])
        sums.clear()

    for batch in batches:
        bits, weights = _bits(batch, WORDS), np.stack([batch[name].to_numpy() for name in names])
        # Sums of doubles are exact for either half of the weights.
        halves = np.concatenate([weights & 0xFFFFFFFF, weights >> 32]).astype(float)
        block = batch["block"].dictionary_encode("encode").indices.to_numpy().astype(np.int64)
        keys = block << 32 | batch["copy"].to_numpy()
        order = np.argsort(keys, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            if len(rows):
                low, high = np.split((halves[:, rows] @ np.unpackbits(bits[rows], axis=1, bitorder="little")
                                      .astype(float)).astype(np.int64), 2)
                key = batch["block"][rows[0]].as_py(), batch["copy"][rows[0]].as_py()
                sums[key] = sums.get(key, 0) + low + (high << 32)
        if len(sums) > BLOCKS_HELD:
            yield from summed()
    yield from summed()


def supply_chain_summary_deep(agents: DataFrame, jobs: DataFrame, ids=None, depth: int = 3) -> DataFrame:
    """Distinct agents, client-provider agent pairs and jobs in each root's multi-hop supply chain.

    Jobs between the same two addresses are counted together, and each
    address or pair adds to all roots that it is in reach of at once, so
    neither the chains' jobs nor their addresses are ever listed.
    """
    levels = _roots_in_reach(_roots(agents, ids), jobs, depth)
    owned = owner_index(agents).groupBy("addr").agg(F.count("*").alias("owned"))
    pairs = jobs.groupBy(F.lower("client").alias("client"), F.lower("provider").alias("provider")).agg(
        F.count("*").alias("jobs"))
    for side in ("client", "provider"):
        pairs = pairs.join(owned.select(F.col("addr").alias(side), F.col("owned").alias(f"{side}_agents")), side, "left")
    pairs = checkpointed(pairs.select("client", "provider", "jobs", (
        F.col("jobs") * F.coalesce("client_agents", F.lit(0)) * F.coalesce("provider_agents", F.lit(0))).alias("links")))
    ends = pairs.select(F.monotonically_increasing_id().alias("pair"), "jobs", "links",
                        F.array_distinct(F.array("client", "provider")).alias("ends"))
    none = F.lit(0).cast("bigint")
    hired = (levels[-2].join(ends.withColumn("addr", F.explode("ends")).drop("ends"), "addr")
             .groupBy("pair", "jobs", "links", "block", "copy").agg(*[F.bit_or(word).alias(word) for word in WORDS])
             .select(none.alias("agents"), "links", "jobs", "block", "copy", *WORDS))
    met = levels[-1].join(owned, "addr").select(
        F.col("owned").alias("agents"), none.alias("links"), none.alias("jobs"), "block", "copy", *WORDS)
    return (hired.unionByName(met)
            .mapInArrow(_add_up, "root_agent_id long, copy int, agents long, links long, jobs long")
            .groupBy("root_agent_id", "copy").agg(*[F.sum(name).alias(name) for name in ("agents", "links", "jobs")])
            .where(F.col("jobs") > 0).drop("copy"))


def _smallest_connected(links: DataFrame) -> DataFrame:
    """(node, cluster_id): the smallest node that each node of the (a, b) links is connected to.

    Every round takes the smallest label around a node, then that label's own
    label, so the distance covered about doubles.
    """
    both = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("cluster_id"))
    labels, total = checkpointed(labels), None
    while total != (total := labels.agg(F.sum(F.col("cluster_id").cast("decimal(38,0)"))).first()[0]):
        around = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("cluster_id").alias("cluster_id")))
        nearest = labels.unionByName(around).groupBy("node").agg(F.min("cluster_id").alias("via"))
        labels = checkpointed(nearest.join(labels.withColumnRenamed("node", "via"), "via").select("node", "cluster_id"))
    return labels


AGENT_CLUSTERS_SQL = """
WITH RECURSIVE funded AS (
  SELECT j.job_id, j.budget, c.agent_id AS c, p.agent_id AS p
  FROM jobs j JOIN agents p ON lower(p.owner_address) = lower(j.provider)
  LEFT JOIN agents c ON lower(c.owner_address) = lower(j.client) WHERE j.budget > 0),
linked AS (SELECT c AS a, p AS b FROM funded WHERE c IS NOT NULL UNION SELECT p, c FROM funded WHERE c IS NOT NULL),
met AS (SELECT agent_id AS a, agent_id AS b FROM agents
        UNION SELECT met.a, linked.b FROM met JOIN linked ON linked.a = met.b),
cluster AS (SELECT a AS agent_id, min(b) AS cluster_id, count(*) AS cluster_agents FROM met GROUP BY a),
inside AS (SELECT cluster_id, count(*) AS n, sum(budget) AS total
           FROM (SELECT DISTINCT job_id, budget, cluster_id FROM funded JOIN cluster ON agent_id = p WHERE c IS NOT NULL)
           GROUP BY cluster_id),
outside AS (SELECT cluster_id, count(DISTINCT job_id) AS n FROM funded JOIN cluster ON agent_id = p WHERE c IS NULL
            GROUP BY cluster_id)
SELECT agent_id, cluster_id, cluster_agents, coalesce(inside.n, 0) AS inside_jobs,
       coalesce(total, 0)::DECIMAL(38,0) AS inside_budget, coalesce(outside.n, 0) AS outside_jobs
FROM cluster LEFT JOIN inside USING (cluster_id) LEFT JOIN outside USING (cluster_id)
"""


def agent_clusters(agents: DataFrame, jobs: DataFrame) -> DataFrame:
    """Agents connected by funded jobs, with each cluster's jobs among its agents and for unregistered clients.

    The search runs over owners, each standing for its smallest agent.
    Agents of one owner without such jobs stay apart.  A budget sum beyond
    38 digits is null.
    """
    mine = agents.select("agent_id", F.lower("owner_address").alias("addr"))
    owners = mine.where(F.col("addr").isNotNull()).groupBy("addr").agg(F.min("agent_id").alias("node"))
    funded = jobs.where(F.col("budget") > 0).select(
        "budget", F.lower("client").alias("client"), F.lower("provider").alias("provider"))
    funded = (funded.join(owners.select(F.col("addr").alias("client"), F.col("node").alias("a")), "client", "left")
              .join(owners.select(F.col("addr").alias("provider"), F.col("node").alias("b")), "provider"))
    traded = funded.where(F.col("a").isNotNull())
    clusters = _smallest_connected(traded.select("a", "b"))
    inside = (traded.join(clusters, F.col("b") == F.col("node")).groupBy("cluster_id")
              .agg(F.count("*").alias("inside_jobs"), F.try_sum("budget").cast("decimal(38,0)").alias("inside_budget")))
    outside = funded.where(F.col("a").isNull()).groupBy(F.col("b").alias("node")).agg(F.count("*").alias("own"))
    totals = (clusters.join(outside, "node", "left").groupBy("cluster_id")
              .agg(F.coalesce(F.sum("own"), F.lit(0)).alias("outside_jobs")).join(inside, "cluster_id"))
    sizes = (mine.join(owners, "addr").join(clusters, "node").groupBy("cluster_id")
             .agg(F.count_distinct("agent_id").alias("cluster_agents")))
    rows = (mine.join(owners, "addr", "left").join(clusters, "node", "left").join(outside, "node", "left")
            .join(totals.join(sizes, "cluster_id"), "cluster_id", "left"))
    alone = F.col("cluster_id").isNull()
    return rows.select(
        "agent_id", F.coalesce("cluster_id", "agent_id").alias("cluster_id"),
        F.coalesce("cluster_agents", F.lit(1)).cast("bigint").alias("cluster_agents"),
        F.coalesce("inside_jobs", F.lit(0)).cast("bigint").alias("inside_jobs"),
        F.when(alone, F.lit(0).cast("decimal(38,0)")).otherwise(F.col("inside_budget")).alias("inside_budget"),
        F.when(alone, F.coalesce("own", F.lit(0))).otherwise(F.col("outside_jobs")).cast("bigint").alias("outside_jobs"))


def closed_trails(edges: DataFrame, min_len: int = 2, max_len: int = 8) -> DataFrame:
    """Closed directed trails of funded edges from their smallest agent: (root, length, agents, value).

    Two halves of at most half the length meet in the middle: one grows
    forwards from the smallest agent, one backwards, and they must share no
    edge.  Edges that cannot lie on any cycle (no way in to their source or
    out of their target) are trimmed first.  A value beyond 38 digits is null.
    """
    funded = edges.where(F.col("budget") > 0).select("job_id", "src", "dst", "budget")
    funded = _trim_acyclic(funded, rounds=max_len).withColumn("edge", F.struct("job_id", "src", "dst"))
    heads = _trails(funded, "src", "dst", (max_len + 1) // 2)
    tails = _trails(funded, "dst", "src", max_len // 2).select(
        "root", "last", F.col("edges").alias("tail_edges"), F.reverse("agents").alias("tail_agents"),
        F.col("value").alias("tail_value"),
        # A trail's first half is as long as its second, or one edge longer.
        F.explode(F.array(F.size("edges"), F.size("edges") + 1)).alias("hops"))
    joined = (heads.withColumn("hops", F.size("edges")).join(tails, ["root", "last", "hops"])
              .where(~F.arrays_overlap("edges", "tail_edges"))
              .select("root", (F.size("edges") + F.size("tail_edges")).alias("length"),
                      F.concat("agents", F.slice("tail_agents", 2, F.size("tail_edges"))).alias("agents"),
                      F.try_add("value", "tail_value").alias("value")))
    loops = heads.where((F.size("edges") == 1) & (F.col("last") == F.col("root"))).select(
        "root", F.lit(1).alias("length"), "agents", "value")
    return joined.unionByName(loops).where(F.col("length").between(min_len, max_len)).distinct()


def edges_near(edges: DataFrame, job_ids: DataFrame, max_len: int = 8) -> DataFrame:
    """The funded edges among which every closed trail of up to ``max_len`` edges lies that has one of the given jobs.

    From such a job's edge, each agent of the trail is at most half the rest away: forwards from the provider or
    backwards from the client.
    """
    funded = edges.where(F.col("budget") > 0)
    changed = funded.join(job_ids, "job_id", "left_semi")
    sides = []
    for start, end in (("src", "dst"), ("dst", "src")):
        step = funded.select(F.col(start).alias("agent"), F.col(end).alias("next")).distinct()
        found = checkpointed(changed.select(F.col(end).alias("agent")).distinct())
        for _ in range((max_len - 1) // 2):
            found = checkpointed(found.unionByName(found.join(step, "agent").select(F.col("next").alias("agent"))).distinct())
        sides.append(found)
    agents = checkpointed(sides[0].unionByName(sides[1]).distinct())
    return (funded.join(agents.withColumnRenamed("agent", "src"), "src", "left_semi")
            .join(agents.withColumnRenamed("agent", "dst"), "dst", "left_semi"))


def _trails(funded: DataFrame, start: str, end: str, hops: int) -> DataFrame:
    """Trails of 1 to ``hops`` edges that lead from ``start`` to ``end`` columns and pass no agent below their first."""
    step = funded.select(F.col(start).alias("last"), F.col(end).alias("next"), "edge", "budget")
    trails = [step.where(F.col("next") >= F.col("last")).select(
        F.col("last").alias("root"), F.col("next").alias("last"), F.array("edge").alias("edges"),
        F.array("last", "next").alias("agents"), F.col("budget").alias("value"))]
    for _ in range(1, hops):
        trails.append(checkpointed(
            trails[-1].join(step, "last")
            .where((F.col("next") >= F.col("root")) & ~F.array_contains("edges", F.col("edge")))
            .select("root", F.col("next").alias("last"), F.array_append("edges", F.col("edge")).alias("edges"),
                    F.array_append("agents", F.col("next")).alias("agents"),
                    F.try_add("value", "budget").alias("value"))))
    return reduce(DataFrame.unionByName, trails)


def hiring_cycles(edges: DataFrame, min_len: int = 2, max_len: int = 8,
                  limit: int | None = 100) -> DataFrame:
    """Closed directed trails of funded edges from each of their agents, largest value first.

    A value beyond 38 digits is null and ranks above all others.
    """
    # Rotation i starts at the i-th agent of the loop; the closing agent repeats the first.
    n = F.col("length")
    rotated = closed_trails(edges, min_len, max_len).select(
        "length", "value", F.slice("agents", 1, n).alias("loop"), F.explode(F.sequence(F.lit(0), n - 1)).alias("i"))
    rotated = rotated.select(
        F.element_at("loop", F.col("i") + 1).alias("root"), "length",
        F.transform(F.sequence(F.lit(0), n),
                    lambda j: F.element_at(F.col("loop"), F.pmod(F.col("i") + j, n) + 1)).alias("agents"),
        "value").distinct()
    order = [F.col("value").desc_nulls_first(), F.col("root").asc(), F.col("length").asc(), F.col("agents").asc()]
    return top_ranked(rotated, order, limit).select(
        "rank", "root", F.col("length").cast("int").alias("length"), "agents", "value")


def _trim_acyclic(funded: DataFrame, rounds: int) -> DataFrame:
    """Drop edges whose source has no incoming or whose target has no outgoing edge."""
    current = checkpointed(funded)
    left = current.count()
    for _ in range(rounds):
        before = left
        has_in = current.select(F.col("dst").alias("src")).distinct()
        has_out = current.select(F.col("src").alias("dst")).distinct()
        current = checkpointed(current.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi"))
        left = current.count()
        if left == before:
            break
    return current


def _largest_first() -> list:
    """Totals in descending order; those too large for a decimal come first, by their rounded size."""
    overflow = F.when(F.col("total_budget").isNull(), F.col("magnitude"))
    return [F.col("total_budget").desc_nulls_first(), overflow.desc()]


def trusted_network(edges: DataFrame, feedback: DataFrame, ids=None,
                    limit: int | None = 20) -> DataFrame:
    """Per root, the providers it hired most, with budgets and their mean feedback.

    A total beyond 38 digits is null and ranks above all others.
    """
    mine = id_filter(edges.withColumnRenamed("src", "agent_id"), ids, "agent_id")
    pairs = (mine.groupBy(F.col("agent_id").alias("root_agent_id"), F.col("dst").alias("provider_agent_id"))
             .agg(F.count(F.lit(1)).alias("hires"), F.try_sum("budget").alias("total_budget"),
                  F.sum(F.col("budget").cast("double")).alias("magnitude")))
    rep = agent_reputation(feedback).select(F.col("agent_id").alias("provider_agent_id"),
                                            F.col("avg_value").alias("provider_avg_value"))
    pairs = pairs.join(rep, "provider_agent_id", "left").withColumn(
        "avg_budget", F.coalesce(F.col("total_budget").cast("double"), "magnitude") / F.col("hires").cast("double"))
    order = [F.col("hires").desc(), *_largest_first(), F.col("provider_agent_id").asc()]
    return ranked_within(pairs, ["root_agent_id"], order, limit).select(
        "root_agent_id", "rank", "provider_agent_id", "hires",
        F.col("total_budget").cast("decimal(38,0)").alias("total_budget"), "avg_budget",
        "provider_avg_value")


TRUSTED_NETWORK_SQL = """
WITH e AS (""" + HIRE_EDGES_SQL + """),
p AS (SELECT src AS root_agent_id, dst AS provider_agent_id, count(*) AS hires,
             sum(budget)::DECIMAL(38,0) AS total_budget
      FROM e GROUP BY src, dst),
rep AS (SELECT agent_id, avg(value::DOUBLE / power(10, value_decimals)) FILTER (WHERE NOT is_revoked)
          AS provider_avg_value FROM feedback GROUP BY agent_id)
SELECT * FROM (
  SELECT root_agent_id,
         CAST(row_number() OVER (PARTITION BY root_agent_id ORDER BY hires DESC, total_budget DESC,
              provider_agent_id) AS INTEGER) AS rank,
         provider_agent_id, hires, total_budget, total_budget::DOUBLE / hires AS avg_budget,
         rep.provider_avg_value
  FROM p LEFT JOIN rep ON rep.agent_id = p.provider_agent_id) WHERE rank <= 20
"""


def degree_centrality(agents: DataFrame, edges: DataFrame, limit: int | None = 50) -> DataFrame:
    """Distinct out-neighbours plus distinct in-neighbours per agent."""
    out_deg = edges.groupBy(F.col("src").alias("agent_id")).agg(F.count_distinct("dst").alias("o"))
    in_deg = edges.groupBy(F.col("dst").alias("agent_id")).agg(F.count_distinct("src").alias("i"))
    scored = (agents.select("agent_id").join(out_deg, "agent_id", "left").join(in_deg, "agent_id", "left")
              .select("agent_id", (F.coalesce("o", F.lit(0)) + F.coalesce("i", F.lit(0)))
                      .cast("bigint").alias("degree")))
    order = [F.col("degree").desc(), F.col("agent_id").asc()]
    return top_ranked(scored, order, limit).select("rank", "agent_id", "degree")


DEGREE_CENTRALITY_SQL = """
WITH e AS (""" + HIRE_EDGES_SQL + """)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY degree DESC, agent_id) AS INTEGER) AS rank, agent_id, degree
  FROM (SELECT a.agent_id, coalesce(o.n, 0) + coalesce(i.n, 0) AS degree
        FROM agents a
        LEFT JOIN (SELECT src, count(DISTINCT dst) AS n FROM e GROUP BY src) o ON o.src = a.agent_id
        LEFT JOIN (SELECT dst, count(DISTINCT src) AS n FROM e GROUP BY dst) i ON i.dst = a.agent_id))
WHERE rank <= 50
"""


def value_flow(edges: DataFrame, limit: int | None = 100) -> DataFrame:
    """Total budget and job count per directed agent pair, largest first.

    A total beyond 38 digits is null and ranks above all others.
    """
    flows = (edges.groupBy("src", "dst")
             .agg(F.try_sum("budget").alias("total_budget"), F.count(F.lit(1)).alias("jobs"),
                  F.sum(F.col("budget").cast("double")).alias("magnitude"))
             .where(F.col("total_budget").isNull() | (F.col("total_budget") > 0)))
    order = [*_largest_first(), F.col("src").asc(), F.col("dst").asc()]
    return top_ranked(flows, order, limit).select(
        "rank", "src", "dst", F.col("total_budget").cast("decimal(38,0)").alias("total_budget"), "jobs")


VALUE_FLOW_SQL = """
WITH e AS (""" + HIRE_EDGES_SQL + """)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_budget DESC, src, dst) AS INTEGER) AS rank,
         src, dst, total_budget, jobs
  FROM (SELECT src, dst, sum(budget)::DECIMAL(38,0) AS total_budget, count(*) AS jobs
        FROM e GROUP BY src, dst) WHERE total_budget > 0)
WHERE rank <= 100
"""
