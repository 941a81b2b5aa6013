"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

A fingerprint has 64 bits; each is the majority of that bit among the hashes of the text's shingles.
Texts are linked if their fingerprints differ in few bits.

The self-join walks binary tries.  It compares pairs of nodes, adds up the bits in which their paths
differ, and drops a pair that exceeds the budget.  To spread this over many tasks, fingerprints are cut
into two blocks more than the budget: two that are linked agree fully in at least two blocks.  So each
choice of two blocks makes one trie whose upper levels hold those blocks, and its subtrees below them are
joined apart from each other.  A subtree that grew too large is dealt out again as pairs of its own nodes.

Edge cases: a null or empty text and one of white space only has the fingerprint zero and is linked like
any other.  A text with fewer words than a shingle is one shingle.  Equal fingerprints are joined once,
however many rows share them.  A row without an id stays only if no linked row has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.components import smallest_reachable
from hirelens.llm.copies import drop_copies, text_digest
from hirelens.session import checkpointed

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
SUBTREE_FINGERPRINTS = 1 << 17  # larger subtrees are dealt out again
MAX_DEALT_BITS = 16  # levels that this may take
LEAF_PAIRS = 1 << 12  # pairs of nodes with so few pairs of fingerprints are compared at once


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer.  Only A-Z are lower-cased; ASCII white space splits words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[at:at + HASHES_AT_ONCE]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_sha256, fingerprint) of every row of (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(text.as_py(), shingle_words) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], values], ["doc_id", "text_sha256", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), text_digest(F.col("text")), "text").mapInArrow(
        compute, "doc_id long, text_sha256 string, fingerprint long")


def _paths(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per trie.  ``path`` has its bits in that trie's order, ``subtree`` the upper ones."""
    blocks = max_bits + 2
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    spans = [(low, high - low) for low, high in zip(cuts, cuts[1:], strict=False)]
    tries = []
    for number, upper in enumerate(combinations(range(blocks), 2)):
        path, width = F.lit(0).cast("long"), 0
        for block in [*upper, *(b for b in range(blocks) if b not in upper)]:
            low, size = spans[block]
            bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << size) - 1)
            path = F.shiftleft(path, size).bitwiseOR(bits)
            width += size if block in upper else 0
        tries.append(F.struct(F.lit(number).alias("trie"), path.alias("path"), F.lit(64 - width).alias("below"),
                              F.shiftrightunsigned(path, 64 - width).alias("subtree")))
    return (distinct.select("fingerprint", F.explode(F.array(*tries)).alias("at"))
            .select("fingerprint", "at.*", F.lit(0).alias("dealt"), F.lit(0).cast("long").alias("left"),
                    F.lit(0).cast("long").alias("right")))


NODE_PAIR = ["trie", "subtree", "left", "right"]


def _deal_out(paths: DataFrame, max_bits: int) -> DataFrame:
    """Split subtrees with too many fingerprints into pairs of their own nodes within the budget."""
    large = checkpointed(paths.groupBy(*NODE_PAIR).count().where(F.col("count") > SUBTREE_FINGERPRINTS))
    largest = large.agg(F.max("count")).first()[0]
    if largest is None:
        return paths
    bits = min(MAX_DEALT_BITS, (largest // SUBTREE_FINGERPRINTS).bit_length() + 1)
    flips = [sum(1 << i for i in flipped) for n in range(max_bits + 1) for flipped in combinations(range(bits), n)]
    split = (paths.join(large.drop("count"), NODE_PAIR, "left_semi")
             .withColumns({"dealt": F.lit(bits), "left": F.expr(
                 f"shiftrightunsigned(path, below - {bits}) & {(1 << bits) - 1}")})
             .withColumn("flips", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])))
             .withColumn("right", F.col("left").bitwiseXOR(F.col("flips")))
             .withColumns({"left": F.least("left", "right"), "right": F.greatest("left", "right")}))
    return paths.join(large, NODE_PAIR, "left_anti").unionByName(split.select(*paths.columns))


def near_pairs(a: np.ndarray, b: np.ndarray, bit: int, budget: int, same: bool) -> Iterator[tuple]:
    """Walk two sorted nodes together; yields arrays of paths that differ in few bits from ``bit`` down."""
    if budget < 0 or not len(a) or not len(b):
        return
    if len(a) * len(b) <= LEAF_PAIRS or bit < 0:
        low = np.uint64((1 << (bit + 1)) - 1)
        near = np.bitwise_count((a[:, None] ^ b[None, :]) & low) <= budget
        i, j = np.nonzero(np.triu(near, 1) if same else near)
        yield a[i], b[j]
        return
    a_zero, b_zero = (len(x) - np.count_nonzero(x >> np.uint64(bit) & np.uint64(1)) for x in (a, b))
    yield from near_pairs(a[:a_zero], b[:b_zero], bit - 1, budget, same)
    yield from near_pairs(a[a_zero:], b[b_zero:], bit - 1, budget, same)
    yield from near_pairs(a[:a_zero], b[b_zero:], bit - 1, budget - 1, False)
    if not same:
        yield from near_pairs(a[a_zero:], b[:b_zero], bit - 1, budget - 1, False)


def _spanning_links(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The smallest index that each of ``count`` is connected to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _join_nodes(max_bits: int):
    def join(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links within one pair of nodes; its rows are sorted by path."""
        paths = rows["path"].view("u8")
        order = np.argsort(paths)
        paths, prints = paths[order], rows["fingerprint"][order]
        if rows["left"][0] == rows["right"][0]:
            found = near_pairs(paths, paths, 63, max_bits, True)
        else:
            bits = int(rows["dealt"][0])
            nodes = paths >> np.uint64(rows["below"][0] - bits) & np.uint64((1 << bits) - 1)
            cut = np.searchsorted(nodes, np.uint64(rows["right"][0]))
            found = near_pairs(paths[:cut], paths[cut:], 63, max_bits, False)
        pairs = [np.searchsorted(paths, np.concatenate(x)) for x in zip(*found, strict=True)]
        if not pairs:
            return prints[:0], prints[:0]
        root = _spanning_links(*pairs, len(paths))
        linked = root != np.arange(len(root))
        return prints[linked], prints[root[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*NODE_PAIR, "path", "below", "dealt", "fingerprint"]
        kind = np.dtype([(name, "i8") for name in names])
        held = np.empty(0, kind)

        def links(rows: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            sizes = np.diff(ends, prepend=0)
            several = np.flatnonzero(sizes > 1)
            found = [join(rows[ends[i] - sizes[i]:ends[i]]) for i in several] or [(np.empty(0, "i8"),) * 2]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64())
                                               for x in zip(*found, strict=True)], ["node", "root"])

        for batch in batches:
            rows = np.empty(batch.num_rows, kind)
            for name in names:
                rows[name] = batch.column(name).to_numpy(zero_copy_only=False)
            held = np.concatenate([held, rows])
            ends = np.flatnonzero(np.any([held[x][1:] != held[x][:-1] for x in NODE_PAIR], axis=0)) + 1
            if len(ends):
                yield links(held, ends)
                held = held[ends[-1]:]
        if len(held):
            yield links(held, np.array([len(held)]))

    return run


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(node, root) links that connect all distinct fingerprints which differ in at most ``max_bits``."""
    paths = _deal_out(_paths(distinct, max_bits), max_bits)
    return (paths.repartition(*NODE_PAIR).sortWithinPartitions(*NODE_PAIR)
            .mapInArrow(_join_nodes(max_bits), "node long, root long"))


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all rows, and (fingerprint, first_id, root): linked fingerprints share a root."""
    rows = checkpointed(fingerprints(documents, shingle_words))
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = smallest_reachable(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    return rows, distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of (doc_id, text): its fingerprint and the smallest id that links of fingerprints lead to."""
    rows, rooted = _grouped(documents, shingle_words, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one row left of each group of near-duplicates: one with the smallest id."""
    rows, rooted = _grouped(documents, shingle_words, max_bits)
    texts = rows.groupBy("fingerprint", "doc_id", "text_sha256").agg(F.count("*").alias("rows"))
    texts = checkpointed(texts.join(rooted.select("fingerprint", "root"), "fingerprint").select(
        "root", F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_sha256").alias("text"), "rows"))
    kept = (texts.groupBy("root").agg(F.min("text").alias("kept"), F.sum("rows").alias("group_size"))
            .where("group_size > 1").drop("group_size"))
    stays = F.col("text") == F.col("kept")
    copies = texts.join(kept, "root").where(~stays | (F.col("rows") > 1)).select(
        "text.doc_id", "text.text_sha256", stays.alias("one_stays"))
    return drop_copies(documents, copies)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents: 3-word shingles, up to 2 differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 3, 2)
