from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from hirelens.llm import simhash_dedup
from hirelens.llm.components import smallest_reachable
from tests.llm.rows import documents, odd_documents, words


def plain_simhash(text: str | None, size: int) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É a\x0bb\x1cc d e", words(3, 500)])
def test_fingerprint(text):
    assert simhash_dedup.simhash(text, 3) % 2**64 == plain_simhash(text, 3)


def components(values: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in values}
    for a in values:
        for b in values:
            if (values[a] ^ values[b]).bit_count() <= bits:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("subtree", [1 << 17, 8])
def test_trie_join_finds_all_links(spark, monkeypatch, subtree):
    monkeypatch.setattr(simhash_dedup, "SUBTREE_FINGERPRINTS", subtree)  # 8: subtrees are dealt out again
    monkeypatch.setattr(simhash_dedup, "LEAF_PAIRS", 4)
    pick = random.Random(7)
    values = [pick.getrandbits(64) for _ in range(12)]
    for _ in range(110):  # walks of one to four flipped bits
        flips = sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
        values.append(pick.choice(values) ^ flips)
    values += [values[3] ^ 1 << b for b in range(40)]
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = smallest_reachable(simhash_dedup.linked_fingerprints(frame, 2)).collect()
    root = {v: v for v in signed} | {r["node"]: r["root"] for r in links}
    expected = components({v: v % 2**64 for v in signed}, 2)
    assert root == expected


def test_near_copies_leave_one_row(spark):
    base = words(1, 900)
    rows = documents(spark, {5: base, 3: base + " more", 9: words(2, 900), 4: words(3, 900)})
    found = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(rows, 3, 6).collect()}
    assert found == {5: 3, 3: 3, 9: 9, 4: 4}
    kept = simhash_dedup.without_near_copies(rows, 3, 6)
    assert kept.columns == rows.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 9}


def test_odd_rows(spark):
    rows = odd_documents(spark)
    found = simhash_dedup.near_duplicates(rows).collect()
    assert len(found) == rows.count()
    assert {r["component_id"] for r in found if r["fingerprint"] == "0" * 16} == {1}
    assert simhash_dedup.near_duplicates(rows.limit(0)).count() == 0
    assert simhash_dedup.without_near_copies(rows.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    one, other, third = (words(i, 900) for i in range(3))
    rows = documents(spark, [(6, one), (6, one), (6, one + " more"), (None, one), (6, other), (None, third),
                             (None, third), (None, third + " more")])
    kept = [(r["doc_id"], r["text"][:50]) for r in simhash_dedup.without_near_copies(rows, 3, 6).collect()]
    assert sorted(kept, key=str) == sorted([(6, one[:50]), (6, other[:50]), (None, third[:50])], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as node", "id - 1 as root")
    assert {r["root"] for r in smallest_reachable(links).collect()} == {0}
