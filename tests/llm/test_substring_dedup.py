from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from hirelens.llm import substring_dedup
from tests.llm.rows import documents, odd_documents


def remove_plainly(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(string)
        kept = bytes(x for x, y in zip(data, gone, strict=True) if not y)
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        result[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


def test_factors_match_a_plain_search():
    pick = np.random.default_rng(5)
    for size in (1, 2, 50, 300):
        strings = pick.integers(97, 99, (size, 12)).astype(np.uint8)
        places = pick.permutation(size)
        plain = [max((next((i for i in range(12) if a[i] != b[i]), 12) for b, q in zip(strings, places, strict=True)
                      if q < p), default=0) for a, p in zip(strings, places, strict=True)]
        assert substring_dedup.longest_previous_factors(strings, places).tolist() == plain


@pytest.mark.parametrize("large_anchor, piece", [(20_000, 1 << 21), (3, 1 << 21), (20_000, 37)])
def test_matches_a_plain_removal(spark, monkeypatch, large_anchor, piece):
    monkeypatch.setattr(substring_dedup, "LARGE_ANCHOR", large_anchor)
    monkeypatch.setattr(substring_dedup, "PIECE_STRINGS", piece)
    pick = random.Random(large_anchor)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 9))) for _ in range(300)]
    passages = [" ".join(pick.choices(vocabulary, k=pick.randint(5, 60))) for _ in range(30)]
    texts: dict[int, str | None] = {}
    for i in range(100):
        text = " ".join(pick.choices(passages, k=pick.randint(0, 5)) + pick.choices(vocabulary, k=pick.randint(0, 50)))
        periodic = {0: "ab" * pick.randint(0, 400), 1: "x" * 700}.get(i % 15, "")
        texts[pick.randint(0, 10**6)] = None if i % 23 == 0 else periodic + text
    found = substring_dedup.remove_repeats(documents(spark, texts).repartition(3)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == remove_plainly(texts, 100)


def test_odd_rows(spark):
    rows = odd_documents(spark)
    found = substring_dedup.remove_repeats(rows).collect()
    assert len(found) == rows.count()
    assert sorted(r["n_removed"] == r["n_bytes"] > 0 for r in found if r["doc_id"] in (5, 6)) == [False, True, True]
    assert substring_dedup.remove_repeats(rows.limit(0)).count() == 0
