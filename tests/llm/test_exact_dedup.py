from __future__ import annotations

import hashlib

import numpy as np
import pytest

from hirelens.llm import exact_dedup
from tests.llm.rows import documents, odd_documents


@pytest.mark.parametrize("count", [1, 2, 1000])
def test_golomb_code_round_trip(count):
    start, bits = 3 << 50, 50
    values = start + np.unique(np.random.default_rng(1).integers(0, 1 << bits, count))
    width, unary, remainders = exact_dedup.golomb_encode(values, start, bits)
    assert np.array_equal(exact_dedup.golomb_decode(width, unary, remainders, start), values)
    assert len(unary) + len(remainders) <= len(values) * (width + 3) / 8 + 2


def test_copies_match_a_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_ROWS_BITS", 1)  # blocks of two rows
    texts = {i: f"text {i % 7 if i % 3 else i}" for i in range(60)} | {100: None, 101: "", 102: "Text 1"}
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(documents(spark, texts).repartition(3)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        same = [i for i, other in texts.items() if (other or "") == (text or "")]
        row = found[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), doc_id == max(same))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_odd_rows_and_columns(spark):
    rows = odd_documents(spark)
    assert exact_dedup.exact_duplicates(rows).count() == rows.count()
    kept = exact_dedup.without_exact_copies(rows)
    assert kept.columns == rows.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [2, 3, 4, 6, 7, 8, None, 9, 10]))
    assert exact_dedup.exact_duplicates(rows.limit(0)).count() == 0
    assert exact_dedup.without_exact_copies(rows.limit(0)).count() == 0


def test_an_id_with_two_texts_loses_only_the_copy(spark):
    kept = exact_dedup.without_exact_copies(documents(spark, [(1, "a"), (1, "b"), (2, "a")])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, "b"), (2, "a")]


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = documents(spark, [(6, "x"), (6, "x"), (6, "y"), (5, "x"), (None, "z"), (None, "z"), (None, "x"), (None, "w")])
    kept = [(r["doc_id"], r["text"]) for r in exact_dedup.without_exact_copies(rows).collect()]
    assert sorted(kept, key=str) == [(6, "x"), (6, "y"), (None, "w"), (None, "z")]
    found = exact_dedup.exact_duplicates(rows).where("kept").collect()
    assert sorted(((r["doc_id"], r["group_size"]) for r in found), key=str) == [(6, 1), (6, 4), (None, 1), (None, 2)]
