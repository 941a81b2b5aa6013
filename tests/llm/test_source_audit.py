from __future__ import annotations

import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

import hirelens.llm.source_audit as audit
from hirelens.llm.source_audit import SOURCE_DIVERGENCE_SQL, count_words, source_divergence, term_counts
from tests.llm.rows import odd_documents

WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def folded(text: str) -> str:
    return "".join(x.lower() if x.isascii() else x for x in text)


def test_sorted_pointers_count_words_like_a_dictionary():
    pick = random.Random(2)
    pieces = ["a", "ab", "abcdefgh", "abcdefghi", "ABCDEFGHI", "abcdefghabcdefghx", "É", "漢字", " ", " ", "-", "_", "9", ""]
    for _ in range(200):
        texts = ["".join(pick.choices(pieces, k=pick.randint(0, 12))) for _ in range(pick.randint(1, 9))]
        groups = [pick.randint(0, 2) for _ in texts]
        data = [text.encode() for text in texts]
        offsets = np.cumsum([0, *map(len, data)])[:-1]
        expected = Counter((g, w) for t, g in zip(texts, groups, strict=True) for w in WORD.findall(folded(t)))
        files = Counter((g, w) for t, g in zip(texts, groups, strict=True) for w in set(WORD.findall(folded(t))))
        found = count_words(b"".join(data), offsets, np.array(groups)).to_pylist()
        assert {(x["group"], x["term"]): (x["count"], x["docs"]) for x in found} == {
            x: (n, files[x]) for x, n in expected.items()}
        assert len(found) == len(expected)


def test_long_documents_are_counted_in_pieces(spark):
    rows = odd_documents(spark)
    whole = {tuple(row) for row in term_counts(rows).collect()}
    assert {tuple(row) for row in term_counts(rows, slice_bytes=1000).collect()} == whole


def expected(documents) -> set[tuple]:
    con = duckdb.connect()
    con.register("documents", documents)
    return set(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def test_shares_and_distances_equal_the_sql(spark):
    pick = random.Random(8)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 12))) for _ in range(60)]
    rows = [(i, " ".join(pick.choices(vocabulary[:pick.randint(5, 60)], k=40)), pick.choice(["en", "en", None, "de"]),
             pick.choice(["a", "b", None, "é", "ä", "a"]), 1, "x") for i in range(700)]
    # Made up: groups without any kept word, in a language with some and in one with none.
    rows += [(900, "rare", "en", "quiet", 1, "x"), (901, None, "xx", "a", 1, "x"), (902, "!", "xx", "b", 1, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term long, part string")
    found = source_divergence(documents)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    result = [tuple(row) for row in found.collect()]
    assert len(result) == len(set(result)) and set(result) == expected(documents.toPandas())
    assert source_divergence(documents.where("doc_id < 0")).count() == 0


def test_sources_are_compared_in_blocks(spark, monkeypatch):
    rows = [(f"w{'x' * (i % 7)} the", "en", f"s{i % 9}") for i in range(400)]
    documents = spark.createDataFrame(rows, "text string, lang string, source string")
    whole = {tuple(row) for row in source_divergence(documents).collect()}
    monkeypatch.setattr(audit, "SOURCES_AT_ONCE", 4)
    assert {tuple(row) for row in source_divergence(documents).collect()} == whole == expected(documents.toPandas())


def test_whole_table_equals_the_sql(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    assert {tuple(row) for row in source_divergence(documents).collect()} == expected(documents.toPandas())
