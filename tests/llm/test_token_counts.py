from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from hirelens.llm.token_counts import CountTree, count_tree, edit_texts, load_encoding, rank_file, token_total
from tests.llm.rows import odd_documents, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_edits_give_the_counts_of_the_whole_text():
    encoding, pick = load_encoding(rank_file()), random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "\t", "'s", "'", "1", "é", "!", " the", "word", "\n\n", " " * 300, "x" * 600, "漢"]
    for _ in range(60):
        text = "".join(pick.choices(parts, k=pick.choice([0, 1, 5, 60, 900])))
        tree = CountTree.of(encoding, text)
        for _ in range(12):
            tree = CountTree.load(encoding, tree.dump())
            inserted = "".join(pick.choices(parts, k=pick.choice([0, 1, 2, 30])))
            text, _ = tree.edit(text, pick.randint(0, len(text) + 3), pick.choice([0, 1, 3, 50, 2000]), inserted)
            assert tree.tokens == len(encoding.encode_ordinary(text))


def test_only_the_surroundings_are_encoded():
    tree = CountTree.of(load_encoding(rank_file()), text := words(1, 50_000))
    assert tree.edit(text, 100_000, 3, "new words")[1] < 1000


def test_odd_rows(spark):
    rows = odd_documents(spark).withColumn("tree", count_tree(F.col("text"), rank_file()))
    edits = F.when(F.col("doc_id") != 4, F.expr("array(named_struct('start', 2, 'removed', 1, 'inserted', 'no'))"))
    found = rows.select("doc_id", "text", token_total(F.col("tree")).alias("before"),
                        edit_texts(F.col("text"), F.col("tree"), edits, rank_file()).alias("after")).collect()
    encoding = load_encoding(rank_file())
    for row in found:
        text = row["text"] or ""
        assert row["before"] == len(encoding.encode_ordinary(text))
        changed = text if row["doc_id"] in (4, None) else text[:2] + "no" + text[3:]
        assert (row["after"]["text"], row["after"]["tokens"]) == (changed, len(encoding.encode_ordinary(changed)))
    assert rows.limit(0).count() == 0
