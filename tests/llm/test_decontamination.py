from __future__ import annotations

import random
from itertools import combinations

import pytest

from hirelens.llm.decontamination import contaminated_documents, masks, without_benchmark_passages
from tests.llm.rows import documents, odd_documents, words


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_passages_with_substitutions(spark):
    items = [words(i, 15 + i) for i in range(12)]
    pick, texts, expected = random.Random(3), {}, set()
    for i in range(60):
        item = i % 12
        passage = items[item].split()
        for at in pick.sample(range(len(passage)), i // 12 % 3):  # up to two substitutions
            passage[at] = "changed"
        text = f"{words(100 + i, 40)} {' '.join(passage).title()}, {words(200 + i, 40)}"
        texts[i] = text if i % 4 else words(300 + i, 100)
        if i % 4:
            expected.add((i, item))
    found = contaminated_documents(documents(spark, texts), benchmark(spark, items)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert all(0.8 <= r["agreeing_words"] / r["item_words"] <= 1 for r in found)


def test_a_passage_across_two_documents_is_none(spark):
    item = words(1, 30)
    halves = documents(spark, {1: words(2, 50) + " " + item[:len(item) // 8], 2: item[len(item) // 8 * 7:]})
    assert contaminated_documents(halves, benchmark(spark, [item])).isEmpty()


def test_odd_rows_and_columns(spark):
    rows = odd_documents(spark)
    items = benchmark(spark, [None, "", "too short", words(1, 80), words(9, 20), words(1, 80)])
    assert {(r["doc_id"], r["item_id"]) for r in contaminated_documents(rows, items).collect()} == {
        (5, 3), (6, 3), (5, 5), (6, 5)}
    kept = without_benchmark_passages(rows, items)
    assert kept.columns == rows.columns and kept.count() == rows.count() - 3
    assert without_benchmark_passages(rows, items.limit(0)).count() == rows.count()
    assert without_benchmark_passages(rows.limit(0), items).count() == 0


def test_leaks_are_dropped_by_text(spark):
    item = words(1, 20)
    rows = documents(spark, [(None, "so: " + item), (None, "clean"), (3, item), (3, "clean too")])
    kept = without_benchmark_passages(rows, benchmark(spark, [item])).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(None, "clean"), (3, "clean too")}


@pytest.mark.parametrize("length", range(1, 13))
def test_some_mask_ignores_all_allowed_changes(length):
    for changed in combinations(range(length), length // 5):
        assert any(all(mask[at] == "0" for at in changed) for mask in masks(length, 0.8))
    assert all("1" in mask and len(mask) == length for mask in masks(length, 0.8))


def test_short_items_and_scripts_without_spaces(spark):
    items = [words(i, i) for i in range(1, 12)] + ["水は百度で沸騰しますか", "น้ำเดือดที่กี่องศา"]
    texts, expected = {}, set()
    for number, item in enumerate(items[:11]):
        parts = item.split()
        for at in range(len(parts)):  # one changed word, or the whole item
            changed = parts[:at] + ["changed"] + parts[at + 1:] if len(parts) > 4 else parts
            texts[100 * number + at] = f"{words(500 + number, 20)} {' '.join(changed)} {words(600 + at, 20)}"
            expected.add((100 * number + at, number))
    texts |= {2000: "問題：水は百度で沸騰しますか。はい", 2001: "ถามว่าน้ำเดือดที่กี่องศาครับ", 2002: "水です"}
    found = contaminated_documents(documents(spark, texts), benchmark(spark, items)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected | {(2000, 11), (2001, 12)}


def test_short_items_drop_no_document(spark):
    text = words(3, 40)
    rows = documents(spark, {1: text, 2: "the", 3: words(4, 30), 4: None})
    short = spark.createDataFrame([(1, "the"), (2, text.split()[5]), (3, " ".join(text.split()[:7]))],
                                  "item_id long, text string")
    assert without_benchmark_passages(rows, short).count() == 4
    longer = spark.createDataFrame([(1, " ".join(text.split()[:8]))], "item_id long, text string")
    assert {r["doc_id"] for r in without_benchmark_passages(rows, longer).collect()} == {2, 3, 4}
