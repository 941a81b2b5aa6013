from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirelens.llm import language_id
from hirelens.llm.language_id import language_of
from tests.conftest import data_dir
from tests.llm.rows import documents, odd_documents, words


def test_held_out_accuracy(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    found = language_id.document_languages(spark, folder).where("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 or score > 1 or score is null").isEmpty()


def test_odd_rows_and_columns(spark):
    labelled = odd_documents(spark).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").when(
        F.col("doc_id") < 9, "bb"))
    found = {r["doc_id"]: r["prediction"] for r in language_id.identify_languages(labelled).collect()}
    assert {i for i, p in found.items() if p["lang"] == "und"} == {1, 2, 3, 10}
    assert all(p["score"] == 0 for p in found.values() if p["lang"] == "und")
    kept = language_id.keep_identified(labelled)
    assert kept.columns == labelled.columns
    assert not {1, 2, 3, 10} & {r["doc_id"] for r in kept.collect()}
    assert language_id.identify_languages(labelled.limit(0)).count() == 0


def test_without_labels_nothing_is_determined(spark):
    found = language_id.identify_languages(odd_documents(spark))
    assert {r["prediction"]["lang"] for r in found.collect()} == {"und"}


def test_accents_and_emoji_are_no_letters(spark):
    texts = {1: "plain words of a language", 2: "\u2764\ufe0f", 3: "1\ufe0f\u20e3 2\ufe0f\u20e3", 4: "\u0301", 5: "\u0915\u0940"}
    labelled = documents(spark, texts).withColumn("lang", F.lit("en"))
    found = {r["doc_id"]: r["prediction"]["lang"] for r in language_id.identify_languages(labelled).collect()}
    assert found == {1: "en", 2: "und", 3: "und", 4: "und", 5: "en"}


def test_every_language_is_learned(spark):
    """Made-up languages, more than a worker keeps prepared at once."""
    names = [f"l{i:03}" for i in range(300)]
    rows = [(10 * i + n, " ".join(words(i, 30).split()[n:n + 25]), name, None)
            for i, name in enumerate(names) for n in range(3)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, prediction string")
    dictionaries = language_id.learn_dictionaries(labelled)
    assert set(dictionaries) == set(names)
    found = labelled.select("lang", language_of(F.col("text"), dictionaries)["lang"].alias("found"))
    assert found.where("lang != found").isEmpty()
    assert language_id.keep_identified(labelled).columns == labelled.columns


def test_copies_fill_one_place_of_the_sample(spark):
    texts = [(i, "the same text again and again") for i in range(500)] + [(900, "another sentence")]
    labelled = documents(spark, texts).withColumn("lang", F.lit("en"))
    learned = language_id.learn_dictionaries(labelled, texts_per_language=2)["en"]
    assert b"another sentence" in learned and learned.count(b"same") == 1
