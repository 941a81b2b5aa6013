"""Made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, prefix string, shard string, row long"


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeghilmnorstu", k=pick.randint(2, 8))) for _ in range(count))


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) among columns whose names the operators also use inside."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, None, None, "a", "b", 1) for i, t in rows], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and empty texts, white space, repeated rows, ties, and one very long text."""
    long_text = words(5, 40_000)
    return documents(spark, [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, words(1, 80)), (6, words(1, 80)),
                             (6, words(1, 80)), (7, long_text), (8, long_text + " end"), (None, words(2, 30)),
                             (9, "é漢字 <|endoftext|> 'S \x00 x"), (10, "!!! 123")])
