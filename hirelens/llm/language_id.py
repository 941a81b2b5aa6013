"""Language identification by compression.

Every language gets a zstandard dictionary of raw sample text.  A text's words, each once, are encoded with
each dictionary, and the language whose dictionary gives the smallest result wins.  Texts whose two smallest
results lie close together can be rejected.

Edge cases: a null text, an empty one and one without letters get ``und`` with score 0; accents and emoji are no
letters.  Texts of any length are read to their end, in blocks.  Equal sizes go to the language with more sample
texts.  With no labelled text at all, every text gets ``und``.
"""

from __future__ import annotations

import math

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLOCK_BYTES = 2048
# Blocks below this length are padded with zeros, which every dictionary encodes alike: zstandard
# stores a block uncompressed unless it saves some bytes, which would hide the differences.
PADDED_BYTES = 512
CODERS_AT_ONCE = 256  # dictionaries that a worker keeps prepared
PREDICTION = "lang string, score double, margin double"


def letters_only(text: Column) -> Column:
    """Lower-cased words of letters and their marks, separated by single spaces; empty without any letter."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(text.rlike(r"\p{L}"), words).otherwise("")


def distinct_words(letters: str) -> str:
    """The words of a text in order, each once, so that repeated lines don't drown the rest."""
    return " ".join(dict.fromkeys(letters.split()))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 256,
                       dictionary_bytes: int = 65536, total_bytes: int = 1 << 24) -> dict[str, bytes]:
    """Sample text per language, the language with the most texts first.

    The sample is bounded: of each language the ``texts_per_language`` different texts with the smallest hashes,
    and an equal share of ``dictionary_bytes`` from each.  All languages are learned; beyond 256 their
    dictionaries are smaller, so that all together stay within ``total_bytes``.
    """
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", F.xxhash64("text").alias("order"), "text"))
    texts: dict[str, list[str]] = {row["lang"]: [] for row in rows.groupBy("lang").count().orderBy(
        F.desc("count"), "lang").collect()}  # one row for each language
    size = min(dictionary_bytes, total_bytes // max(len(texts), 1))
    share = max(64, 4 * size // texts_per_language)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    picked = rows.select("lang", "order").distinct().withColumn("place", place).where(
        F.col("place") <= texts_per_language)
    # At most ``texts_per_language`` short rows for each language.
    sample = rows.join(F.broadcast(picked), ["lang", "order"]).select(
        "lang", "place", F.substring("text", 1, share).alias("text")).dropDuplicates(["lang", "place"])
    for row in sample.select("lang", "place", letters_only(F.col("text")).alias("text")).orderBy("place").collect():
        texts[row["lang"]].append(distinct_words(row["text"]))
    return {name: _dictionary(found, size) for name, found in texts.items() if any(found)}


def _dictionary(texts: list[str], size: int) -> bytes:
    """Whole words from every text, an equal share each as far as the texts reach."""
    share = max(64, size // len(texts))
    parts = [data if len(data) <= share else data[:share].rpartition(b" ")[0] or data[:share]
             for data in (text.encode() for text in texts)]
    return (b" " + b" ".join(parts) + b" ")[-size:]


class DictionaryCoder:
    """Encodes texts with every language's dictionary and compares the sizes."""

    def __init__(self, dictionaries: dict[str, bytes], level: int, at_once: int = CODERS_AT_ONCE):
        self.names, self.samples, self.level = list(dictionaries), list(dictionaries.values()), level
        self.groups = [range(at, min(at + at_once, len(self.names))) for at in range(0, len(self.names), at_once)]
        self.ready: tuple[range, list[zstandard.ZstdCompressor]] | None = None

    def _coders(self, group: range) -> list[zstandard.ZstdCompressor]:
        """The prepared dictionaries of one group of languages; only one group's are kept."""
        if self.ready is None or self.ready[0] != group:
            coders = []
            for number in group:
                content = zstandard.ZstdCompressionDict(self.samples[number], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(level=self.level)
                coders.append(zstandard.ZstdCompressor(dict_data=content, write_checksum=False,
                                                       write_content_size=False, write_dict_id=False))
            self.ready = group, coders
        return self.ready[1]

    def classify(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """For each text the language, a score from 0 to 1, and how much larger the second-smallest result is."""
        blocks = [_blocks(letters) if letters else [] for letters in texts]
        sizes: list[list[int]] = [[] for _ in texts]
        for group in self.groups:
            coders = self._coders(group)
            for found, parts in zip(sizes, blocks, strict=True):
                if parts:
                    found += [sum(len(coder.compress(part)) for part in parts) for coder in coders]
        return [self._choose(found) for found in sizes]

    def _choose(self, sizes: list[int]) -> tuple[str, float, float]:
        if not sizes:
            return UNDETERMINED, 0.0, 0.0
        best = min(range(len(sizes)), key=sizes.__getitem__)
        smallest = sizes[best]
        others = sizes[:best] + sizes[best + 1:]
        margin = (min(others) - smallest) / smallest if others else 1.0
        score = 1.0 / (1.0 + sum(math.exp(-20.0 * (size - smallest) / smallest) for size in others))
        return self.names[best], score, margin


def _blocks(letters: str) -> list[bytes]:
    data = f" {distinct_words(letters)} ".encode()
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    blocks[-1] = blocks[-1].ljust(PADDED_BYTES, b"\0")
    return blocks


def language_of(text: Column, dictionaries: dict[str, bytes], level: int = 5) -> Column:
    """A struct of ``lang``, ``score`` and ``margin`` for each text."""
    coder: list[DictionaryCoder] = []  # built once in each worker

    @F.pandas_udf(PREDICTION)
    def classify(letters: pd.Series) -> pd.DataFrame:
        if not coder:
            coder.append(DictionaryCoder(dictionaries, level))
        return pd.DataFrame(coder[0].classify(letters.tolist()), columns=["lang", "score", "margin"])

    return classify(letters_only(text))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the training sample, to measure accuracy on: one in four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, level: int = 5) -> DataFrame:
    """``documents`` with one more column ``prediction``, learned from the rows that aren't held out."""
    dictionaries = learn_dictionaries(documents.where(~held_out(F.col("doc_id"))))
    return documents.withColumn("prediction", language_of(F.col("text"), dictionaries, level))


def keep_identified(documents: DataFrame, min_margin: float = 0.001) -> DataFrame:
    """The rows with a clear language; without letters or with a narrow margin they are rejected."""
    row = F.struct(*[documents[name] for name in documents.columns]).alias("document")
    dictionaries = learn_dictionaries(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select(row, language_of(F.col("text"), dictionaries).alias("prediction"))
    clear = (F.col("prediction.lang") != UNDETERMINED) & (F.col("prediction.margin") >= min_margin)
    return found.where(clear).select("document.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return identify_languages(documents).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.col("prediction.lang").alias("lang_pred"), F.col("prediction.score").alias("score"),
        F.col("prediction.margin").alias("margin"))
