"""Benchmark passages in training documents, found by spaced seeds.

A document is contaminated if, in some stretch of a given length, most words agree with a benchmark item.
A seed is a hash of some words in such a stretch; a mask says which, so changes to the other words don't
matter.  There are enough masks that, wherever the allowed changes fall, one of them ignores them all.
Seeds of benchmark items and documents are joined, and around every hit the two texts are laid side by side.

A bitmap of fixed size, made from the benchmark's seeds, first drops the documents' seeds that can't match.
It only saves work: the join decides.

Edge cases: words are compared in lower case without outer punctuation.  In scripts that put no spaces between
words, each letter with its marks counts as a word.  Null and empty texts have no seeds.  An item shorter than
the stretch must agree over its whole length, so one of a single word is found wherever that word occurs; such
short findings are reported, but drop no document.  Findings name documents by id, but rows are dropped by text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.copies import text_digest
from hirelens.session import checkpointed

MASK_GROUPS = 4  # a mask ignores whole groups of words
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
BITMAP_BITS = 25  # 4 MB, whatever the benchmark's size
WORDS_AT_ONCE = 1 << 20

# Thai, Lao, Tibetan, Burmese, Khmer and Japanese letters, one by one, and the ranges of Chinese characters.
_CODES = [*range(0x0E00, 0x10A0), *range(0x1780, 0x1800), *range(0x3005, 0x3008), *range(0x3040, 0x3100)]
_LETTERS, _MARKS = ("".join(chr(x) for x in _CODES if unicodedata.category(chr(x))[0] == kind) for kind in "LM")
SPACELESS = re.compile(f"[{_LETTERS}\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff][{_MARKS}]*")
UNSPLIT = 2  # hashes of words are odd


class WordHashes(dict):
    """Hashes of words as they occur; 0 for those without letters and digits.  Forgets all when full."""

    def __missing__(self, word: str) -> int:
        letter = SPACELESS.search(word)
        if letter and letter[0] != word:
            return UNSPLIT
        if len(self) > 400_000:
            self.clear()
        core = word if letter or word.isalnum() else "".join(x if x.isalnum() else " " for x in word).strip()
        value = self[word] = xxhash.xxh64_intdigest(core) | 1 if core else 0
        return value

    def of(self, text: str | None) -> np.ndarray:
        lower = (text or "").lower()
        found = self._of_words(lower.split())
        if np.any(found == UNSPLIT):
            found = self._of_words(SPACELESS.sub(r" \g<0> ", lower).split())
        return found[found != 0]

    def _of_words(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def needed_agreement(length: int, min_agreement: float) -> int:
    """How many words of a stretch must agree."""
    return math.ceil(min_agreement * length - 1e-9)


def masks(length: int, min_agreement: float) -> list[str]:
    """Masks for a stretch: words that count (1) or are ignored (0).

    Words are dealt into more groups than may change.  Each choice of as many groups is ignored by one mask.
    """
    changes = length - needed_agreement(length, min_agreement)
    groups = min(length, max(MASK_GROUPS, changes + 1))
    return ["".join("0" if at % groups in ignored else "1" for at in range(length))
            for ignored in combinations(range(groups), changes)]


def seeds(words: np.ndarray, patterns: list[str]) -> Iterator[np.ndarray]:
    """For each mask, the seed of the window that starts at each word."""
    for mask in patterns:
        number = int("1" + mask, 2)
        count = max(0, len(words) - len(mask) + 1)
        seed = np.full(count, number, np.uint64)
        for at in (i for i, kept in enumerate(mask) if kept == "1"):
            seed = (seed ^ words[at:at + count]) * FACTOR
            seed ^= seed >> np.uint64(29)
        yield seed


def _slots(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the bitmap that a seed sets."""
    return seed & np.uint64((1 << BITMAP_BITS) - 1), seed >> np.uint64(64 - BITMAP_BITS)


def benchmark_seeds(benchmark: DataFrame, stretch: int, min_agreement: float) -> DataFrame:
    """(item_id, words, at, seed, slots) of every stretch of every item of (item_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for item, text in zip(*batch.columns, strict=True):
                words = hashes.of(text.as_py())
                for seed in seeds(words, masks(min(stretch, len(words)), min_agreement) if len(words) else []):
                    slots = np.stack(_slots(seed), axis=1).astype(np.int64).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(seed), pa.int64()),
                         pa.array([len(words)] * len(seed), pa.int32()), pa.array(np.arange(len(seed)), pa.int32()),
                         pa.array(seed.view(np.int64)), pa.array(slots, pa.list_(pa.int64()))],
                        ["item_id", "words", "at", "seed", "slots"])

    return benchmark.mapInArrow(compute, "item_id long, words int, at int, seed long, slots array<long>")


def _bitmap(found: DataFrame) -> np.ndarray:
    """One bit for each slot.  At most 2**(BITMAP_BITS - 6) rows come to the driver."""
    slot = found.select(F.explode("slots").alias("slot"))
    words = slot.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for row in words.toLocalIterator():
        bitmap[row["word"]] = row["bits"]
    return bitmap.view(np.uint8)


def _passages(documents: DataFrame, bitmap: np.ndarray, patterns: list[str], reach: int) -> DataFrame:
    """The parts of (name, text) around seeds that pass the bitmap: hashed words, and the seeds with their places."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def passages(names: list, texts: list[np.ndarray]) -> Iterator[tuple]:
        bits = shared.value
        words = np.concatenate(texts)
        ends = np.cumsum([len(x) for x in texts])
        hits = []
        for mask, seed in zip(patterns, seeds(words, patterns), strict=True):
            first, second = _slots(seed)
            at = np.flatnonzero(bits[first >> np.uint64(3)] >> (first & np.uint64(7)).astype(np.uint8) & 1)
            second = second[at]
            at = at[(bits[second >> np.uint64(3)] >> (second & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
            owner = np.searchsorted(ends, at, "right")
            within = at + len(mask) <= ends[owner]
            hits.append(np.stack([at, owner, seed[at].view(np.int64)])[:, within])
        at, owner, seed = (x := np.concatenate(hits, axis=1))[:, np.lexsort((x[0], x[1]))]
        apart = np.flatnonzero((np.diff(at) > 2 * reach) | (np.diff(owner) != 0)) + 1
        for group in np.split(np.arange(len(at)), apart) if len(at) else []:
            number = owner[group[0]]
            start = max(at[group[0]] - reach, ends[number] - len(texts[number]))
            stop = min(at[group[-1]] + 2 * reach, ends[number])
            yield (names[number], words[start:stop].view(np.int64),
                   [{"at": int(a - start), "seed": int(s)} for a, s in zip(at[group], seed[group], strict=True)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            names, texts, size = [], [], 0
            for number, (name, text) in enumerate(zip(*batch.columns, strict=True), 1):
                names.append(name.as_py())
                texts.append(hashes.of(text.as_py()))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or number == batch.num_rows:
                    if found := list(passages(names, texts)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                            ["name", "words", "hits"])
                    names, texts, size = [], [], 0

    kinds = (pa.string(), pa.list_(pa.int64()), pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())])))
    return documents.mapInArrow(search, "name string, words array<long>, hits array<struct<at: int, seed: long>>")


def agreement(document: np.ndarray, item: np.ndarray, shift: int, stretch: int) -> tuple[int, int, int]:
    """Lay an item over a document from word ``shift`` on.

    Returns the most agreeing words in any stretch, the stretch's length, and all agreeing words.
    """
    first, last = max(0, -shift), min(len(item), len(document) - shift)
    same = item[first:last] == document[first + shift:last + shift]
    length = min(stretch, len(item))
    sums = np.concatenate(([0], np.cumsum(same)))
    best = int(np.max(sums[length:] - sums[:-length])) if len(same) >= length else 0
    return best, length, int(sums[-1])


def _findings(documents: DataFrame, benchmark: DataFrame, stretch: int, min_agreement: float) -> DataFrame:
    """(name, item_id, agreeing_words, item_words) for each name in (name, text) whose text has part of an item."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    found = checkpointed(benchmark_seeds(items, stretch, min_agreement))
    longest = found.agg(F.max("words")).first()[0] or 0
    lengths = [row[0] for row in found.select(F.least("words", F.lit(stretch))).distinct().collect()] or [stretch]
    patterns = [mask for length in sorted(lengths) for mask in masks(length, min_agreement)]
    passages = checkpointed(
        _passages(documents, _bitmap(found), patterns, longest)
        .withColumn("passage", F.monotonically_increasing_id()))
    hits = (passages.select("passage", F.explode("hits").alias("hit")).select("passage", "hit.*")
            .join(found.select("item_id", F.col("at").alias("item_at"), "seed"), "seed")
            .select("passage", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    sides = hits.join(passages.select("passage", "name", "words"), "passage").join(items, "item_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            kept = []
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                item = hashes.of(row["text"])
                best, length, total = agreement(np.array(row["words"], np.int64).view(np.uint64), item, row["shift"],
                                                stretch)
                if best >= needed_agreement(length, min_agreement):
                    kept.append((row["name"], row["item_id"], total, len(item)))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in kept], kind)
                                              for i, kind in enumerate([pa.string()] + [pa.int64()] * 3)],
                                             ["name", "item_id", "agreeing_words", "item_words"])

    return (sides.select("name", "item_id", "words", "text", "shift")
            .mapInArrow(compare, "name string, item_id long, agreeing_words long, item_words long")
            .groupBy("name", "item_id", "item_words").agg(F.max("agreeing_words").alias("agreeing_words"))
            .select("name", "item_id", "agreeing_words", "item_words"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, stretch: int = 12,
                           min_agreement: float = 0.8) -> DataFrame:
    """(doc_id, item_id, agreeing_words, item_words) for each document of (doc_id, text) with part of an item."""
    named = documents.select(F.col("doc_id").cast("long").cast("string").alias("name"), "text")
    return _findings(named, benchmark, stretch, min_agreement).select(
        F.col("name").cast("long").alias("doc_id"), "item_id", "agreeing_words", "item_words")


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, stretch: int = 12,
                               min_agreement: float = 0.8, min_words: int = 8) -> DataFrame:
    """``documents`` without those that share at least ``min_words`` words with an item.

    They are named by their texts, as ids can repeat or be null.
    """
    named = documents.select(text_digest(F.col("text")).alias("name"), "text")
    found = _findings(named, benchmark, stretch, min_agreement).where(
        F.col("agreeing_words") >= min_words).select("name").distinct()
    return documents.join(found, text_digest(documents["text"]) == found["name"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds part of a benchmark item, with that item."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                                  spark.read.parquet(f"{folder}/benchmark.parquet"))
