"""Which words set a source apart from the others of its language, and how far sources differ.

Words are counted by sorting pointers to their starts, not by cutting the texts up.  Each task looks at the
bytes of an Arrow batch, marks where words start, and sorts the pointers by eight bytes at a time; only
pointers that are still equal are sorted again by the next eight.  Equal neighbours are then one word, and
their number and documents give its counts for each source.  Spark adds the counts of all tasks.

A word is a run of letters A to Z, in lower case, and of characters beyond ASCII.  Each language keeps the
words in at least 30 of its documents.  All shares are whole billionths, computed without rounding errors.

Edge cases: null text, language and source count as empty.  Repeated rows are documents of their own.  Ties
rank by the bytes of the name or word.  A source without kept words still differs from others by zero or more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.session import scratch_path

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
SLICE_BYTES = 1 << 23  # of text whose words one task sorts at once
SOURCES_AT_ONCE = 256  # compared with all others by one task
# Each byte as it counts in a word; zero for those between words.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
RUNS = pa.schema([("group", pa.int64()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])
COUNTS = "lang string, source string, term string, count long, docs long"


def word_pointers(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and stop in folded bytes; none crosses an offset, where a document starts."""
    inside = text != 0
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(text))]
    starts[borders] = inside[borders]
    stops[borders - 1] = inside[borders - 1]
    return np.flatnonzero(starts).astype(np.int32), np.flatnonzero(stops).astype(np.int32) + 1


def equal_words(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A number for each pointer, the same for equal words, by a multikey sort of eight bytes at a time."""
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))  # eight bytes from each position on
    numbers = np.zeros(len(starts), np.int32)
    alive, depth, used = np.arange(len(starts), dtype=np.int32), 0, 0
    while len(alive):
        at = starts[alive] + depth
        spare = 8 * np.clip(8 - (stops[alive] - at), 0, 7).astype(np.uint8)  # bits beyond the word's end
        keys = eight[at].astype(np.uint64) >> spare << spare
        slices = numbers[alive]
        order = np.lexsort((keys, slices)) if depth else np.argsort(keys)
        keys, slices, alive = keys[order], slices[order], alive[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (slices[1:] != slices[:-1]))
        numbers[alive] = used + np.cumsum(new)
        used += int(new.sum())
        depth += 8
        alive = alive[stops[alive] - starts[alive] > depth]
    return numbers


def count_words(text: bytes | pa.Buffer, offsets: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """(group, term, count, docs) for documents that start at ``offsets`` and belong to ``groups``."""
    folded = FOLDED[np.frombuffer(text, np.uint8)]
    starts, stops = word_pointers(folded, offsets)
    if not len(starts):
        return pa.RecordBatch.from_pylist([], RUNS)
    numbers = equal_words(folded, starts, stops)
    pointer = np.empty(int(numbers.max()) + 1, np.int32)
    pointer[numbers] = np.arange(len(starts), dtype=np.int32)  # any one of the equal words
    by_group = np.argsort(groups, kind="stable")
    place = np.empty(len(groups), np.int64)
    place[by_group] = np.arange(len(groups))
    runs = numbers * np.int64(len(groups)) + place[np.searchsorted(offsets, starts, "right") - 1]
    del numbers
    runs.sort()  # by word, then group, then document
    number, document = np.divmod(runs, len(groups))
    group = groups[by_group[document]]
    firsts = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (group[1:] != group[:-1])))
    docs = np.add.reduceat(np.append(True, runs[1:] != runs[:-1]).astype(np.int64), firsts)
    word = pointer[number[firsts]]
    return pa.RecordBatch.from_arrays(
        [pa.array(group[firsts]), _texts(folded, starts[word], stops[word]),
         pa.array(np.diff(np.append(firsts, len(runs)))), pa.array(docs)], schema=RUNS)


def _texts(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The strings between some pointers."""
    ends = np.append(0, np.cumsum(stops - starts, dtype=np.int64))
    data = text[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], stops - starts)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())


def _slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents of at most so many bytes together; longer documents are on their own."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    start = total = 0
    for at, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield start, at
            start, total = at, 0
        total += size
    yield start, len(sizes)


def _long_document(text: bytes, most: int) -> pa.RecordBatch:
    """The words of one document, counted in pieces that end between words."""
    totals: Counter[str] = Counter()
    start = 0
    while start < len(text):
        stop = min(start + most, len(text))
        while stop < len(text) and FOLDED[text[stop]]:
            stop += 1
        piece = count_words(text[start:stop], np.zeros(1, np.int64), np.zeros(1, np.int64))
        for word, count in zip(piece["term"].to_pylist(), piece["count"].to_pylist(), strict=True):
            totals[word] += count
        start = stop
    return pa.RecordBatch.from_pylist(
        [{"group": 0, "term": word, "count": count, "docs": 1} for word, count in totals.items()], RUNS)


def term_counts(documents: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(lang, source, term, count, docs) over all rows of (lang, source, text).

    A task sorts the words of at most ``slice_bytes`` of text at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            names = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"]).to_pylist()
            keys = [(name["lang"], name["source"]) for name in names]
            for start, stop in _slices(batch.column(2), slice_bytes):
                texts = batch.column(2).slice(start, stop - start).cast(pa.large_binary())
                distinct = list(dict.fromkeys(keys[start:stop]))
                number = {key: n for n, key in enumerate(distinct)}
                _, offsets, data = texts.buffers()
                offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
                content = data[offsets[0]:offsets[-1]] if data else b""
                if len(texts) == 1 and len(content) > slice_bytes:
                    found = _long_document(bytes(content), slice_bytes)
                else:
                    found = count_words(content, offsets[:-1] - offsets[0],
                                        np.array([number[key] for key in keys[start:stop]]))
                lang, source = (pa.array(x, pa.string()).take(found["group"]) for x in zip(*distinct, strict=True))
                yield pa.RecordBatch.from_arrays([lang, source, *found.columns[1:]],
                                                 ["lang", "source", "term", "count", "docs"])

    empty = F.lit("")
    texts = documents.select(*[F.coalesce(documents[name], empty).alias(name) for name in ("lang", "source", "text")])
    return texts.mapInArrow(run, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))


SHARE = f"1 + cast({UNIT} as decimal(38, 0)) * ({{count}} + {SMOOTHING}) div ({{size}} + {SMOOTHING} * terms)"


def share(count: str, size: str) -> Column:
    """A word's smoothed share of a group of ``size`` words in billionths, plus one."""
    return F.expr(SHARE.format(count=count, size=size))


def _small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Broadcast a stored table of short rows if it has few; else let Spark choose the join."""
    return F.broadcast(rows) if rows.count() <= most else rows


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def distances(shares: DataFrame) -> DataFrame:
    """(lang, number, other, value): how far apart two sources' shares lie in all words together.

    ``shares`` has a row per word: lang, ``found`` with (number, share) of each source that has the word, and
    ``missing`` with the share of a missing word for every source of the language, by number.
    """

    def emit(totals: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
        rows = [(np.full(total.size, number), total) for number, total in enumerate(totals.values())]
        which, values = (np.concatenate(x) for x in zip(*[(n, t.ravel()) for n, t in rows], strict=True))
        keys = list(totals)
        first = np.concatenate([np.repeat(np.arange(len(t)) + key[1], t.shape[1]) for key, t in totals.items()])
        other = np.concatenate([np.tile(np.arange(t.shape[1]), len(t)) for t in totals.values()])
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[n][0] for n in which.tolist()]), pa.array(first), pa.array(other), pa.array(values)],
            ["lang", "number", "other", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            columns = {name: batch.column(name) for name in ("lang", "block", "found", "missing")}
            keys = list(zip(columns["lang"].to_pylist(), columns["block"].to_pylist(), strict=True))
            for key in dict.fromkeys(keys):
                rows = pa.array([n for n, other in enumerate(keys) if other == key])
                missing = columns["missing"].take(rows)
                table = missing.flatten().to_numpy().reshape(len(rows), -1).copy()
                found = columns["found"].take(rows)
                entries = found.flatten()
                word = np.repeat(np.arange(len(rows)), pc.list_value_length(found).to_numpy())
                table[word, entries.field("number").to_numpy()] = entries.field("share").to_numpy()
                firsts = range(key[1], min(key[1] + SOURCES_AT_ONCE, table.shape[1]))
                total = np.stack([np.abs(table - table[:, [n]]).sum(axis=0) for n in firsts])
                totals[key] = totals.get(key, 0) + total
            if sum(total.size for total in totals.values()) > 1 << 22:
                yield emit(totals)
                totals = {}
        if totals:
            yield emit(totals)

    blocks = F.explode(F.sequence(F.lit(0), F.size("missing") - 1, F.lit(SOURCES_AT_ONCE)))
    return (shares.select("lang", blocks.alias("block"), "found", "missing")
            .mapInArrow(run, "lang string, number long, other long, value long")
            .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language, by falling value.

    Part ``pair`` compares it with each other source of the language: the sum of the differences between their
    shares of all kept words.  Part ``term`` has the ``top`` words whose share exceeds that in the language most.
    """
    counts = term_counts(documents).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("total"),
        F.collect_list(F.struct("source", "count")).alias("sources"))
    kept = _stored(counts.where(F.col("docs") >= min_documents).drop("docs"), "audit-words")
    found = kept.select("lang", "term", "total", F.inline("sources"))
    texts = documents.select(*[F.coalesce(documents[name], F.lit("")).alias(name) for name in ("lang", "source")])
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = _stored(texts.distinct().join(found.groupBy("lang", "source").agg(F.sum("count").alias("size")),
                                           ["lang", "source"], "left").join(languages, "lang", "left")
                     .select("lang", "source", F.coalesce("size", F.lit(0)).alias("size"), "terms", "lang_size",
                             (F.row_number().over(by_name) - 1).alias("number")), "audit-groups")
    shares = found.join(_small(groups), ["lang", "source"]).select(
        "lang", "source", "number", "term", share("count", "size").alias("share"),
        share("total", "lang_size").alias("usual"))

    apart = F.col("share") - F.col("usual")
    terms = shares.where(apart > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           apart.alias("value"))
    missing = groups.where("terms > 0").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("number", share("0", "size").alias("share")))).alias("missing"))
    words = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("found"))
    between = distances(words.join(_small(missing), "lang").select(
        "lang", "found", F.col("missing.share").alias("missing")))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (groups.join(others, "lang").where("number != other").join(between, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS total FROM occurrences GROUP BY ALL HAVING count(DISTINCT row) >= 30
), languages AS (
    SELECT lang, count(*) AS v, sum(total) AS size FROM kept GROUP BY ALL
), groups AS (SELECT DISTINCT lang, source FROM texts), counts AS (
    SELECT g.lang, g.source, k.term, k.total, count(o.term) AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN occurrences o USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 5)::HUGEINT // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p,
           1 + 1000000000 * (total + 5)::HUGEINT // (size + 5 * v) AS q
    FROM counts JOIN languages USING (lang)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(p.p - o.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares o ON o.lang = b.lang AND o.source = b.source AND o.term = p.term GROUP BY ALL
), ranked AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 50
"""


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
