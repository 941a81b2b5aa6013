"""Removal of long byte strings that occurred before, by longest previous factors.

The longest previous factor of a position is the longest string that starts there and also starts earlier.
A byte goes if some string of ``length`` bytes over it starts at a position whose factor is that long.  The
first copy of everything stays.

Positions are brought together by anchors.  An anchor is the smallest hash of a few bytes within a string, so
equal strings have equal anchors.  Strings in a row with the same anchor make one span.

1. Of equal spans, the first stays a candidate and the others are earlier copies' repeats as a whole.
2. The candidates that share an anchor differ somewhere.  Their suffixes are sorted, as far as ``length`` bytes
   tell them apart.  The nearest smaller positions before and after a suffix in this order give its longest
   previous factor.  An anchor with very many candidates is not sorted in one task: its strings are grouped by hash.
3. The repeated ranges go back to their documents, which are cut.

Edge cases: null and empty texts have nothing to remove, nor has any text shorter than ``length``.  Without
unique ids, rows are numbered in the order of id and text first, null ids in front.  Overlapping copies within
one document count as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import checkpointed

ANCHOR_BYTES = 32
SPAN_STRINGS = 256  # strings in a span; longer ones are cut anywhere
PIECE_STRINGS = 1 << 21  # strings of a long text that are looked at together
SORTED_BYTES = 1 << 23  # of candidate spans that are sorted together
LARGE_ANCHOR = 20_000  # candidates of one anchor that are still sorted together
MIX, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
RESULT = "row long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, a power of two, by doubling."""
    hashes = data * MIX
    hashes ^= hashes >> np.uint64(31)
    width = 1
    while width < size:
        hashes = hashes[:-width] * STEP + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes


def over_windows(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def spans(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: the anchor, the first and last string, and if the anchor recurs in it."""
    hashes = gram_hashes(np.frombuffer(data, np.uint8).astype(np.uint64), ANCHOR_BYTES)
    reach = length - ANCHOR_BYTES + 1
    anchors = over_windows(np.minimum, hashes, reach)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.append(first[1:], len(anchors)) - 1
    if (last - first).max() >= SPAN_STRINGS:
        first = np.unique(np.concatenate([first, *(np.arange(a, b + 1, SPAN_STRINGS)
                                                   for a, b in zip(first, last, strict=True) if b - a >= SPAN_STRINGS)]))
        last = np.append(first[1:], len(anchors)) - 1
    anchor = anchors[first]
    # An anchor that stands twice in a span may join two equal strings in it.  Nothing smaller is between.
    edge = np.zeros(reach - 1, np.uint64)
    chosen = hashes[over_windows(np.maximum, np.concatenate((edge, anchors, edge)), reach) == hashes]
    twice = chosen[1:][chosen[1:] == chosen[:-1]]
    recurs = np.isin(anchor, twice) if len(twice) else np.zeros(len(anchor), bool)
    return anchor, first, last, recurs


def _find_spans(length: int):
    names = ["anchor", "span", "row", "first", "last", "recurs"]

    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for row, text in zip(*batch.columns, strict=True):
            data = (text.as_py() or "").encode()
            for start in range(0, len(data) - length + 1, PIECE_STRINGS):
                anchor, first, last, recurs = spans(data[start:start + PIECE_STRINGS + length - 1], length)
                first, last = first + start, last + start
                digest, ends = xxhash.xxh3_64_intdigest, (last + length).tolist()
                span = np.array([digest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True)], np.uint64)
                yield (anchor.view(np.int64), span.view(np.int64), np.full(len(anchor), row.as_py()),
                       first.astype(np.int32), last.astype(np.int32), recurs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, held = [], 0
            for piece in found(batch):
                waiting.append(piece)
                held += len(piece[0])
                if held > 200_000:
                    yield joined(waiting)
                    waiting, held = [], 0
            if waiting:
                yield joined(waiting)

    def joined(pieces: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*pieces, strict=True)], names)

    return run


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Batches of sorted rows, cut only between groups of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            key = [whole.column(name).to_numpy(zero_copy_only=False) for name in keys]
            ends = np.flatnonzero(np.any([x[1:] != x[:-1] for x in key], axis=0))
            cut = int(ends[-1]) + 1 if len(ends) else 0
            if cut:
                yield whole.slice(0, cut)
            held = [whole.slice(cut)]
    if held:
        yield held[0]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans sorted by anchor, span and place: repeats of a whole span, and candidates (with an anchor) to sort."""
    before: tuple | None = None  # the last row: its anchor and span
    waiting: list | None = None  # the first candidate of an anchor, until another one turns up
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, span, row, first, last, recurs = (x.to_numpy(zero_copy_only=False) for x in batch.columns)
        new_anchor = np.concatenate(([before is None or anchor[0] != before[0]], anchor[1:] != anchor[:-1]))
        new_span = new_anchor | np.concatenate(([before is None or span[0] != before[1]], span[1:] != span[:-1]))
        before = (anchor[-1], span[-1])
        columns = [row, first, last, anchor, recurs]
        candidates = [x[new_span] for x in columns]
        if waiting is not None:
            candidates = [np.concatenate(([a], b)) for a, b in zip(waiting, candidates, strict=True)]
        key = candidates[3]
        same = key[1:] == key[:-1]
        keep = np.concatenate((same, [False])) | np.concatenate(([False], same)) | candidates[4].astype(bool)
        # The last one may be joined by the next batch.  If it is kept already, it must not be sent twice.
        waiting = [x[-1] for x in candidates] if len(key) else waiting
        if len(key):
            if keep[-1]:
                waiting[4] = True
            keep[-1] = False
        repeats = [x[~new_span] for x in columns[:3]]
        repeats.append(np.zeros(len(repeats[0]), np.int64))
        whole = [np.concatenate((a, b[keep])) for a, b in zip(repeats, candidates, strict=False)]
        whole[3] = pa.array(whole[3], mask=np.arange(len(whole[3])) < len(repeats[3]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in whole], ["row", "first", "last", "anchor"])
    if waiting is not None and waiting[4]:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in waiting[:4]], ["row", "first", "last", "anchor"])


def _candidate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each candidate span of a document."""
    for batch in batches:
        found = []
        for row, text, candidates in zip(*batch.columns, strict=True):
            data = text.as_py().encode()
            found += [(x["anchor"], row.as_py(), x["first"], data[x["first"]:x["stop"]]) for x in candidates.as_py()]
            if len(found) > 50_000:
                yield _columns(found)
                found = []
        if found:
            yield _columns(found)


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["anchor", "row", "first", "data"])


def longest_previous_factors(strings: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many of its first bytes each suffix shares with a suffix from a smaller place.

    ``strings`` has the first bytes of each suffix as a row.  In the order of suffixes, the longest such factor is
    shared with the nearest smaller place before or after.
    """
    width = strings.shape[1]
    padded = np.zeros((len(strings), -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    order = np.lexsort((places, *padded.view(">u8").T[::-1]))
    differ = strings[order[1:]] != strings[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    place = places[order]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(_shared_with_previous_smaller(place, common),
                                _shared_with_previous_smaller(place[::-1], common[::-1])[::-1])
    return factors


def _shared_with_previous_smaller(place: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix in order, the prefix shared with the nearest one before it from a smaller place.

    ``common`` has the prefixes that neighbours share.  All suffixes jump at once: over a larger place to where
    that one has come already.
    """
    nearest = np.arange(-1, len(place) - 1)
    shared = np.concatenate(([0], common))[:len(place)]
    larger = np.flatnonzero((nearest >= 0) & (place[nearest] > place))
    while len(larger):
        over = nearest[larger]
        shared[larger] = np.minimum(shared[larger], shared[over])
        nearest[larger] = nearest[over]
        larger = larger[(nearest[larger] >= 0) & (place[nearest[larger]] > place[larger])]
    shared[nearest < 0] = 0
    return shared


def _compare(length: int):
    def ranges(rows: np.ndarray, firsts: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(x) for x in texts])
        ends = np.cumsum(sizes)
        count = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = (ends - sizes)[owner] + within
        # A string whose hash is unique here has no copy; only the others need sorting.
        half = gram_hashes(data.astype(np.uint64), 64)
        hashes = half[at] * STEP + half[at + length - 64]
        _, index, times = np.unique(hashes, return_inverse=True, return_counts=True)
        several = np.flatnonzero(times[index] > 1)
        place = np.lexsort((firsts[owner[several]] + within[several], rows[owner[several]]))
        places = np.empty(len(place), np.int64)
        places[place] = np.arange(len(place))
        strings = np.lib.stride_tricks.sliding_window_view(data, length)
        repeated = np.zeros(len(owner), bool)
        repeated[several] = longest_previous_factors(strings[at[several]], places) >= length
        edge = np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8))
        cuts = np.flatnonzero(repeated[1:] & repeated[:-1] & (owner[1:] != owner[:-1])) + 1
        begins = np.union1d(np.flatnonzero(edge == 1), cuts)
        stops = np.union1d(np.flatnonzero(edge == -1), cuts) - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[owner[begins]]), pa.array((firsts[owner[begins]] + within[begins]).astype(np.int32)),
             pa.array((firsts[owner[stops]] + within[stops]).astype(np.int32))], ["row", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches, "anchor"):
            anchor, rows, firsts = (batch.column(i).to_numpy() for i in range(3))
            sizes = np.cumsum(pc.binary_length(batch.column(3)).to_numpy())
            ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
            start = 0
            for i, end in enumerate(ends):
                if i == len(ends) - 1 or sizes[ends[i + 1] - 1] - (sizes[start - 1] if start else 0) > SORTED_BYTES:
                    yield ranges(rows[start:end], firsts[start:end], batch.column(3).slice(start, end - start).to_pylist())
                    start = end

    return run


def _strings_of(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A hash of each string of each candidate."""
        for batch in batches:
            for _, row, first, data in zip(*batch.columns, strict=True):
                text, start = data.as_py(), first.as_py()
                digests = [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(len(text) - length + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests), pa.array(np.full(len(digests), row.as_py())),
                     pa.array(np.arange(start, start + len(digests), dtype=np.int32))], ["string", "row", "first"])

    return run


def repeated_ranges(documents: DataFrame, length: int) -> DataFrame:
    """(row, first, last): the strings from ``first`` to ``last`` of a document occurred before."""
    found = documents.mapInArrow(_find_spans(length),
                                 "anchor long, span long, row long, first int, last int, recurs boolean")
    settled = checkpointed(found.repartition("anchor").sortWithinPartitions("anchor", "span", "row", "first")
                           .mapInArrow(_settle, "row long, first int, last int, anchor long"))
    candidates = settled.where("anchor is not null")
    texts = documents.join(candidates.groupBy("row").agg(F.collect_list(F.struct(
        "anchor", "first", (F.col("last") + length).alias("stop"))).alias("candidates")), "row")
    strings = texts.select("row", "text", "candidates").mapInArrow(
        _candidate_texts, "anchor long, row long, first int, data binary")
    large = checkpointed(candidates.groupBy("anchor").count().where(F.col("count") > LARGE_ANCHOR).select("anchor"))
    sorted_ranges = (strings.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(_compare(length), "row long, first int, last int"))
    result = settled.where("anchor is null").drop("anchor").union(sorted_ranges)
    if not large.isEmpty():
        each = strings.join(large, "anchor", "left_semi").mapInArrow(_strings_of(length),
                                                                     "string binary, row long, first int")
        earliest = each.groupBy("string").agg(F.min(F.struct("row", "first")).alias("earliest"), F.count("*").alias("n"))
        later = (each.join(earliest.where("n > 1"), "string")
                 .where(F.struct("row", "first") != F.col("earliest")).select("row", "first", F.col("first").alias("last")))
        result = result.union(later)
    return result


def cut(text: str | None, ranges: list[dict] | None, length: int) -> tuple[int, list[tuple[int, int]], bytes]:
    """A text's size in bytes, its maximal removed runs, and what is left."""
    data = (text or "").encode()
    runs: list[tuple[int, int]] = []
    for start, stop in sorted((x["first"], x["last"] + length) for x in ranges or ()):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    edges = [0, *(x for run in runs for x in run), len(data)]
    return len(data), runs, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Per row of (doc_id, text): how much of the text occurred before, and the SHA-256 of the rest."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = rows.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if counts[0] == counts[1]:
        rows = rows.withColumn("row", F.col("doc_id"))
    else:
        rows = checkpointed(rows.orderBy("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
    ranges = (repeated_ranges(rows.select("row", "text"), length).groupBy("row")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for doc_id, text, found in zip(*batch.columns, strict=True):
                size, runs, kept = cut(text.as_py(), found.as_py(), length)
                done.append((doc_id.as_py(), size, size - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                    zip(*done, strict=True), [pa.int64()] * 4 + [pa.string()], strict=True)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return rows.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        finish, RESULT.replace("row", "doc_id", 1))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occurred before."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
