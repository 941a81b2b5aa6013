"""WARC archives of web pages: a writer, and a reader that salvages damaged ones.

The writer gives each page a record.  Of pages with equal payloads, that with the smallest id is a response
and the others revisit it, without the payload.  Spark's text writer puts the records into files: its line
separator, two line ends, is what closes a record.

The reader takes plain archives and those whose records are gzip members.  It checks every record's length
and end, every member's checksum and every payload's digest.  After a failed check it searches for the next
version line or member that holds, goes on from there, and reports the bytes between as a gap.  An archive is
read in ranges, one after the other, so its size doesn't matter; a record must fit into ``LARGEST_RECORD``.

Edge cases: a null page is an empty payload, and a null address is left out.  A record with an id of null
has no page id and revisits nothing.  Repeated rows are records of their own; among equal payloads of equal
smallest ids, all of these are responses.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import scratch_path

LINE_END = "\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
EITHER = re.compile(VERSION.pattern + b"|" + MEMBER.pattern)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30  # the most that the pages of one written archive hold together, unless one page is larger
ORDINARY_PAGE = 1 << 18
RANGE_BYTES = 1 << 26  # read at once
LARGEST_RECORD = 1 << 28
HEADER_BYTES = 1 << 16
LONGEST_START = 10  # bytes that tell whether a record or member starts
WHOLE_FILE = 1 << 30  # archives up to this size are handed over by Spark
RECORD = ("archive string, start long, stop long, problem string, record_type string, record_id string, "
          "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a text in upper-case base 32: twenty bits become four digits at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def first_copies(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """(digest, first): the smallest id of each group of pages with equal payloads, stored."""
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    stored = scratch_path(spark, "page-copies")
    (pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= min_revisit_bytes))
     .select(F.col("page_id").cast("long"), base32_sha1(payload).alias("digest"))
     .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
     .where("copies > 1").drop("copies").write.parquet(stored))
    return spark.read.parquet(stored)


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """A record for each row of (page_id, url, html) as ``value``, without the line ends that close it, and its ``bytes``."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("html")), "bytes": F.octet_length("html")})
    firsts = first_copies(pages, min_revisit_bytes)
    if firsts.count() <= 1_000_000:
        firsts = F.broadcast(firsts)  # the pages themselves then stay where they are
    rows = rows.join(firsts, "digest", "left")
    again = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))

    def header(name: str, value: Column, where: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value, F.lit(LINE_END))
        return line if where is None else F.when(where, line).otherwise("")

    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "_")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}"),
                    header("Content-Length", F.col("bytes").cast("string")), F.lit(LINE_END))
    return rows.select("bytes", F.concat(
        F.lit(f"WARC/1.1{LINE_END}"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                          F.lit(">"))),
        header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),  # the pages have no time of their own
        header("WARC-Target-URI", F.coalesce(uri, F.lit("")), uri.isNotNull()),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")), again),
        header("WARC-Profile", F.lit(REVISIT_PROFILE), again),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit(LINE_END), http, F.when(again, "").otherwise(F.col("html"))).alias("value"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write plain archives into a new folder: ordinary pages together, larger ones by size, with fewer to a file."""
    records = page_records(pages, min_revisit_bytes)
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    low, high = -1, ORDINARY_PAGE
    while low < largest or low < 0:
        (records.where((F.col("bytes") > low) & (F.col("bytes") <= high)).select("value")
         .write.option("lineSep", LINE_END * 2).option("maxRecordsPerFile", max(1, FILE_BYTES // high))
         .text(f"{folder}/pages-to-{high}-bytes"))
        low, high = high, 4 * high


class Found(NamedTuple):
    """A record, or, with a problem, a gap of quarantined bytes."""

    start: int
    stop: int
    problem: str | None = None
    headers: dict[bytes, bytes] = {}
    payload: bytes = b""


CUT_OFF = "cut off"


def parse_record(data: bytes, start: int) -> tuple[int, list[Found]]:
    """Where the record that starts with a version line here stops, and the record, or what is wrong with it."""
    found = _record(data, start)
    return found.stop, [found]


def _record(data: bytes, start: int) -> Found:
    version = VERSION.match(data, start)
    if not version:
        return Found(start, start, "no version line")
    body = data.find(b"\r\n\r\n", version.end(), version.end() + HEADER_BYTES) + 4
    if body < 4:
        return Found(start, start, f"headers {CUT_OFF}" if len(data) < version.end() + HEADER_BYTES else "headers don't end")
    lines = (line.partition(b":") for line in data[version.end():body - 4].split(b"\r\n"))
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    if not headers.get(b"content-length", b"").isdigit():
        return Found(start, start, "no length")
    stop = body + int(headers[b"content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        return Found(start, start, f"record {CUT_OFF}" if stop + 4 > len(data) else "wrong length")
    block = data[body:stop]
    payload = block.partition(b"\r\n\r\n")[2] if headers.get(b"content-type", b"").startswith(b"application/http") \
        else block
    digest = headers.get(b"warc-payload-digest", b"")
    if digest.startswith(b"sha1:") and headers.get(b"warc-type") != b"revisit" \
            and base64.b32encode(hashlib.sha1(payload).digest()) != digest[5:]:
        return Found(start, start, "wrong payload digest")
    if headers.get(b"warc-type") == b"revisit":  # the full payload's length stands in the HTTP headers
        length = re.search(rb"(?i)content-length: *(\d+)", block)
        headers[b"full-length"] = length[1] if length else b""
    return Found(start, stop + 4, None, headers, payload)


def parse_member(data: bytes, start: int) -> tuple[int, list[Found]]:
    """Where the gzip member that starts here stops, and its records: none if it is empty.

    If something is wrong with it, it stops where it starts, and a problem takes the records' place.
    """
    unpacker, content, at = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof and at < len(data):  # in small pieces: what follows the member is copied each time
            content.append(unpacker.decompress(data[at:at + (1 << 16)]))
            at += 1 << 16
    except zlib.error as error:
        return start, [Found(start, start, f"damaged member: {str(error)[:80]}")]
    if not unpacker.eof:
        return start, [Found(start, start, f"member {CUT_OFF}")]
    return min(at, len(data)) - len(unpacker.unused_data), list(salvage(io.BytesIO(b"".join(content))))


def salvage(archive: BinaryIO, range_bytes: int = RANGE_BYTES) -> Iterator[Found]:
    """All records that can be read, and the gaps between them, in order.  Keeps one range in memory."""
    data, base, ended = b"", 0, False  # the range, where it starts in the archive, and whether it is the last
    at = gap = 0  # where to look next, and where the last record ended
    problem = None
    while not ended or at - base < len(data):
        here = at - base
        rest = len(data) - here
        parse = parse_member if MEMBER.match(data, here) else parse_record
        stop, found = parse(data, here) if rest >= LONGEST_START or ended else (here, [Found(here, here, CUT_OFF)])
        if stop == here and CUT_OFF in found[0].problem and not ended and rest < LARGEST_RECORD:
            piece = archive.read(max(range_bytes, rest))
            data, base, ended = data[here:] + piece, at, not piece
            continue
        if stop == here:  # a failed check
            problem = problem or found[0].problem
            ahead = EITHER.search(data, here + 1)
            # The next start may lie across the end of the range.
            at = base + (ahead.start() if ahead else len(data) if ended else max(here + 1, len(data) - LONGEST_START + 1))
            continue
        if at > gap:
            yield Found(gap, at, problem)
        yield from (record._replace(start=at, stop=base + stop) for record in found)
        at = gap = base + stop
        problem = None
    if at > gap:
        yield Found(gap, at, problem)


def _opened(path: str, content: pa.Buffer | None) -> BinaryIO:
    """A file that Spark handed over, or one too large for that, which the task reads itself."""
    if content is not None:
        return pa.BufferReader(content)
    system, name = FileSystem.from_uri(path)
    return system.open_input_stream(name)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder, and every gap: a row with a ``problem`` and no record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for found in salvage(_opened(path.as_py(), content.as_buffer())):
                    text = {name: value.decode("utf-8", "replace") for name, value in found.headers.items()}
                    length = int(text.get(b"full-length") or len(found.payload)) if text else None
                    rows.append((path.as_py(), found.start, found.stop, found.problem, text.get(b"warc-type"),
                                 text.get(b"warc-record-id"), text.get(b"warc-refers-to"),
                                 text.get(b"warc-target-uri"), text.get(b"warc-payload-digest"), length,
                                 found.payload if text else None))
                    size += len(found.payload)
                    if size > 1 << 24:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds,
                                                                                strict=True)], names)

    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, kinds = zip(*[(name, types[kind]) for name, kind in map(str.split, RECORD.split(", "))], strict=True)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    handed_over = files.where(F.col("length") <= WHOLE_FILE).select("path", "content").mapInArrow(run, RECORD)
    larger = files.where(F.col("length") > WHOLE_FILE).select("path", F.lit(None).cast("binary").alias("content"))
    return handed_over if larger.isEmpty() else handed_over.unionByName(larger.mapInArrow(run, RECORD))


def quarantined(records: DataFrame) -> DataFrame:
    """The byte ranges of each archive that the reader had to skip, and why."""
    return records.where("problem is not null").select("archive", "start", "stop", "problem")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into archives, read these back, and return what each page's record says."""
    archives = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    page = {name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
            for name in ("record_id", "refers_to")}
    return read_archives(spark, archives).where("problem is null").select(
        page["record_id"].alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page["refers_to"].alias("refers_to"))
