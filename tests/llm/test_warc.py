from __future__ import annotations

import gzip
import io
import random
import time

from pyspark.sql import functions as F

from hirelens.llm import warc


def record(number: int, payload: bytes) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


def summary(data: bytes) -> list:
    """Payloads and gaps, which are the same however little of the archive is read at once."""
    found, *others = ([(f.start, f.stop) if f.problem else f.payload for f in warc.salvage(io.BytesIO(data), size)]
                      for size in (1 << 20, 1, 7, 150))
    assert all(other == found for other in others)
    return found


def test_plain_archives_are_salvaged():
    first, second, third = (record(i, b"payload %d WARC/1.0\r\n" % i) for i in range(3))
    assert summary(first + second + third) == [b"payload %d WARC/1.0\r\n" % i for i in range(3)]
    # Made-up damage: a wrong length, lost bytes and noise.
    wrong = second.replace(b"Length: 20", b"Length: 99")
    assert summary(first + wrong + third)[::2] == [b"payload 0 WARC/1.0\r\n", b"payload 2 WARC/1.0\r\n"]
    assert summary(first + wrong + third)[1] == (len(first), len(first + wrong))
    assert summary(b"noise" + first + second[:-9]) == [(0, 5), b"payload 0 WARC/1.0\r\n",
                                                       (5 + len(first), 5 + len(first + second) - 9)]
    assert summary(b"") == []


def test_gzip_members_are_salvaged():
    members = [gzip.compress(record(i, b"page %d" % i * 50)) for i in range(4)]
    damaged = bytearray(members[1])
    damaged[len(damaged) // 2] ^= 255  # made-up damage
    data = members[0] + bytes(damaged) + members[2] + members[3][:-3]
    found = summary(data)
    assert [x for x in found if isinstance(x, bytes)] == [b"page 0" * 50, b"page 2" * 50]
    assert [x for x in found if isinstance(x, tuple)] == [
        (len(members[0]), len(members[0]) + len(damaged)), (len(data) - len(members[3]) + 3, len(data))]


def test_records_after_an_empty_member_are_read():
    first, second = (gzip.compress(record(i, b"page %d" % i)) for i in range(2))
    empty = gzip.compress(b"")
    assert summary(empty + first + empty + empty + second + empty) == [b"page 0", b"page 1"]
    assert summary(first + b"noise" + empty + second) == [b"page 0", (len(first), len(first) + 5), b"page 1"]


def test_pages_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\n", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>x</p>"),
             (5, "u", "<p>x</p>"), (0, "u", "<p>x</p>"), (None, "u", "<p>x</p>"), (6, "u", "y" * 3_000_000)]
    frame = spark.createDataFrame([(*p, 1, "b") for p in pages], "page_id long, url string, html string, first int, digest string")
    warc.write_archives(frame, str(tmp_path / "all"))
    records = warc.read_archives(spark, str(tmp_path / "all"))
    assert warc.quarantined(records).isEmpty()
    found = {r["record_id"]: r for r in records.collect()}
    name = "<urn:page:{}>".format
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        row = found[name("" if page_id is None else page_id)]
        revisits = {3: 2, 4: 0, 5: 0}.get(page_id)
        assert row["payload_bytes"] == len((html or "").encode())
        assert row["record_type"] == ("response" if revisits is None else "revisit")
        assert row["refers_to"] == (None if revisits is None else name(revisits))
        assert bytes(row["payload"]) == ((html or "").encode() if revisits is None else b"")


def test_small_payloads_need_not_be_revisited(spark):
    frame = spark.createDataFrame([(i, "u", "short") for i in range(3)], "page_id long, url string, html string")
    assert warc.page_records(frame, 6).where(F.col("value").contains("WARC-Type: revisit")).isEmpty()
    assert warc.page_records(frame.limit(0)).isEmpty()


def test_time_grows_with_a_gzip_archive():
    member = gzip.compress(record(1, random.Random(1).randbytes(20_000)))

    def seconds(members: int) -> float:
        start = time.process_time()
        assert sum(1 for _ in warc.salvage(io.BytesIO(member * members))) == members
        return time.process_time() - start

    assert seconds(2000) < 8 * seconds(500) + 0.5  # quadratic time would be 16 times as long


def test_archives_too_large_for_one_value_are_read_by_the_task(spark, tmp_path, monkeypatch):
    frame = spark.createDataFrame([(i, "u", f"page {i}" * 40) for i in range(50)], "page_id long, url string, html string")
    monkeypatch.setattr(warc, "FILE_BYTES", 10 * warc.ORDINARY_PAGE)
    warc.write_archives(frame.coalesce(1), str(tmp_path / "all"))
    whole = {tuple(row) for row in warc.read_archives(spark, str(tmp_path / "all")).collect()}
    assert len({row[0] for row in whole}) == 5 and len(whole) == 50
    monkeypatch.setattr(warc, "WHOLE_FILE", 0)
    assert {tuple(row) for row in warc.read_archives(spark, str(tmp_path / "all")).collect()} == whole
