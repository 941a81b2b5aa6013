"""Packing of documents into fixed-length token sequences by the sum-of-squares rule.

Each task packs the documents it reads as they come.  A document longer than a sequence fills whole
ones first.  What is left goes to the open sequence whose new fill level keeps the sum of squared
counts of open sequences per level smallest, so that all levels stay in supply and later documents
find an exact gap.  At the end the emptiest open sequences are cut to fill the others, and the last
one is split at powers of two, which need no padding.

Edge cases: a null or empty text is one end token.  Tied levels go to the fuller one.  Texts of any
length are encoded whole.  Repeated rows are packed each on their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.tokens import WordEncoder, word_file

END_OF_DOCUMENT = 1
TASK_BITS = 33  # sequence ids: the task in the upper bits, a running number below
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
PIECES_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes  # little-endian unsigned 32-bit integers
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * at]),
                self._replace(ids=self.ids[4 * at:], start=self.start + at))


class SequencePacker:
    """Packs pieces online.  ``closed`` gathers finished sequences as lists of pieces."""

    def __init__(self, length: int, max_open: int):
        self.length, self.max_open = length, max_open
        self.counts = np.zeros(length + 1, np.int64)  # open sequences at each fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(length + 1)]
        self.closed: list[list[Piece]] = []

    def level_for(self, size: int) -> int:
        """The fill level to add to; 0 starts a new sequence."""
        levels = slice(1, self.length - size + 1)
        cost = 2 * (self.counts[1 + size:self.length + 1] - self.counts[levels]) + 2
        cost[-1:] -= 1  # a full sequence leaves the counts
        cost[self.counts[levels] == 0] = np.iinfo(np.int64).max
        if not len(cost):
            return 0
        best = len(cost) - 1 - int(np.argmin(cost[::-1]))
        return best + 1 if cost[best] <= 2 * self.counts[size] + 1 else 0

    def add(self, piece: Piece) -> None:
        while piece.size >= self.length:
            whole, piece = piece.cut(self.length)
            self.closed.append([whole])
        size = piece.size
        if not size:
            return
        level = self.level_for(size)
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        self._file([*sequence, piece], level + size)
        if self.counts.sum() > self.max_open:
            self.fill_up()

    def _file(self, sequence: list[Piece], fill: int) -> None:
        if fill == self.length:
            self.closed.append(sequence)
        else:
            self.open[fill].append(sequence)
            self.counts[fill] += 1

    def fill_up(self) -> None:
        """Cut the emptiest open sequences to fill the fullest; at most one stays open."""
        waiting = [(fill, s) for fill in range(1, self.length) for s in self.open[fill]]
        self.open = [[] for _ in range(self.length + 1)]
        self.counts[:] = 0
        spare: list[Piece] = []
        first, last = 0, len(waiting)
        while first < last or spare:
            fill, sequence = 0, []
            if first < last:
                last -= 1
                fill, sequence = waiting[last]
            while fill < self.length and (spare or first < last):
                if not spare:
                    spare = waiting[first][1]
                    first += 1
                piece = spare.pop()
                if piece.size > self.length - fill:
                    piece, rest = piece.cut(self.length - fill)
                    spare.append(rest)
                sequence = [*sequence, piece]
                fill += piece.size
            self._file(sequence, fill)

    def finish(self) -> None:
        self.fill_up()
        for fill in np.flatnonzero(self.counts):
            pieces = self.open[fill].pop()[::-1]
            for power in (1 << b for b in reversed(range(self.length.bit_length())) if fill >> b & 1):
                part, room = [], power
                while room:
                    piece = pieces.pop()
                    if piece.size > room:
                        piece, rest = piece.cut(room)
                        pieces.append(rest)
                    part.append(piece)
                    room -= piece.size
                self.closed.append(part)
        self.counts[:] = 0


def _rows(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for number, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            rows.append((piece.doc_id, piece.start, piece.size, zlib.crc32(piece.ids), piece.doc_tokens, number,
                         offset))
            offset += piece.size
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], schema=PIECES)


def pack_documents(documents: DataFrame, vocabulary: str, length: int = 2048, max_open: int = 1024) -> DataFrame:
    """One row per piece of each row of (doc_id, text): its place in the document and in a sequence.

    ``max_open`` bounds the open sequences, and so the memory, of a task; beyond it they are filled up.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(vocabulary), SequencePacker(length, max_open)
        next_id = TaskContext.get().partitionId() << TASK_BITS
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                packer.add(Piece(doc_id.as_py(), 0, ids, len(ids) // 4))
                if len(packer.closed) >= 4096:
                    yield _rows(packer.closed, next_id)
                    next_id += len(packer.closed)
                    packer.closed = []
        packer.finish()
        if packer.closed:
            yield _rows(packer.closed, next_id)

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(pack, PIECES_DDL)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary or word_file())
