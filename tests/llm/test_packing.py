from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from hirelens.llm.packing import Piece, SequencePacker, pack_documents
from hirelens.llm.tokens import WordEncoder, word_file
from tests.llm.rows import odd_documents, words

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_vocabulary
def test_word_ids_are_the_tokenizers():
    encoder = WordEncoder(word_file(), max_words=500)
    texts = [words(i, 200) for i in range(20)] + [
        "Don't  STOP\t<|endoftext|>É ΣΑΣ 漢字 áb 12345 \x00 </w> ½ ǅ İ\r\n ok", "", "\n\n", " ", "'start it's",
        "a''s 1a2 x²³ ß1 ÷a×b a-b --a'll", "x" * 3000]
    for text in texts:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


@needs_vocabulary
def test_every_latin_letter_gets_the_tokenizers_ids():
    encoder = WordEncoder(word_file())
    letters = [chr(code) for code in range(0x21, 0x250)]
    for text in [f"{x} {x}liyev na{x}o a{x}'s 1{x}2" for x in letters]:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


def test_sum_of_squares_picks_the_level():
    packer = SequencePacker(length=10, max_open=100)
    for size in (6, 6, 6, 3):
        packer.add(Piece(0, 0, bytes(4 * size), size))
    # Filling 6 up to 9 leaves squares 4 + 1; a new sequence at 3 would leave 9 + 1.
    assert packer.counts[[3, 6, 9]].tolist() == [0, 2, 1]
    packer.add(Piece(0, 0, bytes(16), 4))
    assert len(packer.closed) == 1 and packer.counts[6] == 1


@needs_vocabulary
def test_every_token_is_packed_once(spark):
    rows = odd_documents(spark).repartition(2)
    pieces = pack_documents(rows, word_file(), length=64, max_open=3).collect()
    encoder = WordEncoder(word_file())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    for row in rows.dropDuplicates(["doc_id"]).collect():
        ids = np.append(np.frombuffer(encoder.encode(row["text"] or ""), "<u4"), 1).astype("<u4")
        copies = 2 if row["doc_id"] == 6 else 1
        assert sum(p["length"] for p in by_document[row["doc_id"]]) == copies * len(ids)
        for p in by_document[row["doc_id"]]:
            assert p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
    for parts in by_sequence.values():
        fill = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == fill
            fill += p["length"]
        assert fill <= 64 and fill.bit_count() == 1  # no padding at all
    assert pack_documents(rows.limit(0), word_file()).count() == 0
