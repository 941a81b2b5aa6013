from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelens.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from hirelens.llm.tokens import ByteEncoder, byte_file
from hirelens.session import scratch_path
from tests.llm.rows import odd_documents

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_coding_gives_back_all_ranks():
    pick = np.random.default_rng(3)
    for count in (0, 1, 3, 4, 5, 65_535, 65_536, 65_537, 200_001):
        ranks = (pick.integers(0, 1 << 32, count) >> pick.integers(0, 32, count)).astype(np.uint32)
        control, data = encode_ranks(ranks)
        assert len(control) == -(-count // 4)
        assert np.array_equal(decode_ranks(control, data, count), ranks)
    assert encode_ranks(np.array([255, 256, 65_535, 65_536, 1 << 24])) == (
        bytes([0 | 1 << 2 | 1 << 4 | 2 << 6, 3]), b"\xff" b"\x00\x01" b"\xff\xff" b"\x00\x00\x01" b"\x00\x00\x00\x01")


@needs_vocabulary
def test_byte_ids_are_the_tokenizers():
    encoder, tokenizer = ByteEncoder(byte_file()), Tokenizer.from_file(byte_file())
    pick = random.Random(4)
    pieces = [*"aAbB'sStT  \n\t\r.,!?-123éßÜ漢字ا😀‍́ \x00", "<|endoftext|>", "'ll", "'re", "   "]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, "\n" * 2_000_000 + "x"]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@needs_vocabulary
def test_files_hold_every_document_in_order(spark):
    rows = odd_documents(spark).repartition(3)
    folder = scratch_path(spark, "files")
    write_token_files(rows, folder, byte_file())
    found = read_token_files(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(byte_file())

    def ids(text: str | None) -> bytes:
        return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()

    expected = sorted(((row["doc_id"], ids(row["text"])) for row in rows.collect()),
                      key=lambda x: (x[0] is not None, x[0], zlib.crc32(x[1])))
    assert [(row["doc_id"], bytes(row["ids"])) for row in found] == expected
    start = 0
    for row in found:
        assert (row["start"], 4 * row["n_tokens"]) == (start, len(row["ids"]))
        start += row["n_tokens"]


@needs_vocabulary
def test_commonest_ids_get_the_shortest_codes(spark):
    rows = spark.createDataFrame([(i, "the rare thing and the the the") for i in range(5)], "doc_id long, text string")
    folder = scratch_path(spark, "files")
    write_token_files(rows, folder, byte_file())
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()
    assert [row["count"] for row in ranks] == sorted((row["count"] for row in ranks), reverse=True)
    assert ranks[0]["token_id"] == ByteEncoder(byte_file()).encode(" the")[0]


@needs_vocabulary
def test_no_documents_give_empty_files(spark):
    folder = scratch_path(spark, "files")
    write_token_files(odd_documents(spark).limit(0), folder, byte_file())
    assert read_token_files(spark, folder).count() == 0
