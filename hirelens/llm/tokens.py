"""Fast token ids for two vocabularies, equal to those of the ``tokenizers`` library.

``ByteEncoder`` takes a byte-level vocabulary and encodes whole texts.

``WordEncoder`` takes a vocabulary that lower-cases texts and never joins pieces across white space, so
a text's ids are its words' ids in a row.  Words repeat, so each worker remembers the ids of those it has
met, up to a bound.  Latin words not met before are encoded together by a byte-level coder built from the
same vocabulary.  All other words go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies split a text before they merge bytes.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Lower case and composition are the same everywhere in this range, less the capitals whose small letters lie beyond it.
LATIN = "".join(x for x in map(chr, range(0xA1, 0x250)) if max(x.lower()) < "\u0250")
LATIN_WORDS = re.compile(f"[\n!-~{LATIN}]+")
LETTERS, NUMBERS = "a-zªµºß-öø-ɏ", "0-9²³¹¼-¾"  # its lower-case letters, and its numbers
SEAM = re.compile(rf"(?<=[{LETTERS}])(?=[^{LETTERS}\n])|(?<=[{NUMBERS}])(?=[^\n])"
                  rf"|(?<=[^{LETTERS}{NUMBERS}\n])(?=[{LETTERS}{NUMBERS}])")  # between pieces of a word
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")  # the vocabulary's split
END, BREAK = "\x00", "\n"  # close a piece and a word; neither occurs in a Latin word
SUFFIX = "</w>"


def word_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def byte_file(folder: str | None = None) -> str:
    """The byte-level vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_FILE)


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself, the others as letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _bytes_by_letter()
        ranks = {bytes(letters[x] for x in token): number for token, number in content["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.coder = tiktoken.Encoding("bytes", pat_str=BYTE_PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        try:
            return self.coder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # it can't split millions of white-space characters in a row
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


class WordEncoder:
    def __init__(self, path: str, max_words: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = _bytes_by_letter()
        ranks = {}
        for token, number in vocabulary.items():
            stem = token.removesuffix(SUFFIX) if len(token) > len(SUFFIX) else token
            if all(x in letters for x in stem) and not token.startswith("<|"):
                ranks[bytes(letters[x] for x in stem) + (END.encode() if stem != token else b"")] = number
        self.latin = tiktoken.Encoding("latin words", pat_str=rf"[^{END}{BREAK}]+{END}|{BREAK}",
                                       mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[BREAK.encode()]

    def _learn(self, words: list[str]) -> None:
        text = BREAK.join(words)
        if not LATIN_WORDS.fullmatch(text) or "<|" in text:
            for word in [w for w in words if not LATIN_WORDS.fullmatch(w) or "<|" in w]:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.known[word] = np.array(found, np.dtype("<u4")).tobytes()
            words = [w for w in words if w not in self.known]
            text = BREAK.join(words)
        if words:
            lower = unicodedata.normalize("NFC", text).lower() + BREAK
            if "'" in lower:
                marked = PIECE.sub(rf"\g<0>{END}", lower)
            else:
                marked = SEAM.sub(END, lower).replace(BREAK, END + BREAK)
            ids = self.latin.encode_to_numpy(marked, disallowed_special=())
            data = ids.astype("<u4").tobytes()
            start = 0
            for word, end in zip(words, (4 * np.flatnonzero(ids == self.line_break)).tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end + 4

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            new = [i for i, ids in enumerate(found) if ids is None]
            if len(self.known) + len(new) > self.max_words:
                self.known = {"": b""}
            self._learn(list({words[i] for i in new}))
            for i in new:
                found[i] = self.known[words[i]]
        return b"".join(found)
