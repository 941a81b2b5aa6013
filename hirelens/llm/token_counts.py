"""Token counts that follow edits without encoding whole texts again.

A text is cut into short runs of pre-tokens, the pieces that the tokenizer never joins.  A segment tree over
the runs holds sums of characters and tokens.  It is stored beside the text.  An edit looks up the runs it
touches, takes in the runs that hold the characters next to it, encodes only these again, and updates the
sums above them.

Edge cases: a null text or tree counts as empty, a null list of edits as none.  Edits apply one after another,
each to the text that the ones before it left.  Positions beyond the text are moved to its end.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits texts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No pre-token goes on from a character that isn't white space to one that is, so runs end there.
RUN = re.compile(r"[\s\S]{0,255}\S+|\s+\S*")
EDIT = "array<struct<start: int, removed: int, inserted: string>>"
EDITED = "text string, tree binary, tokens long, encoded_chars long"


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class CountTree:
    """A heap of (characters, tokens): node 1 is the whole text, and the runs are the lowest level."""

    def __init__(self, encoding: tiktoken.Encoding, nodes: np.ndarray):
        self.encoding, self.nodes = encoding, nodes

    @classmethod
    def of(cls, encoding: tiktoken.Encoding, text: str) -> CountTree:
        tree = cls(encoding, np.zeros((2, 2), np.int64))
        tree.rebuild(tree.count_runs(text))
        return tree

    @classmethod
    def load(cls, encoding: tiktoken.Encoding, data: bytes | None) -> CountTree:
        nodes = np.frombuffer(data, "<i4").reshape(-1, 2) if data else np.zeros((2, 2))
        return cls(encoding, nodes.astype(np.int64))

    def dump(self) -> bytes:
        return self.nodes.astype("<i4").tobytes()

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def count_runs(self, text: str) -> np.ndarray:
        encode = self.encoding.encode_ordinary
        return np.array([(len(run), len(encode(run))) for run in RUN.findall(text)], np.int64).reshape(-1, 2)

    def rebuild(self, runs: np.ndarray) -> None:
        """Lay out the sums anew; nothing is encoded."""
        width = 1 << max(0, len(runs) - 1).bit_length()
        self.nodes = np.zeros((2 * width, 2), np.int64)
        self.nodes[width:width + len(runs)] = runs
        while width > 1:
            width //= 2
            self.nodes[width:2 * width] = self.nodes[2 * width:4 * width].reshape(width, 2, 2).sum(axis=1)

    def find(self, at: int) -> tuple[int, int]:
        """The run that holds a character, and where it starts.  Past the end it is the last run."""
        at, node, start = min(at, int(self.nodes[1, 0]) - 1), 1, 0
        while node < len(self.nodes) // 2:
            left = int(self.nodes[2 * node, 0])
            node *= 2
            if at - start >= left:
                start += left
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, inserted: str) -> tuple[str, int]:
        """Apply an edit; returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(removed, 0), len(text))
        new = text[:start] + inserted + text[stop:]
        if not text:
            self.rebuild(self.count_runs(new))
            return new, len(new)
        first, begin = self.find(max(start - 1, 0))
        last, last_begin = self.find(stop)
        end = last_begin + int(self.nodes[last, 0]) + len(new) - len(text)
        runs = self.count_runs(new[begin:end])
        if len(runs) > last - first + 1:
            base = len(self.nodes) // 2
            kept = [self.nodes[base:first], runs, self.nodes[last + 1:]]
            whole = np.concatenate(kept)
            self.rebuild(whole[whole[:, 0] > 0])
        else:
            self.nodes[first:last + 1] = 0
            self.nodes[first:first + len(runs)] = runs
            while first > 1:
                first, last = first // 2, last // 2
                self.nodes[first:last + 1] = self.nodes[2 * first:2 * last + 2].reshape(-1, 2, 2).sum(axis=1)
        return new, end - begin


def count_tree(text: Column, vocabulary: str) -> Column:
    """The tree of each text, as bytes to store beside it."""
    loaded: list[tiktoken.Encoding] = []  # once in each worker

    @F.pandas_udf("binary")
    def build(texts: pd.Series) -> pd.Series:
        if not loaded:
            loaded.append(load_encoding(vocabulary))
        return pd.Series([CountTree.of(loaded[0], text or "").dump() for text in texts])

    return build(text)


def token_total(tree: Column) -> Column:
    """The number of tokens that a tree holds: the fourth integer of its bytes, lowest byte first."""
    number = F.hex(F.substring(tree, 13, 4))
    parts = [F.substring(number, at, 2) for at in (7, 5, 3, 1)]
    return F.coalesce(F.conv(F.concat(*parts), 16, 10).cast("long"), F.lit(0))


def edit_texts(text: Column, tree: Column, edits: Column, vocabulary: str) -> Column:
    """A struct of the edited text, its tree and tokens, and how many characters had to be encoded."""
    loaded: list[tiktoken.Encoding] = []

    def change(text: str | None, data: bytes | None, edits: Iterable[dict] | None) -> tuple:
        tree, encoded, text = CountTree.load(loaded[0], data), 0, text or ""
        for edit in edits if edits is not None else ():
            text, count = tree.edit(text, edit["start"], edit["removed"], edit["inserted"] or "")
            encoded += count
        return text, tree.dump(), tree.tokens, encoded

    @F.pandas_udf(EDITED)
    def apply(texts: pd.Series, trees: pd.Series, edits: pd.Series) -> pd.DataFrame:
        if not loaded:
            loaded.append(load_encoding(vocabulary))
        return pd.DataFrame(list(map(change, texts, trees, edits)), columns=["text", "tree", "tokens", "encoded_chars"])

    return apply(text, tree, edits.cast(EDIT))
