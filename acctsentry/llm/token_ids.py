"""Token ids of whole texts by a byte-level BPE vocabulary.

The vocabulary's split pattern never joins a white-space character to what
stands before it, so a text can be cut before its white space and the parts
encoded one by one.  Natural text repeats the same parts over and over: each
distinct part is encoded once and found again by its hash.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from acctsentry.llm.byte_spans import text_buffer, words

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that words() doesn't cut at.  A run that mixes it with ASCII
# white space may be split elsewhere, so such texts are encoded whole.
OTHER_SPACE = re.compile("[\x85\xa0  -     　]")
OTHER_SPACE_BYTES = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
BEGINS_OTHER_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
END_ID = 0
# Parts remembered by a worker before it starts anew; this bounds memory and
# has no influence on the ids.
REMEMBERED = 1_000_000
# Text to encode at once: what a slice needs beside its ids is many times its size.
ENCODED_BYTES = 2 << 20


def _shown_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes text columns; keeps what it has encoded."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            described = json.load(file)
        shown = _shown_bytes()
        added = {token["content"] for token in described["added_tokens"]}
        ranks = {bytes(shown[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in added}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.entry = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        encoded = [self.encoding.encode_ordinary(part) for part in parts]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for part in encoded for i in part), np.uint32, int(sizes.sum())).astype(np.uint16)
        entries = np.arange(len(parts)) + len(self.first) - 1
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.known, hashes)
        self.known, self.entry = np.insert(self.known, at, hashes), np.insert(self.entry, at, entries)

    def parts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The remembered entry of every part of every text, and the n + 1
        offsets of each text's parts."""
        data, starts, ends, hashes, offsets = words(column, lower=False, with_space=True)
        distinct, example, entry = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[example[new]], ends[example[new]])])
            at = np.searchsorted(self.known, distinct)
        return self.entry[at][entry], offsets

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text followed by ``END_ID``, and the n + 1
        offsets of each text's ids.  Null counts as empty."""
        entries, offsets = self.parts(column)
        sizes = self.first[entries + 1] - self.first[entries]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ends = before[offsets[1:]] + np.arange(1, len(column) + 1)
        bounds = np.concatenate([[0], ends])
        ids = np.full(int(bounds[-1]), END_ID, np.uint16)
        text_of = np.repeat(np.arange(len(column)), np.diff(offsets))
        shift = self.first[entries] - before[:-1]
        places = np.arange(int(before[-1]))
        ids[places + np.repeat(text_of, sizes)] = self.ids[places + np.repeat(shift, sizes)]
        return self._odd_texts(column, ids, bounds)

    def count(self, column: pa.Array) -> np.ndarray:
        """How many ids ``encode`` gives each text."""
        entries, offsets = self.parts(column)
        before = np.concatenate([[0], np.cumsum(self.first[entries + 1] - self.first[entries])])
        counts = np.diff(before[offsets]) + 1
        for row, ids in self._whole(column):
            counts[row] = len(ids) + 1
        return counts

    def _whole(self, column: pa.Array) -> list[tuple[int, list[int]]]:
        data, _ = text_buffer(column)
        if not BEGINS_OTHER_SPACE[data].any() or not OTHER_SPACE_BYTES.search(data):
            return []
        return [(i, self.encoding.encode_ordinary(t)) for i, t in enumerate(column.to_pylist()) if t and OTHER_SPACE.search(t)]

    def _odd_texts(self, column: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odd = dict(self._whole(column))
        if not odd:
            return ids, bounds
        each = [np.array([*odd[i], END_ID], np.uint16) if i in odd else ids[a:b] for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """One encoder for each vocabulary file and Python worker."""
    return TextEncoder(vocabulary)
