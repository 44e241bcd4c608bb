"""Byte-level BPE encoding and decoding.

The split pattern cuts a text into pieces, and each piece is merged by
itself. A segment tree over its byte positions holds the lowest pair rank,
leftmost on ties; a merge changes three leaves and the nodes above them, so
its time is logarithmic in the length of the piece. Pieces of like length
are merged together, a tree in each row of an array.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.llm.words import KnownWords, loaded

#: A space before white space or the end, where a cut at single spaces would differ from the pattern's.
_UNEVEN = regex.compile(r" (?=\s|$)")
_NONE = np.int64(1) << 62
#: Words whose ids a worker process keeps at hand, some 300 bytes each.
KNOWN_WORDS = 200_000
#: Bytes merged together at most, unless one piece is longer.
TOGETHER = 1 << 18


def read_ranks(data: str) -> dict[bytes, int]:
    """Token ranks from the text of a rank file: base64 token and rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class PairMerger:
    """Merges pieces by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bits = max(ranks.values()).bit_length()
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((ranks[t[:i]] << self.bits | ranks[t[i:]], r)
                       for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.merged = (np.array(c, np.int64) for c in zip(*(pairs or [(-1, 0)])))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << self.bits | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two."""
        rows, lengths = len(pieces), np.array([len(p) for p in pieces])
        column = np.arange(width)
        token = np.full((rows, width), -1, np.int64)
        token[column < lengths[:, None]] = self.byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(column + 1, (rows, 1))   # where the next token starts
        before = np.tile(column - 1, (rows, 1))  # where the one before starts
        tree = np.full((rows, 2 * width), _NONE)
        # A leaf holds rank * width + position: the least is the leftmost lowest rank.
        row, at = np.nonzero(column[:-1] < lengths[:, None] - 1)
        rank = self._rank(token[row, at], token[row, at + 1])
        tree[row, width + at] = np.where(rank < 0, _NONE, rank * width + at)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            stop = after[live, gone]
            token[live, at], token[live, gone], after[live, at] = rank, -1, stop
            right, left = np.flatnonzero(stop < lengths[live]), np.flatnonzero(at > 0)
            before[live[right], stop[right]] = at[right]
            leaves = np.full((3, len(live)), _NONE)  # for the pairs that start at gone, at, and the token before
            follow = self._rank(rank[right], token[live[right], stop[right]])
            leaves[1, right] = np.where(follow < 0, _NONE, follow * width + at[right])
            start = before[live, at]
            ahead = self._rank(token[live[left], start[left]], rank[left])
            leaves[2, left] = np.where(ahead < 0, _NONE, ahead * width + start[left])
            nodes = np.stack((gone, at, np.where(at > 0, start, gone))) + width
            for node, leaf in zip(nodes, leaves):
                tree[live, node] = leaf
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[live, nodes] = np.minimum(tree[live, 2 * nodes], tree[live, 2 * nodes + 1])
            live = live[tree[live, 1] < _NONE]
        flat, counts = token[token >= 0].astype("<u4").tobytes(), (token >= 0).sum(axis=1)
        ends = 4 * np.cumsum(counts)
        return [flat[a:b] for a, b in zip((ends - 4 * counts).tolist(), ends.tolist())]

    def encode(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Little-endian 32-bit ids of each distinct piece."""
        found, by_width = {}, {}
        for piece in set(pieces):
            if piece in self.ranks:
                found[piece] = self.ranks[piece].to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(TOGETHER // width, 1)
            for a in range(0, len(group), step):
                found.update(zip(group[a:a + step], self._merge(group[a:a + step], width)))
        return found


class TextEncoder:
    """Ids of whole texts, with those of frequent words looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.merger, self.pattern = PairMerger(ranks), regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words = KnownWords(self.encode_plain, KNOWN_WORDS)

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        cut = [[piece.encode() for piece in self.pattern.findall(t)] for t in texts]
        ids = self.merger.encode([piece for pieces in cut for piece in pieces])
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """A match always starts at a space that a visible character follows, so texts are cut there."""
        return self.words.texts([[t] if _UNEVEN.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else [t]
                                 for t in texts])


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(text: Column, ranks: str, pattern: str) -> Column:
    """Struct (ids, decoded): a whole text's ids as little-endian 32-bit binary, and the bytes they decode to.

    A null text is empty. ``ranks`` is the text of a rank file. ``pattern``
    splits texts like GPT-2's, where a match takes in the one space before a
    word.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        encoder = loaded(("encoder", ranks, pattern), lambda: TextEncoder(read_ranks(ranks), pattern))
        ids = [x for a in range(0, len(texts), 256) for x in encoder.encode([t or "" for t in texts[a:a + 256]])]
        return pd.DataFrame({"ids": ids, "decoded": [decode(x, encoder.tokens) for x in ids]}, dtype=object)

    # Else Spark would encode once more for every expression that reads the result.
    return both.asNondeterministic()(text)
