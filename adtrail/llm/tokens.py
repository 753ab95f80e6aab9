"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens (words with the space before them, numbers, punctuation,
white space), and each becomes ids on its own. Lookup has two tiers. A minimal perfect
hash over the vocabulary (as many slots as tokens, no collisions) resolves a pre-token
that is a token as a whole. Any other is merged from its bytes, always the adjacent pair with
the lowest rank, the leftmost first, until no pair is in the vocabulary. In a short pre-token
that pair is looked for among all. In a long one the bytes form a linked list and a heap yields
it. That takes n log n steps, so a megabyte without a space is no trouble.

Ids travel as packed little-endian unsigned 32-bit integers in a binary column. Null texts
are encoded like empty ones, to no ids. Decoding gives back exactly the text's UTF-8 bytes.
"""

from __future__ import annotations

import base64
import re
import struct
import sys
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEPT_PIECES = 180_000  # pre-tokens whose ids a worker process remembers, in each of two generations
KEPT_LENGTH = 64  # longest pre-token remembered, in characters
SHORT_BYTES = 48  # longest pre-token that is merged without a heap
NO_RANK = 1 << 62
ASTRAL = re.compile("[\U00010000-\U0010ffff]")
MIXER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def split(text: str) -> list[str]:
    """The pre-tokens of a text, which joined give the text again."""
    return splitter(ASTRAL.search(text) is not None).findall(text)


@cache
def splitter(astral: bool) -> re.Pattern:
    """Contractions, letters, numbers and other signs with the space before them, white space.

    The standard library's engine is faster than one with Unicode properties, so letters,
    numbers and white space are spelt out as character ranges. It is fastest when these stay
    below U+10000, which is enough for most texts; ``astral`` adds the rest.
    """
    last = sys.maxunicode if astral else 0xFFFF
    codes = np.arange(last + 1, dtype="<u4")
    every = codes[(codes < 0xD800) | (codes > 0xDFFF)].tobytes().decode("utf-32-le")

    def ranges(property_: str) -> str:
        runs = (m.group() for m in regex.finditer(property_ + "+", every))
        return "".join(re.escape(r[0]) + ("-" + re.escape(r[-1]) if len(r) > 1 else "") for r in runs)

    letters, numbers, space = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\s")
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+")


def _slots(hashes: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    mixed = (hashes[None, :] ^ (shifts[:, None] * np.uint64(MIXER))) * np.uint64(MIXER)
    return (mixed >> np.uint64(32)) % np.uint64(size)


class TokenTable:
    """Tokens in the slots of a minimal perfect hash.

    Tokens fall into buckets by their hash; each bucket has a shift that sends its tokens to
    free slots. Full buckets are placed first, and single tokens take the slots left over.
    """

    def __init__(self, ranks: dict[bytes, int]):
        tokens = list(ranks)
        self.size = len(tokens)
        self.buckets = max(1, self.size // 4)
        hashes = np.array([xxhash.xxh64_intdigest(t) for t in tokens], np.uint64)
        order = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        bounds = np.searchsorted((hashes % np.uint64(self.buckets))[order], np.arange(self.buckets + 1))
        taken = np.zeros(self.size, bool)
        shifts = np.zeros(self.buckets, np.int64)
        places = np.zeros(self.size, np.int64)
        sizes = np.diff(bounds)
        for bucket in np.argsort(-sizes, kind="stable"):
            members = order[bounds[bucket]:bounds[bucket + 1]]
            if len(members) < 2:
                break
            first = 0
            while True:
                tried = np.arange(first, first + 256, dtype=np.uint64)
                slots = np.sort(_slots(hashes[members], tried, self.size), axis=1)
                good = ~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
                if good.any():
                    break
                first += 256
            shifts[bucket] = first + int(good.argmax())
            places[members] = _slots(hashes[members], shifts[[bucket]].astype(np.uint64), self.size)[0]
            taken[places[members]] = True
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken)[:len(single)]
        places[order[bounds[single]]] = free
        shifts[single] = -1 - free
        self.shifts = shifts.tolist()
        self.tokens: list[bytes] = [b""] * self.size
        self.ids = [0] * self.size
        for token, place in zip(tokens, places.tolist(), strict=True):
            self.tokens[place], self.ids[place] = token, ranks[token]

    def find(self, piece: bytes) -> int:
        """The id of a whole token, or -1."""
        if not self.size:
            return -1
        code = xxhash.xxh64_intdigest(piece)
        shift = self.shifts[code % self.buckets]
        slot = -1 - shift if shift < 0 else ((((code ^ (shift * MIXER & MASK)) * MIXER) & MASK) >> 32) % self.size
        return self.ids[slot] if self.tokens[slot] == piece else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece, merged from single bytes by rank."""
    return merge_short(piece, ranks) if len(piece) <= SHORT_BYTES else merge_long(piece, ranks)


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_bytes`` in time that grows with the square of the length."""
    rank_of = ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [rank_of(piece[i:i + 2], NO_RANK) for i in cuts[:-2]]  # ranks of neighbouring parts
    while pairs and (rank := min(pairs)) < NO_RANK:
        i = pairs.index(rank)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(piece[cuts[i]:cuts[i + 2]], NO_RANK)
        if i:
            pairs[i - 1] = rank_of(piece[cuts[i - 1]:cuts[i + 1]], NO_RANK)
    return [ranks[piece[start:end]] for start, end in zip(cuts, cuts[1:])]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_bytes`` in n log n steps."""
    size = len(piece)
    rank_of = ranks.get
    after = list(range(1, size + 1))  # where the part that starts at each byte ends
    before = list(range(-1, size - 1))
    pairs = [rank_of(piece[i:i + 2], -1) for i in range(size - 1)]  # ranks of neighbouring parts
    pairs.append(-1)
    heap = [rank * size + i for i, rank in enumerate(pairs) if rank >= 0]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), size)
        if pairs[start] != rank:
            continue  # one of the two parts has changed since
        middle = after[start]
        end = after[start] = after[middle]
        pairs[middle] = pairs[start] = -1
        if end < size:
            before[end] = start
            if (rank := rank_of(piece[start:after[end]], -1)) >= 0:
                pairs[start] = rank
                heappush(heap, rank * size + start)
        if (left := before[start]) >= 0:
            pairs[left] = rank = rank_of(piece[left:end], -1)
            if rank >= 0:
                heappush(heap, rank * size + left)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


class _Pieces(dict):
    """Packed ids of pre-tokens, worked out on first use.

    When it is full, a new one takes its place that still looks up pieces in the old one:
    frequent pieces move on, rare ones are forgotten, and memory stays bounded.
    """

    def __init__(self, table: TokenTable, ranks: dict[bytes, int], older: dict[str, bytes] | None = None):
        super().__init__()
        self.table, self.ranks, self.older = table, ranks, older or {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.pop(piece, None)
        if packed is None:
            data = piece.encode("utf-8", "replace")
            whole = self.table.find(data)
            ids = [whole] if whole >= 0 else merge_bytes(data, self.ranks)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= KEPT_LENGTH:
            self[piece] = packed
        return packed

    def successor(self) -> _Pieces:
        self.older = {}
        return _Pieces(self.table, self.ranks, self)


class Tokenizer:
    """Encodes and decodes with the ranks of a vocabulary, which must hold all single bytes."""

    def __init__(self, table: TokenTable):
        self.table = table
        self._pieces = self._bytes = None

    def __reduce__(self):
        return Tokenizer, (self.table,)

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        return cls(TokenTable(ranks))

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text."""
        if self._pieces is None:
            self._pieces = _Pieces(self.table, dict(zip(self.table.tokens, self.table.ids, strict=True)))
        elif len(self._pieces) > KEPT_PIECES:
            self._pieces = self._pieces.successor()
        return b"".join(map(self._pieces.__getitem__, split(text or "")))

    def decode(self, packed: bytes) -> bytes:
        """The UTF-8 bytes that packed ids stand for."""
        if self._bytes is None:
            self._bytes = [b""] * (max(self.table.ids, default=-1) + 1)
            for token, i in zip(self.table.tokens, self.table.ids, strict=True):
                self._bytes[i] = token
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _for_workers(tokenizer: Tokenizer) -> Broadcast[Tokenizer]:
    """The tokenizer as a broadcast variable. A worker process keeps it, with the pieces it remembers,
    through all tasks of a query, and gives that memory back once it serves another query."""
    return SparkSession.active().sparkContext.broadcast(tokenizer)


def encode_text(text: Column, tokenizer: Tokenizer) -> Column:
    """Binary column with the packed ids of each whole text."""
    shared = _for_workers(tokenizer)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoded = shared.value.encode
        return pa.array([encoded(x.as_py()) for x in texts], pa.binary())

    return encode(text)


def decode_ids(ids: Column, tokenizer: Tokenizer) -> Column:
    """Binary column with the UTF-8 text that packed ids stand for; null ids give null."""
    shared = _for_workers(tokenizer)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        decoded = shared.value.decode
        return pa.array([None if (x := p.as_py()) is None else decoded(x) for p in packed], pa.binary())

    return decode(ids)
