"""Byte-level BPE encoding and decoding of text columns.

The vocabulary is a rank file: one base64 token and its rank per line. Text is cut into
pre-tokens by a split pattern. A pre-token that is itself in the vocabulary is found by a
minimal perfect hash over the vocabulary; any other is merged from its bytes, lowest rank
first, with a heap over a linked list, so one very long pre-token costs n log n.

NULL text encodes like empty text, to no ids; NULL ids decode to no bytes.
"""

from __future__ import annotations

import base64
import itertools
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The usual split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TRIES = np.arange(1, 257, dtype=np.uint64)
#: Distinct pre-tokens in one generation of a worker's memory; it keeps the last two.
REMEMBERED = 150_000


class PerfectHash:
    """A minimal perfect hash of n byte strings: n slots, each holding one of them.

    Strings fall into small buckets; every bucket stores the displacement that sends its
    members to free slots. ``find`` answers with the slot's string number only after
    comparing the string, so strings outside the set are told apart exactly.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, n = keys, len(keys)
        self.buckets = n // 3 + 1
        self.shift = np.zeros(self.buckets, np.uint64)
        self.slots = np.full(n, -1, np.int64)
        hashes = self._hashes(keys)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.buckets)
        starts = np.cumsum(sizes) - sizes
        for b in np.argsort(-sizes, kind="stable"):
            if not sizes[b]:
                break
            members = order[starts[b]:starts[b] + sizes[b]]
            for base in itertools.count(0, len(_TRIES)):
                tries = _TRIES + np.uint64(base)
                at = self._slot(hashes[members][None, :], tries[:, None])
                free = (self.slots[at] < 0).all(axis=1)
                if len(members) > 1:
                    ranked = np.sort(at, axis=1)
                    free &= (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                if free.any():
                    pick = int(np.argmax(free))
                    self.shift[b] = tries[pick]
                    self.slots[at[pick]] = members
                    break

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _slot(self, hashes, shift):
        mixed = (hashes ^ (shift * _MIX)) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        return ((mixed >> np.uint64(20)) % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, keys: list[bytes]) -> list[int]:
        """The number of each string, or -1 where it is not in the set."""
        if not keys or not self.keys:
            return [-1] * len(keys)
        hashes = self._hashes(keys)
        found = self.slots[self._slot(hashes, self.shift[hashes % np.uint64(self.buckets)])]
        return [i if self.keys[i] == k else -1 for i, k in zip(found.tolist(), keys)]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge a piece's bytes by rank, lowest first and leftmost among equals.

    The part starting at i ends at ``end[i]``, where the next one starts; 0 marks a part
    merged into its left neighbour. A heap entry names the bytes that its pair covered; when
    the parts there have changed since, it is skipped.
    """
    n, rank = len(piece), ranks.get
    end, before = [*range(1, n + 1), 0], list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or end[middle] != stop:
            continue
        end[i], end[middle], before[stop] = stop, 0, i
        if i and (new := rank(piece[(left := before[i]):stop])) is not None:
            heappush(heap, (new, left, stop))
        if stop < n and (new := rank(piece[i:(right := end[stop])])) is not None:
            heappush(heap, (new, i, right))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class Codec:
    """Encoder and decoder over one vocabulary, with a memory of recent pre-tokens."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in rank_lines.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.whole = PerfectHash(list(self.ranks))
        self.ids = list(self.ranks.values())
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers
        self.older: dict[str, bytes] = {}
        # All tokens end to end; the one with id i has sizes[i] bytes from starts[i] on.
        self.bytes = np.frombuffer(b"".join(self.ranks), np.uint8)
        own = np.fromiter(map(len, self.ranks), np.int64, len(self.ranks))
        self.starts, self.sizes = np.zeros((2, max(self.ids, default=0) + 1), np.int64)
        self.starts[self.ids], self.sizes[self.ids] = own.cumsum() - own, own

    def _learn(self, pieces: set[str]) -> None:
        texts = list(pieces)
        raw = [t.encode("utf-8") for t in texts]
        for text, piece, at in zip(texts, raw, self.whole.find(raw)):
            ids = [self.ids[at]] if at >= 0 else merge_bytes(piece, self.ranks)
            self.known[text] = array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        pieces = self.pattern.findall(text)
        if new := set(pieces).difference(self.known):
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
                new = set(pieces)
            again = {piece for piece in new if piece in self.older}
            self.known.update((piece, self.older[piece]) for piece in again)
            self._learn(new - again)
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)

    def encode_rows(self, texts: pa.Array) -> pa.Array:
        rows = [self.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in turn; long texts in parts, to bound the memory taken."""
        parts = []
        for start in range(0, len(ids), 1 << 16):
            part = ids[start:start + (1 << 16)]
            sizes = self.sizes[part]
            moved = np.repeat(self.starts[part] - sizes.cumsum() + sizes, sizes)
            parts.append(self.bytes[np.arange(len(moved)) + moved].tobytes())
        return b"".join(parts)

    def decode_rows(self, rows: pa.Array) -> pa.Array:
        return pa.array([self.decode(np.asarray(row.values)) for row in rows], pa.binary())


class ByteBpe:
    """Column functions over one rank file, which the driver reads and ships once."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as f:
            self._codec = spark.sparkContext.broadcast(Codec(f.read(), pattern))

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text column, as ``array<int>``."""
        shared = self._codec

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return shared.value.encode_rows(texts)

        return token_ids(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that a column of ids stands for, as ``binary``."""
        shared = self._codec

        @F.arrow_udf("binary")
        def token_bytes(rows: pa.Array) -> pa.Array:
            return shared.value.decode_rows(rows)

        return token_bytes(F.coalesce(ids if isinstance(ids, Column) else F.col(ids),
                                      F.array().cast("array<int>")))

    def round_trip(self, text: str | Column) -> Column:
        """A struct of a text's ``ids`` and what they decode to, ``decoded``, in one pass."""
        shared = self._codec

        @F.arrow_udf("ids array<int>, decoded binary")
        def both(texts: pa.Array) -> pa.Array:
            ids = shared.value.encode_rows(texts)
            return pa.StructArray.from_arrays([ids, shared.value.decode_rows(ids)], ["ids", "decoded"])

        return both(text)
