"""Byte-level BPE encoding and decoding with a two-tier lookup.

Texts are split by the vocabulary's pattern.  A pre-token that is itself a
vocabulary entry is resolved by a minimal perfect hash; any other is merged
from its bytes with a heap of candidate merges over a linked list, which takes
n log n steps however long the pre-token is.  Both columns stay in Spark:
``encode`` gives ids, ``decode`` gives bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are cut into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same cuts for Latin texts, at more than twice the speed.
_LATIN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
_NOT_LATIN = re.compile("[^\x00-\x1b\x20-\u024f]")


def splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """A function that cuts a text into pre-tokens."""
    general = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return general
    return lambda text: general(text) if _NOT_LATIN.search(text) else _LATIN.findall(text)


_MASK = (1 << 64) - 1
_SPREAD = 0x9E3779B97F4A7C15


class PerfectHash:
    """Minimal perfect hash: n distinct keys get the numbers 0 to n - 1.

    Each level is a bit array twice as long as the keys left over; a key that
    is alone on its bit is settled there, the others go on to the next level.
    A key's number is the count of settled bits before its own.  Foreign keys
    may get a number too, so the caller compares the key found there.
    """

    def __init__(self, keys: list[bytes]):
        left = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        self.levels: list[tuple[int, int, np.ndarray]] = []
        settled = 0
        while len(left):
            seed, size = (2 * len(self.levels) + 1) * _SPREAD & _MASK, 2 * len(left)
            at = self._places(left, seed, size)
            alone = np.bincount(at, minlength=size) == 1
            numbers = np.where(alone, np.cumsum(alone) - 1 + settled, -1).astype(np.int32)
            self.levels.append((seed, size, numbers))
            settled += int(alone.sum())
            left = left[~alone[at]]

    @staticmethod
    def _places(hashes: np.ndarray, seed: int, size: int) -> np.ndarray:
        return ((hashes * np.uint64(seed) >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def __getitem__(self, key: bytes) -> int:
        """The key's number, or -1 if no level has settled it."""
        h = xxhash.xxh3_64_intdigest(key)
        for seed, size, numbers in self.levels:
            number = numbers.item(((h * seed & _MASK) >> 20) % size)
            if number >= 0:
                return number
        return -1


class Codec:
    """Encodes pre-tokens and decodes ids of one vocabulary of (bytes, rank)."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())
        }
        tokens = list(self.ranks)
        self.whole = PerfectHash(tokens)
        self.at: list[tuple[bytes, int]] = [(b"", -1)] * len(tokens)
        for token in tokens:
            self.at[self.whole[token]] = (token, self.ranks[token])
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}

    def encode(self, piece: bytes) -> list[int]:
        number = self.whole[piece]
        if number >= 0 and self.at[number][0] == piece:
            return [self.at[number][1]]
        return self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbours, lowest rank first and leftmost among equals, until none can be joined."""
        ranks, n = self.ranks, len(piece)
        after = list(range(1, n + 2))
        before = list(range(-1, n))
        heap = [
            (rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            j = after[i]
            # Stale unless both halves still stand and end where they did.
            if j >= end or after[j] != end:
                continue
            after[i], after[j] = end, n + 1
            if end < n:
                before[end] = i
                if (rank := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if (h := before[i]) >= 0 and (rank := ranks.get(piece[h:end])) is not None:
                heapq.heappush(heap, (rank, h, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids


class _Pieces(dict):
    """Packed ids by pre-token, filled on first use and emptied when full, so that memory stays bounded."""

    LIMIT = 1 << 19

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.codec.encode(piece.encode("utf-8")), np.int32).tobytes()
        if len(piece) <= 64:
            if len(self) >= self.LIMIT:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> tuple[Codec, _Pieces]:
    codec = Codec(rank_lines)
    return codec, _Pieces(codec)


def codec_columns(spark: SparkSession, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
    """Two column functions ``(encode, decode)`` for the vocabulary in ``rank_lines``.

    ``encode`` turns a text column into ``array<int>`` ids, with special
    strings treated as ordinary text; ``decode`` turns ids into ``binary``.  A
    null or empty text has no ids, null or no ids are no bytes.  Rows are
    independent: repeated rows and other columns play no part.
    """
    shared = spark.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, split = _codec(shared.value)[1], splitter(pattern)
        for texts in batches:
            packed = [b"".join(map(pieces.__getitem__, split(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = _codec(shared.value)[0].bytes_of.__getitem__
        for rows in batches:
            yield pa.array([b"".join(map(bytes_of, r.values.to_pylist() if r.is_valid else ())) for r in rows], pa.binary())

    def encode(text: Column | str) -> Column:
        return encode_texts(text)

    def decode(ids: Column | str) -> Column:
        return decode_ids(ids)

    return encode, decode
