"""Words of many texts as arrays, and count-min sketches that tell which of their sequences may be frequent.

Every partition counts the keys it sees in sparse counters; the counters of one
segment are merged by one task.  A merged counter is never below the count of any key
that it stands for, so a key that the sketch calls rare is rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Counters of a row lie in segments of this size.
SEGMENT = 1 << 16
#: Most segments of a row: the bits sent to every task stay below 128 MB.  A fuller sketch calls more keys frequent.
MOST_SEGMENTS = 1 << 13
#: Texts are hashed together up to about so many bytes.
TOGETHER = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each range of ``values``, from prefix sums of a polynomial modulo 2**64."""
    room = 1 << max(16, len(values).bit_length())
    up, down = _powers(_BASE, room), _powers(pow(_BASE, -1, 1 << 64), room)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


class Words:
    """All words of ``texts`` (an array of bytes): the parts between the byte values that ``separators`` marks.

    ``starts`` and ``ends`` are places in ``data``, ``text`` is the number of a word's text,
    ``first`` the number of the first word of each text, with one more at the end.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray, plain: np.ndarray | None = None):
        kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, kind)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        if plain is not None:
            self.data = plain[self.data]
        self.bounds = (offsets - offsets[0]).astype(np.int64)
        inside = np.append(~separators[self.data], False)
        # A word also begins at the start of a text and ends at its end.
        edge = inside[1:] != inside[:-1]
        starts, ends = inside[:-1].copy(), inside[:-1].copy()
        starts[1:] &= edge[:-1]
        ends &= edge
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self), np.uint64)
        for i in range(0, len(self), 1 << 13):
            starts, ends = self.starts[i : i + (1 << 13)], self.ends[i : i + (1 << 13)]
            part = self.data[starts[0] : ends[-1]].astype(np.uint64) + np.uint64(1)
            out[i : i + (1 << 13)] = _hashes(part, starts - starts[0], ends - starts[0])
        for i in np.flatnonzero(self.ends - self.starts > 512):  # long inputs can be made to collide
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
        return out


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every sequence of ``n`` words, given the hashes of words."""
    starts = np.arange(len(words) - n + 1)
    return _hashes(words, starts, starts + n)


def kept_texts(words: Words, kept: np.ndarray, between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The texts of ``words`` with only the words ``kept``: their bytes, and the new place of every old one.

    Words are joined by a space, or by the byte that ``between`` has for the earlier one.
    """
    some = np.flatnonzero(kept)
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[some]] += 1
    change[words.ends[some]] -= 1
    held, data = np.cumsum(change[:-1], dtype=np.int8).astype(bool), words.data.copy()
    inner = some[:-1][words.text[some[1:]] == words.text[some[:-1]]]  # the last word kept of a text has nothing behind it
    held[words.ends[inner]] = True
    data[words.ends[inner]] = 32 if between is None else between[inner]
    return data[held], np.append(0, np.cumsum(held))


def together(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose last column holds about ``TOGETHER`` bytes, or one text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
        yield batch.slice(at, end - at)
        at = end


class Sketch:
    """Which keys may have been counted ``least`` times or more."""

    def __init__(self, segments: int, bits: Broadcast | None = None):
        self.segments, self.width, self.bits = segments, segments * SEGMENT, bits

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """The counter of each key in either row."""
        second = mixed(keys ^ np.uint64(_BASE)) % np.uint64(self.width) + np.uint64(self.width)
        return np.stack([keys % np.uint64(self.width), second]).astype(np.int64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bits, cells = np.frombuffer(self.bits.value, np.uint8), self.cells(keys)
        return ((bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1).all(axis=0)


def count_min(
    rows: DataFrame,
    keys: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray | None]]],
    counters: int,
    least: int,
) -> Sketch:
    """Sketch the keys that ``keys`` finds in ``rows``, each with how often it counts, or once.

    A row has about ``counters`` counters, as far as ``MOST_SEGMENTS`` allows;
    ``least`` is at most 255.
    """
    sketch = Sketch(min(MOST_SEGMENTS, 1 + counters // SEGMENT))
    sparse = pa.schema([("segment", pa.int32()), ("places", pa.binary()), ("counts", pa.binary())])
    packed = pa.schema([("segment", pa.int32()), ("bits", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            cells, times = (np.concatenate(part) for part in zip(*held))
            held.clear()
            order = np.argsort(cells)
            cells, times = cells[order], times[order]
            first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[: len(cells)])
            cells = cells[first]
            times = np.minimum(np.add.reduceat(times, first), least).astype("u1") if len(first) else times
            segment, place = cells // SEGMENT, (cells % SEGMENT).astype("<u2")
            starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])[: len(cells)]).tolist()
            parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(cells)])]
            columns = [[int(segment[p.start]) for p in parts], [place[p].tobytes() for p in parts], [times[p].tobytes() for p in parts]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, sparse)], schema=sparse)

        for found, times in keys(batches):
            times = np.ones(len(found), np.int64) if times is None else times
            held.append((sketch.cells(found).ravel(), np.tile(times, 2)))
            if sum(len(cells) for cells, _ in held) > 1 << 22:
                yield counted()
        if held:
            yield counted()

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SEGMENT, np.int64)
        for batch in batches:
            for places, counts in zip(batch["places"].to_pylist(), batch["counts"].to_pylist()):
                total[np.frombuffer(places, "<u2")] += np.frombuffer(counts, "u1")
        bits = np.packbits(total >= least, bitorder="little").tobytes()
        yield pa.RecordBatch.from_pydict({"segment": [key[0].as_py()], "bits": [bits]}, packed)

    merged = (
        rows.mapInArrow(count, "segment int, places binary, counts binary")
        .groupBy("segment")
        .applyInArrow(merge, "segment int, bits binary")
    )
    whole = bytearray(2 * sketch.width // 8)
    for segment, bits in merged.collect():
        whole[segment * SEGMENT // 8 : (segment + 1) * SEGMENT // 8] = bits
    return Sketch(sketch.segments, rows.sparkSession.sparkContext.broadcast(bytes(whole)))
