"""Dropping lines that many documents share.

Two Bloom filters hold the hashes of lines seen once and of lines seen twice.
Each task fills its own; a bit set by two tasks counts as seen twice, so the
merged second filter misses no repeated line.  Only lines found in it are
shuffled, to count their documents exactly and to choose the one that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirena.llm.storage import stage

WHITE = " \t\n\v\f\r"
#: Bits of a filter are kept in segments of this size; a segment is merged by one task.
SEGMENT = 1 << 16
#: Most bits of a filter: 32 MB.  A fuller filter suspects more lines and changes no result.
MOST_BITS = 1 << 28


def line_keys(text: str | None, min_length: int) -> list[bytes | None]:
    """For each line the 128-bit digest of its trimmed, lower-cased text; None if that is too short."""
    keys: list[bytes | None] = []
    for line in (text or "").split("\n"):
        key = line.strip(WHITE) if len(line) >= min_length else ""
        long_enough = len(key) >= max(min_length, 1)
        keys.append(xxhash.xxh3_128_digest(key.encode("utf-8").lower()) if long_enough else None)
    return keys


def _bits(keys: list[bytes], n_bits: int) -> np.ndarray:
    """Two bit positions per key."""
    return (np.frombuffer(b"".join(keys), np.uint64) % np.uint64(n_bits)).astype(np.int64)


def _seen_twice(docs: DataFrame, min_length: int, n_bits: int) -> bytes:
    """The filter of lines seen twice: ``n_bits`` bits, packed."""
    filled = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
    merged = pa.schema([("segment", pa.int32()), ("bits", pa.binary())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(n_bits // 8, np.uint8)
        twice = np.zeros(n_bits // 8, np.uint8)

        def has(bits, at):
            return ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool).reshape(-1, 2).all(axis=1)

        def put(bits, at):
            np.bitwise_or.at(bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))

        for batch in batches:
            keys = [k for t in batch.column(0) for k in {*line_keys(t.as_py(), min_length)} - {None}]
            distinct = set(keys)
            fresh = _bits(list(distinct), n_bits)
            known = has(once, fresh)
            put(twice, fresh.reshape(-1, 2)[known].ravel())
            if len(distinct) < len(keys):
                left = distinct.copy()
                put(twice, _bits([k for k in keys if k not in left or left.remove(k)], n_bits))
            put(once, fresh)
        for at in range(0, n_bits, SEGMENT):
            part = slice(at // 8, (at + SEGMENT) // 8)
            if once[part].any():
                ones, twos = (np.flatnonzero(np.unpackbits(b[part], bitorder="little")) for b in (once, twice))
                row = {"segment": at // SEGMENT, "once": ones.astype("<u2").tobytes(), "twice": twos.astype("<u2").tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=filled)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tasks = None, np.zeros(SEGMENT, np.uint8)

        def packed():
            bits = np.packbits(tasks >= 2, bitorder="little").tobytes()
            return pa.RecordBatch.from_pylist([{"segment": at, "bits": bits}], schema=merged)

        for batch in batches:
            for segment, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if segment != at:
                    if at is not None:
                        yield packed()
                    at = segment
                    tasks[:] = 0
                ones = np.frombuffer(once, "<u2")
                tasks[ones] = np.minimum(tasks[ones] + 1, 2)
                tasks[np.frombuffer(twice, "<u2")] = 2
        if at is not None:
            yield packed()

    segments = (
        docs.mapInArrow(fill, "segment int, once binary, twice binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, bits binary")
    )
    whole = bytearray(n_bits // 8)
    for segment, bits in segments.collect():
        whole[segment * SEGMENT // 8 : (segment + 1) * SEGMENT // 8] = bits
    return bytes(whole)


def drop_shared_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines of ``min_length`` code points or more that ``min_documents`` or more documents hold.

    Lines are compared trimmed and with A-Z lower-cased; the document with the
    largest id keeps its copies.  Returns the rows of ``docs`` as struct ``row``,
    with ``text`` (lines left, joined by a line feed), ``n_lines`` and
    ``n_dropped`` beside it, so that no column of ``docs`` can clash.

    A null or empty text is one empty line and stays ``''``.  Rows that share an
    id are one document, and so are all rows without an id, which comes before any
    other.  No rows give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_bits = min(MOST_BITS, max(SEGMENT, 1 << (size // 16).bit_length()))
    repeated = spark.sparkContext.broadcast(_seen_twice(texts.select("text"), min_length, n_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(repeated.value, np.uint8)
        for batch in batches:
            found = [{*line_keys(t.as_py(), min_length)} - {None} for t in batch.column(1)]
            keys = [k for each in found for k in each]
            at = _bits(keys, n_bits)
            hit = ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1).reshape(-1, 2).all(axis=1)
            rows = np.repeat(np.arange(len(found)), [len(each) for each in found])[hit]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(keys, pa.binary()).filter(pa.array(hit))],
                ["doc", "key"],
            )

    held = stage(
        texts.mapInArrow(suspects, StructType().add(texts.schema["doc"]).add("key", "binary")).distinct(), "held"
    )
    shared = (
        held.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper"))
        .where(F.col("n") >= min_documents)
    )
    losses = (
        held.join(shared, "key")
        .where(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy("doc")
        .agg(F.collect_list("key").alias("keys"))
    )

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, losses: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for text, keys in zip(texts, losses):
            text = text.as_py() or ""
            if keys.is_valid:
                lost, parts = {*keys.as_py()}, text.split("\n")
                left = [p for p, k in zip(parts, line_keys(text, min_length)) if k not in lost]
                kept.append("\n".join(left))
                lines.append(len(parts))
                dropped.append(len(parts) - len(left))
            else:
                kept.append(text)
                lines.append(text.count("\n") + 1)
                dropped.append(0)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (
        rows.join(losses, F.col("id").eqNullSafe(F.col("doc")), "left")
        .select("row", without("text", "keys").alias("cut"))
        .select("row", "cut.*")
    )
