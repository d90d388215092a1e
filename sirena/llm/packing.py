"""Packing tokenised documents into training sequences of bounded length.

Each task keeps a fixed number of open windows.  A document's full windows
leave at once; its remainder goes into the open window with the least room that
still holds it.  When none does, the fullest window is closed and a new one
opened.  Windows still open when a task ends are merged: pieces of neighbouring
tasks are laid end to end and cut at the window's length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType
from tokenizers import Tokenizer

from sirena.llm.byte_bpe import SPLIT_PATTERN
from sirena.llm.storage import stage

#: A sequence id is a task's number times this, plus the sequence's number in the task.
_PER_TASK = 1 << 33
_MERGED = 1 << 62


@lru_cache(maxsize=2)
def _encoding(definition: bytes) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` file.

    Every entry of such a vocabulary is the result of merging its own text, so
    merging by rank gives the same ids as the file's list of merges.
    """
    spec = json.loads(definition)
    # Bytes that print stand for themselves; the others follow from U+0100 on.
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encoder(definition: bytes) -> Callable[[str], np.ndarray]:
    """A function from text to ids."""
    encoding = _encoding(definition)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern; the slower library has no such limit
            return np.array(Tokenizer.from_str(definition.decode("utf-8")).encode(text, add_special_tokens=False).ids)

    return encode


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    end_id: int,
    window: int = 2048,
    open_windows: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document's ids, followed by ``end_id``, into sequences of at most ``window`` ids.

    One row per piece: the id column, ``start`` (ids of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Each id lies in exactly one
    piece and a sequence has no gaps.  A null or empty text is a document of just
    ``end_id``; a null id is kept; repeated rows are packed each on its own; no rows
    give no pieces.  Other columns are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = docs.schema[id_column].dataType
    fields = [
        StructField(id_column, kind), StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType()),
    ]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        number = count(TaskContext.get().partitionId() * _PER_TASK)
        room: list[tuple[int, int]] = []  # (free ids, sequence) of the open windows, fullest first
        held: dict[int, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = schema or pa.schema(
                [(id_column, batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()),
                 ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                 ("offset", pa.int64()), ("left_open", pa.bool_())]
            )
            done: list[tuple] = []
            for doc, text in zip(*batch.columns):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    n = len(piece)
                    at = bisect_left(room, (n,))
                    if n == window:
                        free, sequence = window, next(number)
                    elif at < len(room):
                        free, sequence = room.pop(at)
                    else:
                        if len(room) == open_windows:
                            done += held.pop(room.pop(0)[1])
                        free, sequence = window, next(number)
                    held.setdefault(sequence, []).append(
                        (doc.as_py(), start, n, piece.tobytes(), len(ids), sequence, window - free, False)
                    )
                    if free > n:
                        insort(room, (free - n, sequence))
                    else:
                        done += held.pop(sequence)
            yield _batch(done, schema)
        if schema:
            yield _batch([(*row[:-1], True) for rows in held.values() for row in rows], schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() * _PER_TASK + _MERGED)
        sequence, filled = next(number), 0
        for batch in batches:
            rows = []
            for doc, start, n, ids, doc_tokens, *_ in zip(*(c.to_pylist() for c in batch.columns)):
                while n:
                    take = min(n, window - filled)
                    rows.append((doc, start, take, ids[: 4 * take], doc_tokens, sequence, filled))
                    start, n, ids, filled = start + take, n - take, ids[4 * take :], filled + take
                    if filled == window:
                        sequence, filled = next(number), 0
            yield _batch(rows, batch.schema)

    packed = stage(
        docs.select(id_column, text_column).mapInArrow(
            place, StructType([*fields, StructField("left_open", BooleanType())])
        ),
        "packed",
    )
    # The open windows of 64 tasks at most 64 * open_windows * window ids: a few MB for one task.
    merged = (
        packed.where("left_open")
        .drop("left_open")
        .repartition(F.shiftright("sequence_id", 33 + 6))
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(merge, StructType(fields))
    )
    return packed.where("not left_open").drop("left_open").unionByName(merged)
