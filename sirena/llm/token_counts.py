"""Counting tokens through pre-token frequencies.

A tokenizer never joins text across white space, so a document's count is the
sum over its distinct white-space separated pre-tokens of frequency times
pieces.  Pieces are counted once per distinct pre-token of the whole corpus.
Very frequent pre-tokens, whose number is bounded, are known to every task; the
rest are joined, and none of those is frequent enough to burden one task.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirena.llm.storage import stage

#: A pre-token is frequent from this share of all occurrences on, so there are at most 2**20 frequent ones.
FREQUENT_SHARE = 2.0**-20
#: Longer pre-tokens are always joined, so that the frequent ones fit in memory.
FREQUENT_LENGTH = 64

#: U+001C to U+001F separate words for ``str.split`` but are ordinary characters for tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile("[^\\S\x1c-\x1f]+")


def pre_tokens(text: str | None) -> list[str]:
    """The parts of ``text`` between white space; none for a null or blank text."""
    if not text:
        return []
    if _SEPARATORS.search(text):
        return [part for part in _WHITE.split(text) if part]
    return text.split()


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's other cores are taken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(
    docs: DataFrame, tokenizer: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokens of every text under a ``tokenizers`` file that drops white space.

    One row per row of ``docs``: the id column, ``n_bytes`` (UTF-8) and
    ``n_tokens``, without added special tokens; special strings in a text count
    as the library counts them.  A null or empty text has 0 of both; null ids and
    repeated rows are kept; no rows give no rows.  Other columns are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pre_tokens(text.as_py()))
                if len(seen) > 1 << 18:
                    yield pa.RecordBatch.from_pydict({"piece": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["piece", "n"]
        )

    @F.arrow_udf("int")
    def pieces_in(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _tokenizer(shared.value).encode_batch_fast
        for batch in batches:
            found: list[int] = []
            for at in range(0, len(batch), 1000):
                texts = batch.slice(at, 1000).to_pylist()
                found += (len(e) for e in encode(texts, add_special_tokens=False))
            yield pa.array(found, pa.int32())

    counted = stage(
        docs.select(text_column)
        .mapInArrow(frequencies, "piece string, n long")
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .select("piece", "n", pieces_in("piece").alias("pieces")),
        "pre-tokens",
    )
    least = (counted.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE
    is_frequent = (F.col("n") >= least) & (F.length("piece") <= FREQUENT_LENGTH)
    frequent = spark.sparkContext.broadcast(
        dict(map(tuple, counted.where(is_frequent).select("piece", "pieces").collect()))
    )

    def split_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per rare pre-token of a document; the first also carries what is known of the document."""
        known = frequent.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                source, pieces, times, sums, sizes = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    total, first = 0, len(pieces)
                    for piece, n in Counter(pre_tokens(text)).items():
                        if (found := known(piece)) is None:
                            pieces.append(piece)
                            times.append(n)
                        else:
                            total += found * n
                    if len(pieces) == first:  # no pre-token has a blank: joins with nothing, spread over the tasks
                        pieces.append(f" {at + i}")
                        times.append(0)
                    more = len(pieces) - first - 1
                    source += [i] * (more + 1)
                    sums += [total] + [None] * more
                    sizes += [len((text or "").encode("utf-8"))] + [None] * more
                rows = pa.array(source, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(2).take(rows), pa.array(pieces, pa.string()),
                     pa.array(times, pa.int32()), pa.array(sums, pa.int64()), pa.array(sizes, pa.int64())],
                    ["doc", "text_hash", "piece", "times", "known", "n_bytes"],
                )

    schema = (
        StructType()
        .add("doc", docs.schema[id_column].dataType)
        .add("text_hash", "integer")
        .add("piece", "string")
        .add("times", "integer")
        .add("known", "long")
        .add("n_bytes", "long")
    )
    # Documents are told apart by id and text, so rows that share an id are counted each on its own.
    return (
        docs.select(id_column, text_column, F.hash(text_column))
        .mapInArrow(split_known, schema)
        .join(counted.where(~is_frequent).select("piece", "pieces"), "piece", "left")
        .groupBy("doc", "text_hash")
        .agg(
            F.sum(F.coalesce("known", F.lit(0)) + F.coalesce(F.col("times") * F.col("pieces"), F.lit(0))).alias("total"),
            F.max("n_bytes").alias("n_bytes"),
            F.count("known").alias("copies"),
        )
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(F.col("doc").alias(id_column), "n_bytes", F.expr("total div copies").alias("n_tokens"))
    )
