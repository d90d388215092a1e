"""Helpers shared by the operators: staged tables and tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirena.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written table cuts the lineage: what follows survives the loss of any
    executor without recomputing what came before.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file (a few MB at most) in ``folder`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def hash_filter(hashes: DataFrame, most_bits: int = 1 << 28) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may be among those of ``hashes``, a frame of one column.

    It never misses one.  Its bit map, sixteen bits for a hash and 32 MB at most, is
    sent to every task; with very many hashes it lets more of the others through.
    """
    spark = hashes.sparkSession
    n_bits = min(most_bits, 1 << max(15, (16 * hashes.count()).bit_length()))
    place = F.pmod(F.col(hashes.columns[0]), F.lit(n_bits)) + 1
    rows = (
        hashes.groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bits = bytearray(n_bits // 8)
    for part, some in rows:
        bits[(part - 1) * len(some) : part * len(some)] = some
    shared = spark.sparkContext.broadcast(bytes(bits))

    @F.arrow_udf("boolean")
    def may_hold(column: pa.Array) -> pa.Array:
        at = column.to_numpy(zero_copy_only=False) % n_bits
        bits = np.frombuffer(shared.value, np.uint8)
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return may_hold
