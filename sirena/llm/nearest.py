"""Nearest neighbours by inner product through randomly rotated one-bit codes.

A vector is turned by a random rotation and kept as the signs of its
components, with two scalars: its length and how well the signs fit its
direction.  From these an inner product with any query is estimated, with a bound
on the error.  The likeliest vectors are compared in full first.  Vectors whose upper
bound reaches the k-th best of those are compared too; all others cannot be among
the nearest, but for rare errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirena.llm.storage import stage
from sirena.llm.vectors import commonest_length, is_usable, matrix, rotation

#: Vectors and queries compared by one task at a time.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 1 << 14, 1 << 12


def index_vectors(vectors: DataFrame, size: int, id_column: str, vector_column: str, seed: int = 0) -> DataFrame:
    """``id``, ``vector``, its ``code`` (packed signs), ``length`` and ``fit`` for each row."""
    rotate = rotation(size, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            turned, length = x @ rotate, np.linalg.norm(x, axis=1)
            codes = np.packbits(turned > 0, axis=1)
            fit = np.abs(turned).sum(axis=1) / (length * np.sqrt(size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(length), pa.array(fit)],
                ["id", "vector", "code", "length", "fit"],
            )

    named = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return named.mapInArrow(encode, f"id {dict(named.dtypes)['id']}, vector array<double>, code binary, length double, fit double")


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    error_width: float = 3.0,
) -> DataFrame:
    """For each row with ``is_query`` the ``k`` other rows with the largest inner product.

    Columns ``query_id``, ``rank`` (from 1), the id column and ``score`` (double
    precision, on the original vectors); equal scores go by the smaller id.
    ``error_width`` is how many standard errors an estimate is trusted to lie within.

    Vectors that are null, zero or hold null or non-finite components, those
    without an id, and those not of the commonest length take no part.  Rows that
    share an id count once, with the smallest vector.  Fewer than ``k`` others are all
    returned; no rows give no rows; other columns are not read.
    """
    usable = vectors.where(is_usable(vector_column) & F.col(id_column).isNotNull())
    size = commonest_length(usable, vector_column)
    usable = usable.where(F.size(vector_column) == size).groupBy(id_column).agg(F.min(vector_column).alias(vector_column))
    index = stage(index_vectors(usable, max(size, 1), id_column, vector_column), "vector-codes")
    queries = index.select(F.col("id").alias(id_column), "vector").where(is_query).withColumnRenamed(id_column, "id")
    blocks = -(-index.count() // VECTORS_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    rotate = rotation(max(size, 1), 0)

    def search(mine: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if mine.num_rows and others.num_rows:
            q_ids, q = mine["id"].to_numpy(), matrix(mine["vector"])
            ids, x = others["id"].to_numpy(), matrix(others["vector"])
            order = np.argsort(ids)
            ids, x = ids[order], x[order]
            packed = np.frombuffer(b"".join(others["code"].to_pylist()), np.uint8).reshape(len(ids), -1)[order]
            signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
            length, fit = (others[c].to_numpy()[order] for c in ("length", "fit"))
            spread = error_width * length * np.sqrt(np.maximum(1 - fit**2, 0)) / (fit * np.sqrt(max(size - 1, 1)))
            scale = length / (fit * np.sqrt(size))
            directions, rounding = (x / length[:, None]).astype(np.float32), length * (size + 8) * 2.0**-23
            for at in range(0, len(q), 128):
                part = q[at : at + 128]
                part_ids, part = q_ids[at : at + 128], part / np.linalg.norm(part, axis=1)[:, None]
                guess = ((part @ rotate).astype(np.float32) @ signs.T) * scale
                guess[part_ids[:, None] == ids] = -np.inf
                few = min(4 * k, len(ids))
                likely = np.argpartition(guess, -few, axis=1)[:, -few:]
                for i, query in enumerate(part.astype(np.float32)):

                    def close(rows: np.ndarray) -> tuple[np.ndarray, float]:
                        """Products in single precision with their rounding errors added, and what the k-th best has at least."""
                        products, most = (directions[rows] @ query) * length[rows], rounding[rows]
                        products[ids[rows] == part_ids[i]] = -np.inf
                        least = np.partition(products - most, -k)[-k] if len(rows) > k else -np.inf
                        return products + most, least

                    near = np.flatnonzero(guess[i] + spread >= close(likely[i])[1])
                    upper, least = close(near)
                    near = near[(upper >= least) & (ids[near] != part_ids[i])]
                    # Summed row by row, so that equal vectors have equal scores.
                    scores = (x[near] * q[at + i]).sum(axis=1)
                    top = np.argsort(-scores, kind="stable")[:k]
                    found.append((np.full(len(top), part_ids[i]), ids[near[top]], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    def dealt(df: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Each row to its own block, once for every block of the other side."""
        # Both sides need keys of one type: equal numbers of unlike types go to different tasks.
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    keys = ("query_block", "block")
    by_query = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
    by_vector = dealt(index, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    found = by_query.cogroup(by_vector).applyInArrow(search, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )
