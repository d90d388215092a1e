"""Near-duplicate vectors through balanced binary codes and multi-index Hamming tables.

Iterative quantisation learns rotations after which the signs of centred
vectors make balanced codes that lose little.  Codes are cut into substrings, each
the key of a table: similar vectors differ in few bits, so they share the key of
some table.  Vectors that do are compared by their cosine.  How often similar vectors
differ in a bit depends on the data, so it is measured: from it follows how many tables
keep the chance to miss a pair at the threshold below one in a thousand, and which length
of the keys makes tables and buckets cheapest together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirena.llm.components import components
from sirena.llm.storage import stage
from sirena.llm.vectors import commonest_length, is_usable, matrix, rotation

#: Mean chance, at most, that a pair at the threshold shares no key.
MISSED = 0.0005
#: To send a vector to one more table costs about as much as to compare it with this many others.
WORTH = 256
#: Rows of similarities computed at a time.
SLICE = 512
#: Buckets with more vectors are compared in pairs of blocks.
BLOCK = 4096


def learn_rotations(sample: np.ndarray, count: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean direction of ``sample`` and ``count`` rotations side by side."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    centred = unit - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    projected, found = centred @ axes, []
    for seed in range(count):
        turn = rotation(sample.shape[1], seed)
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (left @ right).T
        found.append(axes @ turn)
    return mean, np.hstack(found)


def _moved(unit: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector a random one at that cosine to it."""
    side = np.random.default_rng(0).normal(size=unit.shape)
    side -= (side * unit).sum(axis=1, keepdims=True) * unit
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    return cosine * unit + np.sqrt(1 - cosine**2) * side


def choose_tables(sample: np.ndarray, least: float, n: float) -> tuple[int, int]:
    """Bits in a key and number of tables with which ``n`` vectors of a label, like ``sample``, are compared."""
    mean, turns = learn_rotations(sample, ceil(512 / sample.shape[1]))
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    differ = ((unit - mean) @ turns > 0) != ((_moved(unit, least) - mean) @ turns > 0)
    differ = np.minimum(differ.mean(axis=1), 0.5)  # of each pair: the mean over pairs would hide the hard ones

    def tables(width: int) -> int:
        no_key = 1 - (1 - differ) ** width
        return 1 + bisect_left(range(1, 1 << 14), True, key=lambda t: bool((no_key**t).mean() <= MISSED))

    needed = {width: tables(width) for width in range(1, 31)}
    width = min(needed, key=lambda w: needed[w] * (1 + n / 2**w / WORTH))
    return width, needed[width]


def _similarities(x: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of unit vectors have that cosine or more, a slice of rows at a time."""
    similar = np.empty((len(x), len(x)), bool)
    for s in range(0, len(x), SLICE):
        np.greater_equal(x[s : s + SLICE] @ x.T, least, out=similar[s : s + SLICE])
    return similar | similar.T


def _first_of_components(similar: np.ndarray) -> np.ndarray:
    """For each row the smallest row reachable through the symmetric matrix ``similar``."""
    first, done = np.arange(len(similar)), np.zeros(len(similar), bool)
    for i in range(len(similar)):
        if not done[i]:
            reached = front = np.arange(len(similar)) == i
            while front.any():
                front = similar[front].any(axis=0) & ~reached
                reached = reached | front
            first[reached], done[reached] = i, True
    return first


def similar_vectors(
    vectors: DataFrame,
    least: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    sample: int = 16_384,
) -> DataFrame:
    """Components of vectors of equal label whose cosine is ``least`` or more.

    One row per row: the id column, ``n_links`` (other vectors linked directly) and
    ``component_id``, the smallest id reachable by links, itself included.  At most
    ``sample`` vectors, those with the smallest hashes, are used to learn the codes.

    Rows with a null id or label, with a vector that is null, zero or holds null or
    non-finite components, or one not of the commonest length link with
    nothing.  Equal vectors are linked copies, also when they share an id; they are compared
    with others only once.  No rows give no rows; other columns are not read.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    able = is_usable("vector") & F.col("id").isNotNull() & F.col("label").isNotNull()
    size = commonest_length(rows.where(able), "vector")
    able = able & (F.size("vector") == size)
    distinct = stage(
        rows.where(able).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "distinct"
    )
    sizes = distinct.groupBy("label").count().agg(F.sum(F.col("count") ** 2) / F.sum("count"))
    n = sizes.first()[0]  # vectors of its label that the average vector meets
    if not n:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    chosen = distinct.orderBy(F.xxhash64("node"), "node").limit(sample).select("vector").toArrow()
    learned_from = matrix(chosen["vector"])
    width, tables = choose_tables(learned_from, least, n)
    mean, turns = learn_rotations(learned_from, ceil(width * tables / size))
    turns = turns[:, : width * tables]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            bits = (x / np.linalg.norm(x, axis=1, keepdims=True) - mean) @ turns > 0
            keys = bits.reshape(len(x), tables, width) @ (1 << np.arange(width))
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * tables)
            packed = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, packed], [*batch.schema.names, "keys"])

    codes = distinct.select("label", F.col("vector").cast("array<double>").alias("vector"), "node", "copies")
    schema = ", ".join(f"{name} {kind}" for name, kind in codes.dtypes) + ", keys array<int>"
    coded = stage(codes.mapInArrow(keyed, schema), "vector-keys")
    in_tables = coded.select("*", F.posexplode("keys").alias("at", "key"))
    buckets = (
        in_tables.groupBy("label", "at", "key").agg(F.count("*").alias("n")).where("n > 1")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    )
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    bucket = ("label", "at", "key", "i", "j")
    placed = (
        in_tables.join(buckets, ["label", "at", "key"])
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("*", block.alias("block"), F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))
        .select(*bucket, "block", "node", "copies", "vector", "keys")
        .repartition(*bucket)
        .sortWithinPartitions(*bucket, "node")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links() -> pa.RecordBatch:
            group = pa.Table.from_batches(held)
            at, i, j = (group[c][0].as_py() for c in ("at", "i", "j"))
            node, copies, x = group["node"].to_numpy(), group["copies"].to_numpy(), matrix(group["vector"])
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            similar = _similarities(x, least)
            np.fill_diagonal(similar, False)
            if i != j:  # pairs in one block are compared where it meets itself
                own = group["block"].to_numpy()
                similar &= own[:, None] != own
            a, b = np.nonzero(similar)
            keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)[:, :at]
            # A pair counts in the first table in which it meets.
            new = np.concatenate([~(keys[a[s : s + 65536]] == keys[b[s : s + 65536]]).any(axis=1) for s in range(0, len(a), 65536)] or [[]])
            counts = np.bincount(a, new * copies[b], len(node)).astype(np.int64)
            linked = similar.any(axis=1)
            first = _first_of_components(similar) if len(a) else np.arange(len(node))
            return pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(node[first][linked]), pa.array(counts[linked])], ["a", "b", "links"]
            )

        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in bucket)))
            start = 0
            for end in range(1, len(keys) + 1):
                if end == len(keys) or keys[end] != keys[start]:
                    if held and tuple(held[0][c][0].as_py() for c in bucket) != keys[start]:
                        yield links()
                        held.clear()
                    held.append(batch.slice(start, end - start))
                    start = end
        if held:
            yield links()

    found = stage(placed.mapInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    summary = (
        distinct.join(counts, "node", "left").join(components(found.select("a", "b")), "node", "left")
        .select(
            "label", "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    alone = rows.where(~F.coalesce(able, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    return (
        rows.where(able).join(summary, ["label", "vector"]).select("id", "n_links", "component_id")
        .unionByName(alone).withColumnRenamed("id", id_column)
    )
