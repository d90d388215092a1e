"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

Similar sets differ in few n-grams.  Cut both by hash into more parts than they
can differ in, and some parts must be equal.  A document that shares fewer parts with
all others than it would with a similar one needs no comparison; those left that share
a part are gathered into clusters.  In a cluster the
sets, in one order of n-grams with the rarest first, are stored in a prefix tree.  Each set is
joined with the whole tree at once: sets with a common beginning share the count
of their overlap, and a branch is left as soon as the n-grams still to come
cannot reach the similarity.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from sirena.llm.components import components
from sirena.llm.storage import hash_filter, stage

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: A cluster with more sets or n-grams than this is compared in pairs of blocks.
BLOCK_SETS, BLOCK_GRAMS = 2000, 1 << 19
#: Documents whose keys a task holds at a time.
DOCUMENTS_AT_ONCE = 1000


class _Words(dict):
    """Hash by word, emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 16:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


_words = _Words()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _M1
    return x ^ (x >> np.uint64(29))


def gram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``n``-word sequences of ``text``.

    Words lie between ASCII white space, with A-Z lower-cased.  Fewer than ``n``
    words are one sequence; no words are no sequence.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = _mixed(grams + hashes[i : len(words) - width + 1 + i])
    return np.unique(grams)


@lru_cache(maxsize=4)
def _levels(num: int, den: int) -> tuple[list[int], list[int]]:
    """Size classes: the least size of each, and the most by which two similar sets of at most its size differ.

    The smaller of two similar sets is in the class of the larger or the one before.
    """
    starts, differ = [1], []
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * den // num)))
        differ.append((den - num) * 2 * (starts[-1] - 1) // (den + num))
    return starts, differ


def part_keys(grams: np.ndarray, num: int, den: int) -> tuple[np.ndarray, list[int]]:
    """Keys of the set's parts in two size classes, and how many of each class a similar set shares at least.

    The lowest bit of a key tells the class, even or odd, and is the place of its number.
    """
    least = [0, 0]
    if not len(grams):
        return np.empty(0, np.int64), least
    starts, differ = _levels(num, den)
    own = bisect_right(starts, len(grams)) - 1
    values, keys = _mixed(grams * _M2), []
    for level in (own, own + 1):
        most = differ[level]
        if not most:
            continue  # only equal sets are similar here
        parts = np.uint64(most + 4 + most // 4)
        part = ((grams >> np.uint64(32)) * parts) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        where = part[first] + np.uint64(level << 40)
        of_level = _mixed(np.add.reduceat(values, first) + where * _M2)
        if len(first) <= most:  # too few parts hold anything to be sure: such sets meet here
            of_level = np.append(of_level, _mixed(np.array([level], np.uint64)))
        keys.append(of_level >> np.uint64(1) << np.uint64(1) | np.uint64(level & 1))
        least[level & 1] = max(len(first) - most, 0)
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64), least


def _sharing(by_key: DataFrame, least: DataFrame) -> DataFrame:
    """The rows ``short``, ``key`` whose set shares as many keys of that size class as ``least`` asks for."""
    key = Window.partitionBy("key")
    shared = stage(
        by_key.select("short", "key", F.min("short").over(key).alias("low"), F.max("short").over(key).alias("high"))
        .where("low != high")
        .select("short", "key"),
        "shared-keys",
    )
    odd = F.col("key").bitwiseAND(1).alias("odd")
    enough = (
        shared.groupBy("short", odd).agg(F.count("*").alias("n"))
        .join(least, "short")
        .where(F.col("n") >= F.get("least", F.col("odd").cast("int")))
        .select("short", "odd")
    )
    return shared.select("*", odd).join(enough, ["short", "odd"], "left_semi").select("short", "key")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PrefixTree:
    """Sets of numbers in ascending order; runs without a branch are few nodes, each as long as all before it.

    Nodes are numbered level by level, so that the children of each follow one another.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        runs, rows = [], []
        todo = [(0, len(order), 0)]
        for lo, hi, depth in todo:  # grows on the way
            first, last = sets[order[lo]], sets[order[hi - 1]]
            n = min(len(first), len(last))
            unequal = np.flatnonzero(first[depth:n] != last[depth:n])
            end = min(depth + int(unequal[0]) if len(unequal) else n, max(16, 2 * depth))
            at = lo
            while at < hi and len(sets[order[at]]) == end:
                at += 1
            ending, child = at - lo, len(todo)
            while at < hi:
                head, start = sets[order[at]][end], at
                while at < hi and sets[order[at]][end] == head:
                    at += 1
                todo.append((start, at, end))
            runs.append(first[depth:end])
            rows.append((lo, hi, end, end - depth, int(first[end - 1]) if end else -1, ending, child, len(todo) - child))
        self.order, self.grams = np.array(order), np.concatenate(runs)
        self.lo, self.hi, self.depth, self.length, self.last, self.ending, self.child, self.children = np.array(rows).T
        self.start = np.cumsum(self.length) - self.length
        self.smallest, self.largest = self._extremes(np.array([len(s) for s in sets]))

    def _extremes(self, of_set: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest value among the sets at or below each node."""
        values = np.append(of_set[self.order], 0)
        spans = np.stack([self.lo, self.hi], 1).ravel()
        return np.minimum.reduceat(values, spans)[::2], np.maximum.reduceat(values, spans)[::2]

    def linked(self, num: int, den: int) -> list[int]:
        """For each set the number of the first set of its component under similarity >= num / den."""
        root = list(range(len(self.sets)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        inside = np.zeros(int(self.grams.max(initial=0)) + 1, bool)
        for x, grams in enumerate(self.sets):
            if x % 64 < 2:
                known = np.array([find(i) for i in range(len(root))])
                low, high = self._extremes(known)
            inside[grams] = True
            nodes, shared = np.zeros(1, int), np.zeros(1, int)
            while len(nodes):
                # A branch whose sets are all in the component of x has nothing to add.
                new = (low[nodes] != known[x]) | (high[nodes] != known[x])
                nodes, shared = nodes[new], shared[new]
                length, depth = self.length[nodes], self.depth[nodes]
                found = np.append(0, np.cumsum(inside[self.grams[_ranges(self.start[nodes], length)]]))
                ends = np.cumsum(length)
                shared = shared + found[ends] - found[ends - length]
                left = len(grams) - np.searchsorted(grams, self.last[nodes], "right")
                # The best size below is the one that all grams left of x could fill.
                size = np.clip(depth + left, self.smallest[nodes], self.largest[nodes])
                most = shared + np.minimum(size - depth, left)
                near = den * most >= num * (len(grams) + size - most)
                similar = nodes[near & (den * shared >= num * (len(grams) + depth - shared))]
                for y in self.order[_ranges(self.lo[similar], self.ending[similar])].tolist():
                    if (a := find(x)) != (b := find(y)):
                        root[max(a, b)] = min(a, b)
                nodes, shared = nodes[near], shared[near]
                shared = np.repeat(shared, self.children[nodes])
                nodes = _ranges(self.child[nodes], self.children[nodes])
            inside[grams] = False
        return [find(i) for i in range(len(root))]


def _meeting(sets: list[np.ndarray], num: int, den: int) -> list[list[int]]:
    """Groups of sets outside which none is similar to one inside; sets similar to no other are left out.

    ``sets`` hold ranks with the rarest n-gram first.  Similar sets share one of the
    rarest n-grams of each: as many as may be missing from the other, and one more.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    holder: dict[int, int] = {}
    for i, grams in enumerate(sets):
        for gram in grams[: len(grams) - -(-len(grams) * num // den) + 1].tolist():
            a, b = find(holder.setdefault(gram, i)), find(i)
            root[max(a, b)] = min(a, b)
    groups: dict[int, list[int]] = {}
    for i in range(len(sets)):
        groups.setdefault(find(i), []).append(i)
    return [group for group in groups.values() if len(group) > 1]


def similar_sets(sets: list[np.ndarray], num: int, den: int) -> list[int]:
    """For each set of hashes the number of the first set of its component."""
    values, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.uint32)
    rank[np.argsort(n, kind="stable")] = np.arange(len(values), dtype=np.uint32)  # rare first: branches end early
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    ranked = [np.sort(s) for s in np.split(rank[at], cuts)]
    first = list(range(len(sets)))
    for group in _meeting(ranked, num, den):
        for i, root in zip(group, PrefixTree([ranked[i] for i in group]).linked(num, den)):
            first[i] = group[root]
    return first


def similar_documents(
    docs: DataFrame,
    n: int = 5,
    num: int = 80,
    den: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Components of documents whose ``n``-gram sets have Jaccard similarity of ``num / den`` or more.

    One row per row of ``docs``: ``doc`` (its id), ``text_hash`` (``xxhash64`` of
    the text, which tells apart rows that share an id), ``n_grams`` and
    ``component``, the smallest id reachable by links, itself included.  A null,
    empty or blank text has no n-grams and links with nothing, not even its like.
    Rows without an id take part; a component of only such rows has a null id.
    No rows give no rows; other columns are not read.
    """
    texts = docs.select(
        F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text")
    )

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in (b.slice(at, DOCUMENTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            nodes, sizes, keys, least = [], [], [], []
            if len(seen) > 10 * DOCUMENTS_AT_ONCE:
                seen.clear()
            for text in batch.column(2):
                grams = gram_set(text.as_py(), n)
                node = xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None
                # One copy of a set is enough to find its neighbours.
                own = (None, None) if node is None or node in seen else part_keys(grams, num, den)
                keys.append(own[0])
                least.append(own[1])
                seen.add(node)
                nodes.append(node)
                sizes.append(len(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(least, pa.list_(pa.int32()))],
                ["doc", "text_hash", "node", "n_grams", "keys", "least"],
            )
        _words.clear()  # the process lives on for other tasks

    schema = StructType(
        [*texts.schema.fields[:2], StructField("node", BinaryType()), StructField("n_grams", LongType()),
         StructField("keys", ArrayType(LongType())), StructField("least", ArrayType(IntegerType()))]
    )
    known = stage(texts.mapInArrow(keyed, schema), "gram-sets")

    # Keys travel with a short hash of their set, as most of them are shared by no other.
    short = F.xxhash64("node").alias("short")
    least = known.where("least is not null").select(short, "least").distinct()
    by_key = known.select(short, F.explode("keys").alias("key"))
    for _ in range(2):  # what the first pass leaves out no longer counts in the second
        by_key = _sharing(by_key, least)
    first = F.min("short").over(Window.partitionBy("key"))
    clusters = components(by_key.select(F.col("short").alias("a"), first.alias("b")).where("a != b").distinct())

    nodes = known.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.max("n_grams").alias("n_grams"), F.count("*").alias("copies")
    )
    links = components(_verified(texts, nodes, clusters, n, num, den))
    # The smallest id of a component: over its sets, then back to each set.
    rooted = nodes.join(links, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "doc", "copies")
    smallest = rooted.groupBy("root").agg(F.min("doc").alias("component"))
    of_node = rooted.join(smallest, "root").select("node", "component", "copies")
    # Sets that make up a thousandth of all rows or more are a thousand at most: their rows need no shuffle.
    often = F.col("copies") * 1000 >= known.count()
    common, columns = F.broadcast(of_node.where(often).drop("copies")), ("doc", "text_hash", "n_grams")
    return (
        known.join(common, "node").select(*columns, "component")
        .unionByName(known.join(common, "node", "left_anti").join(of_node.where(~often), "node").select(*columns, "component"))
        .unionByName(known.where("node is null").select(*columns, F.col("doc").alias("component")))
    )


def _verified(texts: DataFrame, nodes: DataFrame, clusters: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """Edges ``a``, ``b`` that span the components of truly similar sets in each cluster."""
    members = stage(
        clusters.select(F.col("node").alias("short"), F.col("root").alias("cluster"))
        .unionByName(clusters.select(F.col("root").alias("short"), F.col("root").alias("cluster")).distinct())
        .join(nodes.withColumn("short", F.xxhash64("node")), "short")
        .drop("short", "copies"),
        "members",
    )
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks")
    )
    block, other = F.pmod(F.hash("node"), F.col("blocks")), F.col("other")
    placed = (
        members.join(blocks, "cluster")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("node", "cluster", "doc", F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))
    )

    def join_sets(group: pa.Table) -> pa.Table:
        sets: dict[bytes, np.ndarray] = {}
        for node, text in zip(group["node"], group["text"]):
            grams = gram_set(text.as_py(), n)
            # Another row may share the id of the one that is wanted.
            if xxhash.xxh3_128_digest(grams.tobytes()) == node.as_py():
                sets[node.as_py()] = grams
        _words.clear()
        names = sorted(sets)
        roots = similar_sets([sets[k] for k in names], num, den) if names else []
        pairs = [(names[i], names[r]) for i, r in enumerate(roots) if i != r]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})

    wanted = placed.withColumnRenamed("doc", "wanted")
    # Most documents are in no cluster: their texts are not worth shuffling.
    is_wanted = hash_filter(members.select(F.xxhash64("doc")))
    return (
        texts.where(is_wanted(F.xxhash64("doc")))
        .select("doc", "text")
        .join(wanted, F.col("doc").eqNullSafe(F.col("wanted")))
        .select("cluster", "i", "j", "node", "text")
        .groupBy("cluster", "i", "j")
        .applyInArrow(join_sets, "a binary, b binary")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` without those similar to one with a smaller id; ``settings`` as in ``similar_documents``.

    Of each component the document with the smallest id stays, and so does every
    document without words.  Components in which no row has an id stay whole.
    """
    found = similar_documents(docs, id_column=id_column, text_column=text_column, **settings)
    dropped = found.where(~F.col("doc").eqNullSafe(F.col("component"))).select("doc", "text_hash").distinct()
    same = F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
    return rows.join(dropped, same, "left_anti").select("row.*")
