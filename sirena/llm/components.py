"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirena.llm.storage import stage


def _contracted(links: DataFrame) -> DataFrame:
    """The same components with each task's own links joined into stars, a million nodes at a time."""

    def join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict = {}

        def find(node):
            while (up := root.setdefault(node, node)) != node:
                root[node] = node = root[up]
            return node

        def stars() -> pa.RecordBatch:
            pairs = [(node, top) for node in list(root) if (top := find(node)) != node]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c in (list(zip(*pairs)) or [[], []])], ["node", "root"])

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = find(a), find(b)
                if a != b:
                    root[max(a, b)] = min(a, b)
            if len(root) > 1 << 20:
                yield stars()
                root.clear()
        if kind is not None:
            yield stars()

    return links.mapInArrow(join_links, links.schema)


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every node that is not its own root.

    ``edges`` has columns ``a`` and ``b`` of one orderable type without nulls.
    Edges are moved, in turn, to the smallest neighbour of the larger and of the
    smaller end, until every component is a star; tasks join the links they hold first.  Each round is written to the
    shared folder; nothing but two numbers per round reaches the driver.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = stage(_contracted(links.where("node != root").distinct()), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()) != before:
        before = now
        if not now[0]:
            break
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        larger = (
            both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        ).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (
            larger.join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .where("node != root")
            .unionByName(least.withColumnRenamed("least", "root"))
        )
        links = stage(_contracted(smaller.distinct()), "links")
    return links
