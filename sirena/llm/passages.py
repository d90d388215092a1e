"""Removing passages that an earlier document already holds.

A passage is a window of consecutive words.  Most windows occur once, so a count-min
sketch comes first: every partition counts its own, the merged sketches never
underestimate, and only windows estimated to repeat are shuffled and grouped exactly.

The sketch need not count every window.  The sequence of ``ANCHOR`` words with the
smallest hash in a window is its anchor: equal windows have equal anchors, and
neighbouring windows mostly share one, so counting anchors bounds the counts of
windows with a quarter of the entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sirena.llm.sketch import Words, count_min, kept_texts, mixed, sequences, together
from sirena.llm.storage import stage

#: Words of an anchor, or of the window if that is shorter.
ANCHOR = 8

#: ASCII white space separates words.
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


class Windows:
    """The windows of ``n`` words of some texts: for each the number ``at`` of its first word, its text, key and anchor."""

    def __init__(self, texts: pa.Array, n: int):
        self.words = words = Words(texts, WHITE)
        hashes = words.hashes()
        count = max(len(words) - n + 1, 0)
        self.at = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
        self.text = words.text[self.at]
        self._hashes, self._n = hashes, n
        width = min(ANCHOR, n)
        grams = sequences(hashes, width) if count else hashes
        least = grams[:count].copy()
        for i in range(1, n - width + 1):
            np.minimum(least, grams[i : i + count], out=least)
        self.anchors = least[self.at]

    def keys(self, some: np.ndarray) -> np.ndarray:
        """128 bits for each of ``some`` windows."""
        if not len(some):
            return np.empty((0, 2), np.int64)
        other = mixed(self._hashes + np.uint64(1))
        return np.stack([sequences(h, self._n)[self.at[some]] for h in (self._hashes, other)], 1).view(np.int64)

    def anchor_places(self) -> np.ndarray:
        """Anchors, each once for the neighbouring windows that share it, but anew in every text."""
        new = np.ones(len(self.anchors), bool)
        new[1:] = (self.anchors[1:] != self.anchors[:-1]) | (self.text[1:] != self.text[:-1])
        return self.anchors[new]


def drop_repeated_passages(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that a document with a smaller id also holds.

    Words lie between ASCII white space and are compared as they are.  Windows are
    judged on the texts given, not on what is left of them.  Returns the rows of
    ``docs`` as struct ``row`` with ``text`` (words left, joined by a space),
    ``n_words`` and ``n_removed`` beside it, so that no column of ``docs`` can clash.

    A null or empty text has no words and becomes ``''``; one shorter than a window
    only has its white space changed.  Rows that share an id are one document, and so
    are all rows without an id, which comes before any other.  No rows give no rows.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, None]]:
        for batch in batches:
            for part in together(batch):
                yield Windows(part.column(0), window).anchor_places(), None

    sketch = count_min(texts.select(F.col("text").cast("binary")), anchors, size // 8, least=2)

    def repeats(windows: Windows) -> np.ndarray:
        return np.flatnonzero(sketch.may_hold(windows.anchors))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that may repeat, with the smallest id among the texts hashed together."""
        for batch in batches:
            for part in together(batch):
                windows = Windows(part.column(1), window)
                some = repeats(windows)
                ids = part.column(0)
                order = pc.rank(ids, null_placement="at_start").to_numpy()[windows.text[some]]
                keys = windows.keys(some)
                by_key = np.lexsort((order, keys[:, 1], keys[:, 0]))
                keys = keys[by_key]
                first = np.ones(len(keys), bool)
                first[1:] = (keys[1:] != keys[:-1]).any(axis=1)
                keys = keys[first]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(windows.text[some[by_key[first]]])), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                    ["doc", "key", "rest"],
                )

    schema = StructType().add(texts.schema["doc"]).add("key", "long").add("rest", "long")
    # Of every suspect exactly one document is the first; any other that holds it loses it.
    own = (
        texts.select("doc", F.col("text").cast("binary"))
        .mapInArrow(suspects, schema)
        .groupBy("key", "rest")
        .agg(F.min(F.struct("doc")).alias("first"))
        .groupBy("first.doc")
        .agg(F.collect_list("key").alias("keys"))
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        done: list[pa.Array] = []
        for texts, own in batches:
            batch = pa.RecordBatch.from_arrays([own, texts], ["own", "text"])
            for part in [*together(batch)] or [batch]:
                windows = Windows(part.column(1), window)
                some, words = repeats(windows), windows.words
                lists = pc.fill_null(pc.list_value_length(part.column(0)), 0).to_numpy(zero_copy_only=False)
                # Keys are told apart by text, so that only its own first windows count.
                salt = mixed(np.arange(len(lists), dtype=np.uint64)).view(np.int64)
                first = part.column(0).flatten().to_numpy() ^ np.repeat(salt, lists)
                lost = windows.at[some[~np.isin(windows.keys(some)[:, 0] ^ salt[windows.text[some]], first)]]
                edges = np.zeros(len(words) + 1, np.int32)
                edges[lost] += 1
                edges[lost + window] -= 1
                kept = np.cumsum(edges[:-1]) == 0
                data, places = kept_texts(words, kept)
                n_words = np.diff(words.first)
                n_kept = np.diff(np.append(0, np.cumsum(kept))[words.first])
                cut = pa.Array.from_buffers(pa.string(), len(n_words), [None, pa.py_buffer(places[words.bounds].astype(np.int32)), pa.py_buffer(data)])
                done.append(pa.StructArray.from_arrays([cut, pa.array(n_words), pa.array(n_words - n_kept)], ["text", "n_words", "n_removed"]))
            yield pa.concat_arrays(done)
            done.clear()

    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return (
        rows.join(stage(own, "first-holders"), F.col("id").eqNullSafe(F.col("doc")), "left")
        .select("row", without("text", "keys").alias("cut"))
        .select("row", "cut.*")
    )
