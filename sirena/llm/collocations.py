"""Word sequences that occur more often than their parts suggest.

Texts are cut by prefix-free parsing: a chunk begins at every trigger word, which
its hash decides, and reaches into the next chunk as far as a phrase can.  Equal
passages give equal chunks wherever they stand, so the corpus becomes a dictionary of
chunks with frequencies, and phrases are counted inside distinct chunks only, weighted,
each where its first word belongs to the chunk.

Most phrases are rare.  A count-min sketch of the weighted phrases comes first, and only
those that may be frequent are counted exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirena.llm.sketch import Words, count_min, kept_texts, mixed, sequences, together
from sirena.llm.storage import stage

#: One word in so many begins a chunk.
TRIGGER = 16
#: Marks that end a piece of text, all read as a full stop, and A-Z in lower case.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = ord(".")
_PLAIN[65:91] += 32
_APART = np.isin(np.arange(256), list(b" \t."))


def _left(words: Words) -> np.ndarray:
    """How many words there are from each to the end of its piece."""
    marks = np.append(0, np.cumsum(words.data == ord(".")))
    last = np.ones(len(words), bool)
    last[:-1] = (marks[words.ends[:-1]] < marks[words.starts[1:]]) | (words.text[:-1] != words.text[1:])
    stops, here = np.flatnonzero(last), np.arange(len(words))
    return stops[np.searchsorted(stops, here)] + 1 - here


def chunks(texts: pa.Array, most: int) -> Iterator[tuple[int, int, bytes]]:
    """The chunks of ``texts``: number of the text, words that belong to the chunk, and those with up to ``most - 1`` after."""
    words = Words(texts, _APART, _PLAIN)
    if not len(words):
        return
    left = _left(words)
    data, places = kept_texts(words, np.ones(len(words), bool), np.where(left == 1, ord("."), 32))
    begins = words.hashes() % np.uint64(TRIGGER) == 0
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(words))
    reach = end + np.minimum(most - 1, left[end - 1] - 1)
    data = data.tobytes()
    parts = zip(places[words.starts[start]].tolist(), places[words.ends[reach - 1]].tolist())
    yield from zip(words.text[start].tolist(), (end - start).tolist(), (data[a:b] for a, b in parts))


class Phrases:
    """The phrases of 1 to ``most`` words that begin in the first ``own`` words of some chunks, with their counts."""

    def __init__(self, groups: list[str], own: np.ndarray, weights: np.ndarray, texts: pa.Array, most: int):
        self.words = words = Words(texts, _APART)
        left, hashes = _left(words), words.hashes()
        begins = np.arange(len(words)) - words.first[words.text] < own[words.text]
        of_group = {g: xxhash.xxh3_64_intdigest(g) for g in set(groups)}
        salt = np.array([of_group[g] for g in groups], np.uint64)[words.text]
        at = [np.flatnonzero(begins & (left >= n)) for n in range(1, most + 1)]
        keys = [mixed(sequences(hashes, n + 1)[i] + salt[i]) + np.uint64(n) for n, i in enumerate(at) if len(i)]
        self.keys = np.concatenate(keys or [np.empty(0, np.uint64)])
        self.at, self.size = np.concatenate(at), np.repeat(np.arange(1, most + 1), [len(i) for i in at])
        self.chunk = words.text[self.at]
        self.weight = weights[self.chunk]

    def text(self, i: int) -> bytes:
        at = self.at[i]
        return self.words.data[self.words.starts[at] : self.words.ends[at + self.size[i] - 1]].tobytes()


def phrase_counts(docs: DataFrame, most: int, least: int, group_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of 1 to ``most`` words that occur ``least`` times in their group, and words per group.

    The first frame has ``lang``, ``phrase``, ``size`` and ``f``, the second ``lang`` and ``n``.
    """
    groups = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("binary").alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, int, bytes]] = Counter()

        def counted() -> pa.RecordBatch:
            langs, own, texts = zip(*seen) if seen else ((), (), ())
            columns = [pa.array(langs, pa.string()), pa.array(own, pa.int32()), pa.array(list(seen.values()), pa.int64()), pa.array(texts, pa.binary())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "own", "n", "chunk"])

        for batch in batches:
            for part in together(batch):
                langs = part.column(0).to_pylist()
                seen.update((langs[text], own, chunk) for text, own, chunk in chunks(part.column(1), most))
                if len(seen) > 1 << 17:
                    yield counted()
        yield counted()

    dictionary = stage(
        groups.mapInArrow(parse, "lang string, own int, n long, chunk binary")
        .groupBy("lang", "own", "chunk").agg(F.sum("n").alias("n")).select("lang", "own", "n", "chunk"),
        "chunks",
    )

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Phrases]]:
        for batch in batches:
            for part in together(batch):
                langs, own, n, texts = part.columns
                yield langs.to_pylist(), Phrases(langs.to_pylist(), own.to_numpy(), n.to_numpy(), texts, most)

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, found in phrases(batches):
            yield found.keys, found.weight

    size = dictionary.agg(F.sum(F.octet_length("chunk"))).first()[0] or 0
    sketch = count_min(dictionary, weighted, size // 6, min(least, 255))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases that may be frequent with their counts, and as size 0 the words of each group."""
        held: list[tuple[str, bytes, int]] = []  # language, phrase and size
        keys, sums, place = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)  # sorted; place: in held
        totals: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            langs, texts, sizes = zip(*held, *((lang, b"", 0) for lang in totals)) if held or totals else ((),) * 3
            counts = np.concatenate([sums[np.argsort(place)], np.fromiter(totals.values(), np.int64)])
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(counts)],
                ["lang", "phrase", "size", "f"],
            )

        for langs, found in phrases(batches):
            some = np.flatnonzero(sketch.may_hold(found.keys))
            here, first, which = np.unique(found.keys[some], return_index=True, return_inverse=True)
            counts = np.bincount(which, found.weight[some], len(first)).astype(np.int64)
            at = np.searchsorted(keys, here)
            known = at < len(keys)
            known[known] = keys[at[known]] == here[known]
            sums[at[known]] += counts[known]
            new = ~known
            place = np.insert(place, at[new], np.arange(len(held), len(held) + new.sum()))
            keys, sums = np.insert(keys, at[new], here[new]), np.insert(sums, at[new], counts[new])
            held += [(langs[found.chunk[i]], found.text(i), int(found.size[i])) for i in some[first[new]].tolist()]
            single = found.size == 1
            for chunk, n in enumerate(np.bincount(found.chunk[single], found.weight[single], len(langs)).astype(np.int64).tolist()):
                totals[langs[chunk]] += n
            if len(held) > 1 << 17:
                yield counted()
                held, keys, sums, place = [], keys[:0], sums[:0], place[:0]
                totals.clear()
        yield counted()

    counts = stage(
        dictionary.mapInArrow(frequent, "lang string, phrase string, size int, f long")
        .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
        .where((F.col("f") >= least) | (F.col("size") == 0)),
        "phrases",
    )
    return counts.where("size > 0"), counts.where("size = 0").select("lang", F.col("f").alias("n"))


def _words(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(
    docs: DataFrame,
    most: int = 3,
    least: int = 10,
    top: int = 2000,
    inside: int = 50,
    group_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``most`` words per language by how closely their words belong together.

    A phrase lies between marks ``.,;:!?`` or line ends, with A-Z lower-cased, and occurs
    ``a`` times, at least ``least``.  Cut in two parts that occur ``l`` and ``r`` times, its
    score is 1,000,000 a a / (l r), rounded down; the cut with the lowest score counts,
    the first of several.  A phrase is left out if a longer one around it occurs at least
    ``inside`` percent as often.  Columns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``; equal scores are ordered by ``a``,
    then phrase.

    Rows without a language are one of their own, ``und``.  Null and empty texts have no
    words; repeated rows count each; no rows give no phrases.  Other columns are not read.
    """
    counts, totals = phrase_counts(docs, most, least, group_column, text_column)
    candidates = counts.where("size > 1").withColumnRenamed("f", "a")
    cut = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), _words(1, k).alias("head"), _words(k + 1, F.col("size")).alias("tail")),
    )
    cuts = candidates.select("lang", "phrase", "a", F.explode(cut).alias("cut")).select("lang", "phrase", "a", "cut.*")
    parts = counts.select("lang", "phrase", "f")
    exact = F.expr("cast(a as decimal(19, 0)) * a * 1000000 div (cast(l as decimal(19, 0)) * r)")
    scored = (
        cuts.join(parts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Every shorter phrase inside a candidate, with the count of the most frequent one around it.
    lengths = candidates.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = F.transform(
        F.sequence(F.lit(1), F.col("size") - F.col("length") + 1), lambda first: _words(first, F.col("length"))
    )
    around = (
        lengths.select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    scored = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True))
    )
    # First within parts of a language, so that no task sorts all its phrases.
    ranked = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(64)))
    for groups in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
