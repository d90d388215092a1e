"""Grouping rare spellings with the frequent word that they are one edit away from.

With one edit, one half of a word stays as it is.  The vocabulary is therefore dealt out
by either half, so that words to compare meet, and indexed there: an FM-index over
the delimited words gives, for any sequence of letters, the interval of suffixes that
begin with it.  A search starts at the end of a word, matches its half exactly and goes
on across the other half, trying every letter once.  For the first half the index holds
the words backwards, so both directions are searched alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirena.llm.storage import stage

LETTERS = "A-Za-zÀ-ÿ"
#: About so many words are indexed together.
INDEXED = 1 << 15
#: So many words are looked up at once.
AT_ONCE = 1 << 11

_END, _DELIMITER, _FIRST = 0, 1, 2  # symbols of an index; letters follow


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order, by doubling the length that is compared."""
    rank, width = text.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == len(text) - 1:
            return order
        width *= 2


class FmIndex:
    """Words of one length, rows of ``words``, as symbols from ``_FIRST`` on."""

    def __init__(self, words: np.ndarray):
        n, self.length = words.shape
        text = np.append(np.column_stack((np.full(n, _DELIMITER), words)).ravel(), (_DELIMITER, _END))
        self.suffixes = _suffix_array(text)
        self.symbols = int(text.max()) + 1
        self.start = np.append(0, np.cumsum(np.bincount(text, minlength=self.symbols + 1)))
        before = np.zeros((len(text) // 64 + 1) * 64, np.int64) - 1
        before[: len(text)] = text[self.suffixes - 1]
        # The last row stands for letters that no word has.
        self.bits = np.stack([np.packbits(before == s, bitorder="little").view(np.uint64) for s in range(self.symbols + 1)])
        counts = np.cumsum(np.bitwise_count(self.bits), axis=1, dtype=np.int64)
        self.counts = np.pad(counts, ((0, 0), (1, 0)))[:, :-1]

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol precedes one of the first ``at`` suffixes."""
        block, mask = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[symbols, block] + np.bitwise_count(self.bits[symbols, block] & mask)

    def _extend(self, found: tuple[np.ndarray, ...], symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Intervals after putting a symbol in front; those left empty are dropped."""
        which, low, high = found
        low, high = (self.start[symbols] + self._rank(symbols, at) for at in (low, high))
        left = low < high
        return which[left], low[left], high[left]

    def one_edit(self, queries: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word that agree in their last ``exact`` letters and differ by one edit before.

        Queries as long as the words have one letter replaced, those one shorter one inserted.
        """
        n, length = queries.shape
        inserted = length < self.length
        found = (np.arange(n), np.full(n, self.start[_DELIMITER]), np.full(n, self.start[_DELIMITER + 1]))
        for i in range(length - 1, length - exact - 1, -1):
            found = self._extend(found, queries[found[0], i])
        letters, pairs = np.arange(_FIRST, self.symbols), [(np.empty(0, np.int64),) * 2]
        for i in range(length - exact, -1, -1):  # the edit comes right before letter i
            left = i if inserted else i - 1
            if not len(found[0]):
                break
            if left >= 0:
                tried = tuple(np.repeat(x, len(letters)) for x in found)
                symbols = np.tile(letters, len(found[0]))
                if not inserted:
                    other = symbols != queries[tried[0], left]
                    tried, symbols = tuple(x[other] for x in tried), symbols[other]
                tried = self._extend(tried, symbols)
                while left and len(tried[0]):
                    left -= 1
                    tried = self._extend(tried, queries[tried[0], left])
                which, low, _ = self._extend(tried, np.full(len(tried[0]), _DELIMITER))
                pairs.append((which, self.suffixes[low] // (self.length + 1)))
            if i:
                found = self._extend(found, queries[found[0], i - 1])
        return tuple(np.concatenate(x) for x in zip(*pairs))


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def _near_in_group(group: pa.Table) -> pa.Table:
    """Words one edit apart among those that share a half; ``own`` words are as long as the index, others one shorter."""
    by_suffix, length = group["by_suffix"][0].as_py(), group["length"][0].as_py()
    half = (length - 1) // 2
    own, shorter = (group.filter(pc.equal(group["own"], own)).select(["word", "n"]) for own in (True, False))
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    if not len(own):
        return schema.empty_table()
    step = 1 if by_suffix else -1
    points = _codes(own["word"].to_pylist(), length)[:, ::step]
    alphabet = np.unique(points)
    index = FmIndex(np.searchsorted(alphabet, points) + _FIRST)
    out = []
    for asked, size in ((own, length), (shorter, length - 1)):
        queries = _codes(asked["word"].to_pylist(), size)[:, ::step]
        at = np.searchsorted(alphabet, queries)
        at[alphabet.take(at, mode="clip") != queries] = len(alphabet)
        for start in range(0, len(asked), AT_ONCE):
            q, w = index.one_edit(at[start : start + AT_ONCE] + _FIRST, size - half if by_suffix else half)
            if size < length:  # the same word may come of several insertions, and of one between the halves in either group
                q, w = np.unique(np.stack([q, w]), axis=1)
                if by_suffix and len(q):
                    new = (queries[start + q, :half] != points[w, :half]).any(axis=1)
                    q, w = q[new], w[new]
            asks, has = asked.take(pa.array(start + q)), own.take(pa.array(w))
            out.append(pa.table([asks["word"], has["word"], has["n"]], schema=schema))
            if size < length:
                out.append(pa.table([has["word"], asks["word"], asks["n"]], schema=schema))
    return pa.concat_tables(out)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of words of ``vocabulary`` (``word``, ``n``) one edit apart: ``word``, ``near``, ``near_n``.

    An edit inserts, deletes or replaces one code point.  Words are distinct and have at
    least three code points.
    """
    buckets = 1 + vocabulary.count() // (4 * INDEXED)

    def halves(length, own: bool) -> list:
        half = F.floor((length - 1) / 2).cast("int")
        kinds = ((False, F.substring("word", 1, half)), (True, F.substring("word", -(length - 1 - half), length)))
        return [
            F.struct(F.lit(kind).alias("by_suffix"), length.alias("length"), F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"), F.lit(own).alias("own"))
            for kind, key in kinds
        ]

    length = F.length("word")
    dealt = vocabulary.select("word", "n", F.explode(F.array(*halves(length, True), *halves(length + 1, False))).alias("to"))
    return dealt.select("word", "n", "to.*").groupBy("by_suffix", "length", "bucket").applyInArrow(
        _near_in_group, "word string, near string, near_n long"
    )


def word_counts(docs: DataFrame, min_length: int, min_count: int, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` of all runs of letters, with A-Z lower-cased, of that length and count."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.encode("utf-8").lower() for word in seen]
            columns = [pa.array(words, pa.binary()).cast(pa.string()), pa.array(list(seen.values()), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(run.findall(text.as_py()))
                if len(seen) > 1 << 17:
                    yield counted()
        yield counted()

    counts = docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; every round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_column: str = "text"
) -> DataFrame:
    """Every word of ``docs`` with the form that it is probably a misspelling of.

    Words are runs of Latin letters with A-Z lower-cased, of ``min_length`` (three or
    more) code points and ``min_count`` occurrences at least.  A word's ``form`` is the most
    frequent word one edit away, the first in code-point order of several, if that is
    ``ratio`` (two or more) times as frequent; else null.  Columns ``word``, ``form``,
    ``root`` (where following forms ends; the word itself without a form), ``n``,
    ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts have no words; repeated rows count each; no rows give no words.
    Other columns are not read.
    """
    vocabulary = stage(word_counts(docs, min_length, min_count, text_column), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    is_form = -F.col("best.n") >= ratio * F.col("n")
    words = stage(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "words",
    )
    return words.join(_roots(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
