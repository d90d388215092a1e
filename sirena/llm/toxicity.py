"""Convolutional classifier of toxic texts over hashed word embeddings.

A word's embedding is the sum of hashed embeddings of the word and of its first
four and five bytes, so that unseen endings of a known stem are understood.
Filters of several widths slide over a text's words; of each only its largest
response anywhere in the text counts.  The model is trained with numpy on a
bounded sample of labelled texts, and scores every text in full on the executors.  All
other labelled texts calibrate its scores and the thresholds by language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 20, 8, 4, (1, 2, 3)
#: Scores are counted in so many bins a unit of log odds.
BINS = 16

#: ASCII characters other than letters separate words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words in UTF-8."""
    return (text or "").lower().encode("utf-8").translate(_LETTERS).split()


def hashed(vocabulary: list[bytes]) -> np.ndarray:
    """Embedding rows of each word: of itself and of its first four and five bytes."""
    digest = xxhash.xxh3_64_intdigest
    rows = [(digest(w), digest(w[:4], 4), digest(w[:5], 5)) for w in vocabulary]
    return (np.array(rows, np.uint64).reshape(-1, 3) % np.uint64(BUCKETS)).astype(np.int32)


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Model:
    """Trained embeddings with the hash rows they belong to, ascending; the last one stands for all other rows."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]  # by width: (width, SIZE, FILTERS)
    biases: dict[int, np.ndarray]
    output: np.ndarray
    base: float
    scale: tuple[float, float] = (1.0, 0.0)  # from the raw output to log odds
    thresholds: dict[str, float] = field(default_factory=dict)  # by language; "" for any other

    def raw(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.output + self.base

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """The sum of the embeddings of each word's rows; rows that no training text had add nothing."""
        at = np.searchsorted(self.rows, rows)
        at[self.rows.take(at, mode="clip") != rows] = len(self.rows)
        return self.embeddings[at].sum(axis=1)


def _train(texts: list[np.ndarray], toxic: np.ndarray, steps: int = 20_000, rate: float = 0.05) -> Model:
    """Stochastic gradient descent; ``texts`` hold the embedding rows of each word."""
    rng = np.random.default_rng(0)
    used = np.unique(np.concatenate([rows.ravel() for rows in texts]))
    # Every row is drawn, in parts, but only those in use are kept.
    part = BUCKETS >> 4
    drawn = (rng.normal(0, 0.02, (part, SIZE)).astype(np.float32) for _ in range(16))
    embeddings = np.concatenate([x[used[used // part == i] - i * part] for i, x in enumerate(drawn)])
    # The first component starts as how much likelier a text with this row is to be toxic, shrunk for rare
    # rows, so that the largest responses fall on telling words from the start.
    seen, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for rows, label in zip(texts, toxic):
        distinct = np.unique(rows)
        seen[distinct] += 1
        bad[distinct] += label
    prior = toxic.mean()
    embeddings[:, 0] = np.log((bad + 10 * prior) / (seen + 10) / prior)[used]
    embeddings = np.concatenate((embeddings, np.zeros((1, SIZE), np.float32)))
    texts = [np.searchsorted(used, rows).astype(np.int32) for rows in texts]
    filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for kernel in filters.values():
        kernel[:, 0] += 0.3
    biases = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
    output = np.full(FILTERS * len(WIDTHS), 0.2, np.float32)
    model = Model(used, embeddings, filters, biases, output, float(np.log(prior / (1 - prior))))
    for epoch in range(min(10, max(3, steps // len(texts)))):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(texts)):
            rows = texts[i]
            x = embeddings[rows].sum(axis=1)
            pooled, best = np.zeros(FILTERS * len(WIDTHS), np.float32), {}
            for k, w in enumerate(WIDTHS):
                if len(x) >= w:
                    z = sum(x[j : len(x) - w + 1 + j] @ filters[w][j] for j in range(w)) + biases[w]
                    best[w] = z.argmax(axis=0)
                    pooled[k * FILTERS : (k + 1) * FILTERS] = np.maximum(z.max(axis=0), 0)
            error = float(_sigmoid(model.raw(pooled)) - toxic[i])
            if abs(error) < 1e-3:
                continue
            back = error * model.output * (pooled > 0)
            model.output -= step * error * pooled
            model.base -= step * error
            for k, w in enumerate(WIDTHS):
                if w in best:
                    grad = back[k * FILTERS : (k + 1) * FILTERS]
                    biases[w] -= step * grad
                    for j in range(w):
                        at = best[w] + j
                        to_words = (filters[w][j] * grad).T
                        filters[w][j] -= step * (x[at] * grad[:, None]).T
                        np.subtract.at(embeddings, rows[at], step * to_words[:, None, :])
    return model


class _Numbers(dict):
    """Numbers words in the order of their first use; ``new`` holds those not yet looked at."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class Scorer:
    """Applies a model to texts, with the filters' responses to each known word kept at hand."""

    LIMIT = 1 << 16

    def __init__(self, model: Model):
        self.model = model
        self.kernel = np.concatenate([k for w in WIDTHS for k in model.filters[w]], axis=1)
        self._reset()

    def _reset(self) -> None:
        self.numbers = _Numbers()
        self.responses = np.empty((1 << 12, self.kernel.shape[1]), np.float32)

    def _learn(self) -> None:
        new, total = self.numbers.new, len(self.numbers)
        if total > len(self.responses):
            grown = np.empty((max(total, 2 * len(self.responses)), self.kernel.shape[1]), np.float32)
            grown[: total - len(new)] = self.responses[: total - len(new)]
            self.responses = grown
        self.responses[total - len(new) : total] = self.model.embed(hashed(new)) @ self.kernel
        new.clear()

    def raw(self, text: str | None) -> float:
        found = words(text)
        if len(self.numbers) > self.LIMIT:
            self._reset()
        at = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        if self.numbers.new:
            self._learn()
        pooled = np.zeros(FILTERS * len(WIDTHS), np.float32)
        # A long text goes through in pieces that overlap by a filter's width.
        for start in range(0, len(at), 1 << 14):
            responses = self.responses.take(at[start : start + (1 << 14) + WIDTHS[-1] - 1], axis=0)
            column = 0
            for k, w in enumerate(WIDTHS):
                n = len(responses) - w + 1
                if n > 0:
                    z = responses[:n, column : column + FILTERS]
                    for j in range(1, w):
                        z = z + responses[j : n + j, column + j * FILTERS : column + (j + 1) * FILTERS]
                    own = pooled[k * FILTERS : (k + 1) * FILTERS]
                    np.maximum(own, z.max(axis=0) + self.model.biases[w], out=own)
                column += w * FILTERS
        return float(self.model.raw(pooled))

    def score(self, text: str | None) -> float:
        slope, shift = self.model.scale
        return float(_sigmoid(slope * self.raw(text) + shift))


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The threshold with the best F1 for so many toxic and clean texts at each score."""
    levels, at = np.unique(np.concatenate((scores, [0.0, 1.0])), return_inverse=True)
    hits, others = (np.bincount(at[:-2], n, len(levels))[::-1].cumsum()[::-1][1:] for n in (toxic, clean))
    f1 = 2 * hits / (hits + others + toxic.sum())
    best = int(f1.argmax())
    return float((levels[best] + levels[best + 1]) / 2)


def _calibrate(model: Model, rows: list[tuple[str | None, float, int, float]], labelled: dict[int, int]) -> None:
    """Fit the scale to log odds and a threshold per language.

    ``rows`` are (language, raw output, toxic, number) of texts not trained on.  They
    are weighted so that either label has its share of all ``labelled`` texts.  A
    language's own counts are joined by those of all languages, shrunk to ten toxic
    texts, so that a few labels move its threshold only a little.
    """
    y, n = np.array([r[2] for r in rows], bool), np.array([r[3] for r in rows], float)
    if not y.any() or y.all():
        model.thresholds = {"": 0.5}
        return
    z = np.array([r[1] for r in rows], float)
    for label in (0, 1):
        n[y == label] *= labelled[label] / n[y == label].sum()

    def loss(scale: np.ndarray) -> float:
        return (n * np.logaddexp(0, np.where(y, -1, 1) * (scale[0] * z + scale[1]))).sum() + (scale[0] - 1) ** 2 / 2 + scale[1] ** 2 / 20

    scale = np.array([1.0, 0.0])
    for _ in range(25):  # Newton steps, held near slope 1
        p = _sigmoid(scale[0] * z + scale[1])
        weight = n * (p * (1 - p) + 1e-6)
        gradient = np.array([(n * (p - y) * z).sum() + scale[0] - 1, (n * (p - y)).sum() + 0.1 * scale[1]])
        hessian = np.array([[(weight * z * z).sum() + 1, (weight * z).sum()], [(weight * z).sum(), weight.sum() + 0.1]])
        step = np.linalg.solve(hessian, gradient)
        while loss(scale - step) > loss(scale) and abs(step).max() > 1e-6:
            step /= 2
        scale = scale - step
    model.scale = (max(float(scale[0]), 0.1), float(scale[1]))
    scores, languages = _sigmoid(model.scale[0] * z + model.scale[1]), np.array([r[0] or "" for r in rows])
    toxic, clean = n * y, n * ~y
    model.thresholds = {"": _best_threshold(scores, toxic, clean)}
    shrunk = min(1.0, 10 / toxic.sum())
    for lang in set(languages.tolist()) - {""}:
        weight = (languages == lang) + shrunk
        model.thresholds[lang] = _best_threshold(scores, toxic * weight, clean * weight)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    language_column: str = "lang",
) -> Model | float:
    """Train on at most ``examples`` labelled documents, half of them toxic if there are so many.

    Of either label at most three quarters are trained on, those with the smallest
    hashes of their ids.  All other labelled documents are scored on the executors, and
    their counts by language and score give the scale and the thresholds.  Labels
    without id or value are ignored; a document with several counts once, as toxic if
    any says so.  Without an example of either label there is no model, only the
    smoothed share of toxic ones.
    """
    known = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    labelled = {0: 0, 1: 0} | {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    constant = (labelled[1] + 0.1) / (labelled[0] + labelled[1] + 1)
    if not labelled[0] or not labelled[1]:
        return constant
    clean, toxic = (
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id")
        .limit(max(1, min(examples // 2, 3 * labelled[label] // 4)))
        for label in (0, 1)
    )
    chosen = F.broadcast(clean.union(toxic))
    named = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    )
    rows = (
        named.join(chosen, "id")
        .orderBy(F.xxhash64("id", F.lit(1)), F.xxhash64("text"))
        .select("text", "toxic")
        .limit(examples)
        .collect()
    )
    label = np.array([r.toxic for r in rows], np.float32)
    if not label.any() or label.all():
        return constant
    texts = []
    for text, _ in rows:
        distinct, at = np.unique(np.array(words(text) or [b""]), return_inverse=True)
        texts.append(hashed(distinct.tolist())[at])
    model = _train(texts, label)
    model.base += float(np.log(labelled[1] / labelled[0]) - np.log(label.sum() / (1 - label).sum()))
    # Texts are scored before the join, so that only ids and scores are shuffled.
    counts = (
        named.select("id", "lang", F.round(_outputs(docs.sparkSession, model)("text") * BINS).alias("bin"))
        .join(known.join(chosen, "id", "left_anti"), "id")
        .groupBy("lang", "bin", "toxic").count()
        .collect()
    )
    _calibrate(model, [(r.lang, r.bin / BINS, r.toxic, r["count"]) for r in counts], labelled)
    return model


def _outputs(spark: SparkSession, model: Model | float, scaled: bool = False) -> Callable[[str], Column]:
    """A function of a text column: the model's raw output, or the score if ``scaled``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def outputs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if isinstance(shared.value, Model):
            scorer = Scorer(shared.value)
            of = scorer.score if scaled else scorer.raw
        else:
            of = lambda _: shared.value
        for texts in batches:
            yield pa.array([of(t.as_py()) for t in texts], pa.float64())

    return outputs


def score_documents(
    docs: DataFrame,
    model: Model | float,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """The rows of ``docs`` as struct ``row``, with ``score`` (0 to 1) and ``toxic`` beside it.

    The score depends on the text alone; ``toxic`` tells whether it reaches the
    threshold of the row's language, or the general one for an unknown or null
    language.  A null or empty text is scored as one without words.  Rows are
    independent: ids, repeated rows and other columns play no part.
    """
    score = _outputs(docs.sparkSession, model, scaled=True)
    thresholds = model.thresholds if isinstance(model, Model) else {"": 0.5}
    by_language = F.create_map(*(F.lit(x) for pair in sorted(thresholds.items()) for x in pair))
    threshold = F.coalesce(by_language[F.col("lang")], F.lit(thresholds[""]))
    return (
        docs.select(F.struct("*").alias("row"), F.col(language_column).alias("lang"), score(text_column).alias("score"))
        .select("row", "score", (F.col("score") >= threshold).alias("toxic"))
    )
