"""Finding credentials by known patterns and by learned formats.

Three patterns find credentials of known forms.  Their matches are labelled
examples from which a probabilistic automaton per form is inferred: a prefix tree
of the examples, whose states are merged while their futures are statistically
alike.  Every other run of twelve or more credential characters is then scored: it is reported if an automaton finds its format about as likely as a real
credential's, and likelier than an automaton of ordinary runs does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = "A-Za-z0-9+/_.=-"
ASSIGN = re.compile(
    rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{RUN}]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG_RUN = re.compile(rf"[{RUN}]{{12,}}")

#: Automata learn from so many first characters of an example.
LEARNED = 256

#: How far the limit of a kind with one example lies below it; with n examples an nth of that.
FEW = 2.0

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
SPANS = "array<struct<kind string, start int, end int>>"


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, credential), sorted."""
    lower, found = text.lower(), []
    if any(word in lower for word in ASSIGN_WORDS):  # far faster than the pattern, and most texts have none
        found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_runs(text: str, known: list[tuple]) -> Iterator[tuple[int, int, bool]]:
    """Maximal runs of twelve or more credential characters that no known span covers; a final dot is not part.

    The third value tells whether a known span lies in part of the run.
    """
    i = 0
    by_end = sorted((end, start) for start, _, end, _ in known)
    for m in LONG_RUN.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip("."))
        while i < len(by_end) and by_end[i][0] <= start:
            i += 1
        if end - start >= 12:
            touching = [(s, e) for e, s in by_end[i:] if s < end] if i < len(by_end) else ()
            if not any(s <= start and end <= e for s, e in touching):
                yield start, end, bool(touching)


def symbols(text: str) -> str:
    """``text`` with digits, hex letters, other small and capital letters each as one symbol."""
    return text.translate(_SYMBOLS)


_SYMBOLS = {ord(c): "0" for c in "0123456789"} | {ord(c): "a" for c in "abcdef"}
_SYMBOLS |= {ord(c): "z" for c in "ghijklmnopqrstuvwxyz"} | {ord(c): "Z" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


class Automaton:
    """Deterministic probabilistic automaton inferred from examples.

    Of an example longer than ``LEARNED`` only the beginning is learned, and no end.
    """

    N_SYMBOLS = 10  # four classes of characters, five signs and the end

    def __init__(self, examples: Iterable[str], risk: float = 0.05):
        self.seen, self.ended, self.next, self._flow = [0], [0], [{}], [{}]
        for example in examples:
            state = 0
            for symbol in symbols(example[:LEARNED]):
                self.seen[state] += 1
                self._flow[state][symbol] = self._flow[state].get(symbol, 0) + 1
                if (to := self.next[state].get(symbol)) is None:
                    to = self.next[state][symbol] = len(self.seen)
                    self.seen.append(0)
                    self.ended.append(0)
                    self.next.append({})
                    self._flow.append({})
                state = to
            if len(example) <= LEARNED:
                self.seen[state] += 1
                self.ended[state] += 1
        self._margin = math.sqrt(0.5 * math.log(2 / risk))
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether the futures of two states differ by no more than chance allows."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            na, nb = self.seen[a], self.seen[b]
            if not na or not nb:  # only cut examples lead here: nothing is known of what follows
                continue
            bound = self._margin * (na**-0.5 + nb**-0.5)
            fa, fb = self._flow[a], self._flow[b]
            if abs(self.ended[a] / na - self.ended[b] / nb) > bound:
                return False
            if any(abs(fa.get(s, 0) / na - fb.get(s, 0) / nb) > bound for s in fa.keys() | fb.keys()):
                return False
            pairs += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton at ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ended[a] += self.ended[b]
            for s, t in self.next[b].items():
                self._flow[a][s] = self._flow[a].get(s, 0) + self._flow[b][s]
                if s in self.next[a]:
                    pairs.append((self.next[a][s], t))
                else:
                    self.next[a][s] = t

    def _merge_states(self) -> None:
        settled, known = [0], {0}
        i = 0
        while i < len(settled):
            state = settled[i]
            for symbol in sorted(self.next[state]):
                candidate = self.next[state][symbol]
                if candidate in known:
                    continue
                for other in settled:
                    if self._alike(other, candidate):
                        self.next[state][symbol] = other
                        self._fold(other, candidate)
                        break
                else:
                    settled.append(candidate)
                    known.add(candidate)
            # Folding may have given an earlier state new successors.
            i = next((k for k, s in enumerate(settled) if any(t not in known for t in self.next[s].values())), i + 1)

    def score(self, text: str) -> float:
        """Mean log likelihood of a symbol, the end included."""
        state, total = 0, 0.0
        for symbol in symbols(text):
            seen = self.seen[state] if state is not None else 0
            flow = self._flow[state].get(symbol, 0) if seen else 0
            total += math.log((flow + 0.1) / (seen + 0.1 * self.N_SYMBOLS))
            state = self.next[state].get(symbol) if seen else None
        seen, ended = (self.seen[state], self.ended[state]) if state is not None else (0, 0)
        return (total + math.log((ended + 0.1) / (seen + 0.1 * self.N_SYMBOLS))) / (len(text) + 1)


class Formats:
    """Automata of credentials with the least score each accepts, and one of ordinary runs.

    A kind accepts what scores like all but the lowest twentieth of its examples; the fewer
    there are, the further below them its limit lies.
    """

    def __init__(self, examples: dict[str, list[str]]):
        self.credentials = []
        for kind, texts in sorted(examples.items()):
            if kind != "ordinary" and texts:
                automaton = Automaton(texts)
                scores = sorted(automaton.score(text[:LEARNED]) for text in texts)
                self.credentials.append((automaton, scores[len(texts) // 20] - FEW / len(texts)))
        self.ordinary = Automaton(examples["ordinary"]) if examples.get("ordinary") else None

    def accept(self, text: str) -> bool:
        scores = [s for a, least in self.credentials if (s := a.score(text)) >= least]
        return bool(scores) and (self.ordinary is None or max(scores) > self.ordinary.score(text))


def learn_formats(docs: DataFrame, text_column: str = "text", examples: int = 1000) -> Formats:
    """Infer the formats from ``examples`` distinct credentials of each known kind and as many ordinary runs.

    Every text is searched; of what is found, the examples with the smallest
    hashes are taken, so the choice does not depend on the order of the rows.
    """

    @F.arrow_udf("array<struct<kind string, value string>>")
    def found_in(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            known = known_spans(text)
            rows.append(
                [{"kind": KINDS[k], "value": v} for _, k, _, v in known]
                + [{"kind": "ordinary", "value": text[a:b]} for a, b, partly_known in other_runs(text, known) if not partly_known]
            )
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    found = (
        docs.select(F.explode(found_in(text_column)).alias("found"))
        .select("found.kind", F.substring("found.value", 1, LEARNED + 1).alias("value"))
        .distinct()
    )
    chosen: dict[str, list[str]] = {}
    for kind in (*KINDS[:3], "ordinary"):
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()
        chosen[kind] = [r.value for r in rows]
    return Formats(chosen)


def secret_spans(docs: DataFrame, formats: Formats) -> Column:
    """A function of a text column: its spans (``kind``, ``start``, ``end``), by start, then kind.

    Positions count code points; the end is exclusive.  A null or empty text
    has no spans.  Rows are independent of each other and of other columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        accept = shared.value.accept
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            rows = []
            for text in texts:
                text = text.as_py() or ""
                known = known_spans(text)
                found = [(start, k, end) for start, k, end, _ in known]
                found += [(a, 3, b) for a, b, _ in other_runs(text, known) if accept(text[a:b])]
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)])
            yield pa.array(rows, kind)

    return spans


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span, or group of overlapping spans, replaced by ``mark``."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            if spans:
                parts, at = [], 0
                for span in spans:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], mark]
                    at = max(at, span["end"])
                text = "".join(parts) + text[at:]
            out.append(text)
        return pa.array(out, pa.string())

    return redacted(text, spans)
