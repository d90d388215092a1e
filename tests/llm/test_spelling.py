"""Spelling variants against brute force on small vocabularies that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sirena.llm import spelling

rng = random.Random(8)


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    ) - {word}


def brute_force(texts: list[str | None], min_length=6, min_count=5, ratio=5) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    count = {w: n for w, n in count.items() if len(w) >= min_length and n >= min_count}
    letters = "".join(sorted(set("".join(count))))
    near = {w: edits(w, letters) & count.keys() for w in count}
    best = {w: min(some, key=lambda x: (-count[x], x)) for w, some in near.items() if some}
    form = {w: x for w, x in best.items() if count[x] >= ratio * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count[form[w]] if w in form else None) for w, n in count.items()}


def made_up_texts() -> list[str | None]:
    stems = ["".join(rng.choices("abÉé×z", k=rng.randint(3, 12))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "ababab", "bababa", "a" * 3000]
    words = []
    for stem in stems:
        times = rng.choice([5, 30, 200]) if len(stem) < 100 else 5
        words += [stem] * times
        for _ in range(4):
            variant = rng.choice(sorted(edits(stem, "abz"))) if len(stem) < 100 else stem[:-1] + "b"
            words += [variant] * rng.choice([1, 4, 5, 6, 26])
    rng.shuffle(words)
    return [rng.choice([" ", ", ", "1", "Ā"]).join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "\n"]


@pytest.mark.parametrize("indexed", [spelling.INDEXED, 5])
def test_equals_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == brute_force(texts) and len(found) == len({r.word for r in found})
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_index_finds_one_edit_before_the_exact_part():
    words = np.unique(np.array([[rng.randrange(2, 5) for _ in range(6)] for _ in range(300)]), axis=0)
    index = spelling.FmIndex(words)
    asks, has = index.one_edit(words, 3)
    same_end, differ = (words[:, None, 3:] == words[None, :, 3:]).all(axis=2), (words[:, None] != words[None]).sum(axis=2)
    assert set(zip(asks.tolist(), has.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(same_end & (differ == 1)))))
