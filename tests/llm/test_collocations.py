"""Collocations against brute force on small texts that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sirena.llm import collocations, jobs

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdEé'-", k=rng.randint(1, 3))) for _ in range(60)]


def sentence() -> str:
    words = rng.choices(WORDS, k=rng.randint(1, 9))
    if rng.random() < 0.4:
        words[rng.randrange(len(words)) :] = ["New", "York", rng.choice(["City", "state", "x"])]
    return rng.choice([" ", "  ", "\t"]).join(words)


def brute_force(rows: list[tuple], most: int, least: int, top: int, inside: int) -> dict[str, list[tuple]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    f: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            for i in range(len(words)):
                f[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, most + 1) if i + n <= len(words))
    out = {}
    for lang, count in f.items():
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        found = []
        wanted = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        for p, a in wanted.items():
            around = [b for q, b in wanted.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= inside * a for b in around):
                score, _, l, r = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out[lang] = [(i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return {lang: rows for lang, rows in out.items() if rows}


def found(frame) -> dict[str, list[tuple]]:
    out = defaultdict(list)
    for row in sorted(frame.collect(), key=lambda r: (r.lang, r.rank)):
        out[row.lang].append(tuple(row)[1:])
    return dict(out)


@pytest.mark.parametrize("most, top", [(3, 2000), (3, 7), (2, 2000), (4, 2000)])
def test_equals_brute_force(spark, most, top):
    passage = ". ".join(sentence() for _ in range(30))
    rows = [(rng.choice(["en", "fr", None, "und"]), rng.choice(".,!\n\x0b").join(sentence() for _ in range(rng.randint(0, 12)))) for _ in range(300)]
    rows += [("en", passage)] * 15 + [("en", None), ("xx", ""), ("xx", " .\t"), ("xx", "a " * 5000), ("xx", "Ünter\x1cq é" * 30)]
    docs = spark.createDataFrame([(1, *r, "z", 2) for r in rows], "doc_id int, lang string, text string, phrase string, n int")
    got = found(collocations.collocations(docs.repartition(4), most=most, top=top))
    assert got == brute_force(rows, most, 10, top, 50)


def test_chunks_hold_every_word_once():
    texts = [". ".join(sentence() for _ in range(100)) for _ in range(3)]
    parts = list(collocations.chunks(pa.array([t.encode() for t in texts]), 3))
    assert len(parts) > 10
    for number, text in enumerate(texts):
        own = [word for i, n, chunk in parts if i == number for word in re.split(b"[ .]", chunk)[:n]]
        assert own == text.encode().lower().replace(b".", b" ").split()


def test_no_documents_and_job(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert collocations.collocations(documents.where("false")).count() == 0
    rows = [tuple(r) for r in documents.select("lang", "text").collect()]
    assert found(jobs.closest_phrases(spark, odd_dir)) == brute_force(rows, 3, 10, 2000, 50)
