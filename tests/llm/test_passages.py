"""Passage removal against brute force on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sirena.llm import jobs, passages, sketch

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdeéo.", k=rng.randint(1, 7))) for _ in range(200)]
SHARED = [" ".join(rng.choices(WORDS, k=k)) for k in (12, 13, 14, 60)]


def text() -> str:
    parts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 5))]
    for _ in range(rng.randint(0, 3)):
        parts.insert(rng.randrange(len(parts) + 1), rng.choice(SHARED))
    return rng.choice([" ", "\n", " \t", "\x0b\x0c"]).join(parts)


def brute_force(rows: list[tuple], n: int) -> list[tuple]:
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    order = [(-1 if i is None else i) for i, _ in rows]
    first: dict[tuple, int] = {}
    for doc, w in zip(order, words):
        for i in range(len(w) - n + 1):
            key = tuple(w[i : i + n])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), rank, w in zip(rows, order, words):
        lost = {j for i in range(len(w) - n + 1) if first[tuple(w[i : i + n])] < rank for j in range(i, i + n)}
        out.append((doc, len(w), len(lost), " ".join(x for j, x in enumerate(w) if j not in lost)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [13, 3])
def test_passages_of_earlier_documents_go(spark, window):
    rows = [(i, text()) for i in range(150)]
    rows += [(rows[7][0], text()), (None, text()), (None, rows[9][1]), (500, None), (501, ""), (502, " \n "), (503, "a b"),
             (504, "x " * 3000), (505, "x " * 20), (506, "\x1cq\x85 " * 20), (507, "\x1cq\x85 " * 20), (508, rows[9][1])]
    # Columns named like those that the operator uses inside.
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, keys int, row string").repartition(5)
    found = passages.drop_repeated_passages(docs, window)
    got = sorted(((r.row.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()), key=str)
    assert got == brute_force(rows, window)
    assert found.first().row.row == "z"


def test_no_documents_and_text_ids(spark):
    docs = spark.createDataFrame([("b", SHARED[3]), ("a", SHARED[3] + " end")], "doc_id string, text string")
    assert passages.drop_repeated_passages(docs.where("false")).count() == 0
    left = {r.row.doc_id: r.text for r in passages.drop_repeated_passages(docs).collect()}
    assert left == {"b": "", "a": SHARED[3] + " end"}


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(sketch, "SEGMENT", 64)
    monkeypatch.setattr(sketch, "MOST_SEGMENTS", 1)
    rows = [(i, text()) for i in range(60)]
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.row.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()), key=str) == brute_force(rows, 13)


def test_job_gives_digests_of_what_is_left(spark, odd_dir):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.deduplicated_passages(spark, odd_dir).collect()}
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", F.col("text")).collect()
    want = brute_force([tuple(r) for r in rows], 13)
    assert got == {doc: (n, lost, hashlib.sha256(kept.encode()).hexdigest()) for doc, n, lost, kept in want}
