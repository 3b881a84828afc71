"""Toxic spans: marginals against enumeration, held-out accuracy and offsets."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F
from sensorium.llm import toxic_spans as ts


def test_marginals_agree_with_enumeration():
    rng = np.random.default_rng(3)
    emit, tie, offsets = rng.normal(size=9), 1.3, np.array([0, 0, 3, 4, 4, 9, 9])
    linked = ~np.isin(np.arange(9), offsets)
    one, both, clean = ts.marginals(emit, linked, tie)
    for chain, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        total, marks, pairs = 0, np.zeros(b - a), np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            joined = np.array([0, *(x * y for x, y in zip(labels, labels[1:]))][:b - a])
            p = np.exp(np.dot(emit[a:b], labels) + tie * joined.sum())
            total, marks, pairs = total + p, marks + p * np.array(labels), pairs + p * joined
        assert np.allclose(one[a:b], marks / total) and np.allclose(both[a:b], pairs / total)
        assert np.isclose(clean[a:b].sum(), -np.log(total))


def test_held_out_documents_and_their_spans(spark):
    """The insults are made-up words: stems with endings that training never saw together."""
    rng = random.Random(5)
    docs = []
    for i in range(900):
        words = [f"é{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = f"Blorg{rng.choice('abcdefghijklmnop')}{rng.choice('xyz')}!"
        docs.append((i, " ".join(words), 0))
    odd = [(9000, None, 0), (9001, "", 0), (9001, "blorgaa", 0), (None, "é1 é2", 0), (9002, "é7, " * 300_000 + "blorgzz é9", 0)]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    rows = ts.score_toxicity(df, labels, F.expr("doc_id % 3 = 0")).collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    texts = dict((i, t) for i, t, _ in docs)
    for r in rows:
        if r.doc_id is not None and r.doc_id < 900:
            assert r.predicted == int(r.doc_id % 4 == 0)
            assert all(texts[r.doc_id][s.start:s.end].startswith("Blorg") for s in r.spans)
            assert len(r.spans) == r.predicted
    assert {r.score for r in rows if r.doc_id == 9000} == {0.0}
    assert sorted(r.predicted for r in rows if r.doc_id == 9001) == [0, 1]
    long = next(r for r in rows if r.doc_id == 9002)
    assert long.predicted == 1 and [(s.start, s.end) for s in long.spans] == [(1_200_000, 1_200_007)]


def test_without_labels_or_rows(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert [tuple(r) for r in ts.score_toxicity(df, known, F.lit(False)).collect()] == [(1, False, 0.0, 0, [])]
    assert ts.score_toxicity(df.limit(0), labels, F.lit(False)).collect() == []
