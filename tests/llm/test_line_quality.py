"""Line quality: marginals against enumeration, and held-out accuracy."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F
from sensorium.llm import line_quality as lq


def test_marginals_agree_with_enumeration():
    rng = np.random.default_rng(3)
    scores, ties, offsets = rng.normal(size=8), rng.normal(size=(2, 2)), np.array([0, 3, 4, 8])
    good, pairs = lq.marginals(scores, offsets, ties)
    for chain, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        total, marks, seen = 0, np.zeros(b - a), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            steps = list(zip(labels, labels[1:]))
            p = np.exp(np.dot(scores[a:b], labels) + sum(ties[s] for s in steps))
            total += p
            marks += p * np.array(labels)
            for s in steps:
                seen[s] += p
        assert np.allclose(good[a:b], marks / total) and np.allclose(pairs[chain], seen / total)


def test_held_out_documents(spark):
    rng = random.Random(5)
    line = lambda bad: " ".join(f"w{rng.randrange(9999)}" + ("%%" if bad else "") for _ in range(9))
    docs = [(i, "\n".join(line(i % 4 == 0) for _ in range(rng.randrange(1, 6))), 0) for i in range(400)]
    docs += [(900, None, 0), (901, "", 0), (901, "\n\n", 0), (None, "x", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, None)], "doc_id long, quality int")
    rows = lq.score_quality(df, labels, F.expr("doc_id % 3 = 0")).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == int(r.doc_id % 4 > 0) for r in rows if r.doc_id is not None and r.doc_id < 400)
    none = lq.score_quality(df, labels.limit(0), F.lit(False)).collect()
    assert {round(r.score, 9) for r in none} == {0.5}
    assert lq.score_quality(df.limit(0), labels, F.lit(False)).collect() == []
