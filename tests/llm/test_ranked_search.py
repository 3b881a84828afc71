"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
from sensorium.llm import ranked_search as rs


def every_score(documents, items, top):
    """Score all documents for all items, plainly."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(terms(text))) for i, text in documents]
    n_docs, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        found += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0))[:top])]
    return sorted(found, key=repr)


def make(spark):
    rng = random.Random(4)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 60}"
    documents = [(i, rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randrange(1, 40)))) for i in range(500)]
    documents += [(1000 + i, "W1 w2 É3 w4") for i in range(90)] + [(1000, "W1 w2 É3 w4"), (None, "w2 é3 É3"), (5000, None), (5001, " ,")]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 9)))) for i in range(20)]
    items += [(50, "É3 w4"), (51, None), (52, "unheard of"), (None, "w5 w6"), (53, "w7 w7")]
    frames = [spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 score", "2 term", "3 item_id").repartition(5),
              spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 doc_id", "1 rank")]
    return documents, items, frames


def test_search_equals_scoring_every_document(spark, monkeypatch):
    documents, items, (left, right) = make(spark)
    for top, terms in ((10, 1 << 20), (50, 30)):
        got = rs.search(left, right, top, terms)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=repr) == every_score(documents, items, top)
    assert rs.search(left.limit(0), right).collect() == rs.search(left, right.limit(0)).collect() == []


def test_a_search_stops_early_without_losing_ties():
    n = 20_000
    rows = np.tile(np.arange(n), 2)
    impact = np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)]) // 7 + 1
    index = rs.Index(np.repeat([0, 1], n), rows, impact, 2)
    found, scores = index.search(np.array([0, 1]), 50)
    total = impact[:n] * 2
    kth = np.sort(total)[-50]
    assert sorted(found) == list(np.flatnonzero(total >= kth)) and len(found) < 100
    assert all(total[found] == scores)


def test_one_very_long_text(spark):
    text = "needle " + "straw, " * 400_000 + "needle"
    df = spark.createDataFrame([(1, text), (2, "straw"), (3, "needle")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "Needle")], "item_id string, text string")
    assert [tuple(r)[:3] for r in rs.search(df, items).orderBy("rank").collect()] == [("a", 1, 3), ("a", 2, 1)]
