"""Language identification: all segmentations against enumeration, and held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F
from sensorium.llm import language_id as li

HELD = "doc_id % 3 = 0"
SCHEMA = "doc_id long, text string, lang string, score int"


def test_forward_sums_all_segmentations():
    found = li.pieces(li.vocabulary_path())
    rng = np.random.default_rng(1)
    chances = rng.random((len(found), 2))
    texts = [" the", " über", " a", " interna"]

    def number(piece):
        h = np.zeros(1, np.uint64)
        for byte in piece:
            h = li._hash_step(h, np.array([byte]))
        at = int(np.searchsorted(found.hashes, h[0]))
        return at if at < len(found) and found.hashes[at] == h[0] else None

    def plain(text, language):
        if not text:
            return 1.0
        at = [(number(text[:n]), n) for n in range(1, min(len(text), li.LONGEST) + 1)]
        return sum(chances[i, language] * plain(text[n:], language) for i, n in at if i is not None)

    data = np.frombuffer("the über\na interna the".encode(), np.uint8)
    words, lengths, hashes, at, row = li.distinct_words(data, np.array([0, 4, len(data)]))
    assert list(row) == [0, 1, 1, 1, 1] and at[0] == at[4]
    alpha = li.forward(found.lattice(words, lengths), words, chances)[lengths, np.arange(len(words))]
    scores = li.WordScores(found, chances)
    first = scores.of(words[:2], lengths[:2], hashes[:2])
    assert np.allclose(first, np.log(alpha[:2]))
    assert np.allclose(scores.of(words, lengths, hashes), np.log(alpha))
    for text, i in zip(texts, (0, 1, 2, 3)):
        assert np.allclose(alpha[at[i]], [plain(text.encode(), k) for k in (0, 1)])


def test_long_words_keep_all_bytes():
    data = np.frombuffer(b"x" * 100 + b" y", np.uint8)
    _, lengths, _, at, _ = li.distinct_words(data, np.array([0, len(data)]))
    assert lengths[at].sum() == 101 + 2


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(8)
    # Invented syllables stand for two languages.
    syllables = {"aa": ["the", "ing", "er", "on"], "bb": ["der", "sch", "ung", "ie"]}
    make = lambda k: " ".join("".join(rng.choice(syllables[k]) for _ in range(3)) for _ in range(12))
    docs = [(i, make(k), k, 1) for i, k in ((i, rng.choice(["aa", "bb"])) for i in range(200))]
    odd = [(900, None, "aa", 1), (903, "12 + 3", "aa", 1), (906, "", None, 1), (906, "", None, 1), (None, make("bb"), None, 1)]
    df = spark.createDataFrame(docs + odd, SCHEMA)
    got = li.identify_languages(df, F.expr(HELD), li.vocabulary_path()).collect()
    truth = {d[0]: d[2] for d in docs}
    assert all(r.lang_pred == truth[r.doc_id] and 0 <= r.score <= 1 for r in got if r.doc_id in truth)
    assert [(r.lang_pred, r.score) for r in got if (r.doc_id or 0) >= 900] == [("und", 0.0)] * 4
    assert [r.lang_pred for r in got if r.doc_id is None] == ["bb"]
    none = li.identify_languages(df.withColumn("lang", F.lit(None)), F.expr(HELD), li.vocabulary_path())
    assert {r.lang_pred for r in none.collect()} == {"und"}
    assert li.identify_languages(df.limit(0), F.expr(HELD), li.vocabulary_path()).collect() == []


def test_texts_are_handed_on_in_small_parts(spark, monkeypatch):
    texts = [None if i % 7 == 3 else "4 2" if i % 7 == 5 else f"{'ab' if i % 2 else 'cd'} " * (i % 5 + 1) for i in range(100)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    chances = np.full((len(li.pieces(li.vocabulary_path())), 2), 1e-3)
    chances[::2, 0] = 1e-2

    def found():
        rows = li.predict(df, ["aa", "bb"], chances, li.vocabulary_path(), keep_text=True)
        return sorted((r.doc_id, r.text, r.lang_pred, r.score) for r in rows.collect())

    whole = found()
    assert [t for _, t, *_ in whole] == texts
    assert all((p == li.UNKNOWN) == (t in (None, "4 2")) for _, t, p, _ in whole)
    monkeypatch.setattr(li, "PART", 9)
    assert found() == whole
