"""Benchmark passages: the automaton against a plain search for every window."""

import random

from sensorium.llm import decontaminate as d

SCHEMA = "doc_id long, text string, spans string"


def plain(text, items, window=d.WINDOW):
    doc = d.words(text)
    hit, found = set(), set()
    for item, body in items:
        w = d.words(body)
        size = min(window, len(w))
        wanted = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if size and tuple(doc[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_automaton_agrees_with_plain_search(spark):
    rng = random.Random(3)
    # Made-up words from a tiny alphabet, so that windows overlap and repeat.
    make = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [(i, make(rng.choice([0, 1, 4, 9, 13, 14, 30]))) for i in range(12)]
    items += [(3, make(20)), (77, None), (78, "...")]
    docs = [(i, make(rng.randrange(0, 60)), None) for i in range(150)]
    docs += [(500, None, None), (501, "", None), (501, "A,b", "x"), (None, "a b", None)]
    docs += [(600 + i, f"x, {(items[i][1] or '').upper()}; y", None) for i in range(12)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = d.benchmark_hits(spark.createDataFrame(docs, SCHEMA), bench, 13).collect()
    assert len(got) == len(docs)
    as_text = [(i, t) for i, t in items if t is not None]
    want = sorted(((i, *plain(t, as_text)) for i, t, _ in docs), key=repr)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=repr) == want


def test_blocks_give_the_same_hits(spark, monkeypatch):
    items = [(i, f"w{i} " * 5 + "tail words here") for i in range(6)]
    docs = [(1, " ".join(t for _, t in items)), (2, "w1 w1 w1"), (3, "Ä " + items[2][1])]
    args = (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))
    whole = sorted(d.benchmark_hits(*args).collect())
    monkeypatch.setattr(d, "BLOCK_CHARS", 30)
    assert sorted(d.benchmark_hits(*args).collect()) == whole


def test_spans_cut_the_passage(spark):
    docs = spark.createDataFrame([(1, "Öl vor; the PASSAGE, of four. nach"), (2, "clean")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(9, "The passage of four")], "item_id long, text string")
    hits = d.benchmark_hits(docs, bench).join(docs, "doc_id")
    got = {r.doc_id: r.t for r in hits.select("doc_id", d.cut_spans().alias("t")).collect()}
    assert got == {1: "Öl vor; . nach", 2: "clean"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.benchmark_hits(docs, bench).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert d.benchmark_hits(one, bench).collect()[0].n_hit == 0
