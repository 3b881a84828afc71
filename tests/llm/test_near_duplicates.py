"""Near-duplicate groups against comparing every pair of documents."""

import random

import pytest
from sensorium.llm import near_duplicates as nd
from sensorium.llm.graph import connected_components


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def plain(docs, similarity):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("similarity,block", [(85, 400), (80, 10)])
def test_groups_agree_with_all_pairs(spark, monkeypatch, similarity, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rng = random.Random(similarity)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 4, 5, 40])))) for i in range(30)]
    base = [word() for _ in range(200)]
    for i in range(60):  # variants of one text, many of them linked only through others
        text = list(base)
        for _ in range(rng.randrange(0, 9)):
            text[rng.randrange(200)] = word()
        docs.append((1000 - i, " ".join(text)))
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, "ABCD efgh"), (2004, "abcd  EFGH")]
    rows = [(i, t, 0) for i, t in docs]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(df, similarity).collect()}
    assert got == plain(docs, similarity)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(5, "same text"), (5, "same text"), (7, "same text"), (None, "x")],
                               "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in nd.near_duplicates(df).collect())
    assert got == [(0, 0), (5, 5), (5, 5), (7, 5)]
    assert nd.near_duplicates(df.limit(0)).collect() == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}
