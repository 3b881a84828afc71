"""Secret spans against Python's regular expressions. All credentials here are made up."""

import random
import re

from sensorium.llm import secrets as s

KEY = "AKIA" + "ABCDEFGH12345678"
PAIR = "abcdEFGH0123/+xy" * 2 + "zzzzYYYY"


def plain(text):
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(s.STRONG.items()):
        pattern = pattern.replace("{24,}", "+")
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_strong_spans_agree_with_plain_search(spark):
    rng = random.Random(9)
    bits = ["password", "Token", "api_key", '"', "'", " ", "=", ":", "abc123", "deadbeef" * 3, KEY, "AKIA",
            "é😀", "\n", ".", "x"]
    docs = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(30))), 1) for i in range(400)]
    docs += [(900, None, 1), (901, "", 1), (None, KEY, 1), (902, "password=token:abcdefg", 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, row int")
    got = {r.doc_id: sorted(tuple(x) for x in r.strong) for r in s.find_secrets(df).collect()}
    flat = {i: [(a, k, b) for a, k, b in plain(t)] for i, t, _ in docs}
    assert got == flat
    assert s.find_secrets(df.limit(0)).collect() == []


def test_weak_parts_need_their_complements(spark):
    url = "https://store.example.com/bucket"
    far = " word" * 200
    docs = [(1, f"{KEY} {PAIR} {url}"), (2, f"{PAIR} {url}"), (3, f"{KEY} {url}"), (4, f"{KEY}{far} {PAIR}"),
            (5, f"{url}{far} {KEY}\n{PAIR}")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: sorted(s.KINDS[x.kind] for x in r.linked) for r in s.find_secrets(df).collect()}
    assert got == {1: ["endpoint", "pair"], 2: [], 3: [], 4: [], 5: ["pair"]}
