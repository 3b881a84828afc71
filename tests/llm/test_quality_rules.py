"""Quality rules: counts and binomial tails against plain Python, and limited rejections."""

import math
import random
import re

from pyspark.sql import functions as F
from sensorium.llm import quality_rules as q

SCHEMA = "doc_id long, text string, lang string, kept string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit))


def test_counts_agree_with_plain_python(spark):
    rng = random.Random(6)
    bits = ["a", "b", "é", "#", "A!", " ", " ", "\n", "\t", "\x0b", "\x85", " ", "|", "\r"]
    docs = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(90))), "x", None) for i in range(200)]
    docs += [(300, None, None, None), (301, "", "x", None), (302, "a b c " * 4, "x", None)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[c] for c in columns)
           for r in q.measures(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == {i: plain(t) for i, t, *_ in docs}


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 5, 60, 900, 5000) for k in (0, 1, 3, 17, 70) if k <= n]
    df = spark.createDataFrame(cases, "n long, k long")
    for r in df.select("n", "k", q.binomial_tail(F.col("n"), F.col("k"), 0.02).alias("p")).collect():
        exact = sum(math.comb(r.n, i) * 0.02 ** i * 0.98 ** (r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.p, 1.0 if r.k >= r.n * 0.02 else exact, rel_tol=1e-9)


def test_junk_goes_and_good_documents_stay(spark):
    rng = random.Random(7)
    text = lambda mark: " ".join(f"w{rng.randrange(10 ** 6)}{mark}" for _ in range(60))
    docs = [(i, text("" if i % 10 else "%%"), "x", None) for i in range(1500)] + [(-1, text("%%"), None, None)]
    labels = [(i, int(i % 10 > 0)) for i in range(1500)] + [(7, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    df = spark.createDataFrame(docs, SCHEMA)
    got = {r.doc_id: r.kept for r in q.judge_documents(df, labels).collect()}
    assert got == {**{i: i % 10 > 0 for i in range(1500)}, -1: True}
    assert q.judge_documents(df.limit(0), labels).collect() == []
    assert q.judge_documents(df.limit(3), labels.limit(0)).count() == 3
