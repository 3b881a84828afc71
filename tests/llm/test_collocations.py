"""Collocations against counting every phrase."""

import random
import re
from collections import Counter, defaultdict

from sensorium.llm import collocations as co


def every_phrase(rows, longest, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            tokens = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(tokens)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 2 * b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(found)


def test_collocations_equal_counting_every_phrase(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(250):
        words = [rng.choice(["New York", "new  york\tCity", "É è", "a", "b", "c", "of the", "x.y", "z!", "rare%d" % rng.randrange(999)])
                 for _ in range(rng.randrange(0, 40))]
        texts.append((rng.choice(["en", "en", "en", "de", None]), rng.choice([" ", " ", "  ", "\n", ", "]).join(words)))
    texts += [("en", None), ("en", ""), ("xx", "only once"), (None, "a b " * 3)] + [("fr", "même texte ici")] * 40
    df = spark.createDataFrame(texts, "lang string, text string").selectExpr("*", "1 f", "2 phrase", "3 code").repartition(5)
    for longest, top in ((3, 2000), (4, 7)):
        got = co.collocations(df, longest, 10, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == every_phrase(texts, longest, 10, top)
    assert co.collocations(df.limit(0)).collect() == []


def test_very_long_words_and_texts(spark):
    word = "v" * 300_000
    df = spark.createDataFrame([("en", f"{word} w " * 11), ("en", "\n" * 2_000_000 + "p q " * 200_000)], "lang string, text string")
    rows = {len(r.phrase): r.a for r in co.collocations(df).collect()}
    assert rows[len(word) * 2 + 3] == 10 and rows[5] == 199_999
