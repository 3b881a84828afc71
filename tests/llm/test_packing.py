"""Packing: every token once, sequences gapless, little padding, ids as the tokenizer's."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorium.llm import packing as p

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def reference_ids():
    """Ids by the public tokenizer definition of the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda x: np.array(tokenizer.encode(x, add_special_tokens=False).ids, "<u4").tobytes()


def test_best_fill_is_optimal():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(6)}
        capacity = rng.randrange(1, 90)
        sums = {0}
        for k, n in counts.items():
            sums = {s + k * i for s in sums for i in range(n + 1)}
        chosen = p.best_fill(counts, capacity)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= capacity)


@pytest.mark.parametrize("lengths", [[], [5], [7] * 50, [1] * 33, [15, 15, 15, 3, 9, 1],
                                     [random.Random(1).randrange(1, 16) for _ in range(300)]])
def test_all_but_the_last_sequence_are_full(lengths):
    sequences = p.fill_windows(lengths, 16)
    pieces = sorted(x for s in sequences for x in s)
    for number, length in enumerate(lengths):
        own = [(start, n) for piece, start, n in pieces if piece == number]
        assert sum(n for _, n in own) == length
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0
    filled = sorted(sum(n for _, _, n in s) for s in sequences)
    assert all(f == 16 for f in filled[1:])


def test_ids_equal_those_of_the_whole_text():
    rng = random.Random(2)
    parts = ["the", " ", "  ", "\n", "\t", "don't", "'s", "x1", "é", "日本", " .", " ", "<|endoftext|>",
             " a", " b", "\r\n", "12 3", "!!", ""]
    e, ids = p.encoder(PATH), reference_ids()
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(0, 14)))
        assert e.encode(text) == ids(text), repr(text)


def test_documents_round_trip(spark):
    docs = [(1, "one two  three", 0), (2, None, 0), (3, "", 0), (3, "", 0),
            (4, "long words " * 3000, 0), (None, "no id", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, length long").coalesce(1)
    rows = p.pack_documents(df, PATH).collect()
    got, ids = {}, reference_ids()
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.start)):
        assert len(r.ids) == 4 * r.length
        got[r.doc_id] = got.get(r.doc_id, b"") + r.ids
    for doc, text, _ in docs:
        want = ids(text or "") + np.array([1], "<u4").tobytes()
        assert got[doc] == want * (2 if doc == 3 else 1)
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    assert p.pack_documents(df.limit(0), PATH).collect() == []


@pytest.mark.parametrize("space", [" ", "\n", " "])
def test_millions_of_blanks_keep_their_ids(space):
    reference = reference_ids()
    for text in (f"ab{space * 1_600_000}word x", f"ab {space * 1_600_000}", f"x\x1c{space * 60_000}\x1d7"):
        assert p.encoder(PATH).encode(text) == reference(text)
