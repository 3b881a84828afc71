"""Prefix trees: exact round trips and shared turns written once. All chats are made up."""

import hashlib
import random

from sensorium.llm import chat_tree as c
from sensorium.llm.language_id import vocabulary_path

SCHEMA = "conv_id long, turn int, role string, text string, ids int"


def made_up():
    rng = random.Random(11)
    bits = ["hi", "\\", "###", "</turn>", "\n", ": ", "### user: ", "é", "", " </turn>\n", "<", "\\:"]
    texts = ["".join(rng.choice(bits) for _ in range(5)) for _ in range(4)]
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]) if turn else "user", rng.choice(texts), 0))
    return rows + [(500, 1, None, None, 0), (500, 1, "a:b\\", "x", 0), (500, 1, "a:b\\", "x", 0), (None, None, "assistant", "y", 0)]


def test_round_trip_and_single_copies(spark, monkeypatch):
    rows = made_up()
    whole = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (str(r[0]), r[1] or 0, r[2] or "", r[3] or "")):
        whole.setdefault(conv, []).append((role or "", text or ""))
    df = spark.createDataFrame(rows, SCHEMA)
    for leaves in (c.TREE_LEAVES, 7):
        monkeypatch.setattr(c, "TREE_LEAVES", leaves)
        got = {r.conv_id: r for r in c.conversation_digests(df, vocabulary_path()).collect()}
        assert set(got) == set(whole)
        for conv, turns in whole.items():
            loss = "".join(t for r, t in turns if r == "assistant")
            sha = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
            r = got[conv]
            assert (r.n_turns, r.turns_sha256, r.loss_chars) == (len(turns), sha, len(loss))
            assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    monkeypatch.setattr(c, "TREE_LEAVES", 1 << 11)
    trees = c.prefix_trees(df.coalesce(1), vocabulary_path()).coalesce(1).collect()
    prefixes = {tuple(t[:i + 1]) for t in whole.values() for i in range(len(t))}
    assert len(prefixes) <= sum(len(t.nodes) for t in trees) < sum(map(len, whole.values()))
    for tree in trees:
        for n in tree.nodes:
            assert n.position == sum(a.end - a.start for a in n.ancestors)


def test_empty_table(spark):
    assert c.conversation_digests(spark.createDataFrame([], SCHEMA), vocabulary_path()).collect() == []
