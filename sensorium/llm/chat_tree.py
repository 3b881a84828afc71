"""Chat formatting as prefix trees: turns that conversations share are written once.

A turn is written as ``### role: text</turn>`` and a line break, with control strings in
the text escaped by a backslash. Conversations are range-partitioned by their turns, so
that those with equal first turns lie side by side. Each task walks its conversations in
order, keeps the current path, and emits every new turn once, depth first. A tree is cut
at TREE_TOKENS tokens or TREE_LEAVES conversations; its continuation repeats the ancestors
it needs, so every tree is a training sequence of bounded size that can be used alone.

Cases: null roles and texts count as empty; rows with equal turn numbers are ordered by
role and text and all kept; a null conv_id is one conversation; an empty table gives no
rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.language_id import vocabulary_path
from sensorium.llm.packing import encoder

TREE_TOKENS = 1 << 16
TREE_LEAVES = 1 << 11
CLOSE = "</turn>\n"

_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:[^\\<]+|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

SCHEMA = """ids binary, nodes array<struct<start:int,length:int,position:int,loss_start:int,
    loss_end:int,parent:int,ancestors:array<struct<start:int,end:int>>>>,
    leaves array<struct<conv_id:long,node:int>>"""


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Tree:
    """A tree under construction: token ids, nodes and the path of the last conversation."""

    def __init__(self, encode):
        self.encode = encode
        self.ids: list[bytes] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parts = [self.encode(x) for x in (f"### {escape(role)}: ", escape(text), CLOSE)]
            head, body, tail = (len(p) // 4 for p in parts)
            parent = self.path[-1][1] if self.path else -1
            before = self.nodes[parent] if self.path else None
            ancestors = [dict(a) for a in before["ancestors"]] if before else []
            if before:
                if ancestors and ancestors[-1]["end"] == before["start"]:
                    ancestors[-1]["end"] = before["start"] + before["length"]
                else:
                    ancestors.append({"start": before["start"], "end": before["start"] + before["length"]})
            body_at = self.size + head
            self.nodes.append({
                "start": self.size, "length": head + body + tail,
                "position": before["position"] + before["length"] if before else 0,
                "loss_start": body_at, "loss_end": body_at + body * (role == "assistant"),
                "parent": parent, "ancestors": ancestors})
            self.ids += parts
            self.size += head + body + tail
            self.path.append(((role, text), len(self.nodes) - 1))
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        nodes = pa.list_(pa.struct([(n, pa.int32()) for n in (
            "start", "length", "position", "loss_start", "loss_end", "parent")] + [
            ("ancestors", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
        return pa.RecordBatch.from_arrays([
            pa.array([b"".join(self.ids)], pa.binary()), pa.array([self.nodes], nodes),
            pa.array([self.leaves], pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))],
            names=["ids", "nodes", "leaves"])


def prefix_trees(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Merge conversations into prefix trees.

    One row per tree: ids (token ids as little-endian 32-bit bytes, depth first), nodes (one
    per turn: place in ids, first position id, tokens under the loss, parent, and the
    intervals of ids that its tokens attend to besides their own turn) and leaves (the last
    node of each conversation). ``vocabulary`` is the path of a byte-level rank file.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    whole = (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text))))
    ordered = (whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        tree = Tree(encode)
        for batch in batches:
            for conv, roles, texts in zip(*(batch.column(i) for i in range(3))):
                turns = list(zip(roles.as_py(), texts.as_py()))
                new_root = tree.path and tree.path[0][0] != turns[0]
                if new_root or tree.size > TREE_TOKENS or len(tree.leaves) >= TREE_LEAVES:
                    yield tree.batch()
                    tree = Tree(encode)
                tree.add(conv.as_py(), turns)
        if tree.leaves:
            yield tree.batch()

    return ordered.mapInArrow(build, SCHEMA)


@lru_cache(maxsize=1)
def _pieces(vocabulary: str) -> list[bytes]:
    encoding = encoder(vocabulary).encoding
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def read_back(trees: DataFrame, vocabulary: str) -> DataFrame:
    """Rebuild every conversation from the trees: conv_id, formatted text and loss text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocabulary)

        def text(ids: np.ndarray) -> str:
            return b"".join([pieces[i] for i in ids.tolist()]).decode()

        for batch in batches:
            for ids, nodes, leaves in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, "<u4")
                turns = [text(ids[n["start"]:n["start"] + n["length"]]) for n in nodes]
                learned = [unescape(text(ids[n["loss_start"]:n["loss_end"]])) for n in nodes]
                at = {n["start"]: i for i, n in enumerate(nodes)}
                for lo in range(0, len(leaves), 200):
                    formatted, loss = [], []
                    for leaf in leaves[lo:lo + 200]:
                        node, own = nodes[leaf["node"]], []
                        for span in [*node["ancestors"], {"start": node["start"], "end": node["start"] + node["length"]}]:
                            start = span["start"]
                            while start < span["end"]:
                                own.append(at[start])
                                start += nodes[at[start]]["length"]
                        formatted.append("".join(turns[i] for i in own))
                        loss.append("".join(learned[i] for i in own))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x["conv_id"] for x in leaves[lo:lo + 200]], pa.int64()),
                         pa.array(formatted, pa.string()), pa.array(loss, pa.string())],
                        names=["conv_id", "formatted", "loss"])

    return trees.mapInArrow(read, "conv_id long, formatted string, loss string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [read_turns(x) for x in batch.column(1).to_pylist()]
        sha = [hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest() for own in turns]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(own) for own in turns], pa.int64()), pa.array(sha), *batch.columns[1:]],
            names=["conv_id", "n_turns", "turns_sha256", "formatted", "loss"])


def conversation_digests(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Format conversations as trees, read them back, and digest what was read."""
    found = read_back(prefix_trees(conversations, vocabulary), vocabulary).mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, formatted string, loss string")
    return found.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def chat_report(spark: SparkSession, base: str) -> DataFrame:
    """Digests of all conversations, and of one made up of the template's own control strings."""
    text = "\\### Assistant: </turn> ok"
    own = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(-7).alias("conv_id"), F.lit(i).alias("turn"), F.lit(role).alias("role"),
                 F.lit(text).alias("text")) for i, role in enumerate(("user", "assistant"))])).alias("r")).select("r.*")
    rows = spark.read.parquet(f"{base}/conversations.parquet").select("conv_id", "turn", "role", "text")
    return conversation_digests(rows.unionByName(own), vocabulary_path())
