"""Packing of tokenised documents into training sequences by minimum bin slack.

Every document becomes its token ids and an end id. Whole windows are cut off first; the
remaining lengths of a block of documents form a multiset from which each sequence is
filled: the longest remaining piece is placed, and a subset-sum dynamic programme over
bit sets picks the other lengths whose sum comes closest to the capacity. Its choice is
traced back to counts per length and applied as often as the multiset allows. Slack that
no sum can close is filled by cutting one more piece, so that only the last sequence of a
block is padded. Blocks have a bounded number of tokens, and packing needs no shuffle.

Cases: a null or empty text holds the end id alone; repeated rows are packed as often as
they occur; an empty table gives no rows. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 4_000_000
CACHED_CHUNKS = 400_000

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

# The split pattern of the byte-level vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
           r"\s+(?!\S)|\s+")

_LOOSE_SPACE = re.compile(r" (?:\s|$)")
# White space as the split pattern sees it, in runs that would exhaust its backtracking.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")
_encoders: dict[str, "Encoder"] = {}


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit bytes.

    The byte-level pattern always starts a token at a space before a visible character, so
    a text's ids are those of its space-separated chunks in order. Frequent chunks are
    kept (at most CACHED_CHUNKS); a text with other runs of spaces is encoded whole. A run of
    white space is one piece of the pattern, but for its last character where more text
    follows; very long runs are cut out as such pieces.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        name = os.path.basename(path)
        self.encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding(name, pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> bytes:
        ids, done = array("I"), 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids.extend(self.encoding.encode_ordinary(text[done:run.start()]))
            ids.extend(self.unsplit.encode_ordinary(text[run.start():end]))
            done = end
        ids.extend(self.encoding.encode_ordinary(text[done:]))
        return ids.tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.whole(" " + chunk)
        if len(self) < CACHED_CHUNKS:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return (self.whole(first) if first else b"") + b"".join(map(self.__getitem__, rest))


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to the capacity.

    Bit s of ``reach`` says that some choice sums to s. The bit sets before each length are
    kept, so that the choice can be traced back from the largest sum.
    """
    reach, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((k for k in counts if k <= capacity), reverse=True):
        steps.append((length, reach))
        left = min(counts[length], capacity // length)
        take = 1
        while left:
            take = min(take, left)
            reach |= (reach << (take * length)) & mask
            left -= take
            take *= 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        taken = 0
        while not before >> total & 1:
            total -= length
            taken += 1
        if taken:
            chosen[length] = taken
    return chosen


def fill_windows(lengths: list[int], capacity: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Arrange pieces in sequences: lists of (piece, first token, tokens taken).

    All tokens of every piece are placed once, and every sequence but the last is full.
    """
    stock: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for piece, length in enumerate(lengths):
        stock[length].append((piece, 0))
    counts = {length: len(pieces) for length, pieces in stock.items()}

    def take(length: int) -> tuple[int, int]:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return stock[length].pop()

    sequences = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = best_fill({k: n for k, n in counts.items() if n}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        slack = capacity - sum(k * n for k, n in chosen.items())
        while True:
            sequence = [(*take(k), k) for k, n in chosen.items() for _ in range(n)]
            if slack:
                longer = min((k for k in counts if k > slack), default=None)
                if longer is not None:
                    piece, start = take(longer)
                    sequence.append((piece, start, slack))
                    stock[longer - slack].append((piece, start + slack))
                    counts[longer - slack] = counts.get(longer - slack, 0) + 1
            sequences.append(sequence)
            if any(counts.get(k, 0) < n for k, n in chosen.items()):
                break
            if slack and not any(k > slack and n > chosen.get(k, 0) for k, n in counts.items()):
                break
    return sequences


def pack_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns per piece: doc_id, start (tokens of the document before it), length, ids (as
    little-endian unsigned 32-bit bytes), doc_tokens, sequence_id and offset (position in
    the sequence). ``tokenizer`` is the path of a byte-level rank file that the executors see.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([END_ID], dtype="<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 33
        block: list[tuple[int, bytes]] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows, parts, lengths = [], [], []
            for number, (_, ids) in enumerate(block):
                whole = len(ids) // 4 // window * window
                for start in range(0, whole, window):
                    rows.append((number, start, window, sequence_id, 0))
                    sequence_id += 1
                if len(ids) // 4 > whole:
                    parts.append((number, whole))
                    lengths.append(len(ids) // 4 - whole)
            for sequence in fill_windows(lengths, window):
                offset = 0
                for piece, start, length in sequence:
                    number, before = parts[piece]
                    rows.append((number, before + start, length, sequence_id, offset))
                    offset += length
                sequence_id += 1
            for lo in range(0, len(rows), 2000):
                some = rows[lo:lo + 2000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block[r[0]][0] for r in some], pa.int64()),
                    pa.array([r[1] for r in some], pa.int64()),
                    pa.array([r[2] for r in some], pa.int64()),
                    pa.array([block[r[0]][1][4 * r[1]:4 * (r[1] + r[2])] for r in some],
                             pa.binary()),
                    pa.array([len(block[r[0]][1]) // 4 for r in some], pa.int64()),
                    pa.array([r[3] for r in some], pa.int64()),
                    pa.array([r[4] for r in some], pa.int64()),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id",
                          "offset"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                block.append((doc, ids))
                tokens += len(ids) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from flush()
                    block.clear()
                    tokens = 0
        yield from flush()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(spark.read.parquet(f"{base}/documents.parquet"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
