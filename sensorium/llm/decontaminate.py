"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all test items are stored in one automaton. Each training text is
streamed through it word by word; the automaton's state gives the longest suffix read so
far that occurs in some item. Where that match covers a whole window (``window``
consecutive words of an item, or an entire shorter item), the words of the window are hit.

Cases: a null or wordless text has no hit; a null or wordless item has no window; repeated
items are counted by their ids; ties and repeated rows are kept, one result per row; an
empty benchmark hits nothing. Additional columns of either input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
COVERAGE = 20
BLOCK_CHARS = 2_000_000

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127
                  else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SCHEMA = ("doc_id long, n_words long, n_hit long, item_ids array<string>, "
          "spans array<struct<start:long,end:long>>")


def words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


class SuffixAutomaton:
    """All runs of words of a set of items, with the items whose windows end in each state."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.steps: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.marks: dict[int, dict[int, set[str]]] = {}
        read = [(item, words(text)) for item, text in items]
        paths = []
        for _, sequence in read:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        for item, sequence in read:
            size = min(window, len(sequence))
            state = 0
            for i, word in enumerate(sequence):
                state = self.steps[state][word]
                if size and i + 1 >= size:
                    paths.append((self._holding(state, size), size, item))
        for state, size, item in paths:
            self.marks.setdefault(state, {}).setdefault(size, set()).add(item)
        self.least = [1 << 60] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.least[state] = min([self.least[self.link[state]], *self.marks.get(state, ())])

    def _holding(self, state: int, size: int) -> int:
        """The state on the suffix path that stands for the last ``size`` words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _new(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``parent``, holding exactly that run."""
        target = self.steps[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._new(self.length[parent] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while parent != -1 and self.steps[parent].get(word) == target:
            self.steps[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.link[last]
        if last != -1:
            self.link[state] = self._split(last, word)
        return state

    def hits(self, sequence: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Word ranges covered by windows, merged and in order, and the items they are of."""
        steps, link, length, least = self.steps, self.link, self.length, self.least
        state = matched = 0
        ranges: list[list[int]] = []
        items: set[str] = set()
        for i, word in enumerate(sequence):
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = steps[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            if matched < least[state]:
                continue
            at, longest = state, 0
            while at > 0:
                for size, found in self.marks.get(at, {}).items():
                    if size <= matched:
                        longest = max(longest, size)
                        items |= found
                at = link[at]
            start = i + 1 - longest
            while ranges and ranges[-1][1] >= start:
                start = min(start, ranges.pop()[0])
            ranges.append([start, i + 1])
        return ranges, items


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> SuffixAutomaton:
    return SuffixAutomaton(list(items), window)


def item_blocks(spark: SparkSession, benchmark: DataFrame) -> list[Broadcast]:
    """The test items in broadcast blocks of at most BLOCK_CHARS characters (or one item)."""
    blocks, block, size = [], [], 0
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            blocks.append(spark.sparkContext.broadcast(tuple(block)))
            block, size = [], 0
        block.append((str(item), text))
        size += len(text)
    return [*blocks, spark.sparkContext.broadcast(tuple(block))]


def _merge(ranges: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the benchmark passages of every document.

    Returns per row of ``documents``: doc_id, n_words, n_hit (words inside windows),
    item_ids (items with a window here, sorted as text) and spans (start and end of the
    hit passages in characters, end exclusive). The benchmark is read in blocks of bounded
    size, so neither the driver nor a task holds more than one block's automaton.
    """
    blocks = item_blocks(documents.sparkSession, benchmark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found: dict[int, tuple[list, set]] = {}
            counts = [0] * len(texts)
            for block in blocks:
                automaton = _automaton(block.value, window)
                for row, text in enumerate(texts):
                    sequence = words(text)
                    counts[row] = len(sequence)
                    ranges, items = automaton.hits(sequence)
                    if ranges:
                        old = found.get(row, ([], set()))
                        found[row] = (_merge(old[0] + ranges), old[1] | items)
            spans = []
            for row, text in enumerate(texts):
                ranges = found[row][0] if row in found else []
                at = [m.span() for m in _WORD.finditer(text)] if ranges else []
                spans.append([{"start": at[a][0], "end": at[b - 1][1]} for a, b in ranges])
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.array([sum(b - a for a, b in found[r][0]) if r in found else 0
                          for r in range(len(texts))], pa.int64()),
                pa.array([sorted(found[r][1]) if r in found else [] for r in range(len(texts))],
                         pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], names=["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(scan, SCHEMA)


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words", coverage: int = COVERAGE):
    """True where at least one word in ``coverage`` lies in a benchmark passage."""
    return (F.col(n_hit) > 0) & (coverage * F.col(n_hit) >= F.col(n_words))


def cut_spans(text: str = "text", spans: str = "spans"):
    """The text without the given spans (in order, not overlapping)."""
    kept = F.expr(f"""concat_ws('', transform(sequence(0, size({spans})), i ->
        substring({text}, int(if(i = 0, 0, {spans}[i - 1].end)) + 1,
                  int(if(i = size({spans}), length({text}), {spans}[i].start)
                      - if(i = 0, 0, {spans}[i - 1].end)))))""")
    return F.when(F.size(spans) > 0, kept).otherwise(F.col(text))


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Contamination of every document by the benchmark items, one row per document."""
    hits = benchmark_hits(spark.read.parquet(f"{base}/documents.parquet"),
                          spark.read.parquet(f"{base}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "spans")
