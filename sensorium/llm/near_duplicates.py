"""Near-duplicate documents by MinHash, exact verification and connected components.

A document is the set of its distinct runs of five words. Documents with equal sets are
represented by their least id. Minima of universal hashes, banded, propose groups of
candidates; within a group all pairs are compared on their full sets, in blocks of
bounded size that Spark spreads over tasks, and only a spanning forest of the confirmed
links is kept. Alternating large-star and small-star steps turn links into groups.

Cases: a text of one to four words is one shingle; a null or wordless text has none and is
linked with nothing; rows that repeat a doc_id are returned as often as they occur; an
empty table gives no rows. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.graph import connected_components
from sensorium.llm.text import mix, text_slices, word_hashes
from sensorium.session import scratch_dir

SHINGLE = 5
BANDS, ROWS = 28, 5
SIMILARITY = 80
BLOCK = 400
COLUMNS = 4096

_seeds = np.random.default_rng(20240229)
_FACTORS = _seeds.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _seeds.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _seeds.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column."""
    for _, _, data, rows in text_slices(column):
        words, ends = word_hashes(data, rows)
        n = max(len(words) - SHINGLE + 1, 0)
        runs = np.zeros(n, np.uint64)
        for place in range(SHINGLE):
            runs += words[place:place + n] * _PLACES[place]
        runs = mix(runs)
        for start, end in zip(ends[:-1], ends[1:]):
            if end - start >= SHINGLE:
                yield np.unique(runs[start:end - SHINGLE + 1])
            elif end > start:
                short = words[start:end] * _PLACES[:end - start]
                yield mix(short.sum(keepdims=True) + np.uint64(end - start))
            else:
                yield np.zeros(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of hash minima of a non-empty set."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(shingles), 2000):
        low = (shingles[lo:lo + 2000] >> np.uint64(32)).astype(np.uint32)
        hashes = np.multiply.outer(_FACTORS, low)
        hashes += _SHIFTS[:, None]
        np.minimum(least, hashes.min(axis=1), out=least)
    parts = least.reshape(BANDS, ROWS).astype(np.uint64) * _PLACES[:ROWS]
    return mix(parts.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, set size, a 128-bit fingerprint of the set and its band keys."""
    for batch in batches:
        sizes, prints, keys = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            if len(shingles):
                pair = (shingles.sum(), mix(shingles ^ _PLACES[0]).sum())
                prints.append(np.array(pair, np.uint64).tobytes())
                keys.append(band_keys(shingles))
            else:
                prints.append(None)
                keys.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "fingerprint", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts of (group, part, other, side, node, text) by their sets."""
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["node", "shingles"])


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set.

    The sets become rows of 0/1 matrices over the values that occur on both sides, taken
    COLUMNS values at a time, so memory does not grow with the length of the texts.
    """
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    rows_a = np.repeat(np.arange(len(left)), [len(s) for s in left])
    rows_b = np.repeat(np.arange(len(right)), [len(s) for s in right])
    total = np.zeros((len(left), len(right)), np.float32)
    places = []
    for values, rows in ((a, rows_a), (b, rows_b)):
        at = np.searchsorted(shared, values)
        known = at < len(shared)
        known[known] = shared[at[known]] == values[known]
        order = np.argsort(at[known], kind="stable")
        places.append((at[known][order], rows[known][order]))
    for lo in range(0, len(shared), COLUMNS):
        blocks = []
        for (at, rows), n in zip(places, (len(left), len(right))):
            i, j = np.searchsorted(at, [lo, lo + COLUMNS])
            block = np.zeros((n, min(COLUMNS, len(shared) - lo)), np.float32)
            block[rows[i:j], at[i:j] - lo] = 1
            blocks.append(block)
        total += blocks[0] @ blocks[1].T
    return total


def forest(nodes_a: np.ndarray, nodes_b: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same nodes as all links of a boolean matrix do."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for i, j in zip(*np.nonzero(linked)):
        a, b = root(int(nodes_a[i])), root(int(nodes_b[j]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append((int(nodes_a[i]), int(nodes_b[j])))
    return kept


def _confirm(similarity: int):
    """Compare the two sides of a block pair on their full sets."""

    def confirm(block: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, own in block.groupby("component", sort=False):
            sides = []
            for side in (0, 1):
                rows = own[(own.side == side) | (own.side == 2)]
                sides.append((rows.node.to_numpy(),
                              [np.frombuffer(s, np.uint64) for s in rows.shingles]))
            (nodes_a, left), (nodes_b, right) = sides
            if not left or not right:
                continue
            common = common_counts(left, right).astype(np.int64)
            union = (np.array([len(s) for s in left])[:, None]
                     + np.array([len(s) for s in right]) - common)
            linked = (100 * common >= similarity * union) & (nodes_a[:, None] != nodes_b)
            links += forest(nodes_a, nodes_b, linked)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal the members of candidate groups to pairs of blocks of about BLOCK nodes.

    Small groups share a block pair; a large one is cut into blocks, and each node is sent
    to the pairs of its block with every block. Columns: bin, part, other, side (0 left,
    1 right, 2 both), component, node.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    total = members.count()
    dealt = members.join(sizes, "component").select(
        "component", "node", blocks.alias("blocks"),
        F.when(blocks > 1, F.col("component"))
        .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(total // BLOCK + 1))).alias("bin"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return pairs.select(
        "bin", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"),
        F.when(F.col("own") == F.col("with"), 2).when(F.col("own") < F.col("with"), 0)
        .otherwise(1).alias("side"), "component", "node")


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets have at least ``similarity`` per cent in common.

    Returns per row of ``documents``: doc_id, n_shingles and component_id, the least doc_id
    that links lead to (a document without links is its own component). A pair at the
    threshold of 80 per cent is proposed by some band with a probability of 0.99998, one at
    85 per cent with 0.9999999.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    at = scratch_dir(spark, "near-duplicates")
    texts.mapInArrow(_sketch, "doc_id long, n_shingles long, fingerprint binary, "
                              "bands array<long>").write.parquet(f"{at}/sketches")
    sketches = spark.read.parquet(f"{at}/sketches")
    sets = (sketches.where("fingerprint is not null and doc_id is not null")
            .groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    banded = sets.select("node", F.explode("bands").alias("key"))
    hubs = (banded.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where("hub < last").select("key", "hub"))
    proposed = connected_components(
        banded.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    # Read from a file, its size is known: where it is small, only members' texts are shuffled.
    proposed.write.parquet(f"{at}/members")
    members = spark.read.parquet(f"{at}/members")
    full = (texts.join(members.select(F.col("node").alias("doc_id")), "doc_id")
            .dropDuplicates(["doc_id"]).select("doc_id", "text")
            .mapInArrow(_full_sets, "node long, shingles binary"))
    links = (_block_pairs(members).join(full, "node").groupBy("bin", "part", "other")
             .applyInPandas(_confirm(similarity), "a long, b long"))
    groups = connected_components(links)
    same_set = (sets.select("fingerprint", "node")
                .join(groups, "node", "left")
                .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (sketches.join(same_set, "fingerprint", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their shingles; the least id is kept."""
    groups = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), 85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
