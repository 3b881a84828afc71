"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. Its features are measures of the line and of its two
neighbours; a transition weight per pair of labels ties adjacent lines together. The model
is trained on the labels of whole documents, given to all their lines. A document's score
is the mean probability of its lines to be good, from forward-backward marginals, weighted
by their length. Scores depend on the text alone.

Cases: a null or empty text is one empty line; null labels are ignored and of several the
worst counts; without labels every score is 0.5; repeated rows are scored as often as they
occur; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.text import mix, text_slices, word_hashes

SAMPLE = 6000
STEPS = 200
THRESHOLD = 0.3

_CLASSES = {"upper": range(65, 91), "symbol": b"#*$%&|<>", "mark": b"!?", "digit": range(48, 58)}
_TABLES = np.zeros((len(_CLASSES), 256), np.int64)
for _i, _bytes in enumerate(_CLASSES.values()):
    _TABLES[_i, list(_bytes)] = 1
N_LINE = 5 + len(_CLASSES)
N_FEATURES = 3 * N_LINE + 1


def line_features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of a slice, its length in bytes, and line offsets of the texts."""
    breaks = np.flatnonzero(data == 10)
    row = np.concatenate([np.arange(len(rows) - 1), np.searchsorted(rows, breaks, side="right") - 1])
    start = np.concatenate([rows[:-1], breaks + 1])
    order = np.lexsort((start, row))
    row, edges = row[order], np.append(start[order], len(data))
    size = np.diff(edges)
    hashes, ends = word_hashes(data, edges)
    n_words = np.diff(ends)
    of_line = np.repeat(np.arange(len(size)), n_words)
    line_salt = of_line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(mix(hashes + line_salt), return_index=True)
    distinct = np.bincount(of_line[first], minlength=len(size))
    place = np.arange(len(hashes)) - ends[:-1][of_line]
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes + place.astype(np.uint64)), dtype=np.uint64))
    whole = mix(sums[ends[1:]] - sums[ends[:-1]] + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    repeated = n_words > 0
    repeated[np.unique(whole, return_index=True)[1]] = False
    columns = [np.log1p(n_words) / 5, 1 - distinct / np.maximum(n_words, 1),
               size / np.maximum(n_words, 1) / 10, repeated, n_words < 3]
    for table in _TABLES:
        counted = np.append(0, np.cumsum(table[data]))
        columns.append((counted[edges[1:]] - counted[edges[:-1]]) / np.maximum(n_words, 1))
    own = np.minimum(np.stack(columns, axis=1).astype(np.float64), 4)
    offsets = np.searchsorted(row, np.arange(len(rows)))
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[offsets[:-1]] = 0
    after[offsets[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size + 1, offsets


def marginals(scores: np.ndarray, offsets: np.ndarray, ties: np.ndarray):
    """Forward-backward over many chains at once.

    ``scores`` is the log-odds of each line to be good. Returns P(good) of every line and
    the expected number of each pair of adjacent labels per chain.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    emit = np.exp(np.stack([np.minimum(-scores, 0), np.minimum(scores, 0)], axis=1))
    step = np.exp(ties - ties.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    longest = int(lengths[0]) if len(lengths) else 0
    live = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for i in range(longest):
        at = first[:live[i]] + i
        now = emit[at] * (forward[at - 1] @ step if i else 1)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((len(lengths), 2, 2))
    for i in range(longest - 1, 0, -1):
        at = first[:live[i]] + i
        right = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * right[:, None, :]
        pairs[order[:live[i]]] += joint / joint.sum(axis=(1, 2), keepdims=True)
        now = right @ step.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit(x: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transition scores by Adam on the likelihood, each text weighted alike."""
    lengths = np.diff(offsets)
    share = np.repeat(1 / lengths, lengths) / len(lengths)
    target = np.repeat(labels, lengths)
    wanted = np.zeros((len(labels), 2, 2))
    wanted[np.arange(len(labels)), labels, labels] = lengths - 1
    parameters = np.zeros(N_FEATURES + 4)
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, STEPS + 1):
        good, pairs = marginals(x @ parameters[:N_FEATURES], offsets, parameters[N_FEATURES:].reshape(2, 2))
        ties = ((wanted - pairs) / lengths[:, None, None]).mean(axis=0)
        slope = np.append(x.T @ ((target - good) * share), ties) - 1e-4 * parameters
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        parameters += 0.1 * mean / (1 - 0.9 ** t) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return parameters[:N_FEATURES], parameters[N_FEATURES:].reshape(2, 2)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, rows in text_slices(batch.column(0)):
            x, _, offsets = line_features(data, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1)[lo:hi], pa.array([x[a:b].astype(np.float32).tobytes() for a, b in
                                                   zip(offsets[:-1], offsets[1:])], pa.binary())],
                names=["quality", "features"])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """Fit the model to about ``sample`` labelled documents, chosen by a hash of their ids."""
    known = (labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").cast("int").alias("quality")))
    labelled = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(known, "doc_id")
    total = documents.select(F.col("doc_id").cast("long")).join(known, "doc_id").count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, sample / max(total, 1))
    rows = (labelled.where(chosen).select("text", "quality")
            .mapInArrow(_features_of, "quality int, features binary").toArrow())
    if not len(rows):
        return np.zeros(N_FEATURES), np.zeros((2, 2))
    parts = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in rows["features"].to_pylist()]
    offsets = np.append(0, np.cumsum([len(p) for p in parts]))
    return fit(np.concatenate(parts).astype(np.float64), offsets, rows["quality"].to_numpy())


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from labelled rows where ``held_out`` is false and score every row.

    Returns doc_id, held_out, score (0 to 1, higher is better) and predicted.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sent = documents.sparkSession.sparkContext.broadcast(train(rows.where("not held_out"), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, ties = sent.value
        for batch in batches:
            for lo, hi, data, edges in text_slices(batch.column(1)):
                x, size, offsets = line_features(data, edges)
                good, _ = marginals(x @ weights, offsets, ties)
                mean = np.add.reduceat(good * size, offsets[:-1]) / np.add.reduceat(size, offsets[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], batch.column(2)[lo:hi], pa.array(np.clip(mean, 0, 1)),
                     pa.array((mean >= THRESHOLD).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"])

    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents by a model that a fifth of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_quality(spark.read.parquet(f"{base}/documents.parquet"),
                         spark.read.parquet(f"{base}/labels.parquet"), held_out)
