"""Toxic spans and document toxicity from a linear-chain conditional random field.

Every token of a text is tagged clean or toxic. A token's features are its word and the
word's beginnings, so new endings of a known stem are recognised; one weight ties adjacent
toxic tokens together. Labels exist for whole documents, so a token's label is partly
hidden: all tokens of a clean document are clean, and at least one token of a toxic
document is toxic. A token without any feature known from toxic documents is clean. Training raises the likelihood of exactly that statement, which spreads
a toxic document's label over its tokens by their own marginals.

Forward-backward marginals give each token's probability. A document's score is the
probability that any of its tokens is toxic, and its spans are the runs of tokens that are
more likely toxic than clean. Scores depend on the text alone.

Both directions of the recursion are solved for all texts of a slice at once: the odds of a
token depend on its neighbour's odds by a contraction, so repeating the step on the tokens
that still change settles after a few rounds, whatever the length of the texts.

Cases: a null or empty text has no token and scores 0; null labels are ignored and of
several the highest counts; without toxic labels every score is 0; a text of any length is
scored whole; repeated rows are scored as often as they occur; other columns are ignored;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.text import TERM_GAPS, mix, runs, substring_hashes, text_slices

SAMPLE = 2000           # training documents of each label
SAMPLE_BYTES = 20_000   # longer texts are not trained on
STEPS = 200
THRESHOLD = 0.3
STEMS = (0, 4, 5, 6, 7, 8)   # bytes of a word's beginning; 0 stands for the whole word
MAX_TIE = 2.0           # a toxic token makes the next one at most e ** 2 times as likely
MIN_DOCUMENTS = 3       # toxic training documents a feature must occur in


class Model(NamedTuple):
    """Sorted feature hashes, their weights, the weight of any token and of a toxic pair."""

    keys: np.ndarray
    weights: np.ndarray
    base: float
    tie: float


EMPTY = Model(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0)


def feature_columns(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: the tokens that have it, and its hashes."""
    hashed = substring_hashes(data)
    for size in STEMS:
        at = np.flatnonzero(end - first > size)
        stop = first[at] + size if size else end[at]
        yield at, mix(hashed(first[at], stop) + np.uint64(size))


def _odds(own: np.ndarray, linked: np.ndarray, pull: float) -> np.ndarray:
    """Solve odds[i] = own[i] * (1 + pull * odds[i - 1]) / (1 + odds[i - 1]) along linked tokens.

    Only tokens whose neighbour still changed are computed again.
    """
    before = np.append(0, own)[:-1] * linked
    odds = own * (1 + pull * before) / (1 + before)
    at = np.flatnonzero(np.abs(odds - own) > 1e-7 * odds) + 1
    at = at[at < len(odds)]
    at = at[linked[at]]
    while len(at):
        before = odds[at - 1]
        new = own[at] * (1 + pull * before) / (1 + before)
        moved = np.abs(new - odds[at]) > 1e-7 * new
        odds[at] = new
        at = at[moved] + 1
        at = at[at < len(odds)]
        at = at[linked[at]]
    return odds


def marginals(emit: np.ndarray, linked: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``emit`` is the log-odds of each token to be toxic, ``linked`` whether it follows the token
    before it. Returns P(toxic) of every token, P(it and the token before are toxic), and
    log P(clean) of every token if the token before is clean; summed over a chain, the last is
    the log-probability that all its tokens are clean.
    """
    own, pull = np.exp(np.minimum(emit, 50)), np.exp(tie)
    left = _odds(own, linked, pull)
    here = _odds(own[::-1], np.append(linked[1:], False)[::-1], pull)[::-1]    # own odds with all that follows
    before = np.append(0, left)[:-1] * linked
    both = linked * pull * before * here / (1 + before + here * (1 + pull * before))
    one = here * (1 + pull * before) / (1 + before)
    return one / (1 + one), both, -np.log1p(here)


def fit(column: pa.Array, toxic: np.ndarray, weight_of_clean: float = 1.0) -> Model:
    """Train on whole texts; a clean text counts ``weight_of_clean`` times."""
    if not toxic.any():
        return EMPTY
    tokens, keys, documents, lengths, seen = [], [], [], [], 0
    for lo, hi, data, rows in text_slices(column):
        first, end, offsets = runs(TERM_GAPS[data], rows)
        row = lo + np.repeat(np.arange(hi - lo), np.diff(offsets))
        lengths.append(np.diff(offsets))
        for at, found in feature_columns(data, first, end):
            tokens.append(at + seen)
            keys.append(found)
            documents.append(row[at])
        seen += len(first)
    tokens, keys, documents = map(np.concatenate, (tokens, keys, documents))
    offsets = np.append(0, np.cumsum(np.concatenate(lengths)))

    known, key = np.unique(keys, return_inverse=True)
    once = np.unique(key * np.int64(len(toxic)) + documents)
    counts = np.bincount(once // len(toxic) * 2 + toxic[once % len(toxic)], minlength=2 * len(known)).reshape(-1, 2)
    share = (counts + [1, 0]) / [max((~toxic).sum(), 1), toxic.sum()]
    useful = (counts[:, 1] >= MIN_DOCUMENTS) & (share[:, 1] > 2 * share[:, 0])
    kept = useful[key]
    place = np.cumsum(useful) - 1
    tokens, key, n_keys = tokens[kept], place[key[kept]], int(useful.sum())
    # Tokens without a useful feature are clean, so chains end at them.
    at, tokens = np.unique(tokens, return_inverse=True)
    row = np.searchsorted(offsets, at, side="right") - 1
    linked = np.append(False, (np.diff(at) == 1) & (np.diff(row) == 0))[:len(at)]

    worth = np.where(toxic, 1.0, weight_of_clean)
    worth /= worth.sum()
    parameters = np.append(np.zeros(n_keys), [-4.0, 0.5])
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, STEPS + 1):
        emit = parameters[-2] + np.bincount(tokens, parameters[key], minlength=len(at))
        one, both, clean = marginals(emit, linked, parameters[-1])
        clean = np.bincount(row, clean, minlength=len(toxic))
        # The label "some token is toxic" scales a toxic text's marginals by 1 / (1 - P(clean)).
        pull = worth * np.where(toxic, 1 / np.maximum(np.expm1(np.minimum(-clean, 50)), 1e-9), -1.0)
        one = one * pull[row]
        slope = np.concatenate([np.bincount(key, one[tokens], minlength=n_keys),
                                [one.sum(), (both * pull[row]).sum()]])
        slope[:-2] -= 1e-4 * parameters[:-2]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        parameters += 0.1 * mean / (1 - 0.9 ** t) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-6)
        parameters[-1] = np.clip(parameters[-1], -MAX_TIE, MAX_TIE)
    return Model(known[useful], parameters[:-2], parameters[-2], parameters[-1])


def tag(data: np.ndarray, rows: np.ndarray, model: Model):
    """Tokens of a slice with their P(toxic), token offsets of the texts, and text scores."""
    first, end, offsets = runs(TERM_GAPS[data], rows)
    emit = np.full(len(first), -np.inf)
    if len(model.keys):
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[model.keys >> np.uint64(48)] = True
        for at, found in feature_columns(data, first, end):
            hit = maybe[found >> np.uint64(48)]
            at, found = at[hit], found[hit]
            place = np.minimum(np.searchsorted(model.keys, found), len(model.keys) - 1)
            known = model.keys[place] == found
            at, place = at[known], place[known]
            emit[at] = np.where(np.isinf(emit[at]), model.base, emit[at]) + model.weights[place]
    linked = np.ones(len(first) + 1, dtype=bool)
    linked[offsets] = False
    toxic, _, clean = marginals(emit, linked[:-1], model.tie)
    clean = np.append(0, np.cumsum(clean))
    return first, end, toxic, offsets, -np.expm1(clean[offsets[1:]] - clean[offsets[:-1]])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit the model to at most ``sample`` toxic and ``sample`` clean documents, chosen by a hash of their ids."""
    known = (labels.where("toxic is not null and doc_id is not null")
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).alias("toxic"))
             .join(documents.select(F.col("doc_id").cast("long")).distinct(), "doc_id", "left_semi"))
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for toxic in (True, False):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = documents.sparkSession.createDataFrame(chosen.toArrow())   # at most 2 * sample rows
    rows = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .where(F.octet_length("text") <= SAMPLE_BYTES)
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow())
    if not len(rows):
        return EMPTY
    rate = {toxic: min(1.0, sample / max(n, 1)) for toxic, n in totals.items()}
    return fit(rows["text"], rows["toxic"].to_numpy(), rate.get(True, 1.0) / rate.get(False, 1.0))


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from labelled rows where ``held_out`` is false and tag every row.

    Returns doc_id, held_out, score (0 to 1), predicted, and spans: the offending stretches of
    the text as structs of start, end (code points, end exclusive) and probability.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sent = documents.sparkSession.sparkContext.broadcast(train(rows.where("not held_out"), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, edges in text_slices(batch.column(1)):
                first, end, toxic, offsets, scores = tag(data, edges, sent.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], batch.column(2)[lo:hi], pa.array(scores),
                     pa.array((scores >= THRESHOLD).astype(np.int32)), _spans(data, edges, first, end, toxic, offsets)],
                    names=["doc_id", "held_out", "score", "predicted", "spans"])

    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int, "
                                  "spans array<struct<start: long, end: long, probability: double>>")


def _spans(data, edges, first, end, toxic, offsets) -> pa.Array:
    """Runs of adjacent tokens with P(toxic) of a half or more, by text."""
    at = np.flatnonzero(toxic >= 0.5)
    row = np.searchsorted(offsets, at, side="right") - 1
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (np.diff(at) > 1) | (np.diff(row) > 0)
    begin = np.flatnonzero(opens)
    stop = np.append(begin[1:], len(at))[:len(begin)]
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))   # code points before each byte
    origin = points[edges[row[begin]]]
    peak = np.maximum.reduceat(toxic[at], begin) if len(begin) else np.zeros(0)
    structs = pa.StructArray.from_arrays(
        [pa.array(points[first[at[begin]]] - origin), pa.array(points[end[at[stop - 1]]] - origin), pa.array(peak)],
        names=["start", "end", "probability"])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row[begin], np.arange(len(edges))).astype(np.int32)), structs)


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents by a model that a quarter of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return score_toxicity(spark.read.parquet(f"{base}/documents.parquet"),
                          spark.read.parquet(f"{base}/labels.parquet"), held_out)
