"""Language identification by unigrams over a fixed vocabulary, summed over segmentations.

A word (with the space before it) can be cut into vocabulary pieces in many ways. Its
probability in a language is the sum over all of them of the product of the pieces'
probabilities, computed by a forward pass over its bytes. Piece probabilities are fitted
per language by expectation maximisation on a bounded sample of labelled texts. The
vocabulary holds every single byte, so every word has a segmentation.

Cases: a null text or one without a letter is ``und`` with score 0; repeated rows are
predicted as often as they occur; equal scores go to the first language in sort order;
without labelled rows everything is ``und``; an empty table gives no rows. Words longer
than WIDTH bytes are cut into parts of that size before they are segmented.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sensorium.llm.text import text_slices, word_hashes
from sensorium.session import checkpoint_dir

WIDTH = 32
LONGEST = 12
SAMPLE = 1500
REMEMBERED = 1 << 18
ROUNDS = 3
PART = 1000
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash_step(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return (hashes + byte.astype(np.uint64) + np.uint64(1)) * _BASE


class Pieces:
    """The pieces of a rank file up to LONGEST bytes, found by rolling hashes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            known = [base64.b64decode(line.split()[0]) for line in lines]
        known = [piece for piece in known if len(piece) <= LONGEST]
        lengths = np.array([len(piece) for piece in known])
        inside = np.arange(LONGEST) < lengths[:, None]
        columns = np.zeros(inside.shape, np.uint8)
        columns[inside] = np.frombuffer(b"".join(known), np.uint8)
        hashes = np.zeros(len(known), np.uint64)
        for at in range(LONGEST):
            hashes = np.where(inside[:, at], _hash_step(hashes, columns[:, at]), hashes)
        self.hashes = np.unique(hashes)
        # Most substrings are no pieces; a small table of leading hash bits rules them out.
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.hashes >> np.uint64(44)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def lattice(self, words: np.ndarray, lengths: np.ndarray):
        """All pieces in all words: (end, piece length, words, piece numbers), by end."""
        order = np.argsort(-lengths, kind="stable")
        columns = np.ascontiguousarray(words[order].T)
        live = np.searchsorted(-lengths[order], -np.arange(words.shape[1] + 1), side="right")
        running: dict[int, np.ndarray] = {}
        for end in range(1, int(lengths.max(initial=0)) + 1):
            n = live[end]
            running[end - 1] = np.zeros(n, np.uint64)
            for start in range(max(0, end - LONGEST), end):
                found = running[start] = _hash_step(running[start][:n], columns[end - 1, :n])
                likely = np.flatnonzero(self.leading[found >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, found[likely]), len(self) - 1)
                hit = self.hashes[at] == found[likely]
                if hit.any():
                    yield end, end - start, order[likely[hit]], at[hit]
            running.pop(end - LONGEST, None)


_pieces: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The pieces of a rank file, loaded once per Python process."""
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]


def forward(lattice: Iterable[tuple], words: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probability of the first j bytes of every word per language, over all segmentations."""
    alpha = np.zeros((words.shape[1] + 1, len(words), chances.shape[1]))
    alpha[0] = 1
    for end, size, rows, at in lattice:
        alpha[end, rows] += alpha[end - size, rows] * chances[at]
    return alpha


def expected_counts(found: Pieces, words: np.ndarray, lengths: np.ndarray, weight: np.ndarray,
                    chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece per language; ``weight`` is how often each word occurs."""
    lattice = list(found.lattice(words, lengths))
    alpha = forward(lattice, words, chances)
    beta = np.zeros_like(alpha)
    every = np.arange(len(words))
    beta[lengths, every] = weight / np.maximum(alpha[lengths, every], 1e-300)
    total = np.zeros_like(chances)
    for end, size, rows, at in reversed(lattice):
        flow = chances[at] * beta[end, rows]
        beta[end - size, rows] += flow
        for language in range(chances.shape[1]):
            total[:, language] += np.bincount(at, flow[:, language] * alpha[end - size, rows, language],
                                              len(total))
    return total


def distinct_words(data: np.ndarray, rows: np.ndarray):
    """The distinct words of a slice as padded bytes, and where they occur.

    Returns (bytes, lengths, hashes, number of the word part at each occurrence, row of each
    occurrence). Every word starts with a space; long ones continue in further parts.
    """
    hashes, ends = word_hashes(data, rows)
    if not len(hashes):
        return np.zeros((0, WIDTH), np.uint8), *(np.zeros(0, np.int64) for _ in range(4))
    gap = np.isin(data, (9, 10, 11, 12, 13, 32))
    row_ends = rows[1:][(rows[1:] > 0)] - 1
    starts = ~gap
    starts[1:] &= gap[:-1]
    row_starts = rows[:-1][rows[:-1] < len(data)]
    starts[row_starts] = ~gap[row_starts]
    first = np.flatnonzero(starts)
    edge = ~gap
    edge[:-1] &= gap[1:]
    edge[row_ends] = ~gap[row_ends]
    last = np.flatnonzero(edge)
    names, example, number = np.unique(hashes, return_index=True, return_inverse=True)
    begin, size = first[example], last[example] - first[example] + 2
    parts = -(-size // WIDTH)
    word = np.repeat(np.arange(len(size)), parts)
    part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    lengths = np.minimum(size[word] - part * WIDTH, WIDTH)
    at = begin[word][:, None] - 1 + part[:, None] * WIDTH + np.arange(WIDTH)
    text = _LOWER[data[np.clip(at, 0, len(data) - 1)]]
    text[part == 0, 0] = 32
    row = np.repeat(np.arange(len(rows) - 1), np.diff(ends))
    times = parts[number]
    offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return (text, lengths, names[word] + part.astype(np.uint64), np.repeat((np.cumsum(parts) - parts)[number], times) + offset,
            np.repeat(row, times))


def _word_counts(sample: DataFrame, languages: int) -> DataFrame:
    """Distinct words of (text, number) rows and how often each language number has them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_numpy()
            for lo, hi, data, rows in text_slices(batch.column(0)):
                text, lengths, _, at, row = distinct_words(data, rows)
                times = np.bincount(at * languages + own[lo:hi][row], minlength=len(text) * languages)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w[:n].tobytes() for w, n in zip(text, lengths)], pa.binary()),
                     *map(pa.array, times.reshape(-1, languages).T.astype(np.int64))],
                    names=["word", *names])

    names = [f"n{i}" for i in range(languages)]
    found = sample.mapInArrow(count, "word binary, " + ", ".join(f"{n} long" for n in names))
    # The sample is bounded, so its words are spread over as many tasks as can run at once.
    return (found.groupBy("word").agg(*[F.sum(n).alias(n) for n in names])
            .repartition(sample.sparkSession.sparkContext.defaultParallelism, "word"))


def train(labelled: DataFrame, path: str, rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """Fit piece probabilities to (text, lang) rows: the languages and a matrix per piece.

    About SAMPLE texts of each language are used, chosen by a hash of the text.
    """
    spark = labelled.sparkSession
    checkpoint_dir(spark)
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, 0))
    share = F.lit(0.0)
    number = F.lit(0)
    for i, language in enumerate(languages):
        share = F.when(F.col("lang") == language, SAMPLE / sizes[language]).otherwise(share)
        number = F.when(F.col("lang") == language, i).otherwise(number)
    chosen = F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_003)) < share * 1_000_003
    sample = labelled.where(chosen).select("text", number.alias("number"))
    words = _word_counts(sample, len(languages)).checkpoint()
    count = len(pieces(path))
    chances = np.full((count, len(languages)), 1 / count)
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(chances)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, now = pieces(path), sent.value
            total = np.zeros_like(now)
            for batch in batches:
                word = batch.column(0).to_pylist()
                lengths = np.array([len(w) for w in word], np.int64)
                text = np.zeros((len(word), WIDTH), np.uint8)
                text[np.arange(WIDTH) < lengths[:, None]] = np.frombuffer(b"".join(word), np.uint8)
                weight = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
                total += expected_counts(found, text, lengths, weight.astype(float), now)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])],
                                             names=["cell", "n"])

        sums = words.mapInArrow(expect, "cell long, n double").groupBy("cell").agg(
            F.sum("n").alias("n")).toArrow()
        total = np.full(chances.size, 0.01)
        total[sums["cell"].to_numpy()] += sums["n"].to_numpy()
        total = total.reshape(chances.shape)
        chances = total / total.sum(axis=0)
    return languages, chances


class WordScores:
    """Log probabilities of words per language; words met before are not segmented again."""

    def __init__(self, found: Pieces, chances: np.ndarray):
        self.found, self.chances = found, chances
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.logs = np.zeros((0, self.chances.shape[1]))

    def of(self, text: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """One row per word; up to REMEMBERED words are kept besides those of the call."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes))
        if len(new):
            text, lengths = text[new], lengths[new]
            alpha = forward(self.found.lattice(text, lengths), text, self.chances)
            logs = np.log(np.maximum(alpha[lengths, np.arange(len(new))], 1e-300))
            known = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(known, kind="stable")
            self.hashes, self.logs = known[order], np.concatenate([self.logs, logs])[order]
        return self.logs[np.searchsorted(self.hashes, hashes)]


def predict(documents: DataFrame, languages: list[str], chances: np.ndarray, path: str,
            keep_text: bool = False) -> DataFrame:
    """The most probable language of every text and its posterior probability.

    Keeps all columns of ``documents``, ``text`` only on request, and adds lang_pred and score.
    Tasks work on PART rows at a time and hand their texts on as they came, so memory does not
    grow with copies of whole batches.
    """
    kept = [c for c in documents.columns if c != "text"]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages))
    shown = documents.select(has_letter.alias("has_letter"), *kept, "text")
    sent = documents.sparkSession.sparkContext.broadcast((languages, chances))
    kept += ["text"] * keep_text

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, now = sent.value
        scores = WordScores(pieces(path), now)
        for part in (batch.slice(start, PART) for batch in batches for start in range(0, len(batch), PART)):
            best, score = [], []
            for lo, hi, data, rows in text_slices(part.columns[-1]):
                shape = (hi - lo, max(len(names), 1))
                total = np.zeros(shape)
                text, lengths, hashes, at, row = distinct_words(data, rows)
                if len(text) and names:
                    logs = scores.of(text, lengths, hashes)
                    for i in range(len(names)):
                        total[:, i] = np.bincount(row, logs[at, i], hi - lo)
                top = total.max(axis=1, keepdims=True)
                best.append(total.argmax(axis=1))
                score.append(1 / np.exp(total - top).sum(axis=1))
            best, score = np.concatenate(best), np.concatenate(score)
            known = part.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                *part.columns[1:len(kept) + 1],
                pa.array([names[int(b)] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, score, 0.0), pa.float64())],
                names=[*(f"c{i}" for i in range(len(kept))), "lang_pred", "score"])

    fields = StructType([StructField(f"c{i}", documents.schema[c].dataType) for i, c in enumerate(kept)])
    found = shown.mapInArrow(classify, fields.add("lang_pred", "string").add("score", "double"))
    return found.toDF(*kept, "lang_pred", "score")


def vocabulary_path() -> str:
    """The rank file of the public byte-level vocabulary in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def identify_languages(documents: DataFrame, held_out: Column, path: str) -> DataFrame:
    """Learn from the labelled rows where ``held_out`` is false and predict every row.

    Returns doc_id, held_out, lang_pred and score.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.col("lang").cast("string"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    languages, chances = train(rows.where("not held_out").select("text", "lang"), path)
    return predict(rows.drop("lang"), languages, chances, path)


def language_report(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of all documents by a model that a quarter of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(spark.read.parquet(f"{base}/documents.parquet"), held_out,
                              vocabulary_path())
