"""Ranked lexical search by the Best Position Algorithm over impact-ordered lists.

For each search item the documents with the highest scores are found, a score being the sum
of the item's term impacts in a document. Documents are searched where they are read: a task
indexes a block of documents as one list per search term, ordered by impact, and answers every
item on it. Within a block a search reads the item's lists from the top. Each document it
meets is looked up in the item's other lists, which gives its whole score and marks its
positions there as seen. The best position of a list is the end of its unbroken run of seen
positions; no unmet document can score more than the impacts at these positions together.
The search ends once that sum lies strictly below the last kept score, so ties are complete.
The blocks' winners are merged by two rounds of ranking; every result is exact.

Document frequencies and lengths are counted over all documents first. Search terms travel to
the tasks as 64-bit hashes, at most about ``BLOCK_TERMS`` at a time; more items take more passes.

Cases: a null text has no term, and such documents are not counted; rows without a doc_id
rank after equal scores with one; repeated documents are ranked as often as they occur; rows
that share an item_id form one item with the terms of all; items without a known term have no
rows; texts of any length are indexed whole; other columns are ignored; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm.text import TERM_GAPS, runs, substring_hashes, text_slices

TOP = 50
BLOCK_TERMS = 1 << 20        # hashed item terms sent to the tasks in one pass
BLOCK_POSTINGS = 1 << 21     # postings indexed at a time in a task
MERGE_GROUPS = 64


class Items(NamedTuple):
    """Items of a pass: their row numbers, term numbers by item, and the sorted term hashes."""

    offsets: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray


class Statistics(NamedTuple):
    """Documents with a term, terms with repeats, and the weight of each search term."""

    documents: int
    length: int
    weights: np.ndarray


def terms_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: first row, hashes of all terms, and term offsets of the rows."""
    for lo, _, data, rows in text_slices(column):
        first, end, offsets = runs(TERM_GAPS[data], rows)
        yield lo, substring_hashes(data)(first, end), offsets


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hashes, offsets in terms_of(batch.column(1)):
            row = np.repeat(np.arange(lo, lo + len(offsets) - 1), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(hashes.view(np.int64))],
                                             names=["item_id", "term"])


def _lookup(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value among the sorted ones, or -1."""
    place = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[place] == values, place, -1)


def _count(sent) -> callable:
    """Per task: each search term's document frequency; number -1 counts documents, -2 terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = sent.value.hashes
        found, documents, length = np.zeros(len(hashes), np.int64), 0, 0
        for batch in batches:
            for _, terms, offsets in terms_of(batch.column(0)):
                documents += int((np.diff(offsets) > 0).sum())
                length += len(terms)
                term = _lookup(hashes, terms)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[term >= 0]
                once = np.unique(row * len(hashes) + term[term >= 0])
                found += np.bincount(once % len(hashes), minlength=len(hashes))
        known = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(known, [-1, -2])),
                                          pa.array(np.append(found[known], [documents, length]))], names=["term", "n"])
    return count


class Index:
    """Impact-ordered lists of a block of documents, with direct access by document."""

    def __init__(self, term: np.ndarray, row: np.ndarray, impact: np.ndarray, n_terms: int):
        """Postings must come ordered by term and row."""
        self.lists = np.searchsorted(term, np.arange(n_terms + 1))
        self.rows, self.impacts = row, impact
        self.order = np.lexsort((-impact, term))      # by impact: place in the document order
        self.position = np.empty_like(self.order)     # and back
        self.position[self.order] = np.arange(len(row))

    def search(self, terms: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the documents that can be among the ``top`` best, ties included."""
        lists = [(self.lists[t], self.lists[t + 1]) for t in terms if self.lists[t] < self.lists[t + 1]]
        seen = [np.zeros(b - a + 1, dtype=bool) for a, b in lists]
        best = [0] * len(lists)
        met, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, top
        while lists:
            fresh = np.unique(np.concatenate(
                [self.rows[self.order[a + depth:min(a + depth + step, b)]] for a, b in lists]))
            fresh = fresh[~_in_sorted(met, fresh)]
            total = np.zeros(len(fresh), np.int64)
            for i, (a, b) in enumerate(lists):
                place = np.searchsorted(self.rows[a:b], fresh)
                held = place < b - a
                held[held] = self.rows[a:b][place[held]] == fresh[held]
                total[held] += self.impacts[a:b][place[held]]
                seen[i][self.position[a:b][place[held]] - a] = True
                best[i] += int(np.argmin(seen[i][best[i]:]))
            where = np.searchsorted(met, fresh)
            met, scores = np.insert(met, where, fresh), np.insert(scores, where, total)
            if all(best[i] == b - a for i, (a, b) in enumerate(lists)):
                break
            if len(scores) >= top:
                kth = np.partition(scores, len(scores) - top)[len(scores) - top]
                # The impact at the last seen position bounds all that lies behind it.
                limit = sum(int(self.impacts[self.order[a + n - 1]]) for n, (a, b) in zip(best, lists) if n < b - a)
                if limit < kth:
                    return met[scores >= kth], scores[scores >= kth]
            depth, step = depth + step, step * 2
        return met, scores


def _in_sorted(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return _lookup(values, wanted) >= 0 if len(values) else np.zeros(len(wanted), dtype=bool)


def _postings(terms: np.ndarray, offsets: np.ndarray, items: Items, about: Statistics):
    """Term, row and impact of every search term of a slice's texts."""
    term = _lookup(items.hashes, terms)
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)[term >= 0]
    pair, times = np.unique(row * np.int64(len(items.hashes)) + term[term >= 0], return_counts=True)
    row, term = pair // len(items.hashes), pair % len(items.hashes)
    spread = 50 + 50 * size[row] * about.documents // about.length
    impact = about.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * spread))
    return term[impact > 0], row[impact > 0], impact[impact > 0]


def _rank(sent, top: int) -> callable:
    """Index the documents of a task in blocks and answer every item on each block."""
    def answer(block: list, ids: list) -> pa.RecordBatch:
        items, _ = sent.value
        term, row, impact = (np.concatenate(part) for part in zip(*block))
        order = np.lexsort((row, term))
        index = Index(term[order], row[order], impact[order], len(items.hashes))
        ids = pa.concat_arrays(ids)
        missing, number = np.asarray(ids.is_null()), np.asarray(ids.fill_null(0))
        found = []
        for a, b in zip(items.offsets[:-1], items.offsets[1:]):
            rows, scores = index.search(items.terms[a:b], top)
            best = np.lexsort((number[rows], missing[rows], -scores))[:top]
            found.append((rows[best], scores[best]))
        rows = np.concatenate([f[0] for f in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])), ids.take(pa.array(rows)),
             pa.array(np.concatenate([f[1] for f in found]))], names=["item", "doc_id", "score"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, about = sent.value
        block, ids, size, held = [], [], 0, 0
        for batch in batches:
            for lo, terms, offsets in terms_of(batch.column(1)):
                term, row, impact = _postings(terms, offsets, items, about)
                block.append((term, row + held, impact))
                ids.append(batch.column(0)[lo:lo + len(offsets) - 1])
                held, size = held + len(offsets) - 1, size + len(term)
                if size >= BLOCK_POSTINGS:
                    yield answer(block, ids)
                    block, ids, size, held = [], [], 0, 0
        if size:
            yield answer(block, ids)
    return rank


def search(documents: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of every item: item_id, rank, doc_id and score."""
    kind = items.schema["item_id"].dataType.simpleString()
    wanted = (items.select("item_id", F.col("text").cast("string"))
              .mapInArrow(_item_terms, f"item_id {kind}, term long").distinct())
    blocks = wanted.count() // block_terms + 1
    results = [_search_block(documents, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), top)
               for i in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search_block(documents: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    context = documents.sparkSession.sparkContext
    rows = wanted.orderBy("item_id", "term").toArrow()
    names = rows["item_id"].combine_chunks()
    terms = rows["term"].to_numpy().view(np.uint64)
    codes = names.dictionary_encode(null_encoding="encode")
    hashes, numbers = np.unique(terms, return_inverse=True)
    offsets = np.searchsorted(codes.indices.to_numpy(zero_copy_only=False), np.arange(len(codes.dictionary) + 1))
    if not len(hashes):
        hashes = np.zeros(1, np.uint64)
    items = Items(offsets, numbers, hashes)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = (texts.select("text").mapInArrow(_count(context.broadcast(items)), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    found = dict(zip(counts["term"].to_pylist(), counts["n"].to_pylist()))
    n = found.pop(-1, 0)
    length = found.pop(-2, 0)
    frequency = np.zeros(len(hashes), np.int64)
    frequency[list(found)] = list(found.values())
    weights = np.floor(1000 * np.log((2.0 * n + 2) / (2.0 * frequency + 1))).astype(np.int64)
    sent = context.broadcast((items, Statistics(n, max(length, 1), weights)))

    candidates = texts.mapInArrow(_rank(sent, top), "item long, doc_id long, score long")
    best = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    candidates = candidates.withColumn("part", part)
    for keys in (["item", "part"], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
        candidates = candidates.withColumn("rank", rank).where(F.col("rank") <= top)
    names = documents.sparkSession.createDataFrame(pa.table(
        {"item": pa.array(np.arange(len(codes.dictionary))), "item_id": codes.dictionary}))
    return candidates.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
