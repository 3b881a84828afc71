"""Phrase collocations of each language from sorted streams of phrase counts.

A phrase of words that follow one another within a piece of text is a collocation if it
occurs much more often than its parts would by chance. Counting goes by length, shortest
first. A phrase can only be frequent if the phrases one word shorter at its start and at its
end are, so each pass over the texts counts only such phrases. A bit table of fixed size tells
the tasks which are; a false hit in it costs a counted row and changes no result.

The frequent phrases are kept as one count stream per length. Cutting a phrase in two needs
the counts of its beginning and of its end: the stream in prefix order is merged with the
stream of beginnings, the stream in suffix order with that of ends. The same two orders give
the counts of a phrase's extensions to the right and to the left, which decide whether it
is only a fragment of a longer phrase. All joins merge sorted streams; none builds a hash
table.

Cases: a null text is empty; a null language is ``und``; documents that repeat count as often
as they occur; words and texts of any length are counted whole; other columns are ignored;
an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm.text import mix, runs, substring_hashes, text_slices
from sensorium.session import scratch_dir

MIN_COUNT = 10
LONGEST = 3
TOP = 2000
FRAGMENT_PERCENT = 50
TABLE_BITS = 26        # the bit table has 2 ** 26 places, 8 MB

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _salts(languages: pa.DictionaryArray) -> np.ndarray:
    """One hash for each row's language."""
    salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in
             languages.dictionary.to_pylist()]
    return np.array(salts, np.uint64)[languages.indices.to_numpy(zero_copy_only=False)]


def phrases(data: np.ndarray, rows: np.ndarray, salts: np.ndarray, length: int, frequent: np.ndarray | None):
    """Distinct phrases of a slice: (a row each occurs in, text, code, occurrences).

    Codes are 64-bit hashes of language and words. ``frequent`` is the bit table of codes one
    word shorter that a phrase must begin and end with.
    """
    first, end, offsets = runs(_GAP[data], rows)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(offsets))
    piece = np.cumsum(_BREAK[data])[first] if len(first) else first
    words = substring_hashes(data)(first, end)
    code, shorter = mix(words ^ salts[row]), None
    for n in range(1, length):
        shorter, last = code, len(words) - n
        code = mix(code[:last] * np.uint64(0x9E3779B97F4A7C15) + words[n:]) if last > 0 else code[:0]
    at = np.arange(len(code))
    if length > 1:
        last = at + length - 1
        at = at[(row[at] == row[last]) & (piece[at] == piece[last])]
        at = at[_has(frequent, shorter[at]) & _has(frequent, shorter[at + 1])]
    found, one, times = np.unique(code[at], return_index=True, return_counts=True)
    at = at[one]

    # Words with one space after each, so that every phrase is one stretch of bytes.
    size = end - first + 1
    place = np.append(0, np.cumsum(size))
    start, stop = place[at], place[at + length] - 1
    edges = np.append(0, np.cumsum(stop - start))
    spot = np.arange(edges[-1]) + np.repeat(start - edges[:-1], stop - start)
    word = np.searchsorted(place, spot, side="right") - 1
    inside = spot - place[word]
    source = first[word] + inside
    text = np.where(inside == size[word] - 1, 32, _LOWER[data[np.minimum(source, len(data) - 1)]]).astype(np.uint8)
    texts = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(text)])
    return row[at], texts.cast(pa.string()), found, times


def _has(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _counts(length: int, sent):
    """Per task: counted phrases of one length; the phrase of no words counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            salts = _salts(languages)
            for lo, hi, data, rows in text_slices(batch.column(1)):
                row, texts, codes, times = phrases(data, rows, salts[lo:hi], length, sent and sent.value)
                if length == 1:
                    words = np.bincount(row, times, minlength=hi - lo).astype(np.int64)
                    row, times = np.append(row, np.arange(hi - lo)), np.append(times, words)
                    texts = pa.concat_arrays([texts, pa.array([""] * (hi - lo), pa.string())])
                    codes = np.append(codes, np.zeros(hi - lo, np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + lo)), texts, pa.array(codes.view(np.int64)), pa.array(times)],
                    names=["lang", "phrase", "code", "f"])
    return count


def _bit_table(stream: DataFrame) -> np.ndarray:
    """Bits of all codes of a stream; at most 2 ** TABLE_BITS of them, whatever its length."""
    place = F.shiftrightunsigned("code", 64 - TABLE_BITS)
    parts = (stream.select((F.floor(place / 32768)).alias("part"), (place % 32768).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        table[part * 4096:part * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def count_streams(documents: DataFrame, longest: int = LONGEST, least: int = MIN_COUNT) -> list[DataFrame]:
    """Stored streams of the phrases of 1 to ``longest`` words that occur ``least`` times.

    Each has lang, phrase, code and f. The first also has the phrase '' with all words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string"))
    folder, streams, sent = scratch_dir(spark, "phrase-counts"), [], None
    for length in range(1, longest + 1):
        (texts.mapInArrow(_counts(length, sent), "lang string, phrase string, code long, f long")
         .groupBy("lang", "phrase", "code").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
         .write.parquet(f"{folder}/{length}"))
        streams.append(spark.read.parquet(f"{folder}/{length}"))
        if length < longest:
            sent = spark.sparkContext.broadcast(_bit_table(streams[-1].where("phrase <> ''")))
    return streams


def _merged(left: DataFrame, part: str, stream: DataFrame, name: str, how: str = "inner") -> DataFrame:
    """Merge phrases, in the order of their part, with the stream of that part's counts."""
    counts = stream.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
    return left.join(counts.hint("merge"), ["lang", part], how)


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words.

    The score is a million times f(phrase)**2 / (f(beginning) * f(end)) for the cut that scores
    lowest. Phrases of which a longer one makes up FRAGMENT_PERCENT or more are left out.
    """
    streams = count_streams(documents, longest, least)
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    found = None
    for length in range(2, longest + 1):
        stream = streams[length - 1].select("lang", "phrase", F.col("f").alias("a"))
        cuts = None
        for k in range(1, length):
            cut = stream.select("*", F.substring_index("phrase", " ", k).alias("beginning"),
                                F.substring_index("phrase", " ", k - length).alias("ending"))
            cut = _merged(_merged(cut, "beginning", streams[k - 1], "l"), "ending", streams[length - k - 1], "r")
            cut = (cut.withColumn("million", F.lit(1_000_000).cast("decimal(7,0)"))
                   .withColumns({"a2": exact("a") * exact("a"), "lr": exact("l") * exact("r")})
                   .withColumn("score", F.expr("(a2 * million) div lr"))
                   .select("lang", "phrase", "a", F.struct("score", F.lit(k).alias("k"), "l", "r").alias("cut")))
            cuts = cut if cuts is None else cuts.unionByName(cut)
        best = cuts.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
        if length < longest:
            # A phrase inside a much longer one also lies inside one that is a word longer.
            longer = streams[length]
            extensions = (longer.select("lang", F.substring_index("phrase", " ", length).alias("phrase"), "f")
                          .unionByName(longer.select("lang", F.substring_index("phrase", " ", -length).alias("phrase"), "f"))
                          .groupBy("lang", "phrase").agg(F.max("f").alias("f")))
            best = (_merged(best, "phrase", extensions, "longer", "left")
                    .where(F.coalesce(100 * F.col("longer") < FRAGMENT_PERCENT * F.col("a"), F.lit(True))))
        best = best.select("lang", "phrase", "a", "cut")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = streams[0].where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(words, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocation_report(spark: SparkSession, base: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return collocations(spark.read.parquet(f"{base}/documents.parquet"))
