"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on every document that the stage before it
kept, and returns a DataFrame that is written as Parquet and read again as the next one's
input. ``sf_dir`` is the folder of the tables; all stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import decontaminate, language_id, line_dedup, near_duplicates, packing
from sensorium.session import scratch_dir, scratch_scope


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without a letter go."""
    path = language_id.vocabulary_path()
    languages, chances = language_id.train(docs.select("text", "lang"), path)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    found = language_id.predict(rows, languages, chances, path, keep_text=True)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*", "text").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that copy an earlier line of the corpus; documents left empty go."""
    return line_dedup.remove_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the least id.

    Rows are told apart by stored numbers, so copies with a missing or repeated id go too; a
    missing id sorts first.
    """
    folder = scratch_dir(spark, "groups")
    (docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row"))
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    with scratch_scope(spark):
        (near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
         .where("n_shingles > 0").select(F.col("doc_id").alias("key"), "component_id")
         .join(rows.select("key", F.col("row.doc_id").alias("id")), "key").write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    firsts = members.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first"))
    copies = members.join(firsts, "component_id").where("key <> first.key").select("key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages.

    The verdict depends on the text alone, so texts are told apart by their hash, not by
    ids that may be missing or repeated.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    name = F.xxhash64("text")
    hits = decontaminate.benchmark_hits(docs.select(name.alias("doc_id"), "text"), benchmark)
    dirty = hits.where(decontaminate.contaminated()).select(F.col("doc_id").alias("dirty_text"))
    return docs.join(dirty, name == dirty.dirty_text, "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, path)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the packed sequences.

    What a stage stores for itself is removed once its output is written.
    """
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
