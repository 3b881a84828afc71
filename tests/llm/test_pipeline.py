"""The corpus pipeline on a few made-up documents, and its stages on odd rows."""

import os
import random

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(13)
    text = lambda n=80: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    clean = {i: text() for i in range(10)}
    item, passage = text(20), text(60)
    docs = [*clean.items(), (20, clean[3]), (21, clean[4] + " tail"), (22, item + " " + text(9)), (23, None),
            (24, "123"), (25, passage), (26, passage + "\n" + text()), (27, "")]
    rows = [(i, t, "xx", None, len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = {r.doc_id for r in cp.run(spark, str(tmp_path)).collect()}
    assert ids == {*clean, 25, 26}


def test_stages_return_the_columns_of_documents(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    empty = docs.limit(0)
    for _, stage in cp.STAGES[:-1]:
        assert stage(spark, empty, base).count() == 0
        out = stage(spark, docs, base)
        assert out.dtypes == docs.dtypes and out.count() > 0.7 * docs.count()


def test_stages_bear_missing_ids_and_columns_named_like_their_own(spark, tmp_path):
    rng = random.Random(14)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    item = text(20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    extra = ["original", "row", "id", "lang_pred", "component_id", "n_hit", "dirty_text"]
    rows = [(i, t, "xx", *range(len(extra))) for i, t in ((None, text(80)), (None, item), (1, text(80)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{c} int" for c in extra))
    left = {stage: [r.text for r in run(spark, docs, str(tmp_path)).select(*docs.columns).collect()]
            for stage, run in cp.STAGES[:-1]}
    everything = sorted(t for _, t, *_ in rows)
    assert sorted(left.pop("decontamination")) == sorted(t for t in everything if t != item)
    assert all(sorted(texts) == everything for texts in left.values())


def test_one_document_of_each_group_stays_whatever_its_id(spark, tmp_path):
    rng = random.Random(15)
    first, second, third = (" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80))
                            for _ in range(3))
    rows = [(5, first), (5, first), (3, first + " tail"), (None, second), (None, second), (None, third),
            (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = cp.one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, left)) == sorted(map(str, spark.createDataFrame(
        [rows[2], rows[3], rows[5], *rows[6:]], docs.schema).collect()))
