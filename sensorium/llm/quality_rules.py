"""Quality rules whose cutoffs limit the share of good documents they reject.

Every rule compares one measure of a text with a cutoff. For each stratum (language) and
rule, labelled good documents are a holdout: a cutoff is admissible if an exact binomial
test shows that it rejects less than RISK of the good documents. The tests of all strata,
rules and cutoffs share the error probability ERROR (Bonferroni), so all chosen cutoffs
hold together with a probability of 1 - ERROR. The strictest admissible cutoff applies; a
rule without one rejects nothing in that stratum.

Cases: a null or wordless text has zero words and fails the base rule; a null language is
a stratum of its own; of several labels of a document the worst counts; null labels are
ignored; repeated rows are judged as often as they occur; empty tables give no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.session import scratch_dir

RISK = 0.02
ERROR = 0.05

# Candidate cutoffs per measure, strictest first.
CUTOFFS = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.4, 0.8, 1.6),
    "marks_per_word": (0.05, 0.1, 0.2, 0.4, 0.8, 1.6),
    "upper_share": (0.05, 0.1, 0.15, 0.2, 0.3, 0.5),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
    "repeated_word_share": (0.05, 0.1, 0.2, 0.3, 0.4, 0.6),
    "common_word_share": (0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
}


def measures(documents: DataFrame) -> DataFrame:
    """Counts and shares of every text, computed with column expressions only."""
    blank = r"[\x20\x09-\x0D]+"
    texts = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = texts.select(
        "*", F.array_remove(F.split("text", blank), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    # A position starts a repeated window if a neighbour in hash order has the same hash.
    sorted_windows = split.select("*", F.expr("""sort_array(transform(
        if(size(words) < 3, array(), sequence(0, size(words) - 3)),
        i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, int(i) as i)))""").alias("w"))
    repeated = sorted_windows.select("*", F.expr("""sort_array(transform(filter(w, (x, k) ->
        (k > 0 and w[k - 1].h = x.h) or (k < size(w) - 1 and w[k + 1].h = x.h)), x -> x.i))""").alias("r"))
    counted = repeated.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""bigint(if(size(r) = 0, 0, 3 + aggregate(if(size(r) < 2, array(), sequence(1, size(r) - 1)),
            0, (sum, k) -> sum + least(3, r[k] - r[k - 1]))))""").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit("[!?]")).alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"))
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_marks", "n_words").alias("marks_per_word"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        (1 - share("n_distinct", "n_words")).alias("common_word_share"))


def _log_factorial(x: Column) -> Column:
    """ln(x!) by Stirling's series at x + 8, exact to about 1e-12."""
    z = x + 8.0
    series = ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5))
    return series - sum((F.log(x + float(i)) for i in range(2, 8)), F.log(x + 1.0))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X binomial with n trials of probability p; 1 where k is above the mean.

    Terms are summed downwards from k until they no longer count in double precision.
    """
    n, k = n.cast("double"), k.cast("double")
    last = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) \
        + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p) + 50)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(sums: Column, i: Column) -> Column:
        term = sums.term * (k - i + 1) / (n - k + i) * ((1 - p) / p)
        return F.struct(term.alias("term"), (sums.total + term).alias("total"))

    steps = F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    tail = F.exp(last) * F.aggregate(steps, start, add, lambda s: s.total)
    return F.when(k >= n * p, 1.0).otherwise(tail)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK,
                   error: float = ERROR) -> DataFrame:
    """The strictest admissible cutoff per stratum: lang and one column per measure."""
    good = (labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    over = [F.count(F.when(F.col(m) > c, 1)).alias(f"{m}_{i}")
            for m, cutoffs in CUTOFFS.items() for i, c in enumerate(cutoffs)]
    counts = measured.join(good, "doc_id").groupBy("lang").agg(F.count("*").alias("n"), *over)
    strata = measured.select("lang").distinct().count()
    allowed = error / (max(strata, 1) * len(over))
    chosen = [F.coalesce(*[F.when(binomial_tail(F.col("n"), F.col(f"{m}_{i}"), risk) <= allowed, c)
                           for i, c in enumerate(cutoffs)], F.lit(float("inf"))).alias(f"{m}_cutoff")
              for m, cutoffs in CUTOFFS.items()]
    return counts.select("lang", *chosen)


def judge_documents(documents: DataFrame, labels: DataFrame, risk: float = RISK) -> DataFrame:
    """Measures of every document, base_failed and kept (passes the base and all rules)."""
    spark = documents.sparkSession
    folder = scratch_dir(spark, "quality-measures")
    measures(documents).write.parquet(folder)
    measured = spark.read.parquet(folder)
    cutoffs = choose_cutoffs(measured, labels, risk).withColumnRenamed("lang", "stratum")
    judged = measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("stratum")), "left")
    rejected = F.lit(False)
    for m in CUTOFFS:
        rejected = rejected | (F.col(m) > F.coalesce(f"{m}_cutoff", F.lit(float("inf"))))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(*measured.columns, base.alias("base_failed"), (~base & ~rejected).alias("kept"))


def quality_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the quality rules on all documents, with the counts they rest on."""
    judged = judge_documents(spark.read.parquet(f"{base}/documents.parquet"),
                             spark.read.parquet(f"{base}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")
