"""Secret scans: strong patterns, and weak parts of a credential found close together.

Strong kinds are reported wherever they match: ``assign`` (a named secret with a value),
``access`` (an access key id) and ``hex`` (a long hexadecimal run). Weak kinds mean little
alone: ``pair`` (40 characters that look like a secret key) is reported within SCOPE
characters of an access key id, and ``endpoint`` (a web address) within SCOPE characters
of both. Parts are linked by a join on intervals: each part belongs to a stretch of text
of SCOPE characters and meets those of the same and the neighbouring stretches, of which
there are few, as parts are long and do not overlap.

Cases: a null or empty text has no spans; repeated rows are scanned as often as they
occur; an empty table gives no rows. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.session import scratch_dir

SCOPE = 300

# Pattern, group whose length counts, and least length of that group.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    "pair": (r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40),
    "endpoint": (r"https?://[A-Za-z0-9.-]+\.[a-z]{2,}[^\x00-\x20\x22\x27<>]*", 0, 10),
}
KINDS = [*STRONG, *WEAK]


def spans(text: str, kind: str) -> Column:
    """Spans of one kind as an array of (start, rank of the kind, end).

    Text between matches and the matches alternate, so starts are running sums of lengths.
    """
    pattern, group, least = (STRONG | WEAK)[kind]
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    found = F.expr(f"""filter(aggregate(
        arrays_zip(transform(split({text}, {quoted}, -1), x -> length(x)),
                   transform(regexp_extract_all({text}, {quoted}, 0), x -> length(x)),
                   transform(regexp_extract_all({text}, {quoted}, {group}), x -> length(x))),
        struct(0 as at, cast(array() as array<struct<start:int,kind:int,end:int,size:int>>) as found),
        (sum, x) -> struct(sum.at + x['0'] + coalesce(x['1'], 0) as at,
            if(x['1'] is null, sum.found, array_append(sum.found, named_struct(
                'start', sum.at + x['0'], 'kind', {KINDS.index(kind)},
                'end', sum.at + x['0'] + x['1'], 'size', x['2']))) as found),
        sum -> sum.found), x -> x.size >= {least})""")
    plain = F.transform(found, lambda x: F.struct(x.start.alias("start"), x.kind.alias("kind"), x.end.alias("end")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.when(F.col(text).rlike(pattern), plain).otherwise(none)


def linked_parts(parts: DataFrame) -> DataFrame:
    """Weak parts with their complements in scope: one array ``linked`` per row number."""
    access, pair, endpoint = (KINDS.index(k) for k in ("access", "pair", "endpoint"))
    each = parts.where(F.size("weak") > 0).select("row", F.explode(
        F.concat("weak", F.filter("strong", lambda x: x.kind == access))).alias("p"))
    each = each.select("row", "p", F.floor(F.col("p.start") / SCOPE).alias("stretch"))
    near = each.select("row", F.col("p").alias("q"), F.explode(F.array(
        F.col("stretch") - 1, F.col("stretch"), F.col("stretch") + 1)).alias("stretch"))
    close = (F.abs(F.col("p.start") - F.col("q.start")) <= SCOPE) & (F.col("p.kind") != F.col("q.kind"))
    has = lambda kind: F.max(F.when(F.col("q.kind") == kind, 1).otherwise(0)) == 1
    return (each.where(F.col("p.kind") != access).join(near, ["row", "stretch"]).where(close)
            .groupBy("row", "p").agg(has(access).alias("access"), has(pair).alias("pair"))
            .where(F.col("access") & ((F.col("p.kind") == pair) | F.col("pair")))
            .groupBy("row").agg(F.collect_list("p").alias("linked")))


def written(found: Column) -> Column:
    """Spans as comma-joined kind:start:end by start, then kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda x: F.concat_ws(
        ":", F.element_at(names, x.kind + 1), x.start.cast("string"), x.end.cast("string"))), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of every text: doc_id, strong and linked (arrays of start, kind, end)."""
    spark = documents.sparkSession
    folder = scratch_dir(spark, "secrets")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts.select("row", "doc_id", F.concat(*[spans("text", k) for k in STRONG]).alias("strong"),
                 F.concat(*[spans("text", k) for k in WEAK]).alias("weak")).write.parquet(folder)
    parts = spark.read.parquet(folder)
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return parts.join(linked_parts(parts), "row", "left").select(
        "doc_id", "strong", F.coalesce("linked", none).alias("linked"))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents: counts, a digest of the strong spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet"))
    count = lambda k: F.size(F.filter("strong", lambda x: x.kind == KINDS.index(k))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in STRONG],
                        F.sha2(written(F.col("strong")), 256).alias("base_sha256"),
                        written(F.concat("strong", "linked")).alias("spans"))
