"""Window operators over bucketed series.

Every window here is partitioned by the series key and ordered by time, and
runs on an already bucketed series, so one partition holds at most the number
of buckets in the query range for one sensor. Offsets count rows, not hours:
after a gap a "24-row" lag is older than 24 hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timeutil import ts_lit

KEY = "sensor_id"
TIME = "time_bucket"


def series_window(key: str | list[str] = KEY, order: str = TIME):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def smooth_centered(df: DataFrame, n: int, value: str = "value", out: str = "smoothed",
                    key=KEY, order=TIME) -> DataFrame:
    """Centred moving mean with ``(n - 1) // 2`` rows on each side; frames shrink at the ends.

    An even ``n`` acts as ``n - 1``.
    """
    if n is None or n < 1:
        raise ValueError("smoothing window must be a positive number of buckets")
    k = (n - 1) // 2
    w = series_window(key, order).rowsBetween(-k, k)
    return df.withColumn(out, F.avg(value).over(w))


def rolling_anomalies(df: DataFrame, window: int = 20, value: str = "value",
                      key=KEY, order=TIME, flag_only: bool = True) -> DataFrame:
    """Mark values more than two rolling deviations away from the rolling mean.

    The frame of row ``i`` is rows ``i - window // 2`` to ``i + (window - 1) // 2``
    (it includes the row itself and is cut at the ends). The deviation uses
    divisor ``m - 1`` and is NULL for a one-row frame.
    """
    w = series_window(key, order).rowsBetween(-(window // 2), (window - 1) // 2)
    out = (df.withColumn("rolling_mean", F.avg(value).over(w))
             .withColumn("rolling_std", F.stddev_samp(value).over(w))
             .withColumn("is_anomaly", F.coalesce(
                 F.abs(F.col(value) - F.col("rolling_mean")) > 2 * F.col("rolling_std"),
                 F.lit(False))))
    if flag_only:
        return out.where("is_anomaly").drop("is_anomaly")
    return out


def add_lags(df: DataFrame, lags=(1, 2, 3, 24), value: str = "value", prefix: str | None = None,
             key=KEY, order=TIME) -> DataFrame:
    """``<prefix>_lag_<k>``: the value ``k`` rows earlier of the same series."""
    w = series_window(key, order)
    prefix = prefix or value
    return df.select("*", *[F.lag(value, k).over(w).alias(f"{prefix}_lag_{k}") for k in lags])


ROLL_WINDOWS = (3, 6, 24, 48, 72, 168)
BLOCK = 24


def _blocks(df: DataFrame, count: int, value: str, key, order) -> DataFrame:
    """Add ``_block0``, ``_block1`` and so on: statistics of the BLOCK rows before a row, of the BLOCK before those, ..."""
    base = series_window(key, order)
    w = base.rowsBetween(-BLOCK, -1)
    n = F.count(value).over(w)
    block = F.struct(n.alias("n"), F.sum(value).over(w).alias("sum"), (F.var_pop(value).over(w) * n).alias("squares"),
                     F.min(value).over(w).alias("low"), F.max(value).over(w).alias("high"))
    return df.select("*", block.alias("_block0")).select(
        "*", *[F.lag("_block0", BLOCK * i).over(base).alias(f"_block{i}") for i in range(1, count)])


def _joined_blocks(df: DataFrame, count: int) -> DataFrame:
    """Add ``_all<count>``: the statistics of the first ``count`` blocks taken together."""
    blocks = [F.col(f"_block{i}") for i in range(count)]

    def total(terms) -> Column:
        return sum((F.coalesce(t, F.lit(0)) for t in terms), F.lit(0))

    df = df.select("*", total(b["n"] for b in blocks).alias("_n"), total(b["sum"] for b in blocks).alias("_sum"))
    mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    df = df.select("*", mean.alias("_mean"))
    apart = [F.when(b["n"] > 0, b["squares"] + b["n"] * (b["sum"] / b["n"] - F.col("_mean")) ** 2) for b in blocks]
    # A constant stretch has a deviation of exactly zero, which rounded means would miss.
    constant = F.least(*[b["low"] for b in blocks]) == F.greatest(*[b["high"] for b in blocks])
    std = F.when(F.col("_n") > 1, F.when(constant, 0.0).otherwise(F.sqrt(total(apart) / (F.col("_n") - 1))))
    return df.select("*", F.struct(F.col("_n").alias("n"), F.col("_mean").alias("mean"), std.alias("std"))
                     .alias(f"_all{count}")).drop("_n", "_sum", "_mean")


def add_rolling(df: DataFrame, windows=ROLL_WINDOWS, value: str = "value", strict: bool = False,
                prefix: str = "roll", key=KEY, order=TIME) -> DataFrame:
    """Means and sample deviations over the ``n`` rows before the current one.

    The training form (``strict=False``) accepts partial frames: a mean needs one
    earlier row and a deviation two. The serving form (``strict=True``) is NULL
    until all ``n`` earlier rows exist. Spark goes through a whole frame for every row, so
    frames of several times BLOCK rows are put together from those of BLOCK rows.
    """
    base, columns = series_window(key, order), df.columns
    long = [n // BLOCK for n in windows if n > BLOCK and n % BLOCK == 0]
    if long:
        df = _blocks(df, max(long), value, key, order)
        for count in long:
            df = _joined_blocks(df, count)
    cols = []
    for n in windows:
        if n // BLOCK in long and n % BLOCK == 0:
            rows, mean, std = (F.col(f"_all{n // BLOCK}")[c] for c in ("n", "mean", "std"))
        else:
            w = base.rowsBetween(-n, -1)
            rows, mean, std = F.count(value).over(w), F.avg(value).over(w), F.stddev_samp(value).over(w)
        if strict:
            mean, std = F.when(rows == n, mean), F.when(rows == n, std)
        cols += [mean.alias(f"{prefix}_mean_{n}"), std.alias(f"{prefix}_std_{n}")]
    return df.select(*columns, *cols)


DIFF_STEPS = (1, 3, 6, 12, 24)


def add_diffs(df: DataFrame, steps=DIFF_STEPS, value: str = "value", key=KEY,
              order=TIME, prefix: str | None = None) -> DataFrame:
    """``<prefix>_diff_k = v[t-1] - v[t-1-k]``, NULL when either row is absent."""
    w = series_window(key, order)
    prev = F.lag(value, 1).over(w)
    prefix = prefix or value
    return df.select("*", *[(prev - F.lag(value, 1 + k).over(w)).alias(f"{prefix}_diff_{k}")
                            for k in steps])


def lead_targets_long(df: DataFrame, horizons: int = 48, value: str = "value", key=KEY,
                      order=TIME) -> DataFrame:
    """Long form of the training targets: one row per row and horizon with a later row.

    Returns ``(key, time_bucket, horizon, target, target_time)``.
    """
    w = series_window(key, order)
    leads = F.array(*[F.struct(F.lit(h).alias("horizon"),
                               F.lead(value, h).over(w).alias("target"),
                               F.lead(order, h).over(w).alias("target_time"))
                      for h in range(1, horizons + 1)])
    keys = [key] if isinstance(key, str) else list(key)
    out = df.select(*keys, order, leads.alias("_leads")).select(
        *keys, order, F.explode("_leads").alias("t"))
    return (out.where(F.col("t.target_time").isNotNull())
               .select(*keys, order, F.col("t.horizon").alias("horizon"),
                       F.col("t.target").alias("target"),
                       F.col("t.target_time").alias("target_time")))


def seasonal_naive(df: DataFrame, period: int = 24, value: str = "value", out: str = "naive_value",
                   key=KEY, order=TIME) -> DataFrame:
    """The naive forecast: the value ``period`` rows earlier."""
    return df.withColumn(out, F.lag(value, period).over(series_window(key, order)))


def hourly_grid(observed: DataFrame, start: str | datetime, end: str | datetime,
                value: str = "value", count: str | None = "count", key=KEY,
                order=TIME) -> DataFrame:
    """Put observed hourly rows on a complete hourly grid over ``[start, end)`` and fill it.

    One row per hour of the range for every series with at least one observed
    row in it. No join and no cross product: a lead window over the observed
    rows gives each row its next neighbour, and each row then generates the
    hours up to that neighbour (the first row also the hours from ``start``).

    Output columns: ``key, time_bucket, value, count`` (NULL for empty hours)
    and the fills ``locf`` (last value carried forward), ``linear`` (linear in
    time between neighbours, ends NULL), ``positional`` (linear by row
    position, trailing hours take the last value) and ``backfill``
    (``positional`` with leading hours taking the first value).
    """
    w = series_window(key, order)
    t, v = F.col(order), F.col(value)
    o = observed.where((t >= ts_lit(start)) & (t < ts_lit(end)))
    o = o.select(key, order, value, *([count] if count else []),
                 F.lead(order).over(w).alias("_next_t"),
                 F.lead(value).over(w).alias("_next_v"),
                 F.lag(order).over(w).isNull().alias("_first"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    gen_start = F.when(F.col("_first"), ts_lit(start)).otherwise(t)
    gen_end = F.coalesce(F.col("_next_t"), ts_lit(end)) - one_hour
    g = o.select("*", F.explode(F.sequence(gen_start, gen_end, one_hour)).alias("_g"))
    gt = F.col("_g")
    here, before, after = gt == t, gt < t, gt > t
    has_next = F.col("_next_t").isNotNull()
    frac = ((F.unix_micros(gt) - F.unix_micros(t))
            / (F.unix_micros(F.col("_next_t")) - F.unix_micros(t)))
    interp = v + (F.col("_next_v") - v) * frac
    linear = F.when(here, v).when(after & has_next, interp)
    positional = F.when(here, v).when(after, F.when(has_next, interp).otherwise(v))
    return g.select(
        F.col(key), gt.alias(order),
        F.when(here, v).alias(value),
        *([F.when(here, F.col(count)).alias(count)] if count else []),
        F.when(before, F.lit(None).cast("double")).otherwise(v).alias("locf"),
        linear.alias("linear"),
        positional.alias("positional"),
        F.when(before, v).otherwise(positional).alias("backfill"),
    )


def time_series_folds(df: DataFrame, n_splits: int = 3, key=KEY, order=TIME) -> DataFrame:
    """Expanding-window folds: ``(key, fold, time_bucket, role)`` with role train or test.

    With ``n`` rows and ``m = n // (n_splits + 1)``, fold ``i`` tests positions
    ``[n - (n_splits - i) m, n - (n_splits - 1 - i) m)`` and trains on every
    earlier position. Series with ``m = 0`` give no rows.
    """
    w = series_window(key, order)
    pw = Window.partitionBy(key)
    d = df.select(key, order, (F.row_number().over(w) - 1).alias("_pos"),
                  F.count(F.lit(1)).over(pw).alias("_n"))
    d = d.withColumn("_m", F.floor(F.col("_n") / (n_splits + 1))).where("_m > 0")
    folds = F.sequence(F.lit(0), F.lit(n_splits - 1))
    d = d.select("*", F.explode(folds).alias("fold"))
    test_start = F.col("_n") - (n_splits - F.col("fold")) * F.col("_m")
    test_end = test_start + F.col("_m")
    role = (F.when(F.col("_pos") < test_start, "train")
             .when(F.col("_pos") < test_end, "test"))
    return (d.withColumn("role", role).where(F.col("role").isNotNull())
             .select(key, F.col("fold").cast("int").alias("fold"), order, "role", "_pos"))
