"""Series requests with a free choice of range, interval, aggregation, smoothing and gap filling."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timeutil import Interval, instant, parse_interval, ts_lit
from sensorium.operators.aggregates import bucket_aggregate, check_aggregation
from sensorium.operators.series import series_window, smooth_centered

FILLS = (None, "locf", "linear")


@dataclass(frozen=True)
class SeriesRequest:
    """One question about all sensors; the end of the range is excluded.

    Raises ValueError for an empty range, a malformed interval, an unknown aggregation or fill
    method, and a smoothing below 1.
    """

    start: str
    end: str
    interval: str = "1h"
    aggregation: str = "avg"
    smoothing: int = 1
    fill: str | None = None

    def __post_init__(self):
        parse_interval(self.interval)
        check_aggregation(self.aggregation)
        if self.fill not in FILLS:
            raise ValueError(f"unknown fill method {self.fill!r}; use one of {FILLS}")
        if not isinstance(self.smoothing, int) or self.smoothing < 1:
            raise ValueError(f"smoothing must be a whole number from 1, got {self.smoothing!r}")
        if instant(self.start) >= instant(self.end):
            raise ValueError(f"empty range {self.start} to {self.end}")

    def before(self) -> SeriesRequest:
        """The same request for the period of equal length that ends where this one starts."""
        start = instant(self.start)
        return replace(self, start=str(start - (instant(self.end) - start)), end=str(start))


def _buckets(request: SeriesRequest, width: Interval):
    """All bucket starts that the range touches, as an array column."""
    step = F.make_interval(months=F.lit(width.months)) if width.months else F.make_dt_interval(
        secs=F.lit(width.micros / 1_000_000))
    last = ts_lit(request.end) - F.expr("INTERVAL 1 MICROSECOND")
    return F.sequence(width.bucket(ts_lit(request.start)), width.bucket(last), step)


def answer(measurements: DataFrame, request: SeriesRequest) -> DataFrame:
    """The requested series of every sensor with valid readings in the range.

    Returns sensor_id, time_bucket, count and aggregated_value. With a fill method every bucket
    of the range is present: ``locf`` repeats the last value, ``linear`` interpolates in time;
    buckets without the neighbours needed stay NULL. Smoothing follows the filling.
    """
    found = bucket_aggregate(measurements, request.start, request.end, request.interval, request.aggregation)
    if request.fill:
        grid = found.select("sensor_id").distinct().withColumn(
            "time_bucket", F.explode(_buckets(request, parse_interval(request.interval))))
        found = grid.join(found, ["sensor_id", "time_bucket"], "left")
        value = F.col("aggregated_value")
        point = F.when(value.isNotNull(), F.struct(F.unix_micros("time_bucket").alias("t"), value.alias("v")))
        before = F.last(point, ignorenulls=True).over(series_window().rowsBetween(Window.unboundedPreceding, 0))
        if request.fill == "linear":
            backward = Window.partitionBy("sensor_id").orderBy(F.desc("time_bucket")).rowsBetween(Window.unboundedPreceding, 0)
            found = found.withColumns({"_b": before, "_a": F.last(point, ignorenulls=True).over(backward)})
            share = (F.unix_micros("time_bucket") - F.col("_b.t")) / (F.col("_a.t") - F.col("_b.t"))
            filled = F.coalesce(value, F.col("_b.v") + (F.col("_a.v") - F.col("_b.v")) * share)
        else:
            found = found.withColumn("_b", before)
            filled = F.col("_b.v")
        found = found.select("sensor_id", "time_bucket", "count", filled.alias("aggregated_value"))
    if request.smoothing > 1:
        found = smooth_centered(found, request.smoothing, value="aggregated_value", out="aggregated_value")
    return found


def compare_with_before(measurements: DataFrame, request: SeriesRequest) -> DataFrame:
    """Maximum, minimum and mean of each sensor's series, and the same of the period before."""
    def figures(r: SeriesRequest, name: str) -> DataFrame:
        value = F.col("aggregated_value")
        return answer(measurements, r).groupBy("sensor_id").agg(
            F.max(value).alias(f"{name}max"), F.min(value).alias(f"{name}min"), F.avg(value).alias(f"{name}mean"))
    return figures(request, "").join(figures(request.before(), "previous_"), "sensor_id", "full")
