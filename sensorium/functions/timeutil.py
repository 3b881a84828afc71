"""Time expressions: instants, tumbling buckets, interval arguments and ISO text.

All arithmetic is on ``unix_micros`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Fixed-width buckets are aligned to Monday 2000-01-03 00:00 UTC, so weekly
# buckets start on Mondays and every narrower width divides a week evenly.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)
BUCKET_ORIGIN_MICROS = int(BUCKET_ORIGIN.timestamp()) * MICROS_PER_SECOND


def instant(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return dt.astimezone(UTC)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(instant(value))


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def fixed_bucket(ts: Column, width_micros: int, origin_micros: int = BUCKET_ORIGIN_MICROS) -> Column:
    """Start of the fixed-width tumbling bucket that holds ``ts``."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u - F.lit(origin_micros), F.lit(width_micros)))


def month_bucket(ts: Column, months: int) -> Column:
    """Start of the ``months``-wide calendar bucket, counted from January 2000."""
    idx = (F.year(ts) - 2000) * 12 + F.month(ts) - 1
    start = idx - F.pmod(idx, F.lit(months))
    return F.make_timestamp(F.floor(start / 12) + 2000, F.pmod(start, F.lit(12)) + 1,
                            F.lit(1), F.lit(0), F.lit(0), F.lit(0))


# Interval units accepted by the series queries. Short forms: s, m (minute),
# h, d, w and M (month); long forms are the English unit names.
_UNIT_MICROS = {"s": MICROS_PER_SECOND, "m": 60 * MICROS_PER_SECOND, "h": MICROS_PER_HOUR,
                "d": MICROS_PER_DAY, "w": 7 * MICROS_PER_DAY}
_LONG_UNITS = {"second": "s", "seconds": "s", "minute": "m", "minutes": "m", "hour": "h",
               "hours": "h", "day": "d", "days": "d", "week": "w", "weeks": "w",
               "month": "M", "months": "M", "year": "Y", "years": "Y"}


@dataclass(frozen=True)
class Interval:
    """A bucket width: either a fixed number of microseconds or whole months."""
    micros: int = 0
    months: int = 0

    def bucket(self, ts: Column) -> Column:
        if self.months:
            return month_bucket(ts, self.months)
        if self.micros == MICROS_PER_HOUR:
            return hour_floor(ts)
        return fixed_bucket(ts, self.micros)

    def step(self) -> timedelta:
        if self.months:
            raise ValueError("calendar intervals have no fixed step")
        return timedelta(microseconds=self.micros)


def parse_interval(text: str, short_units: str = "smhdwM") -> Interval:
    """Validate an interval argument such as ``1h``, ``15m``, ``2 weeks`` or ``1M``.

    Only a positive count and a known unit are accepted; anything else raises
    ``ValueError`` so no free text ever reaches a query. ``m`` is a minute and
    ``M`` a month.
    """
    if not isinstance(text, str):
        raise ValueError(f"interval must be text, got {text!r}")
    m = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", text)
    if not m:
        raise ValueError(f"malformed interval {text!r}")
    count, unit = int(m.group(1)), m.group(2)
    if count <= 0:
        raise ValueError(f"interval must be positive: {text!r}")
    if len(unit) == 1:
        if unit not in short_units:
            raise ValueError(f"unknown interval unit in {text!r}")
        code = unit
    else:
        code = _LONG_UNITS.get(unit.lower())
        if code is None:
            raise ValueError(f"unknown interval unit in {text!r}")
    if code == "M":
        return Interval(months=count)
    if code == "Y":
        return Interval(months=12 * count)
    return Interval(micros=count * _UNIT_MICROS[code])


def iso_millis_text(ts: Column) -> Column:
    """UTC ISO 8601 text with milliseconds (truncated) and a ``Z`` suffix."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


# createdAt forms accepted from the readings service: a full date, hours and
# minutes, optional seconds and fraction, then Z, +HH:MM, -HH:MM or nothing (UTC).
ISO_INSTANT_PATTERN = (r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?"
                       r"(Z|[+-]\d{2}:\d{2})?\z")


def parse_iso_instant(text: Column) -> Column:
    """Parse delivered ISO text into a UTC instant, NULL when it is not acceptable.

    The text is checked against :data:`ISO_INSTANT_PATTERN`, normalised to
    ``yyyy-MM-dd HH:mm:ss.SSSSSS+HH:MM`` and parsed strictly, so impossible
    dates such as February 30 give NULL.
    """
    pat = ISO_INSTANT_PATTERN
    ok = text.rlike(pat)
    date = F.regexp_extract(text, pat, 1)
    hm = F.regexp_extract(text, pat, 2)
    sec = F.regexp_extract(text, pat, 3)
    frac = F.regexp_extract(text, pat, 4)
    zone = F.regexp_extract(text, pat, 5)
    sec = F.when(sec == "", F.lit(":00")).otherwise(sec)
    frac_digits = F.rpad(F.substring(F.regexp_replace(frac, r"^\.", ""), 1, 6), 6, "0")
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    norm = F.concat(date, F.lit(" "), hm, sec, F.lit("."), frac_digits, zone)
    parsed = F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, parsed)
