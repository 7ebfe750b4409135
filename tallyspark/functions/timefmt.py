"""Time expressions: epoch-nanosecond event times and ``yyMMddHH`` / ``yyMMdd`` strings.

All arithmetic is integral on epoch microseconds, so results do not depend on the
session time zone and no value passes through a double.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

_HOUR_RE = re.compile(r"^[0-9]{8}$")
_DAY_RE = re.compile(r"^[0-9]{6}$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(c: Column, d: int) -> Column:
    """Exact floor division of an integral column by a positive constant.

    Integer division cuts towards zero, so the remainder is taken off first.
    """
    return F.call_function("div", c - F.pmod(c, F.lit(d)), F.lit(d))


def event_time_from_nanos(nanos: Column | str) -> Column:
    """UTC microsecond timestamp from epoch nanoseconds, sub-microsecond digits cut.

    Floor division keeps 1424686799999999999 at 10:19:59.999999, where a trip
    through a double would round it up to 10:20:00.
    """
    return F.timestamp_micros(_floor_div(_col(nanos).cast("bigint"), 1000))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def hour_start(ts: Column | str) -> Column:
    """The timestamp cut to the whole UTC hour."""
    m = _micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    m = _micros(_col(ts))
    return F.date_from_unix_date(_floor_div(m, MICROS_PER_DAY).cast("int"))


def parse_hour_string(s: Column | str) -> Column:
    """Strict ``yyMMddHH``: exactly 8 digits, a real date in 2000-2099, hour 00-23; else null."""
    c = _col(s)
    # The zone is part of the text, so the result is UTC whatever the session time zone.
    parsed = F.try_to_timestamp(F.concat(F.lit("20"), c, F.lit(" UTC")), F.lit("yyyyMMddHH VV"))
    return F.when(c.rlike(r"^[0-9]{8}$"), parsed)


def parse_day_string(s: Column | str) -> Column:
    """Strict ``yyMMdd``: exactly 6 digits naming a real date in 2000-2099; else null."""
    c = _col(s)
    parsed = F.try_to_date(F.concat(F.lit("20"), c), "yyyyMMdd")
    return F.when(c.rlike(r"^[0-9]{6}$"), parsed)


def hour_bound_micros(bound: str) -> int:
    """Epoch microseconds (UTC) of a validated ``yyMMddHH`` bound."""
    t = check_hour_bound(bound).replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


def check_hour_bound(bound: str) -> _dt.datetime:
    """Validate a ``yyMMddHH`` bound before any data is read; raise on a bad one."""
    if not isinstance(bound, str) or not _HOUR_RE.match(bound):
        raise ValueError(f"not a yyMMddHH hour: {bound!r}")
    try:
        return _dt.datetime.strptime("20" + bound, "%Y%m%d%H")
    except ValueError as exc:
        raise ValueError(f"not a yyMMddHH hour: {bound!r}") from exc


def check_day_bound(bound: str) -> _dt.date:
    """Validate a ``yyMMdd`` bound before any data is read; raise on a bad one."""
    if not isinstance(bound, str) or not _DAY_RE.match(bound):
        raise ValueError(f"not a yyMMdd date: {bound!r}")
    try:
        return _dt.datetime.strptime("20" + bound, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"not a yyMMdd date: {bound!r}") from exc
