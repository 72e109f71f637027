"""Column expressions shared by the metrics: calendars, versions, ratios.

Everything here is a built-in Spark expression (JVM side, inside whole-stage
code generation); nothing calls back into Python.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(d: date | datetime) -> datetime:
    """Midnight UTC of a date, or a datetime read as UTC when it has no zone."""
    if isinstance(d, datetime):
        return d if d.tzinfo else d.replace(tzinfo=timezone.utc)
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def as_date(d: date | datetime | str) -> date:
    if isinstance(d, str):
        return date.fromisoformat(d[:10])
    if isinstance(d, datetime):
        return d.astimezone(timezone.utc).date() if d.tzinfo else d.date()
    return d


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def in_days(ts: str | Column, start_date: date | None, end_date: date | None) -> Column:
    """``ts`` within [start_date 00:00, end_date 23:59:59.999999] UTC; open ends allowed.

    Written half-open on the next midnight so it stays a plain range predicate
    that Parquet row-group statistics can use.
    """
    c = col_(ts)
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (c >= F.lit(utc_instant(as_date(start_date))))
    if end_date is not None:
        cond = cond & (c < F.lit(utc_instant(as_date(end_date) + timedelta(days=1))))
    return cond


def in_instants(ts: str | Column, start: datetime, end: datetime) -> Column:
    """``ts`` within the closed interval [start, end]."""
    c = col_(ts)
    return (c >= F.lit(utc_instant(start))) & (c <= F.lit(utc_instant(end)))


def minor_version(v: str | Column) -> Column:
    """'3.11.5' -> '3.11'; values not starting with digits.digits pass unchanged."""
    return F.regexp_replace(col_(v), r"(?s)^([0-9]+\.[0-9]+).*$", "$1")


def week_start(d: str | Column) -> Column:
    """Monday on or before a date (ISO weeks)."""
    c = col_(d)
    return F.date_sub(c, (F.dayofweek(c) + F.lit(5)) % F.lit(7))


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def bucket_start(d: str | Column, granularity: str) -> Column:
    if granularity == "day":
        return col_(d)
    if granularity == "week":
        return week_start(d)
    if granularity == "month":
        return month_start(d)
    raise ValueError(f"unknown bucket granularity {granularity!r}; use day, week or month")


def bucket_spine(start_date: date, end_date: date, granularity: str) -> Column:
    """Array of bucket labels covering [start_date, end_date].

    Weeks start at the Monday on or before start_date, months at the first of
    start_date's month; the array is built per row (a generator, not a join).
    """
    start_date, end_date = as_date(start_date), as_date(end_date)
    if granularity == "day":
        first, step = start_date, "1 day"
    elif granularity == "week":
        first, step = start_date - timedelta(days=start_date.weekday()), "7 days"
    elif granularity == "month":
        first, step = start_date.replace(day=1), "1 month"
    else:
        raise ValueError(f"unknown bucket granularity {granularity!r}; use day, week or month")
    if end_date < start_date:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(first), F.lit(end_date), F.expr(f"interval {step}"))


def pct(value: str | Column, total: str | Column) -> Column:
    """value * 100 / total rounded to 2 decimals, 0 when total is 0."""
    v, t = col_(value), col_(total)
    return F.when(t > 0, F.round(v.cast("double") * 100.0 / t, 2)).otherwise(F.lit(0.0))


def growth(current: str | Column, previous: str | Column) -> Column:
    """Percent change, rounded to 2 decimals; null when the previous value is 0."""
    c, p = col_(current), col_(previous)
    return F.when(p > 0, F.round((c - p).cast("double") * 100.0 / p, 2))


def mask_key(k: str | Column, keep: int = 15) -> Column:
    return F.concat(F.substring(col_(k), 1, keep), F.lit("..."))
