"""Time bounds shared by the reports.

Every report takes one explicit UTC ``as_of`` instead of reading the wall
clock, so reruns are reproducible. ``as_of`` may be a Python value, a string
or a Column (for instance a scalar subquery over the data).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Instant = Column | str | dt.datetime | dt.date | None


def instant(value: Instant) -> Column:
    """A timestamp Column for an instant given in any accepted form (NULL for
    ``None``, the clock of an empty table)."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def day(value: Instant) -> Column:
    """The UTC calendar date of an instant or date."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return F.lit(value.isoformat()).cast("date")
    return F.to_date(instant(value))


def midnight(value: Instant) -> Column:
    """The start (00:00 UTC) of an instant's day."""
    return F.date_trunc("day", instant(value))


def days_before(value: Instant, days: int) -> Column:
    """``days`` whole days before an instant."""
    return instant(value) - F.make_dt_interval(F.lit(days))


def latest(df: DataFrame, column: str) -> Column:
    """The largest value of ``column`` as a scalar subquery, evaluated lazily
    inside the plan that uses it."""
    return df.select(F.max(column)).scalar()


def latest_value(df: DataFrame, column: str) -> str | None:
    """The largest value of a timestamp column, fetched once as UTC text.

    Reports use it to fix their clock before planning: a literal bound is
    constant-folded and pushed into the Parquet scan (row groups outside the
    period are skipped), which a bound computed inside the plan is not. With
    ``spark.sql.parquet.aggregatePushdown`` on, the maximum itself is read
    from file footers. The text form does not depend on the local
    time zone. ``None`` for an empty table.
    """
    row = df.agg(F.date_format(F.max(column), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("v")).first()
    return None if row is None else row["v"]


def within_days(ts: Column, start: Instant, end: Instant) -> Column:
    """``ts``'s UTC date lies in [start, end], written as a range on the bare
    column so that it can reach the Parquet scan."""
    return (ts >= day(start).cast("timestamp")) & (ts < F.date_add(day(end), 1).cast("timestamp"))
