"""Scalar column expressions used by the silver transform and the marts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def datetime_parts(ts: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Year, month, day, hour and minute of a timestamp as int columns."""
    t = _col(ts)
    return {
        f"{prefix}_year": F.year(t),
        f"{prefix}_month": F.month(t),
        f"{prefix}_day": F.dayofmonth(t),
        f"{prefix}_hour": F.hour(t),
        f"{prefix}_minute": F.minute(t),
    }


def day_of_week(ts: ColumnOrName) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(ts))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lowercase hex SHA-256 of the parts' text joined by ``_``.

    Null parts are skipped, as ``concat_ws`` does.  A timestamp part is written
    ``yyyy-MM-dd HH:mm:ss`` with its fraction kept without trailing zeros, which
    is Spark's timestamp-to-text cast in the session time zone.
    """
    return F.sha2(F.concat_ws("_", *[_col(c) for c in cols]), 256)


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, over 60.

    Each end is cut to whole seconds first, so 00.9 s to 01.1 s is one second.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def cents(c: ColumnOrName) -> Column:
    """A money amount as DECIMAL(18,2), exact to the cent."""
    return _col(c).cast("decimal(18,2)")


def cents_sum(c: ColumnOrName) -> Column:
    """Sum of money exact to the cent whatever the row order, returned as double."""
    return F.sum(cents(c)).cast("double")
