"""Row and column transforms: projections, null removal, de-duplication, preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Removes columns whose names match ``names`` ignoring case; absent names are ignored."""
    wanted = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Removes rows with a null or NaN in any (or any listed) column; infinity stays."""
    return df.dropna(how="any", subset=subset)


def conform(df: DataFrame, mapping: list[tuple[str, str, str | None]]) -> DataFrame:
    """Keeps, renames and casts columns in one projection.

    ``mapping`` holds ``(source, target, type)``; a type of ``None`` keeps the
    source type.  Casts are ``try_cast``: a value that does not fit becomes
    null instead of failing the job, and rules then reject it.  Double to int
    truncates toward zero.
    """
    cols: list[Column] = []
    for source, target, dtype in mapping:
        c = F.col(source)
        if dtype is not None:
            c = c.try_cast(dtype)
        cols.append(c.alias(target))
    return df.select(*cols)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keeps one copy of rows equal in every column (null equals null).

    Spark plans this as a partial aggregate before the shuffle, so repeated
    rows are collapsed map-side and a hot repeated row costs one shuffle record
    per input partition.
    """
    return df.dropDuplicates()


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 5, order_by: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the choice is deterministic.

    Spark runs an ordered limit as a per-partition top-n followed by one small
    merge, so the full table is never sorted.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def text_order(columns: list[str]) -> list[Column]:
    """Ascending, nulls first, comparing values as text by code point."""
    return [F.col(c).cast("string").asc_nulls_first() for c in columns]
