"""Files laid out along a space-filling curve, so that lookups by either of two columns skip most of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE = "layout_file"
_BITS = 4  # sixteen ranges of equal weight for each column


def _interleaved(a: Column, b: Column) -> Column:
    """The bits of both numbers in turn: their place on the Z-order curve."""
    place = F.lit(0)
    for k in range(_BITS):
        place = place + F.shiftleft(F.shiftright(a, k).bitwiseAND(F.lit(1)), 2 * k + 1) + F.shiftleft(F.shiftright(b, k).bitwiseAND(F.lit(1)), 2 * k)
    return place


def curve_files(rows: DataFrame, first: str, second: str, least_files: int = 128, rows_per_file: int = 5_000_000) -> DataFrame:
    """File number and number of parts for every pair of values of two columns that have few values, such as zone and hour.

    Values are weighed by their rows, so a busy zone gets a narrow range.
    Pairs follow the curve into files of about equal size; a pair too large
    for one file is dealt into parts.  Only counts of pairs are shuffled.
    """
    pairs = rows.groupBy(first, second).agg(F.count(F.lit(1)).alias("n"))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    files = max(least_files, -(-total // rows_per_file))

    def ranges(column: str) -> DataFrame:
        values = pairs.groupBy(column).agg(F.sum("n").alias("own"))
        middle = F.sum("own").over(Window.orderBy(column)) - F.col("own") / 2
        return values.select(column, F.floor(middle * 2 ** _BITS / F.lit(total)).cast("int").alias(f"range_{column}"))

    placed = (pairs.join(ranges(first), first).join(ranges(second), second)
              .withColumn("curve", _interleaved(F.col(f"range_{first}"), F.col(f"range_{second}"))))
    middle = F.sum("n").over(Window.orderBy("curve", first, second)) - F.col("n") / 2
    return placed.select(first, second, F.floor(middle * files / F.lit(total)).cast("long").alias("file"),
                         F.ceil(F.col("n") * files / F.lit(total)).cast("long").alias("parts"))


def write_along_curve(rows: DataFrame, path: str, first: str, second: str, **options) -> None:
    """Replaces a folder with all ``rows``, one file for each range of the curve (see :func:`curve_files`).

    Rows with a null in either column are kept in a file of their own.
    """
    files = curve_files(rows.where(F.col(first).isNotNull() & F.col(second).isNotNull()), first, second, **options)
    part = F.pmod(F.xxhash64(*rows.columns), F.col("parts"))
    number = F.coalesce(F.concat(F.lit("range "), "file", F.lit(" part "), part), F.lit("other"))
    (rows.join(files, [first, second], "left").select(*rows.columns, number.alias(FILE)).repartition(FILE)
     .write.mode("overwrite").partitionBy(FILE).parquet(path))


def lookup_costs(spark: SparkSession, path: str, lookups: dict[str, str]) -> DataFrame:
    """How many files a lookup of every value has to read, by the smallest and greatest value in each file.

    ``lookups`` maps a name to an integer column.  Returns lookup, value,
    n_rows, files and files_read.
    """
    stored = spark.read.parquet(path).select(*lookups.values(), F.col("_metadata.file_path").alias("file"))
    bounds = stored.groupBy("file").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in lookups.values() for f in (F.min, F.max)])
    files = bounds.count()
    out = None
    for name, column in lookups.items():
        read = (bounds.select(F.explode(F.sequence(f"min_{column}", f"max_{column}")).alias("value")).groupBy("value")
                .agg(F.count(F.lit(1)).alias("files_read")))
        rows = stored.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        cost = rows.join(read, "value").select(F.lit(name).alias("lookup"), "value", "n_rows", F.lit(files).cast("long").alias("files"), "files_read")
        out = cost if out is None else out.union(cost)
    return out
