"""CSV files read record by record, with the line where each begins, and a quarantine for records that do not fit.

A quoted cell may hold line breaks, so a line begins a record only if an even
number of quotes stands before it.  Lines are read in blocks like any text;
the quotes and lines of earlier blocks are summed up first, so a single large
file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalake.session import checkpoint_dir

#: One cell and the comma after it; possessive, so that long cells need no deep recursion.
_CELL = r'("(?:[^"]++|"")*+"|[^,"][^,]*+|),'
#: How a cell of each type is written; other types take whatever casts.
FORMS = {
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    T.DoubleType: r"^[0-9]+(\.[0-9]+)?\z",
    T.TimestampType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _cells(record: Column) -> Column:
    """The texts of a record's cells; quotes around a cell are taken off and empty cells are null."""
    found = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL), F.lit(1))
    plain = lambda c: F.when(F.startswith(c, F.lit('"')), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)
    return F.transform(found, lambda c: F.nullif(plain(c), F.lit("")))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record after the header as (file, line, cells); ``line`` counts from 1 and includes lines inside cells.

    Quotes inside quoted cells are doubled.  Empty lines are no records.
    """
    checkpoint_dir(spark)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), quotes.alias("quotes")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.count("*").alias("n"), F.sum("quotes").alias("q"))
              .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
                      F.coalesce(F.sum("q").over(earlier), F.lit(0)).alias("quotes_before")))
    within = Window.partitionBy("file", "block").orderBy("at")
    open_before = F.col("quotes_before") + F.sum("quotes").over(within) - F.col("quotes")
    marked = (lines.join(blocks, ["file", "block"])
              .withColumns({"line": F.col("lines_before") + F.row_number().over(within), "inside": open_before % 2 == 1})
              .withColumn("start", F.max(F.when(~F.col("inside"), F.col("line"))).over(within))
              .select("file", "block", "line", "value", "inside", "start", (F.col("inside") | (F.col("quotes") % 2 == 1)).alias("shared"))
              .checkpoint())
    whole = marked.where("not shared").select("file", "line", "value")
    # a record that began in an earlier block begins at that block's last start
    last = (marked.groupBy("file", "block").agg(F.max("start").alias("start"))
            .select("file", "block", F.max("start").over(earlier).alias("carried")))
    joined = (marked.where("shared").join(last, ["file", "block"])
              .groupBy("file", F.coalesce("start", "carried").alias("line"))
              .agg(F.array_sort(F.collect_list(F.struct(F.col("line").alias("k"), "value"))).alias("lines"))
              .select("file", "line", F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("value")))
    record = F.regexp_replace("value", r"\r\z", "")
    return whole.union(joined).where("line > 1").select("file", "line", record.alias("value")).where("value <> ''").select(
        "file", "line", _cells(F.col("value")).alias("cells"))


def _typed(cell: Column, kind: T.DataType) -> Column:
    form = FORMS.get(type(kind))
    return (F.when(cell.rlike(form), cell) if form else cell).try_cast(kind)


def load_with_quarantine(spark: SparkSession, csv_path: str, schema: T.StructType, good_path: str, bad_path: str) -> DataFrame:
    """Stores the records that fit a schema with its types, and all others apart; returns the others.

    A record is bad if it has too few or too many cells, or a cell that is not
    written as its type asks.  Bad ones keep all their texts, with the line
    where they begin and the reasons: ``short`` or ``long``, then the
    unreadable columns.  Both folders are replaced.
    """
    cells = [F.get("cells", F.lit(i)) for i in range(len(schema))]
    size = F.size("cells")
    unreadable = [F.when(c.isNotNull() & _typed(c, f.dataType).isNull(), F.lit(f.name)) for c, f in zip(cells, schema)]
    reasons = F.concat_ws(",", F.when(size < len(schema), "short").when(size > len(schema), "long"), *unreadable)
    records = csv_records(spark, csv_path).withColumn("reasons", reasons).checkpoint()
    (records.where("reasons = ''").select(*[_typed(c, f.dataType).alias(f.name) for c, f in zip(cells, schema)])
     .write.mode("overwrite").parquet(good_path))
    records.where("reasons <> ''").select("file", "line", "reasons", "cells").write.mode("overwrite").parquet(bad_path)
    return spark.read.parquet(bad_path)
