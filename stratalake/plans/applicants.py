"""The applicants export: raw count and preview, the bronze layer and its reports.

The export is all strings as read from a CSV header.  Bronze keeps every
complete row once, exactly as delivered: nothing is trimmed, recased,
normalised or cast.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratalake.operators.transforms import dedup_rows, drop_incomplete, preview, row_count, text_order


#: Types of the export's columns where it is delivered in one fixed form.
FIXED_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in [
    ("applicant_id", T.StringType()), ("full_name", T.StringType()), ("date_of_birth", T.DateType()), ("gender", T.StringType()),
    ("email", T.StringType()), ("phone", T.StringType()), ("province_code", T.StringType()), ("programme_code", T.StringType()),
    ("exam_score", T.DoubleType()), ("priority_group", T.StringType()), ("submitted_at", T.TimestampNTZType()), ("note", T.StringType())]])


def applicants_row_count(applicants: DataFrame) -> DataFrame:
    """Rows of the export as read, repeats and incomplete rows included."""
    return row_count(applicants, "n_rows")


def applicants_preview(applicants: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column as text, nulls first."""
    return preview(applicants, n, text_order(applicants.columns))


def bronze_applicants(applicants: DataFrame) -> DataFrame:
    """Complete rows (no null in any column), each distinct row once."""
    return dedup_rows(drop_incomplete(applicants))


def _clean_name(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else " ".join(unicodedata.normalize("NFC", v).split()))


def clean_name(full_name):
    """Unicode NFC, trimmed, inner white space collapsed to one blank.

    Spark has no Unicode normalisation function, so this one step is an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return F.pandas_udf(_clean_name, "string")(full_name)


def name_key(full_name):
    """The clean name in lower case, by which spellings of a name are compared."""
    return F.pandas_udf(lambda s: _clean_name(s).map(lambda v: v and v.lower()), "string")(full_name)


def applicant_near_duplicates(applicants: DataFrame) -> DataFrame:
    """Groups of distinct rows equal in every column once the name's case, blanks and Unicode form are ignored."""
    distinct_rows = applicants.dropDuplicates().where(F.col("full_name").isNotNull())
    others = [c for c in applicants.columns if c != "full_name"]
    keyed = distinct_rows.withColumn("name_key", name_key("full_name"))
    return (keyed.groupBy("name_key", *others).agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1)
            .select("applicant_id", "name_key", "variants"))


def applicant_id_conflicts(applicants: DataFrame) -> DataFrame:
    """Applicant ids carrying more than one distinct row."""
    return (applicants.dropDuplicates().groupBy("applicant_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("programme_code").alias("programmes"),
                 F.max("submitted_at").alias("latest_submitted"))
            .where(F.col("versions") > 1))


def applicants_per_programme(applicants: DataFrame) -> DataFrame:
    """Distinct applicants and distinct rows per programme code."""
    return (applicants.dropDuplicates().where(F.col("programme_code").isNotNull())
            .groupBy("programme_code")
            .agg(F.count_distinct("applicant_id").alias("applicants"), F.count(F.lit(1)).alias("rows")))


SILVER_COLUMNS = ["applicant_id", "full_name", "date_of_birth", "gender", "email", "phone", "province_code", "programme_code",
                  "exam_score", "priority_group", "submitted_at", "note", "unreadable"]


def _typed(column: str, shape: str, dtype: str, *rewrites: tuple[str, str]):
    """Text rewritten to the form that a cast reads, or null where it has another shape or an impossible value."""
    text = F.col(column)
    for pattern, form in rewrites:
        text = F.regexp_replace(text, pattern, form)
    return F.when(text.rlike(shape), text).try_cast(dtype)


def silver_applicants(applicants: DataFrame) -> DataFrame:
    """One typed row per applicant: the one submitted last, from the export's mixed text formats.

    Dates, times and scores that cannot be read are null and named in
    ``unreadable``.  Ties go to the row that is greatest by all columns in
    order, so neither copies nor the order of the input matter.
    """
    typed = {
        "date_of_birth": _typed("date_of_birth", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date",
                                (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")),
        "exam_score": _typed("exam_score", r"^[0-9]+(\.[0-9]+)?\z", "double", (r"^([0-9]+),([0-9]+)\z", "$1.$2")),
        "submitted_at": _typed("submitted_at", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "timestamp_ntz",
                               (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00")),
    }
    unreadable = F.array_join(F.array(*[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in typed.items()]), ",")
    rows = applicants.withColumns({"full_name": clean_name("full_name"), "phone": F.regexp_replace("phone", r"(?U)\s+", ""),
                                   "unreadable": F.nullif(unreadable, F.lit("")), **typed}).select(*SILVER_COLUMNS)
    last = F.max(F.struct(F.col("submitted_at").alias("at"), F.struct(*SILVER_COLUMNS).alias("row")))
    return rows.groupBy(F.col("applicant_id").alias("id")).agg(last.alias("last")).select("last.row.*")


def programme_score_ranking(silver: DataFrame) -> DataFrame:
    """Rank of every applicant within the programme, and how many have the same score or a higher one.

    Equal scores are counted before they are ordered, so a programme that many
    applicants choose is no burden for one task.
    """
    rows = silver.where("programme_code is not null and exam_score is not null")
    scores = rows.groupBy("programme_code", "exam_score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("programme_code").orderBy(F.desc("exam_score")))
    ranks = scores.select("programme_code", "exam_score", (above - F.col("n") + 1).alias("rank"), above.alias("at_or_above"))
    return (rows.join(ranks, ["programme_code", "exam_score"])
            .select("programme_code", "applicant_id", "exam_score", "rank", "at_or_above"))
