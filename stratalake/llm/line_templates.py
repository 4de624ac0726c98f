"""Lines that recur across documents, found with a tree of line templates.

As log parsers do, a line is filed by its number of tokens and then by its
leading tokens, with numbers replaced by a placeholder.  A leaf of that
fixed-depth tree may hold lines of several templates.  A token of a line is a
variable field where no other line of the leaf has it, or where lines with the
same tokens on both sides differ; all others belong to the template, and lines
with the same template are its instances, whatever else the leaf holds.
Templates found in several documents keep their first occurrence; the rest are
dropped from the texts.

All steps are DataFrame expressions over hashes of lines.  Only leaves with
different lines from several documents are looked at token by token, and each
distinct line counts there once, however often it recurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_table, staged

LEADING = 4


def _lines(text: str) -> Column:
    """Lines of a text with every number replaced by a placeholder."""
    return F.split(F.regexp_replace(text, "[0-9]+", "0"), "\n")


def recurring_lines(docs: DataFrame, min_tokens: int = 4, min_chars: int = 12, alike: float = 0.8) -> DataFrame:
    """Occurrences (doc, line_no) of templates seen in an earlier document, when several documents have them.

    ``doc`` is (doc_id, hash of the text), which tells rows apart that share
    an id; ``line_no`` counts from 0.  Lines of fewer than ``min_tokens``
    tokens and fewer than ``min_chars`` characters are left alone.  Tokens are
    what blanks part, so a line in a script without blanks recurs only as a
    whole.  At least ``alike`` of a line's tokens must belong to its template.
    """
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    doc = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc")
    lines = staged(docs.select(doc, F.posexplode(_lines("text")).alias("line_no", "line"))
                   .select("doc", "line_no", "line", tokens.alias("n_tokens"))
                   .where((F.col("n_tokens") >= min_tokens) | (F.length(F.trim("line")) >= min_chars))
                   .select("doc", "line_no", F.xxhash64("line").alias("whole"),
                           F.xxhash64("n_tokens", F.substring_index("line", " ", LEADING)).alias("leaf")), "lines")
    # copies of a line are counted before they meet, so that a very common line is no burden for one task
    distinct = lines.groupBy("leaf", "whole").agg(F.min(F.struct("doc", "line_no")).alias("at"), F.max("doc").alias("last_doc"))
    mixed = (distinct.groupBy("leaf").agg(F.min("at.doc").alias("a"), F.max("last_doc").alias("b"), F.count("*").alias("forms"))
             .where("a <> b and forms > 1").select("leaf"))
    # one occurrence of each distinct line gives its text
    where = (distinct.join(mixed, "leaf").groupBy("at.doc")
             .agg(F.collect_list(F.struct("leaf", "whole", "at.line_no")).alias("forms")))
    forms = staged(docs.select(doc, "text").join(where, "doc").dropDuplicates(["doc"])
                   .select(F.explode(F.array(_lines("text"))).alias("lines"), "forms")
                   .select("lines", F.explode("forms").alias("form"))
                   .select("form.leaf", "form.whole", F.get("lines", F.col("form.line_no")).alias("line")), "forms")
    token = (forms.select("leaf", "whole", F.explode(F.array(F.split("line", " "))).alias("t"))
             .select("leaf", "whole", "t", F.posexplode("t").alias("place", "token"))
             .select("leaf", "whole", F.xxhash64("leaf", "place", "token").alias("here"), F.xxhash64("token").alias("token"),
                     F.xxhash64("leaf", "place", F.get("t", F.col("place") - 1), F.lit(0), F.get("t", F.col("place") + 1)).alias("between")))
    shared = token.groupBy("here").agg(F.count("*").alias("votes")).where("votes > 1").select("here", F.lit(True).alias("shared"))
    varied = (token.groupBy("between").agg(F.min("token").alias("a"), F.max("token").alias("b")).where("a <> b")
              .select("between", F.lit(True).alias("varied")))
    fixed = F.col("shared") & F.col("varied").isNull()
    instance = (token.join(shared, "here", "left").join(varied, "between", "left")
                .groupBy("leaf", "whole").agg(F.bit_xor(F.when(fixed, F.col("here"))).alias("pattern"), F.count_if(fixed).alias("same"),
                                              F.count("*").alias("n"))
                .where(F.col("same") >= alike * F.col("n")).select("whole", F.xxhash64("leaf", "pattern").alias("pattern")))
    filed = staged(lines.join(instance, "whole", "left").select("doc", "line_no", F.coalesce("pattern", "whole").alias("template")), "filed")
    first = staged(filed.groupBy("template").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
                   .where("first_doc <> last_doc"), "recurring")
    return filed.join(first, "template").where("doc <> first_doc").select("doc", "line_no")


def without_recurring_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with recurring lines cut from ``text``, n_lines_dropped and n_chars_dropped.

    Other columns pass through unchanged.  A template stays in the document
    with the smallest doc_id that has it (of rows that share an id, in one of
    their texts).  Null texts stay null, documents without recurring lines
    keep their exact text, and one that consists of nothing else keeps its row
    with an empty text.  Rows equal in id and text are cut alike; an empty
    table gives no rows.
    """
    kept = [c for c in docs.columns if c not in ("n_lines_dropped", "n_chars_dropped")]
    docs = docs.select(*kept)
    cut = (recurring_lines(docs, **options).groupBy("doc").agg(F.collect_set("line_no").alias("_cut"))
           .select(F.col("doc.doc_id").alias("_id"), F.col("doc.text").alias("_text"), "_cut"))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_cut", i)), "\n")
    return (docs.join(cut, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text")), "left")
            .withColumn("_rest", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(rest))
            .select(*[F.col("_rest").alias("text") if c == "text" else F.col(c) for c in kept],
                    F.greatest(F.size("_cut"), F.lit(0)).alias("n_lines_dropped"),
                    F.coalesce(F.length("text") - F.length("_rest"), F.lit(0)).alias("n_chars_dropped")))


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of ``documents`` without the lines that earlier documents have."""
    return without_recurring_lines(read_table(spark, source_dir, "documents"))
