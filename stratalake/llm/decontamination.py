"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is cut into windows of successive words.  A window occurs in
a document only if every word pair of it does, so a single pair is a necessary
prefix; taking the pair that is rarest over all documents keeps candidates
few.  Where a document has that pair, its place gives the one alignment
possible: the window must fit between the text's ends and all its words must
agree.  Everything is DataFrame expressions.  The documents stream once past
each block of windows, whose size is bounded, and leave only the places of the
block's pairs; texts are read again only where a window may occur.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import read_table, staged

#: Stands after a document's last word, so that its place is the number of words.
END = 0
#: Windows sent to all executors at once (about 200 bytes each); more take several passes.
BLOCK_WINDOWS = 50_000


def _runs(low: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def words(text: str) -> Column:
    """Runs of ASCII letters and digits and all non-ASCII characters, A-Z lower-cased; null has none."""
    return _runs(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _folded(text: str | Column) -> Column:
    """All letters in lower case.  Only a capital sigma has a small form that depends on what stands around it."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def _folded_words(text: str) -> Column:
    """The same runs with all letters in lower case: quicker, and equal wherever ``words`` are equal."""
    return _runs(_folded(F.col(text)))


def _pairs(w: str | Column) -> Column:
    """Hash of each word with its successor; the last word stands alone."""
    return F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))


def benchmark_windows(benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Distinct windows (item_id, words): ``size`` successive words, or a shorter item's whole text."""
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("w")).where("size(w) > 0")
            .select("item_id", F.explode(F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))),
                lambda i: F.slice("w", i, size))).alias("window")).distinct())


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Words of every document and the spans of them that equal a window of a benchmark item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Returns doc_id, n_words and spans, an array of
    (start, length, item_id) with ``start`` counted from 0, null where nothing
    occurs.  Null, empty and wordless texts on either side match nothing, and
    a repeated item id counts once.  Rows with a null or repeated doc_id are
    each held against the benchmark by their own text.
    """
    windows = staged(benchmark_windows(benchmark, size), "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    doc = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc")  # tells texts under one id apart
    folded = docs.select(doc, _folded_words("text").alias("w"))
    pairs = staged(windows.select("item_id", "window", F.posexplode(_pairs(F.transform("window", _folded)))
                                  .alias("place", "pair"), F.pmod(F.xxhash64("window"), F.lit(blocks)).alias("block"))
                   .where((F.col("place") < F.size("window") - 1) | (F.size("window") == 1)), "pairs")
    alone = pairs.where(F.size("window") == 1).limit(1).count() > 0
    length, maybe = None, []
    for b in range(blocks):
        own = pairs.where(F.col("block") == b)
        wanted = F.broadcast(own.select("pair").union(docs.sparkSession.range(1).select(F.lit(END).cast("long"))).distinct())
        places = folded.select("doc", F.posexplode(F.concat(_pairs("w"), F.array(F.lit(END).cast("long")))).alias("at", "pair"))
        if alone:  # items of one word need the single words as well
            places = places.union(folded.select("doc", F.posexplode(F.transform("w", lambda x: F.xxhash64(x)))))
        places = staged(places.join(wanted, "pair"), "places")
        length = length or places.where(F.col("pair") == END).select("doc", F.col("at").cast("long").alias("n_words"))
        seen = places.groupBy("pair").agg(F.count("*").alias("seen"))
        # a pair that no document has rules its window out
        rare = (own.join(seen, "pair", "left").groupBy("item_id", "window")
                .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "place", "pair")).alias("p"))
                .where("p.seen > 0").select("item_id", "window", "p.place", "p.pair"))
        maybe.append(places.where(F.col("pair") != END).join(F.broadcast(rare), "pair")
                     .select("doc", (F.col("at") - F.col("place")).alias("start"), "item_id", "window"))
    start = maybe[0]
    for more in maybe[1:]:
        start = start.union(more)
    start = start.where("start >= 0").join(length, "doc").where(F.col("start") + F.size("window") <= F.col("n_words"))
    start = staged(start.groupBy("doc").agg(F.collect_set(F.struct("start", "item_id", "window")).alias("maybe")), "maybe")
    # explode() of one element keeps the words from being made anew for every window
    spans = (docs.select(doc, "text").join(start, "doc")
             .select("doc", F.explode(F.array(words("text"))).alias("w"), "maybe")
             .select("doc", F.transform(
                 F.filter("maybe", lambda m: F.slice("w", m["start"] + 1, F.size(m["window"])) == m["window"]),
                 lambda m: F.struct(m["start"].alias("start"), F.size(m["window"]).alias("length"),
                                    m["item_id"].alias("item_id"))).alias("spans")).where("size(spans) > 0").dropDuplicates(["doc"]))
    return length.join(spans, "doc", "left").select("doc.doc_id", "n_words", "spans")


def judged_documents(docs: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5) -> DataFrame:
    """Every document with its words, those inside benchmark windows, and whether these make ``percent`` of it.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids,
    sorted as text and joined by commas) and contaminated.
    """
    none = F.array().cast("array<struct<start:int,length:int,item_id:string>>")
    found = contamination(docs, benchmark, size).withColumn("spans", F.coalesce("spans", none))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item_id"])))
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return (found.select("doc_id", "n_words", F.size(inside).cast("long").alias("n_hit"),
                         F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of every row of ``documents`` by ``benchmark``."""
    return judged_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
