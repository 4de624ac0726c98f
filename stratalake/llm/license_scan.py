"""License notices inside documents, found by diagonal voting.

Notices are cut into grams of three successive words, and so is every
document; a join on the grams' hashes says where a word of a document may be
a word of a notice.  The difference of both places is the diagonal, and a
notice that stands in a text gathers the votes of all its grams on one
diagonal.  A word added or left out moves the rest of a notice to the next
diagonal, so votes of neighbouring diagonals are added before the best of them
is held, word by word, against the notice.

Every step is a DataFrame expression.  The notices' grams are stored, so Spark
knows their size and sends them to the texts only while they are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.llm.common import read_table, staged
from stratalake.llm.decontamination import words

GRAM = 3
#: Short wordings that name a license beyond doubt: only exact occurrences count.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Longer notices, which may differ from a text in some words.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
]


def _grams(w: str) -> Column:
    return F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))


def _coded(span: Column, notice: Column) -> Column:
    """One character for each word: its place in the notice, so that edit distance counts words."""
    return F.array_join(F.transform(span, lambda x: F.char(F.array_position(notice, x))), "")


def license_spans(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  slack: int = 4, alike: float = 0.8) -> DataFrame:
    """Words of every document and the places where it states a license.

    ``docs`` needs doc_id and text; other columns are ignored.  ``phrases``
    and ``notices`` are (label, text) pairs of 3 to 255 words.  Returns
    doc_id, n_words and ``spans``, an array of (start, length, label, exact,
    score) counted in words from 0, empty where there is none.  Phrases are found
    at all their places.  Of a notice, whose words may differ by
    ``1 - alike`` of its length and shift by ``slack``, the best place among
    neighbouring diagonals counts, and of notices that start within ``slack``
    words the most alike; score is the share of its words that agree.

    Null, empty and wordless texts have no words and no spans.  Each row is
    judged by its own text, also where doc_ids are null or repeated; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    known = [(k, label, text.split(), exact) for k, (label, text, exact) in enumerate(
        [(*p, True) for p in phrases] + [(*n, False) for n in notices])]
    if any(not GRAM <= len(w) <= 255 for _, _, w, _ in known):
        raise ValueError(f"a phrase or notice needs {GRAM} to 255 words")
    notice = staged(spark.createDataFrame(known, "notice int, label string, wording array<string>, exact boolean").coalesce(1), "notices")
    size = F.size("wording")
    grams = staged(notice.select("notice", "label", "exact", size.alias("size"), F.posexplode(_grams("wording")).alias("place", "gram"))
                   .where(F.col("place") <= F.col("size") - GRAM).coalesce(1), "grams")

    key = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc")  # tells texts under one id apart
    worded = docs.select(key, words("text").alias("w"))
    # the place after the last word has no gram and says how many words there are
    places = worded.select("doc", F.posexplode(F.concat(_grams("w"), F.array(F.lit(None).cast("long")))).alias("at", "gram"))
    met = staged(places.join(grams, "gram", "left").where("notice is not null or gram is null"), "places")
    length = met.where("gram is null").select("doc", F.col("at").cast("long").alias("n_words"))

    diagonal = (met.where("gram is not null").withColumn("diagonal", F.col("at") - F.col("place"))
                .groupBy("doc", "notice", "exact", "size", "diagonal")
                .agg(F.count_distinct("at").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")))
    near = Window.partitionBy("doc", "notice").orderBy("diagonal").rangeBetween(-slack, slack)
    # an edited word spoils at most GRAM grams
    enough = F.greatest(F.lit(1), F.col("size") - GRAM + 1 - GRAM * F.floor((1 - alike) * F.col("size")))
    merged = (diagonal.where("not exact").select(
        "doc", "notice", "votes", "diagonal", F.sum("votes").over(near).alias("all_votes"),
        F.max(F.struct("votes", -F.col("diagonal"))).over(near).alias("best"), enough.alias("enough"),
        F.min(F.struct("first", "diagonal")).over(near)["diagonal"].alias("start"),
        (F.max(F.struct("last", "diagonal")).over(near)["diagonal"] + F.col("size")).alias("end"))
        .where("all_votes >= enough and best.votes = votes and best.col2 = -diagonal").select("doc", "notice", "start", "end"))
    whole = (diagonal.where(F.col("exact") & (F.col("votes") == F.col("size") - GRAM + 1))
             .select("doc", "notice", F.col("diagonal").alias("start"), (F.col("diagonal") + F.col("size")).alias("end")))
    maybe = staged(whole.union(merged).groupBy("doc").agg(F.collect_list(F.struct("notice", "start", "end")).alias("maybe")), "maybe")

    # explode() of one element keeps the words from being made anew for every span
    span = F.slice("w", F.greatest("start", F.lit(0)) + 1, F.col("end") - F.greatest("start", F.lit(0)))
    verified = (docs.select(key, "text").join(maybe, "doc").dropDuplicates(["doc"])
                .select("doc", F.explode(F.array(words("text"))).alias("w"), "maybe")
                .select("doc", "w", F.explode("maybe").alias("m")).select("doc", "m.*", span.alias("span"))
                .join(notice, "notice")
                .withColumn("score", F.when(F.col("exact"), (F.col("span") == F.col("wording")).cast("double")).otherwise(
                    1 - F.levenshtein(_coded(F.col("span"), F.col("wording")), _coded(F.col("wording"), F.col("wording"))) / size))
                .where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(alike))
                .withColumn("rival", F.max("score").over(Window.partitionBy("doc", "exact").orderBy("start").rangeBetween(-slack, slack)))
                .where("score = rival")
                .groupBy("doc").agg(F.array_sort(F.collect_set(F.struct(
                    F.greatest("start", F.lit(0)).alias("start"), F.size("span").alias("length"), "label", "exact", "score"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,length:int,label:string,exact:boolean,score:double>>")
    return length.join(verified, "doc", "left").select("doc.doc_id", "n_words", F.coalesce("spans", none).alias("spans"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that every row of ``documents`` names, by phrases alone and by notices too."""
    found = license_spans(read_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(base, lambda s: s["start"].cast("long"))

    def labels(spans: str | Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels("spans").alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
