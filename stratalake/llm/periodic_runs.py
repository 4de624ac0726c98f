"""Periodic runs of words, found with a dictionary of basic factors.

Every stretch of 1, 2, 4, ... words of a text gets a number, equal for equal
stretches; that of a doubled length comes from the numbers of its two halves.
Where successive places all have their next occurrence the same step ahead,
the occurrences form an arithmetic progression, and the step is the period of
the text there.  A period is looked for at the length that reaches it first, so
that the step is always the smallest period and the run found is maximal:
nothing has to be proposed twice or taken back.

A stretch can recur only if both its halves do, so the dictionary shrinks
quickly where a text does not repeat itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def runs_of(words: list, least: int = 6, times: int = 4) -> np.ndarray:
    """Maximal runs (start, length, smallest period) of ``words``, by start and then period.

    A run has at least ``least`` words and ``times`` periods (2 or more).
    """
    codes: dict = {}
    name = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    at = np.arange(len(words))
    found, size = [], 1
    while len(at) and size // 2 < len(words) // times:
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        earlier, later = order[:-1][same], order[1:][same]
        step = np.zeros(len(at), np.int64)
        step[earlier] = at[later] - at[earlier]
        fits = (2 * step > size) & (step <= size)
        goes_on = fits[1:] & (step[1:] == step[:-1]) & (at[1:] == at[:-1] + 1)
        first = np.flatnonzero(fits & ~np.append(False, goes_on))
        if len(first):
            # how many successive places share the step
            last = np.flatnonzero(fits & ~np.append(goes_on, False))
            period = step[first]
            length = last - first + size + period
            long = length >= np.maximum(least, times * period)
            found.append(np.stack([at[first], length, period], axis=1)[long])
        # stretches of twice the size, where both halves recur
        rank = np.empty(len(at), np.int64)
        rank[order] = np.append(0, np.cumsum(~same))
        recurs = np.zeros(len(at), bool)
        recurs[earlier] = recurs[later] = True
        at, rank = at[recurs], rank[recurs]
        half = np.searchsorted(at, at + size)
        whole = half < len(at)
        whole[whole] = at[half[whole]] == at[whole] + size
        name = rank[whole] * len(words) + rank[half[whole]]
        at = at[whole]
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by one space."""
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Runs of every whole text and the text without its repetitions.

    ``docs`` needs doc_id and text; other columns are ignored.  Words are what
    blanks, tabs and line breaks part.  Returns doc_id, ``runs``, an array of
    (start, length, period) counted in words from 0, and ``collapsed``, the
    text with each run cut to its first period and single blanks between
    words.  Null, empty and blank texts have no runs and collapse to "".  Each
    row is worked on by itself, also where doc_ids are null or repeated; an
    empty table gives no rows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, rows, texts = [0], [np.zeros((0, 3), np.int64)], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                runs = runs_of(words, least, times)
                rows.append(runs)
                offsets.append(offsets[-1] + len(runs))
                texts.append(_collapsed(words, runs))
            columns = np.concatenate(rows).T
            runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {key}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its runs counted, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period; a
    document without runs has nulls there.
    """
    found = periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("negative"), r["start"], r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"),
                         F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", F.col("top.start").alias("start"), (-F.col("top.negative")).alias("length"),
                    F.col("top.period").alias("period"),
                    F.expr("-1000 * top.negative div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
