"""Helpers that the corpus operators share: staged tables, connected components and hashed shingles."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.session import checkpoint_dir

#: Bytes of text that a task hashes at once; bounds the memory of the arrays made from it.
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet into the shared checkpoint folder and read it back.

    Unlike ``checkpoint()`` this computes the rows a single time, and later
    reads prune columns.  The files survive the loss of any executor.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stratalake-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str | Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of undirected ``links`` (a, b), as (id, component).

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Chains shrink by a constant factor a round, so rounds grow with the
    logarithm of the longest chain.  ``component`` is the smallest id reachable.
    Only a count and a checksum of each round reach Spark's driver.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.where("b > a").join(low, "a").where("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        edges = staged(small, "links")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_MULT = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common hash function)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(texts: pa.Array | pa.ChunkedArray):
    """Yield (first row, bytes, offsets) of runs of texts of about ``SLICE_BYTES`` each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    off = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buf = texts.buffers()[2]
    data = np.frombuffer(buf, np.uint8) if buf is not None and buf.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(off, off[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[off[at]:off[to]], off[at:to + 1] - off[at]
        at = to


def word_hashes(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without white space, A-Z as a-z) and, for each text, where its words begin.

    The second array has one entry more than there are texts.
    """
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    cut = off[:-1][off[:-1] < off[1:]]
    first[cut] = word[cut]
    start = np.flatnonzero(first)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(off), np.int64)
    place = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))[-len(data):] \
        if start[0] == 0 else np.concatenate([np.zeros(start[0], np.int64), np.arange(start[0], len(data)) - np.repeat(
            start, np.diff(np.append(start, len(data))))])
    turn = place >> 6
    value = _BYTE[data] * _MULT[place & 63]
    if turn.any():  # words of more than 64 bytes; the factor of the first 64 is 1, so shorter words hash alike beside them
        value *= mix(turn.astype(np.uint64)) | np.uint64(1)
    value[~word] = 0
    return mix(np.add.reduceat(value, start)), np.searchsorted(start, off)


def shingle_sets(texts: pa.Array, width: int = 5):
    """Yield (row, sorted distinct shingle hashes) for each text.

    A shingle is ``width`` successive words; a text of fewer words is one
    shingle, a text without words has none.
    """
    power = _MULT[:width]
    for at, data, off in text_slices(texts):
        words, begin = word_hashes(data, off)
        if len(words) >= width:
            rolled = np.zeros(len(words) - width + 1, np.uint64)
            for k in range(width):
                rolled += words[k:len(words) - width + 1 + k] * power[k]
            rolled = mix(rolled)
        for i in range(len(off) - 1):
            a, b = begin[i], begin[i + 1]
            if b - a >= width:
                yield at + i, np.unique(rolled[a:b - width + 1])
            elif b > a:
                yield at + i, mix((words[a:b] * power[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield at + i, np.zeros(0, np.uint64)
