"""Token sequences of fixed capacity packed from whole documents by a grouping genetic algorithm.

Documents become token ids; only those longer than a sequence are cut.  The
pieces are dealt by a hash into groups of bounded size, and
every group is packed by several islands.  An island holds a few packings.
Crossover injects the well-filled sequences of one packing into another,
clears the sequences that then hold a document twice, and puts the displaced
documents where they fit best.  Between eras the islands of a group receive
each other's elite, and in the end its best packing stays.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratalake.llm.common import read_table, staged

GROUP_PIECES = 4096
ISLANDS, ERAS, PACKINGS, GENERATIONS = 2, 2, 3, 4
_WIDE_SPACE = re.compile(r"\s\s")
# How the vocabulary's authors split text before merging bytes; the second form is quicker and
# gives the same words where no two white-space characters meet.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
_SPLIT, _QUICK_SPLIT = _WORDS + r"\s+(?!\S)|\s+", _WORDS + r"\s"
_END_OF_TEXT = "<|endoftext|>"


class Encoder:
    """Byte-level BPE ids of texts, as the vocabulary file ``byte_bpe_50k.json`` defines them."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.folder, self.full = folder, None
        self.wide, self.quick = (tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
                                 for name, split in (("wide", _SPLIT), ("quick", _QUICK_SPLIT)))

    def ids(self, text: str) -> list[int]:
        if _END_OF_TEXT in text:  # a token of its own, which only the full definition knows
            from tokenizers import Tokenizer

            self.full = self.full or Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return self.full.encode(text, add_special_tokens=False).ids
        return (self.wide if _WIDE_SPACE.search(text) else self.quick).encode_ordinary(text)


def token_pieces(docs: DataFrame, tokenizers: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of every document's token ids, whose last is ``end_id``.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and the ids as
    little-endian unsigned 32-bit numbers.

    All pieces but the first have ``capacity`` ids.  ``tokenizers`` is the
    folder of vocabulary files on every executor.  Null and empty texts give
    a piece that holds the end alone.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizers)
        for frame in frames:
            for at in range(0, len(frame), 256):
                rows = []
                for doc_id, text in zip(frame["doc_id"][at:at + 256], frame["text"][at:at + 256]):
                    ids = np.array([*encoder.ids(text or ""), end_id], "<u4")
                    for k, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                        own = ids[max(0, end - capacity):end].tobytes()
                        rows.append((doc_id, k, end - len(own) // 4, len(own) // 4, zlib.crc32(own), own))
                yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def _best_fit(lengths: list[int], order: list[int], bins: list[list[int]], room: list[int], capacity: int) -> None:
    """Put each piece, in ``order``, into the sequence that it fills best."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r: a sequence has room for r more ids
    for b, r in enumerate(room):
        by_room[r].append(b)
        some |= 1 << r
    for k in order:
        size = lengths[k]
        above = some >> size
        if above:
            r = size + (above & -above).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                some ^= 1 << r
            bins[b].append(k)
        else:
            r, b = capacity, len(bins)
            bins.append([k])
            room.append(capacity)
        room[b] = r - size
        by_room[r - size].append(b)
        some |= 1 << (r - size)


def _cross(lengths: list[int], one: list[list[int]], other: list[list[int]], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    fill = np.array([sum(lengths[k] for k in b) for b in other])
    good = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    taken = [other[i] for i in good[rng.random(len(good)) < 0.5]]
    inside = {k for b in taken for k in b}
    kept = [b for b in one if not inside.intersection(b)]
    bins = [list(b) for b in taken + kept]
    displaced = [k for b in one if inside.intersection(b) for k in b if k not in inside]
    displaced.sort(key=lambda k: -lengths[k])
    _best_fit(lengths, displaced, bins, [capacity - sum(lengths[k] for k in b) for b in bins], capacity)
    return bins


def evolve(lengths: list[int], elites: list[list[list[int]]], seed: int, capacity: int = 1024) -> list[list[int]]:
    """The best packing found: lists of positions in ``lengths``, each of at most ``capacity`` ids."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)

    def ranked(bins: list[list[int]]) -> tuple[tuple[int, int], list[list[int]]]:
        return (len(bins), -sum(sum([lengths[k] for k in b]) ** 2 for b in bins)), bins

    packings = [ranked(bins) for bins in elites]
    while len(packings) < PACKINGS and (not packings or min(packings)[0][0] > least):
        blur = rng.normal(0, 20 * len(packings), len(lengths))  # the first packing is plain best-fit decreasing
        bins: list[list[int]] = []
        _best_fit(lengths, np.argsort(-(np.array(lengths) + blur), kind="stable").tolist(), bins, [], capacity)
        packings.append(ranked(bins))
    for _ in range(GENERATIONS):
        packings.sort()
        if packings[0][0][0] <= least:
            break
        a, b = rng.choice(len(packings), 2, replace=False)
        packings[-1] = min(packings[-1], ranked(_cross(lengths, packings[a][1], packings[b][1], capacity, rng)))
    return min(packings)[1]


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """For each of ``pieces`` (row, a distinct number, and length) the sequence that it goes to and its offset there.

    Sequences have no gaps from offset 0 on and hold at most ``capacity`` ids.
    """
    spark = pieces.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a given number keeps small but slow groups apart
    pieces = pieces.select("row", F.col("length").cast("int").alias("length"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    each = (pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("rows")))
    islands = (each.withColumn("elites", F.array().cast("array<array<int>>"))
               .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))

    for era in range(ERAS):
        def live(frames: Iterator[pd.DataFrame], era: int = era) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = []
                for group, lengths, elites, island in zip(frame["group"], frame["lengths"], frame["elites"], frame["island"]):
                    lengths = np.asarray(lengths)
                    short = np.flatnonzero(lengths < capacity)
                    before = []
                    for elite in elites if len(short) else ():
                        place = np.asarray(elite)[short]
                        order = np.argsort(place, kind="stable")
                        before.append([b.tolist() for b in np.split(order, np.flatnonzero(np.diff(place[order])) + 1)])
                    bins = evolve(lengths[short].tolist(), before, (int(group) * ISLANDS + int(island)) * ERAS + era, capacity)
                    place = np.zeros(len(lengths), np.int32)
                    for b, members in enumerate(bins):
                        place[short[members]] = b
                    place[lengths == capacity] = len(bins) + np.arange(len(lengths) - len(short))  # full pieces stand alone
                    found.append(place)
                yield pd.DataFrame({"group": frame["group"], "island": frame["island"], "bins": found})

        lived = staged(islands.select("group", "island", "elites", F.col("rows.length").alias("lengths"))
                       .repartition(tasks, "group", "island").mapInPandas(live, "group long, island int, bins array<int>"), "islands")
        # every island of a group goes on with the elite of all of them
        islands = (each.join(lived.groupBy("group").agg(F.sort_array(F.collect_list("bins")).alias("elites")), "group")
                   .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))
    best = lived.groupBy("group").agg(F.min(F.struct(F.array_max("bins").alias("n"), "bins"))["bins"].alias("bins"))
    placed = (each.join(best, "group").select("group", F.explode(F.arrays_zip("rows", "bins")).alias("r"))
              .select("r.rows.*", (F.col("group") * F.lit(1 << 32) + F.col("r.bins")).alias("sequence_id")))
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("row", "sequence_id", F.coalesce(before, F.lit(0)).cast("long").alias("offset"))


def packed_documents(docs: DataFrame, tokenizers: str, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its ids, its sequence and its offset there.

    The ids of a sequence are those of its pieces, in the order of their
    offsets.  Every row of ``docs`` is packed by itself, also where a doc_id is
    null or given more than once.
    """
    pieces = staged(token_pieces(docs, tokenizers, capacity).withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = staged(packed(pieces, capacity), "places")  # its size is known then: few places are sent to the ids, not the ids to them
    return pieces.join(places, "row").drop("row")


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place and checksum of every piece of ``documents`` in sequences of 1,024 ids, with the vocabulary in $TOKENIZER_DIR."""
    return packed_documents(read_table(spark, source_dir, "documents"), os.environ["TOKENIZER_DIR"]).drop("ids")
