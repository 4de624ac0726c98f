"""Near-duplicate documents by b-bit MinHash.

Every text becomes the set of its word shingles.  Texts with equal sets are
folded into one representative first, so a page copied a million times costs
no more than one.  The representatives get MinHash minima; runs of minima
(bands) give buckets of candidates, and only the low bits of each minimum are
kept, packed into a few longs.  Equal low bits also arise by chance, so the
similarity that a bit count suggests is corrected for such collisions.
Candidates that may reach the threshold form families, and within a family
the full shingle sets decide.

No step gathers a group of unknown size.  A bucket is tied to two of its
members, chosen differently in every band, instead of pairing all; a large
family is dealt into parts of bounded size that share a few hub documents.
Links between classes of different parts are found by rare shingles: two texts
can reach the threshold only if they share one of their rarest, so pages that
have a template in common, but little else, are never held against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import components, mix, read_table, shingle_sets, staged

BANDS, ROWS = 32, 4  # at a similarity of 0.8, one pair in ten million shares no band
MINIMA = 128
PART_DOCS, PART_SHINGLES = 128, 1 << 20
HUBS = 12

_rng = np.random.default_rng(77)
_A = _rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_B = _rng.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_MASKS = [int(x) for x in _rng.integers(1, 1 << 62, 64)]


def _minima(hashes: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), 4096):
        part = hashes[None, k:k + 4096] * _A[:, None]
        part += _B[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def _signatures(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])
    turn = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = []
            for i, s in shingle_sets(batch.column(1), width):
                if not len(s):
                    rows.append((ids[i], 0, None, None, None, None))
                    continue
                low = _minima(s)
                keys = mix((mix(low[:BANDS * ROWS]).reshape(BANDS, ROWS) * turn).sum(axis=1) + salt).view(np.int64)
                # the two bits below the top half of each minimum, 32 to a long
                two = ((low >> np.uint64(20)) & np.uint64(3)).reshape(-1, 32)
                bits = (two << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=1).view(np.int64)
                rows.append((ids[i], len(s), int(np.bitwise_xor.reduce(mix(s)).view(np.int64)),
                             int(s.sum().view(np.int64)), keys.tolist(), bits.tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, schema)],
                                             schema=schema)

    return sign


def _same_class(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label of each set's class: sets are linked when 100 * intersection >= percent * union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.append(True, every[1:] != every[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # a shingle of one set adds to no intersection
    owner = owner[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((n, n), np.float64)
    width = 2048
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for k in range(len(cuts) - 1):
        own = slice(cuts[k], cuts[k + 1])
        block = np.zeros((n, width), np.float32)
        block[owner[own], column[own] - k * width] = 1
        both += block @ block.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    label = np.arange(n)
    while True:
        low = np.where(linked, label[None, :], n).min(axis=1)
        low = np.minimum(low, label)[np.minimum(low, label)]
        if (low == label).all():
            return label
        label = low


def _exact_links(placed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join, in every part, the documents whose full shingle sets put them in one class."""

    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids)
        sets = [s for _, s in shingle_sets(table.column("text").combine_chunks(), width)]
        label = _same_class([sets[i] for i in order], percent)
        ids = ids[order]
        apart = label != np.arange(len(label))
        return pa.table({"a": ids[apart], "b": ids[label[apart]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    rows = texts.join(placed, "doc_id").select("family", "part", "against", "doc_id", "text")
    return rows.groupBy("family", "part", "against").applyInArrow(confirm, "a long, b long")


def _rarest_shingles(placed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of every member, with their place in an order that a whole family shares.

    The family's hubs, present in each of its parts, tell common shingles from
    rare ones.  Any order would give right results; this one leaves the
    shingles of a template to the end, which is not kept.
    """

    def prefixes(table: pa.Table) -> pa.Table:
        sets = [s for _, s in shingle_sets(table.column("text").combine_chunks(), width)]
        is_hub = table.column("is_hub").to_pylist()
        common, times = np.unique(np.concatenate([s for s, h in zip(sets, is_hub) if h]), return_counts=True)
        salt = mix(table.column("family").to_numpy()[:1].view(np.uint64))
        member = [i for i, h in enumerate(is_hub) if not h]
        keys = []
        for i in member:
            at = np.minimum(np.searchsorted(common, sets[i]), len(common) - 1)
            seen = np.where(common[at] == sets[i], times[at], 0)
            n = len(sets[i])
            keys.append(sets[i][np.argsort(seen, kind="stable")[:n + 1 + -percent * n // 100]])
        counts = [len(k) for k in keys]
        return pa.table({
            "key": mix(np.concatenate(keys or [np.zeros(0, np.uint64)]) ^ salt).view(np.int64),
            "place": np.concatenate([np.arange(c) for c in counts] or [np.zeros(0, np.int64)]).astype(np.int32),
            "n": np.repeat([len(sets[i]) for i in member], counts).astype(np.int32),
            "doc_id": np.repeat(table.column("doc_id").to_numpy()[member], counts),
            "class": np.repeat(np.array([table.column("class")[i].as_py() for i in member], np.int64), counts)})

    rows = texts.join(placed, "doc_id").select("family", "part", "doc_id", "class", "is_hub", "text")
    return rows.groupBy("family", "part").applyInArrow(prefixes, "key long, place int, n int, doc_id long, class long")


def _meeting_classes(rare: DataFrame, percent: int) -> DataFrame:
    """Classes (class, other) that may hold a link, by the shingle ``key`` they share, with the likeliest ends a and b of one.

    The smaller text of a link shares one of its first n - 2t/(1+t) n + 1
    shingles with the larger one, and what follows the first shared shingle
    must suffice for the overlap that the threshold t asks for.
    """
    rest = F.col("n") - F.col("place")

    def held(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "class").agg(F.max(rest).alias("rest"), F.min("n").alias("low"), F.max("n").alias("high"),
                                                F.max_by("doc_id", F.struct(rest, "doc_id")).alias("best"))

    return (held(rare).alias("x").join(held(rare.where(_in_smaller_text(percent))).alias("y"), F.expr(f"""
        x.key = y.key and x.class <> y.class and {percent}L * x.low <= 100L * y.high
        and {100 + percent}L * least(x.rest, y.rest) >= {percent}L * (x.low + y.low)"""))
        .select("x.key", "x.class", F.col("y.class").alias("other"), F.col("x.best").alias("a"), F.col("y.best").alias("b")))


def _in_smaller_text(percent: int):
    return F.expr(f"place * {100 + percent}L <= n * {100 - percent}L")


def _candidates(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of documents of different classes that may be linked."""
    x = rare.join(_meeting_classes(rare, percent).select("key", "class", "other"), ["key", "class"]).alias("x")
    y = rare.where(_in_smaller_text(percent)).withColumnRenamed("class", "other").alias("y")
    return x.join(y, F.expr(f"""
        x.key = y.key and x.other = y.other and (y.n < x.n or y.n = x.n and y.doc_id < x.doc_id)
        and {percent}L * x.n <= 100L * y.n
        and {100 + percent}L * least(x.n - x.place, y.n - y.place) >= {percent}L * (x.n + y.n)""")).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose full shingle sets reach the threshold."""
    pairs = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for _, s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = staged(texts.join(ends, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>"), "full")
    both = F.size(F.array_intersect("p", "q"))
    return (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("p")), "a")
            .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("q")), "b")
            .where(100 * both >= percent * (F.size("p") + F.size("q") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Class of every document, linking those whose shingle sets overlap by ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns
    are ignored.  Returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable through links) and kept (doc_id = component_id).  Null,
    empty and blank texts have no shingles and stay alone; a text of fewer
    than ``width`` words is a single shingle.  An empty table gives no rows.
    Rows that repeat a doc_id count as one document; one with a null doc_id
    belongs to the class of its exact copies and has a null ``kept``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(texts.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, "
                                     "bands array<long>, bits array<long>"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    first = staged(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")), "sets")
    reps = signed.join(first.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")

    # Buckets: two members of each, by an order that differs from band to band, stand for the rest.
    masks = F.array(*[F.lit(m) for m in _MASKS[:BANDS]])
    member = (reps.select("doc_id", F.posexplode("bands").alias("band", "key"))
              .select("key", "doc_id", F.element_at(masks, F.col("band") + 1).alias("mask")))
    turned = F.col("doc_id").bitwiseXOR(F.col("mask"))
    bucket = (member.groupBy("key").agg(F.min(turned).alias("low"), F.max(turned).alias("high")).where("low < high"))
    near = (member.join(bucket, "key")
            .select("doc_id", F.explode(F.array(F.col("low").bitwiseXOR(F.col("mask")),
                                                F.col("high").bitwiseXOR(F.col("mask")))).alias("other"))
            .where("doc_id <> other").select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b"))
            .distinct())
    bits = reps.select("doc_id", "bits")
    differ = sum((F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(F.lit(0x5555555555555555)))
                  for x in (F.col("p")[k].bitwiseXOR(F.col("q")[k]) for k in range(MINIMA // 32))), F.lit(0))
    # equal low bits: 1/4 by chance, so the share of equal ones is 1/4 + 3/4 of the similarity
    likeness = ((1 - differ / MINIMA) - 0.25) / 0.75
    share = 0.25 + 0.75 * percent / 100
    slack = 5 * (share * (1 - share) / MINIMA) ** 0.5 / 0.75
    likely = (near.join(bits.select(F.col("doc_id").alias("a"), F.col("bits").alias("p")), "a")
              .join(bits.select(F.col("doc_id").alias("b"), F.col("bits").alias("q")), "b")
              .where(likeness >= percent / 100 - slack).select("a", "b"))
    family = staged(components(likely).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
                    .join(reps.select("doc_id", "n_shingles"), "doc_id"), "families")

    # Parts of bounded size; those of one family share its hubs.
    hubs = F.array_distinct(F.array(*[F.min(F.col("doc_id").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m))
                                      for m in _MASKS[-HUBS:]]))
    sizes = staged(family.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / PART_DOCS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts"),
        hubs.alias("hubs")), "sizes")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    dealt = family.join(sizes.select("family", "parts"), "family").select("family", part, "doc_id", "parts")
    hub = (sizes.where("parts > 1").select("family", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "hubs")
           .select("family", "part", F.explode("hubs").alias("doc_id")))
    one = F.lit(0).alias("against")
    placed = dealt.select("family", "part", "doc_id", one).union(hub.select("family", "part", "doc_id", one)).distinct()
    sure = staged(_exact_links(placed, texts, width, percent), "exact")

    # Classes of a large family that lie in different parts may still be linked.
    if sizes.where("parts > 1").limit(1).count():
        classes = components(sure).withColumnRenamed("id", "doc_id")
        large = (dealt.where("parts > 1").join(classes, "doc_id", "left")
                 .select("family", "part", "doc_id", F.coalesce("component", "doc_id").alias("class")))
        apart = large.groupBy("family").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        members = large.join(apart, "family", "left_semi").withColumn("is_hub", F.lit(False))
        hub = hub.join(apart, "family", "left_semi").withColumn("class", F.lit(None).cast("long")).withColumn("is_hub", F.lit(True))
        rare = staged(_rarest_shingles(members.unionByName(hub), texts, width, percent), "rare")
        # First the likeliest pair of any two classes, then all pairs of those that are still apart.
        sure = sure.union(staged(_linked(_meeting_classes(rare, percent).select("a", "b"), texts, width, percent), "exact"))
        classes = components(sure).withColumnRenamed("id", "doc_id")
        rare = staged(rare.drop("class").join(classes, "doc_id", "left")
                      .withColumn("class", F.coalesce("component", "doc_id")).drop("component"), "rare")
        sure = sure.union(staged(_linked(_candidates(rare, percent), texts, width, percent), "exact"))
    label = components(sure)

    return (signed.select("doc_id", *same).join(first, same, "left")
            .join(label.select(F.col("id").alias("rep"), "component"), "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
