"""Merkle manifest of a document table, with proofs made by octopus multiproofs.

Each row becomes a leaf, the leaves of a source form a tree in the order of
doc_id, and the roots of all sources form one more tree.  Three successive
nodes have one parent.  A proof of a row lists the siblings met on its way to
the root; whoever holds the root can check the row with nothing else.

Leaves are worked on in partitions of 3^8 successive ones.  A partition knows
every node above its own leaves up to its top, so the nodes that it lacks are
few: the siblings of its top's ancestors.  It fetches these once, derives the
shared interior nodes, and writes the proofs of all its rows from them.  Only
nodes from partition tops upwards are ever stored, and no task holds more than
one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalake.llm.common import staged

FAN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SOURCES = -1  # number of the tree whose leaves are the roots of all sources


def _h(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(fields: dict[str, str]) -> Column:
    """SHA-256 of a row: for each field '-' if null, else its length in bytes, ':' and its text."""
    def written(column: str) -> Column:
        value = F.col(column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[written(fields.get(f, f)) for f in FIELDS]), 256)


def numbered(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order.

    The rows are sorted by ranges of the order, and only the number of rows in
    each range meets in one task.
    """
    ranged = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), label)
    own = F.shiftright("at", 33)  # the upper bits number the range, the lower ones its rows
    sizes = ranged.groupBy(own.alias("range")).agg(F.count("*").alias("n"))
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    return (ranged.join(F.broadcast(before), own == F.col("range"))
            .select(*rows.columns, (F.col("before") + F.col("at") - F.shiftleft("range", 33)).alias("place")))


def missing_nodes(own: Iterable[int], level: int, n: int) -> Iterator[tuple[int, int]]:
    """Coordinates (level, index) that ``own`` nodes of one level lack for the root of a tree of ``n`` leaves.

    This is the least union for all of them: a node that another one's
    children give is not asked for.
    """
    width, own = -(-n // FAN ** level), set(own)
    while width > 1:
        parents = sorted({k // FAN for k in own})
        for p in parents:
            yield from ((level, k) for k in range(FAN * p, min(FAN * p + FAN, width)) if k not in own)
        own, level, width = set(parents), level + 1, -(-width // FAN)


def _path(index: int, level: int, n: int, nodes: dict[tuple[int, int], str]) -> list[tuple[str, str]]:
    """Siblings to the left and to the right of a node and of each of its ancestors below the root."""
    width, path = -(-n // FAN ** level), []
    while width > 1:
        run = index // FAN * FAN
        path.append(("".join(nodes[level, k] for k in range(run, index)),
                     "".join(nodes[level, k] for k in range(index + 1, min(run + FAN, width)))))
        index, level, width = index // FAN, level + 1, -(-width // FAN)
    return path


def _folded(node: str, path: list[tuple[str, str]]) -> str:
    for left, right in path:
        node = _h((left, node, right))
    return node


def _levels(leaves: list[str], width: int, depth: int) -> list[list[str]]:
    """The nodes of one partition level by level, up to the root or ``depth`` levels, of a level ``width`` nodes wide."""
    levels = [leaves]
    while width > 1 and len(levels) <= depth:
        below = levels[-1]
        levels.append([_h(below[k:k + FAN]) for k in range(0, len(below), FAN)])
        width = -(-width // FAN)
    return levels


_NODE = "tree long, n long, level int, idx long, hash string"
_NODE_ARROW = pa.schema([("tree", pa.int64()), ("n", pa.int64()), ("level", pa.int32()), ("idx", pa.int64()), ("hash", pa.string())])


def _interior(base: int, depth: int, only_top: bool) -> Callable[[pa.Table], pa.Table]:
    """Function from one partition of successive nodes of level ``base`` to the nodes above them."""
    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("idx")
        tree, n, first = (table.column(c)[0].as_py() for c in ("tree", "n", "idx"))
        levels = _levels(table.column("hash").to_pylist(), -(-n // FAN ** base), depth)
        start = len(levels) - 1 if only_top else 1
        rows = [(tree, n, base + k, first // FAN ** k + i, h) for k in range(start, len(levels)) for i, h in enumerate(levels[k])]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, _NODE_ARROW)],
                                    schema=_NODE_ARROW)

    return climb


def _with_ancestors(nodes: DataFrame, base: int, most: int, depth: int) -> DataFrame:
    """``nodes`` of level ``base`` and all above them, where the largest tree has ``most`` leaves."""
    every, tier = nodes, nodes
    while -(-most // FAN ** base) > 1:
        tier = staged(tier.where(F.col("n") > FAN ** base).groupBy("tree", F.floor(F.col("idx") / FAN ** depth))
                      .applyInArrow(_interior(base, depth, only_top=False), _NODE), "nodes")
        every = every.union(tier)
        base += depth
        tier = tier.where(F.col("level") == base)
    return every


def _expand(n_sources: int, depth: int, keep_proofs: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Function from one partition of leaves and the nodes it lacks to the proofs of all its rows."""
    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("idx")
        tree, n, first = (leaves.column(c)[0].as_py() for c in ("tree", "n", "idx"))
        levels = _levels(leaves.column("hash").to_pylist(), n, depth)
        own, top = {}, {}
        for where, level, k, h in zip(*(fetched.column(c).to_pylist() for c in ("of", "level", "idx", "hash"))):
            (top if where == SOURCES else own)[level, k] = h
        source_path = _path(first // FAN ** depth, depth, n, own)
        whole_path = source_path + _path(tree, 0, n_sources, top)
        subroot = _folded(levels[-1][0], source_path)
        root = _folded(levels[-1][0], whole_path)
        rest = [s for pair in whole_path for s in pair]
        proofs, folded = [], []
        for i, received in enumerate(leaves.column("received").to_pylist()):
            path, k = [], i
            for level in levels[:-1]:
                run = k // FAN * FAN
                path.append(("".join(level[run:k]), "".join(level[k + 1:run + FAN])))
                k //= FAN
            proofs.append("".join([s for pair in path for s in pair] + rest))
            folded.append(root if received is None else _folded(received, path + whole_path))
        size = len(proofs)
        columns = [leaves.column("doc_id"), leaves.column("hash"), pa.array([subroot] * size), pa.array([root] * size),
                   pa.array([_h((p,)) for p in proofs]), pa.array(folded)]
        names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
        if keep_proofs:
            columns.append(pa.array([[p[k:k + 64] for k in range(0, len(p), 64)] for p in proofs], pa.list_(pa.string())))
            names.append("proof")
        return pa.Table.from_arrays(columns, names)

    return prove


def checked_manifest(docs: DataFrame, keep_proofs: bool = False, depth: int = 8) -> DataFrame:
    """Leaf, roots and proof of every row, and whether its text as received still leads to the root.

    ``docs`` needs doc_id, source, lang, n_chars and text; a column
    ``received``, if there, holds the texts to be checked against the manifest
    of ``text``.  Other columns are ignored.  Returns doc_id, leaf, subroot
    (of the row's source), root, proof_sha256, folded_root (from the received
    text and the proof) and verified; with ``keep_proofs`` also ``proof``, the
    siblings from the leaf to the root, left to right.  A partition holds
    3^``depth`` leaves.

    Sources are ordered by their bytes, null first.  Rows that repeat a doc_id
    of a source are ordered by their leaf hash, and null ids come first.  An
    empty table gives no rows.
    """
    received = leaf_hash({"text": "received"}) if "received" in docs.columns else F.lit(None).cast("string")
    hashed = docs.select("source", "doc_id", leaf_hash({}).alias("hash"), received.alias("received"))
    leaves = numbered(staged(hashed.withColumn("received", F.when(F.col("received") != F.col("hash"), F.col("received"))), "leaves"),
                      ["source", "doc_id", "hash", "received"], "ordered-leaves")
    sources = staged(numbered(leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("n")), ["source"], "sources")
                     .withColumnRenamed("place", "tree"), "trees")
    n_sources, most = sources.agg(F.count("*"), F.max("n")).first()
    filed = (leaves.alias("a").join(sources.alias("s"), F.col("a.source").eqNullSafe(F.col("s.source")))
             .select("tree", "n", (F.col("place") - F.col("first")).alias("idx"), "doc_id", "hash", "received")
             .withColumn("part", F.floor(F.col("idx") / FAN ** depth)))

    tops = staged(filed.select("tree", "n", "part", "idx", "hash").groupBy("tree", "part")
                  .applyInArrow(_interior(0, depth, only_top=True), _NODE), "tops")
    nodes = _with_ancestors(tops, depth, most or 0, depth)
    roots = staged(nodes.where(F.col("n") <= F.pow(F.lit(FAN), F.col("level"))).select(F.lit(SOURCES).cast("long").alias("tree"), F.lit(n_sources).cast("long").alias("n"),
                                F.lit(0).alias("level"), F.col("tree").alias("idx"), "hash"), "roots")
    nodes = nodes.union(_with_ancestors(roots, 0, n_sources, depth))

    @F.udf("array<struct<of:long,level:int,idx:long>>")
    def lacking(tree, n, part):
        return ([(tree, *at) for at in missing_nodes([part], depth, n)] + [(SOURCES, *at) for at in missing_nodes([tree], 0, n_sources)])

    parts = sources.select("tree", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / FAN ** depth))).alias("part"))
    wanted = (parts.select(F.col("tree").alias("for_tree"), F.col("part").alias("for_part"), F.explode(lacking("tree", "n", "part")).alias("at"))
              .select("for_tree", "for_part", "at.*"))
    fetched = wanted.join(nodes.select(F.col("tree").alias("of"), "level", "idx", "hash"), ["of", "level", "idx"])

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proved = (filed.groupBy("tree", "part").cogroup(fetched.groupBy("for_tree", "for_part"))
              .applyInArrow(_expand(n_sources, depth, keep_proofs), schema + (", proof array<string>" if keep_proofs else "")))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
