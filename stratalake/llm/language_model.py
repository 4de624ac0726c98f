"""Perplexity of texts under a hierarchical Pitman-Yor language model.

The context of a token is the word before it.  Every word that precedes
another one is a restaurant whose customers are the tokens seen there; each
table it opens sends one customer to the parent restaurant that all contexts
share, and that one's tables draw from a uniform choice of all words.

Gibbs sampling seats the customers: in every sweep all customers of a word in
a restaurant leave together and are seated again, given everyone else as the
last sweep left them.  Only the number of their tables matters to the model,
so this number is drawn.  A token's probability is averaged over the sweeps
after the first.

Tokens stay in parts of about two million.  A part asks for the counts of its
distinct pairs of words, and in each sweep for the totals of its distinct
words; hash ranges add up what the parts hold and answer each of them.  The
draws depend only on totals and on the hash of a pair, so all parts that hold
a pair seat it alike.  All training texts are counted, and neither contexts
nor words are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import fold, mix, read_table, staged, text_slices, word_hashes

SWEEPS = 3
STRENGTH = 1.0
END = np.uint64(1)  # the end of a text counts as a token, and stands before the first word of a text
PART_TOKENS = 1 << 21  # tokens of a part, unless a single text has more
RANGE_KEYS = 1 << 20  # keys that a hash range adds up, on average
EXACT = 64  # customers up to which the number of tables is drawn from its exact law

PARTS = "part long, size long, doc_ids array<long>, learn binary, asked binary, lengths binary, words binary, tokens binary"
ASKS = "range long, part long, keys binary, held binary"
SEATS = "part long, words binary, totals binary, before binary, word binary, n binary"
ANSWERS = "part long, sweep int, range long, answer binary, sums array<double>"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(x: np.ndarray) -> bytes:
    """Compressed bytes of numbers; their first bytes lie together, then their second ones, and so on."""
    planes = np.ascontiguousarray(x.reshape(-1, 1).view(np.uint8).T)
    return np.int64(planes.size).tobytes() + (pa.compress(planes.tobytes(), "zstd", asbytes=True) if planes.size else b"")


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = int(np.frombuffer(data, np.int64, 1)[0])
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _record(schema: str, rows: list[tuple]) -> pa.Table:
    """Arrow table of ``rows`` with the columns of a schema given as text."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts (row, doc_id, text, learn, asked) into parts, with words as numbers of the part's own list."""
    docs, held, size = [], [], 0

    def part() -> Iterator[pa.RecordBatch]:
        words, tokens = np.unique(np.concatenate(held), return_inverse=True)
        row, ids, learn, asked, lengths = zip(*docs)
        yield from _record(PARTS, [(row[0], len(tokens), ids, _pack(np.array(learn, np.uint8)), _pack(np.array(asked, np.uint8)),
                                    _pack(np.array(lengths, np.int64)), _pack_keys(words), _pack(tokens.astype(np.uint32)))]).to_batches()

    for batch in batches:
        row, ids, learn, asked = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
        for at, data, off in text_slices(batch.column(2)):
            words, begin = word_hashes(data, off)
            lengths = np.diff(begin) + 1
            held.append(np.insert(words, begin[1:], END))
            docs += [(row[at + i], ids[at + i], learn[at + i], asked[at + i], n) for i, n in enumerate(lengths.tolist())]
            size += len(held[-1])
            if size >= PART_TOKENS:
                yield from part()
                docs, held, size = [], [], 0
    if docs:
        yield from part()


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) ^ mix(word))


class _Part:
    """The tokens of a part and its distinct pairs, in the order of their hashes."""

    def __init__(self, row: dict) -> None:
        self.words, self.word = _unpack_keys(row["words"]), _unpack(row["tokens"], np.uint32)
        self.before = np.append(np.uint32(np.searchsorted(self.words, END)), self.word[:-1])
        self.lengths = _unpack(row["lengths"], np.int64)
        self.learn = np.repeat(_unpack(row["learn"], np.uint8), self.lengths)
        self.pairs, self.first, self.pair = np.unique(
            _pair_keys(self.words[self.before], self.words[self.word]), return_index=True, return_inverse=True)


def _asks(part: int, keys: np.ndarray, held: np.ndarray, ranges: int) -> list[tuple]:
    """What a part holds of ``keys`` (sorted), cut into ``ranges`` equal ranges of hashes; ``held`` has one row per kind of total."""
    edge = np.searchsorted(keys, np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64))
    edge = np.concatenate([[0], edge, [len(keys)]])
    return [(r, part, _pack_keys(keys[a:b]), _pack(held[:, a:b].ravel()))
            for r, (a, b) in enumerate(zip(edge[:-1].tolist(), edge[1:].tolist())) if a < b]


def _added(asks: pa.Table, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a range, their totals, the place of each part's keys among them, where each was seen first, and the parts' ends."""
    keys = [_unpack_keys(k) for k in asks["keys"].to_pylist()]
    held = np.concatenate([_unpack(h, np.int64).reshape(kinds, -1) for h in asks["held"].to_pylist()], axis=1)
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.array([np.bincount(place, h, len(distinct)) for h in held])
    return distinct, totals, place, first, np.cumsum([len(k) for k in keys])


def _pair_counts(asks: pa.Table) -> pa.Table:
    """Answer every part with the training counts of its pairs, doubled, plus 1 for the one part that reports the pair's tables."""
    _, (n,), place, first, ends = _added(asks, 1)
    answer = 2 * n.astype(np.int64)[place]
    answer[first] += 1
    sums = [float((n == 1).sum()), float((n == 2).sum())]
    return _record(ANSWERS, [(part, -1, r, _pack(a), sums if i == 0 else [0.0, 0.0]) for i, (part, r, a) in enumerate(
        zip(asks["part"].to_pylist(), asks["range"].to_pylist(), np.split(answer, ends[:-1])))])


def table_counts(customers: np.ndarray, mass: np.ndarray, keys: np.ndarray, sweep: int, discount: float) -> np.ndarray:
    """Draw how many tables the customers of one word take in a restaurant where a new table weighs ``mass``.

    The chance of t tables for n customers is in proportion to mass^t times
    the generalised Stirling number of (n, t).  Beyond ``EXACT`` customers the
    normal law with that law's mode and spread stands in for it.  ``keys`` and
    ``sweep`` decide the draw.
    """
    draws = [(mix(keys + np.uint64((8 * sweep + i) * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(11)) / 2.0**53 for i in range(4)]
    tables = np.minimum(customers, 1).astype(float)
    ways = np.zeros(EXACT + 2)
    ways[1] = 1
    for n in range(2, EXACT + 1):
        ways[1:] = ways[:-1] + (n - 1 - discount * np.arange(1, EXACT + 2)) * ways[1:]
        ways[n + 1:] = 0
        at = np.flatnonzero(customers == n)
        if len(at):
            chance = np.log(ways[1:n + 1]) + np.log(mass[at])[:, None] * np.arange(1, n + 1)
            chance = np.cumsum(np.exp(chance - chance.max(axis=1, keepdims=True)), axis=1)
            tables[at] = 1 + (draws[0][at][:, None] * chance[:, -1:] >= chance[:, :-1]).sum(axis=1)
    at = np.flatnonzero(customers > EXACT)
    if len(at):
        n, m = customers[at].astype(float), mass[at]
        low, high = np.full(len(at), -700.0), np.zeros(len(at))  # logarithm of 1 - x, where m x (1 - x)^(discount - 1) = n
        for _ in range(50):
            middle = (low + high) / 2
            more = np.log(m) + np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(n)
            low, high = np.where(more, middle, low), np.where(more, high, middle)
        rest = np.exp(low)
        mode = -m * np.expm1(discount * low) / discount
        spread = np.maximum(mode - n / (1 + (1 - rest) * (1 - discount) / np.maximum(rest, 1e-300)), 0)
        normal = (sum(d[at] for d in draws) - 2) * 3**0.5
        tables[at] = np.clip(np.round(mode + (1 - mode / n) + normal * np.sqrt(spread)), 1, n)
    return tables


class _Totals:
    """Totals of a sweep for the words of a part: training count, customers sent to the parent, the parent's tables, tables opened as a context."""

    def __init__(self, answers: list[bytes], sums: list[float], discount: float) -> None:
        self.count, self.sent, self.top, self.opened = np.concatenate([_unpack(a, np.int64).reshape(4, -1) for a in answers], axis=1)
        self.kinds, self.tokens, self.held, self.tops = sums
        self.discount = discount
        self.unseen = (STRENGTH + discount * self.tops) / (self.kinds + 1) / (STRENGTH + self.held)

    def parent(self, word: np.ndarray, less: int = 0) -> np.ndarray:
        """The parent's probability of words, without ``less`` of the customers that they sent."""
        return np.maximum(self.sent[word] - less - self.discount * self.top[word], 0) / (STRENGTH + self.held) + self.unseen

    def seated(self, before: np.ndarray, word: np.ndarray, n: np.ndarray, keys: np.ndarray, sweep: int) -> np.ndarray:
        """Tables of pairs in the next sweep, given everyone else: the one table that a pair has for sure is taken away first."""
        fresh = STRENGTH + self.discount * np.maximum(self.opened[before] - 1, 0)
        return table_counts(n, fresh * self.parent(word, less=1), keys, sweep, self.discount)


def _ordered(answers: pa.Table, sweep: int) -> list[bytes]:
    rows = [(r["range"], r["answer"]) for r in answers.to_pylist() if r["sweep"] == sweep]
    return [a for _, a in sorted(rows)]


def _seats(parts: pa.Table, answers: pa.Table) -> pa.Table:
    """Keep of a part what the sweeps need: its words, and the repeated pairs that it reports."""
    row = parts.to_pylist()[0]
    part = _Part(row)
    answer = np.concatenate([_unpack(a, np.int64) for a in _ordered(answers, -1)])
    mine, n = (answer & 1).astype(bool) & (answer > 1), answer >> 1
    before, word = part.before[part.first], part.word[part.first]
    size = len(part.words)
    totals = np.array([np.bincount(part.word, part.learn, size), np.bincount(word[mine], minlength=size),
                       np.bincount(before[mine], minlength=size)]).astype(np.int64)
    again = mine & (n > 1)
    return _record(SEATS, [(row["part"], row["words"], _pack(totals.ravel()), _pack(before[again]), _pack(word[again]), _pack(n[again]))])


def scored(train: DataFrame, docs: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` with a model of those of ``train`` (both doc_id, text; other columns are ignored).

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (smoothed
    word frequencies) and score (this model), as log10 probabilities of the
    whole text.  Null and empty texts are a lone end.  Every row is scored by
    itself, also where a doc_id is null or given more than once.
    """
    def marked(df: DataFrame, learn: bool) -> DataFrame:
        return df.select("doc_id", "text", F.lit(learn).alias("learn"), F.lit(not learn).alias("asked"))

    return _scored(marked(train, True).union(marked(docs, False)))


def _scored(texts: DataFrame) -> DataFrame:
    """Learn from the rows of ``texts`` marked ``learn`` and score those marked ``asked``; a row can be both."""
    parts = staged(texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text",
                                F.coalesce("learn", F.lit(False)).alias("learn"), "asked").mapInArrow(_parts, PARTS), "parts")
    size, = parts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = 1 + size // RANGE_KEYS

    def pair_asks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = _Part(row)
                n = np.bincount(part.pair, part.learn, len(part.pairs)).astype(np.int64)
                yield from _record(ASKS, _asks(row["part"], part.pairs, n[None], ranges)).to_batches()

    counts = staged(parts.mapInArrow(pair_asks, ASKS).groupBy("range").applyInArrow(_pair_counts, ANSWERS), "pairs")
    once, twice = counts.agg(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0.0)) for i in range(2)]).first()
    discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
    seats = staged(parts.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(_seats, SEATS), "seats")

    def sweep_totals(sweep: int, last: DataFrame | None, sums: list[float]) -> DataFrame:
        """Seat the repeated pairs given the ``last`` totals, and add up the tables of every word and context."""
        def word_asks(seats: pa.Table, answers: pa.Table | None = None) -> pa.Table:
            row = seats.to_pylist()[0]
            words, totals = _unpack_keys(row["words"]), _unpack(row["totals"], np.int64).reshape(3, -1)
            if answers is not None:
                before, word, n = _unpack(row["before"], np.uint32), _unpack(row["word"], np.uint32), _unpack(row["n"], np.int64)
                more = _Totals(_ordered(answers, sweep - 1), sums, discount).seated(
                    before, word, n, _pair_keys(words[before], words[word]), sweep) - 1
                totals = totals + np.array([np.zeros(len(words)), np.bincount(word, more, len(words)),
                                            np.bincount(before, more, len(words))]).astype(np.int64)
            return _record(ASKS, _asks(row["part"], words, totals, ranges))

        def add(asks: pa.Table) -> pa.Table:
            keys, (count, sent, opened), place, _, ends = _added(asks, 3)
            top = np.minimum(sent, 1)
            if sweep:
                top = table_counts(sent, np.full(len(sent), (STRENGTH + discount * sums[3]) / (sums[0] + 1)), keys, sweep, discount)
            answer = np.array([count, sent, top, opened]).astype(np.int64)[:, place]
            own = [float((count > 0).sum()), float(count.sum()), float(sent.sum()), float(top.sum())]
            return _record(ANSWERS, [(part, sweep, r, _pack(a.ravel()), own if i == 0 else [0.0] * 4) for i, (part, r, a) in enumerate(
                zip(asks["part"].to_pylist(), asks["range"].to_pylist(), np.split(answer, ends[:-1], axis=1)))])

        by_part = seats.groupBy("part")
        asks = (by_part.applyInArrow(lambda seats: word_asks(seats), ASKS) if last is None
                else by_part.cogroup(last.groupBy("part")).applyInArrow(lambda seats, answers: word_asks(seats, answers), ASKS))
        return staged(asks.groupBy("range").applyInArrow(add, ANSWERS), "totals")

    answers, sums, last = counts, [], None
    for sweep in range(SWEEPS + 1):
        last = sweep_totals(sweep, last, sums[-1] if sums else [])
        sums.append(list(last.agg(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0.0)) for i in range(4)]).first()))
        if sweep:  # the tables of a sweep follow from the totals before it
            answers = answers.union(last)

    def score(parts: pa.Table, answers: pa.Table) -> pa.Table:
        row = parts.to_pylist()[0]
        part = _Part(row)
        n = np.concatenate([_unpack(a, np.int64) for a in _ordered(answers, -1)]) >> 1
        before, word = part.before[part.first], part.word[part.first]
        totals = [_Totals(_ordered(answers, s), sums[s], discount) for s in range(1, SWEEPS + 1)]
        chance = np.zeros(len(n))
        for sweep, (given, now) in enumerate(zip(totals, totals[1:]), 2):
            own = n - discount * given.seated(before, word, n, part.pairs, sweep)
            fresh = STRENGTH + discount * now.opened[before]
            chance += (own + fresh * now.parent(word)) / (STRENGTH + now.count[before]) / (SWEEPS - 1)
        count, now = totals[-1].count, totals[-1]
        base = np.log10((count + 0.5) / (now.tokens + 0.5 * (now.kinds + 1)))
        start = np.cumsum(part.lengths) - part.lengths
        asked = _unpack(row["asked"], np.uint8).astype(bool)
        known, base, own = (np.add.reduceat(x, start)[asked] for x in (
            (count > 0).astype(np.int64)[part.word], base[part.word], np.log10(chance)[part.pair]))
        return pa.table([pa.array(row["doc_ids"], pa.int64()).filter(pa.array(asked)), part.lengths[asked], known, base, own],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    out = parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, SCORES)
    return out.select("doc_id", "n_tokens", "n_known", F.lit(int(sums[-1][1])).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of every row of ``documents``; a fifth of them is held out from the model."""
    docs = read_table(spark, source_dir, "documents")
    out = _scored(docs.select("doc_id", "text", (fold("doc_id", 5) != 1).alias("learn"), F.lit(True).alias("asked")))
    return out.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
