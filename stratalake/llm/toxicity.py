"""Toxicity of texts from a lexicon learned from labels, matched despite misspellings.

The lexicon holds words and word stems that mark labelled toxic texts.  It is
kept as a trie, and one automaton accepts every word within one edit of an
entry: the Levenshtein automata of all entries, intersected with the trie and
made deterministic step by step as words are read.  How far a hit is to be
trusted is learned for every entry, apart for exact and for misspelled hits;
misspellings that were hardly seen are trusted a little less than the entry.
A hit that its surroundings show to be quoted counts less than one that is
meant.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import fold, read_table

_WORD = re.compile(r"[^\W\d_]+")
FUZZY_LENGTH = 5  # shorter words are one edit away from too much
QUOTED = 0.35
MISSPELT = 0.8  # trust in a misspelling that was never seen, as a share of that in the entry itself
WINDOW = 60
MIN_TRUST = 0.5  # hits that are right less often say nothing
_QUOTES = re.compile("[\"“”„«»]")


class Lexicon:
    """Trie of words and stems (ending in ``*``) with an automaton for words within one edit."""

    def __init__(self, entries: list[str]):
        self.entries = entries
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, int] = {}
        self.stem: dict[int, int] = {}
        for k, entry in enumerate(entries):
            node = 0
            for c in entry.rstrip("*"):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            (self.stem if entry.endswith("*") else self.word)[node] = k
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.begin = self._state(frozenset({(0, 0)}))

    def _state(self, nodes: frozenset) -> int:
        if nodes not in self.states:
            self.states[nodes] = len(self.sets)
            self.sets.append(nodes)
            self.steps.append({})
        return self.states[nodes]

    def _step(self, state: int, c: str) -> int:
        """Follow ``c`` from every (node, edits): the character fits, is extra, replaces one, or follows a missing one."""
        after = set()
        for node, edits in self.sets[state]:
            below = self.children[node]
            if c in below:
                after.add((below[c], edits))
            if not edits:
                after.add((node, 1))
                for child in below.values():
                    after.add((child, 1))
                    if c in self.children[child]:
                        after.add((self.children[child][c], 1))
        after = {(n, e) for n, e in after if not e or (n, 0) not in after}
        to = self.steps[state][c] = self._state(frozenset(after))
        return to

    def find(self, word: str) -> tuple[int, int] | None:
        """(entry, edits) of the best entry for a word, or None."""
        state, steps, near = self.begin, self.steps, None
        for c in word:
            state = steps[state].get(c, -1) if c in steps[state] else self._step(state, c)
            found = self.sets[state]
            if not found:
                return near
            for node, edits in found:
                if node in self.stem:
                    if not edits:
                        return self.stem[node], 0
                    near = min(near or (self.stem[node], 1), (self.stem[node], 1))
        hits = [(edits, self.word[node]) for node, edits in self.sets[state] if node in self.word]
        hits += [(1, self.word[child]) for node, edits in self.sets[state] if not edits
                 for child in self.children[node].values() if child in self.word]
        hits = [(e, k) for e, k in hits if not e or len(self.entries[k]) >= FUZZY_LENGTH]
        return min(hits)[::-1] if hits else near


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether a quotation opens shortly before a hit and closes shortly after it."""
    return len(_QUOTES.findall(text, max(0, start - WINDOW), start)) % 2 == 1 and bool(_QUOTES.search(text, end, end + WINDOW))


def _hits(text: str, lexicon: Lexicon, clean: set[str]) -> dict[tuple[int, int], float]:
    """Weight of every (entry, edits) in a whole text; ``clean`` remembers words without a hit."""
    low = text.lower()
    new = set(_WORD.findall(low)) - clean
    known = {w: hit for w in new if (hit := lexicon.find(w))}
    clean |= new - known.keys()
    if len(clean) > 500_000:
        clean.clear()
    found: dict[tuple[int, int], float] = {}
    if known:
        for m in _WORD.finditer(low):
            if hit := known.get(m[0]):
                found[hit] = max(found.get(hit, 0), QUOTED if _quoted(low, *m.span()) else 1.0)
    return found


class ToxicityModel:
    """A lexicon, how reliable each kind of hit is, and how often texts without any hit are toxic."""

    def __init__(self, lexicon: Lexicon, trust: dict[tuple[int, int], float], prior: float):
        self.lexicon, self.trust, self.prior, self.clean = lexicon, trust, prior, set()

    def score(self, text: str | None) -> float:
        fine = 1 - self.prior
        for hit, weight in _hits(text or "", self.lexicon, self.clean).items():
            fine *= 1 - weight * self.trust.get(hit, 0.0)
        return 1 - fine


def learn_lexicon(labelled: DataFrame, min_places: int = 6, precision: float = 0.8) -> Lexicon:
    """Words, and stems of four to six letters with many endings, that occur in toxic texts and hardly elsewhere.

    A place is a word with the word before it.  Each counts once, so a text
    that was copied many times is no more evidence than a single one.
    """
    runs = labelled.select("toxic", F.explode(F.array(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("w"))
    places = (runs.select("toxic", F.explode(F.transform("w", lambda x, i: F.struct(
        x.alias("word"), F.xxhash64(F.get("w", i - 1)).alias("before")))).alias("p"))
        .select("toxic", "p.word", "p.before").where("word <> ''").distinct())
    words = places.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    fits = (F.col("bad") >= min_places) & (F.col("bad") >= precision * F.col("n"))
    stems = (words.select("word", "bad", "n", F.explode(F.array(F.lit(4), F.lit(5), F.lit(6))).alias("size")).where("length(word) > size")
             .groupBy(F.expr("left(word, size)").alias("stem"))
             .agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.max("n").alias("most"), F.count("*").alias("forms"))
             .where(fits & (F.col("forms") >= 5) & (2 * F.col("most") < F.col("n"))))
    found = {r[0] for r in stems.select("stem").collect()}
    found = {s for s in found if not any(s[:k] in found for k in range(4, len(s)))}
    plain = {r[0] for r in words.where(fits).select("word").collect()}
    return Lexicon([s + "*" for s in sorted(found)] + sorted(plain))  # misspelt words are told more surely from words than from stems


def train_toxicity_model(labelled: DataFrame, sample_rows: int = 6_000) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of ``labelled``.

    About ``sample_rows`` rows, drawn by a hash of the text, are used when
    there are more.  Rows with a null label teach nothing.
    """
    labelled = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = labelled.count()
    if rows > sample_rows:
        labelled = labelled.where(F.xxhash64("text", F.lit(3)) / 2.0 ** 64 + 0.5 < sample_rows / rows)
    lexicon = learn_lexicon(labelled)
    shared = labelled.sparkSession.sparkContext.broadcast(lexicon.entries)

    def observe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, clean, seen = Lexicon(shared.value), set(), {}
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                for hit in _hits(text, own, clean) or {(-1, 0): 0}:
                    key = (*hit, int(toxic))
                    seen[key] = seen.get(key, 0) + 1
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["entry", "edits", "toxic", "n"])

    votes = (labelled.mapInPandas(observe, "entry int, edits int, toxic int, n long").groupBy("entry", "edits")
             .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("n")).collect())
    trust = {(v.entry, 0): v.bad / (v.n + 2) for v in votes if v.entry >= 0 and not v.edits}
    misspelt = {v.entry: (v.bad, v.n) for v in votes if v.edits}
    for k, entry in enumerate(lexicon.entries):
        bad, n = misspelt.get(k, (0, 0))
        trust[k, 1] = (bad + 2 * MISSPELT * trust.get(lexicon.find(entry.rstrip("*")), 0)) / (n + 2)
    prior = next(((v.bad + 0.5) / (v.n + 10) for v in votes if v.entry < 0), 0.05)
    return ToxicityModel(lexicon, {k: p for k, p in trust.items() if p >= MIN_TRUST}, min(prior, 0.45))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every whole text, from 0 to 1; null and empty texts get the share of toxic texts without hits."""
    shared = docs.sparkSession.sparkContext.broadcast((model.lexicon.entries, model.trust, model.prior))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries, trust, prior = shared.value
        own = ToxicityModel(Lexicon(entries), trust, prior)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": np.array([own.score(t) for t in frame["text"]], float)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels`` of four fifths of them."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    known = labels.where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = train_toxicity_model(docs.select("doc_id", "text").join(known, "doc_id"))
    return with_toxicity(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
