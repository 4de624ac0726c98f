"""The Pitman-Yor language model against plain Python, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stratalake.llm import language_model
from stratalake.llm.common import text_slices, word_hashes


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["<end>"]


def odd_texts():
    r = random.Random(4)
    texts = [" ".join(r.choice(["The", "the", "cat", "ran", "É", "x" * 90, "a b"]) + r.choice(["", "", str(r.randrange(50))]) for _ in range(r.randrange(40)))
             for _ in range(120)]
    return [*texts, None, "", " \t\n", "never seen", texts[0], texts[0], "word " * 3000]


def test_counts_and_base_scores_for_parts_of_any_size(spark, monkeypatch):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "doc_id long, words int, text string")
    train = Counter(w for i, t in enumerate(texts) if i % 4 for w in tokens(t))
    total, kinds = sum(train.values()), len(train)
    scores = []
    for part, keys in ((1 << 21, 1 << 20), (50, 300)):
        monkeypatch.setattr(language_model, "PART_TOKENS", part)
        monkeypatch.setattr(language_model, "RANGE_KEYS", keys)
        got = {r.doc_id: r for r in language_model.scored(rows.where("doc_id % 4 > 0"), rows).collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(texts):
            words = tokens(t)
            base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in train for w in words), total)
            assert abs(got[i].base_score - base) < 1e-6 * (1 + abs(base))
        scores.append([got[i].score for i in range(len(texts))])
    assert scores[0] == pytest.approx(scores[1])  # parts that share a pair seat it alike


def test_words_hash_alike_beside_long_words():
    """Texts are hashed in slices; a word must count as the same one whether or not its slice holds a long word or gap."""
    def first_words(text):
        (_, data, off), = text_slices(pa.array([text]))
        return word_hashes(data, off)[0][:2].tolist()

    alone = first_words("The cat")
    assert first_words("the cat " + "x" * 90) == first_words("the cat" + " " * 90) == alone
    assert len({*alone, *first_words("x" * 64 + " " + "x" * 65), *first_words("x" * 128 + " " + "x" * 129)}) == 6


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.scored(rows.limit(0), rows).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[None].n_tokens) == (3, 0, 0, 1)
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got.values())
    assert language_model.scored(rows, rows.limit(0)).count() == 0


@pytest.mark.parametrize("customers, mass", [(2, 0.5), (7, 0.8), (7, 6.0), (90, 3.0)])
def test_tables_follow_the_law_of_single_customers(customers, mass):
    """Remove one customer at a time and seat it again; the mean number of tables must be that of the joint draw."""
    discount, r = 0.6, random.Random(1)
    sizes, seen = [1] * customers, []
    for step in range(60000):
        at = r.choices(range(len(sizes)), sizes)[0]
        sizes[at] -= 1
        if not sizes[at]:
            del sizes[at]
        at = r.choices(range(len(sizes) + 1), [s - discount for s in sizes] + [mass])[0]
        sizes[at:at + 1] = [sizes[at] + 1 if at < len(sizes) else 1]
        if step > 5000:
            seen.append(len(sizes))
    keys = np.random.default_rng(2).integers(0, 1 << 63, 20000).astype(np.uint64)
    drawn = language_model.table_counts(np.full(20000, customers), np.full(20000, mass), keys, 1, discount)
    assert drawn.min() >= 1 and drawn.max() <= customers
    assert abs(drawn.mean() - np.mean(seen)) < 0.06 * np.mean(seen)
