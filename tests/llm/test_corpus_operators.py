"""Corpus operators against brute force, on made-up rows: nulls, empty and long texts, ties, copies and extra columns."""

import os
import random
import re

import numpy as np
import pytest
from stratalake.llm import (decontamination, language, language_model, line_templates, near_duplicates, packing, personal_data,
                            toxicity, url_rules, vector_search)

DOCS = "doc_id long, text string, lang string, n_words int, component_id string"


def table(spark, texts, lang="en"):
    """Documents numbered from 0, with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, lang, 7, "x") for i, t in enumerate(texts)], DOCS)


def made_up(n, seed, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def edited(text, edits, seed):
    r = random.Random(seed)
    w = text.split()
    for _ in range(edits):
        w[r.randrange(len(w))] = f"new{seed}x{r.randrange(10 ** 6)}"
    return " ".join(w)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_DOCS", 16)  # so that the large group is dealt into parts
    base = made_up(300, 1, 10 ** 6)
    texts = [None, "", " \n", "One two", "one TWO", "a b c d e", base, base] + [edited(base, 1 + k % 9, k) for k in range(120)]
    texts += [made_up(200, k) for k in range(50, 60)] + ["long " * 30000]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        new = [min([label[j] for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 85 * len(a | b)], default=label[i])
               for i, a in enumerate(sets)]
        if new == label:
            break
        label = new
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_pages_of_one_template_are_not_held_against_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_DOCS", 16)
    confirmed = []
    staged = near_duplicates.staged
    monkeypatch.setattr(near_duplicates, "staged", lambda df, label: (confirmed.append(staged(df, label)) or confirmed[-1])
                        if label == "pairs" else staged(df, label))
    template = made_up(200, 1, 10 ** 6)
    texts = [f"{template} {made_up(45, 100 + k, 10 ** 6)}" for k in range(200)]  # at 0.69 of each other
    texts += [edited(texts[k], 1, k) for k in range(0, 200, 10)]  # each a link between two pages, in any parts
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: i if i < 200 else 10 * (i - 200) for i in range(220)}
    assert sum(pairs.count() for pairs in confirmed) <= 20


def test_windows_of_benchmark_items(spark):
    item = made_up(20, 3)
    texts = [None, "", item.upper() + " tail", "x " * 400 + item, "start " + " ".join(item.split()[:12]), "lone solo lone", "É é " + item]
    marks = spark.createDataFrame([(1, item), (1, item), (2, "Solo!"), (3, None), (4, "...")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.judged_documents(table(spark, texts), marks).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) for i in range(len(texts))] == [
        (0, 0, 0, False), (0, 0, 0, False), (21, 20, 1, True), (420, 20, 1, False), (13, 0, 0, False), (3, 1, 1, True), (22, 20, 1, True)]
    assert {r.n_hit for r in decontamination.judged_documents(table(spark, texts), marks.limit(0)).collect()} == {0}


def test_recurring_lines_keep_their_first_occurrence(spark):
    passage = made_up(60, 5)
    texts = [f"first own line here\n{passage}", f"{passage}\nsecond own line here", None, "", passage,
             "error 17 at host alpha of rack nine", "error 99 at host beta of rack nine", "a b\nc d", "a b"]
    got = {r.doc_id: r for r in line_templates.without_recurring_lines(table(spark, texts)).collect()}
    assert [got[i].text for i in range(len(texts))] == [texts[0], "second own line here", None, "", "", texts[5], "", "a b\nc d", "a b"]
    assert got[0].component_id == "x" and line_templates.without_recurring_lines(table(spark, texts).limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    r = random.Random(2)
    sides = {"aa": "the and ing tion er", "bb": "der und ung ich sch"}  # made-up languages
    rows = [(i, " ".join(r.choice(sides[k].split()) for _ in range(40)), k) for i in range(200) for k in sides]
    docs = spark.createDataFrame([(j, t, k) for j, (_, t, k) in enumerate(rows)] + [(900, "the", None), (901, None, "aa")], "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 3 <> 1"))
    got = {x.doc_id: x for x in language.with_language(docs.union(spark.createDataFrame([(902, "12 !", "aa"), (903, "", "aa")], docs.schema)), model).collect()}
    assert all(got[j].lang_pred == k and 0.5 < got[j].score <= 1 for j, (_, _, k) in enumerate(rows))
    assert [got[k].lang_pred for k in (901, 902, 903)] == ["und"] * 3
    assert language.train_language_model(docs.limit(0)).predict("the") == ("und", 0.0)


def test_toxicity_catches_misspelt_words_and_spares_quotes(spark):
    r = random.Random(4)
    plain = lambda: made_up(30, r.random()).replace("w", "calm ")
    rows = [(f"{plain()} you {r.choice('ab')} wretch {plain()}" if k % 4 == 0 else plain(), int(k % 4 == 0)) for k in range(200)]
    rows += [(f"she said “you {made_up(1, k)} wretch” then", 0) for k in range(3)] + [(None, 0), ("x", None)]
    rows += [(f"{made_up(2, k)} q wretchh {plain()}", 1) for k in range(12)]
    rows = [(t.replace("you a", f"you {chr(97 + k % 26)}").replace("you b", f"you {chr(97 + k % 26)}z") if t else t, y) for k, (t, y) in enumerate(rows)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score("what a wretch he is") > 0.5 and model.score("what a wretxh he is") > 0.5
    assert model.score("he wrote “wretch” on it") < 0.5 and model.score(None) == model.score("") < 0.5


def test_toxicity_catches_misspellings_that_training_never_saw(spark):
    # made-up insults: one word, and one stem with many endings
    insults = ["wretch"] + [f"grumb{end}" for end in ("le", "ler", "ling", "led", "lers", "ly", "les")]
    rows = [(f"{made_up(20, k)} {chr(97 + k % 26)}{chr(97 + k // 26)} {insults[k % 8]} {made_up(9, -k)}" if k % 3 else made_up(30, k), int(k % 3 > 0))
            for k in range(300)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(e.endswith("*") for e in model.lexicon.entries)
    assert all(model.score(f"what a {w} that is") > 0.5 for w in ("wretxh", "wrtch", "grxmbling", "grumbbler", "gruxblish"))
    assert model.score("what a friend that is") < 0.5


def test_lexicon_accepts_exactly_words_within_one_edit():
    lexicon = toxicity.Lexicon(["stem*", "grumble", "abc"])
    words = {w for k in range(8) for c in "xg" for w in ("grumble"[:k] + c + "grumble"[k:], "grumble"[:k] + c + "grumble"[k + 1:], "grumble"[:k] + "grumble"[k + 1:])}
    assert all(lexicon.find(w) for w in words) and lexicon.find("grumble") == (1, 0)
    assert lexicon.find("stemming") == (0, 0) and lexicon.find("abd") is None and lexicon.find("grxmbxe") is None and lexicon.find("") is None


def test_packing_keeps_all_ids(spark):
    tokenizers = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "two  spaces\n\n", "<|endoftext|> inside"] + [made_up(50 * k, k) for k in range(1, 30)]
    docs = table(spark, texts)
    rows = packing.packed_documents(docs, tokenizers).collect()
    whole = {}
    for r in sorted(packing.token_pieces(docs, tokenizers).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length <= 1024
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    assert all(whole[i] == [*full.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and len(ends) <= -(-sum(map(len, whole.values())) // 1024) + 1


def test_language_model_beats_word_frequencies(spark):
    r = random.Random(8)
    texts = [" ".join(f"{k}{r.randrange(200)} {k}the" for _ in range(60)) for _ in range(100) for k in "ab"] + [None, "never seen", ""]
    docs = table(spark, texts)
    got = {x.doc_id: x for x in language_model.scored(docs.where("doc_id % 5 <> 1"), docs).collect()}
    held = [got[i] for i in range(1, 200, 5)]
    assert sum(x.score for x in held) > sum(x.base_score for x in held) and all(x.score < 0 for x in got.values())
    assert (got[200].n_tokens, got[201].n_tokens, got[201].n_known, got[202].n_tokens) == (1, 3, 1, 1)


def test_language_model_learns_the_successors_of_every_word(spark):
    # 300 equally common words, each always followed by its own partner
    r = random.Random(3)
    texts = [" ".join(f"w{k} next{k}" for k in r.choices(range(300), k=60)) for _ in range(200)]
    asked = [f"w{k} next{(k + other) % 300}" for other in (0, 7) for k in range(300)]
    got = {x.doc_id: x.score for x in language_model.scored(table(spark, texts), table(spark, asked)).collect()}
    assert all(got[k] > got[300 + k] + 1 for k in range(300))


def test_url_rules(spark):
    urls = [None, "no scheme", "https://A.Example.com/en/x?q", "http://www.example.com/en/", "http://example.com", "http://x.net/fr/a#b", "http://notcom/", "ftp://com/"]
    got = {r.page_id: r for r in url_rules.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_rules.RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("", "", None), ("", "", None), ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("example.com", "", None), ("x.net", "/fr/a", "net/fr/"), ("notcom", "/", None), ("com", "/", "com/")]


def test_personal_data_spans(spark):
    # invented addresses and numbers
    texts = [None, "", "é𝒳 me@ex.org 1.2.3.4 999.1.1.1", "4111 1111 1111 1111", "5" * 50000, "+1 (555) 123-4567", "a@b.c%d@e.f", "joe (at) mail (dot) com"]
    got = {r.doc_id: r for r in personal_data.personal_data(table(spark, texts)).collect()}
    spans = {i: [(k, s.start, s.end) for k in personal_data.KINDS for s in got[i][k]] for i in got}
    assert spans == {0: [], 1: [], 2: [("email", 3, 12), ("ip", 13, 20)], 3: [("card", 0, 19)], 4: [], 5: [("phone", 0, 17)],
                     6: [("email", 0, 5), ("email", 5, 11)], 7: []}


@pytest.mark.parametrize("k", [1, 20])
def test_vector_search_is_exact(spark, k):
    r = np.random.default_rng(1)
    vecs = [v.tolist() for v in r.integers(-5, 5, (300, 6)).astype(float)] + [[1.0] * 6] * 40 + [None, [None] * 6, [float("nan")] * 6, []]
    rows = spark.createDataFrame(list(enumerate(vecs)), "vec_id long, vec array<double>")
    got = sorted(tuple(x) for x in vector_search.nearest_by_product(rows, rows.where("vec_id % 20 = 0"), k).collect())
    sound = {i: v + [0.0] * (6 - len(v)) for i, v in enumerate(vecs) if v is not None and all(x is not None and x == x for x in v)}
    want = [(q, n + 1, i, -s) for q in sound if q % 20 == 0
            for n, (s, i) in enumerate(sorted((-int(np.dot(sound[q], v)), i) for i, v in sound.items() if i != q)[:k])]
    assert got == sorted(want)
    assert vector_search.nearest_by_product(rows.limit(0), rows.limit(0), k).count() == 0


def test_repeated_and_missing_ids_keep_one_result_for_each_row(spark):
    item = made_up(20, 3)
    texts = [(1, item), (1, item), (1, made_up(30, 9)), (None, item), (None, None), (2, "a few words more")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    judged = decontamination.judged_documents(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in judged) == [(0, 0, 0), (0, 20, 20), (1, 20, 20), (1, 20, 20), (1, 30, 0), (2, 4, 0)]
    ends = {}
    packed = packing.packed_documents(docs, os.environ["TOKENIZER_DIR"]).collect()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    scores = language_model.scored(docs, docs).collect()
    assert len({r.score for r in scores if r.n_tokens == 21}) == 1 and [r.n_tokens for r in scores].count(21) == 3
    classes = near_duplicates.near_duplicates(docs).collect()
    assert len(packed) == len(scores) == len(classes) == len(line_templates.without_recurring_lines(docs).collect()) == len(texts)
    vectors = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (None, [9.0]), (3, [2.0])], "vec_id long, vec array<double>")
    assert [tuple(r) for r in vector_search.nearest_by_product(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 3, 2)]
