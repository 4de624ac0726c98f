"""Cases that corpus operators once got wrong, and stages of the pipeline on odd rows.  All rows are made up for the tests."""

import random
import re
import time

import pytest
from stratalake.llm import decontamination, language, line_templates, personal_data
from test_corpus_operators import table


def made_up(n, seed):
    """Words without digits, as digits count as equal in line templates."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))


def test_windows_equal_brute_force_in_several_scripts(spark):
    r = random.Random(5)
    letters = ["ΟΔΟΣ", "ΟΣ'", "ΣΑΣ", "İz", "ß", "K", "日本", "Straße", "а́Б", "x1", "A-b", "word", "the"]
    items = [" ".join(r.choice(letters) for _ in range(r.choice([1, 2, 14, 20]))) for _ in range(25)] + ["ΟΔΟΣ' ΟΔΟΣ"]
    texts = [items[-1], *items[:9]] + [" ".join([made_up(5, k), r.choice(items), " ".join(r.choice(letters) for _ in range(30))]) for k in range(40)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))

    got = {g.doc_id: (g.n_words, g.n_hit, g.n_items) for g in decontamination.judged_documents(
        table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for k, item in enumerate(items):
            v = words(item)
            for window in [v[a:a + 13] for a in range(max(1, len(v) - 12))] if v else []:
                for a in range(len(w) - len(window) + 1):
                    if w[a:a + len(window)] == window:
                        hit.update(range(a, a + len(window)))
                        found.add(k)
        assert got[i] == (len(w), len(hit), len(found)), text


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "the " * 9, "en") for i in range(9)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    assert [model.predict(t)[0] for t in ("5²", "½ + ¼", "①", "x²", "the")] == ["und", "und", "und", "en", "en"]


def test_templates_are_found_among_unrelated_lines(spark):
    variants = [f"error in module core while reading block {b} of disk {d} by user root" for b, d in (("alpha", "one"), ("beta", "two"), ("gamma", "one"))]
    other = [f"error in module core {made_up(10, k)}" for k in range(40)] + [
        "error in module core alpha beta gamma alpha one two one two x y", "error in module core while a b alpha c d one e f g"]
    short = ["All rights reserved.", "これは毎回ここにある長い行です。", "ok", "}"]
    texts = variants + other + ["\n".join([f"{k} own line {made_up(6, -k)}", *short]) for k in range(2)]
    got = {g.doc_id: g for g in line_templates.without_recurring_lines(table(spark, texts)).collect()}
    assert [got[i].text for i in range(3)] == [variants[0], "", ""]
    assert all(got[3 + i].text == t for i, t in enumerate(other))
    assert got[len(texts) - 2].text == texts[-2] and got[len(texts) - 1].text.split("\n")[1:] == ["ok", "}"]
    assert got[len(texts) - 1].n_chars_dropped == sum(len(s) + 1 for s in short[:2])


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    passage = made_up(30, 1)
    docs = spark.createDataFrame([(0, passage), (7, f"{passage}\n{made_up(9, 2)}"), (7, f"{made_up(9, 3)}\n{made_up(9, 4)}"), (None, passage)],
                                 "doc_id long, text string")
    got = [(g.doc_id, g.text) for g in line_templates.without_recurring_lines(docs).collect()]
    assert (7, made_up(9, 2)) in got and (7, f"{made_up(9, 3)}\n{made_up(9, 4)}") in got and sum(passage in t for _, t in got) == 1


def test_spans_equal_plain_expressions_and_many_matches_are_quick(spark):
    # invented numbers and addresses
    r = random.Random(1)
    parts = ["a.b@c.de", "1.2.3.4", "10.300.1.1", "x", "é𝒳", "@", "+49 30 123456", " 7", ".", "\n", "4111 1111 1111 1111", "9"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(700))) for _ in range(60)]
    got = {g.doc_id: g for g in personal_data.personal_data(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s.start, s.end) for s in got[i].email] == mails and [(s.start, s.end) for s in got[i].ip] == ips
    begin = time.time()
    (row,) = personal_data.personal_data(table(spark, ["1.2.3.4 and 77, " * 40000])).collect()
    assert len(row.ip) == 40000 and row.ip[-1].start == 39999 * 16 and time.time() - begin < 60


def test_disguised_addresses_and_national_numbers_are_candidates(spark):
    # invented addresses and numbers, each announced by a word before it
    texts = ["mail jane (at) example.com now", "mail jane@example [dot] com now", "call 030 1234567 now", "appel 01 23 45 67 89 now", "llama 912 345 678 now"]
    texts += [f"mail u{k}@example.com, call +1 555 123 {1000 + k} or 555-123-{1000 + k}" for k in range(40)]
    got = {g.doc_id: [(a.kind, texts[g.doc_id][a.start:a.end]) for a in g.added] for g in personal_data.personal_data(table(spark, texts)).collect()}
    assert [got[k] for k in range(5)] == [[("email", "jane (at) example.com")], [("email", "jane@example [dot] com")], [("phone", "030 1234567")],
                                          [("phone", "01 23 45 67 89")], [("phone", "912 345 678")]]


ODD = "doc_id long, text string, lang string, source string, n_chars long"
