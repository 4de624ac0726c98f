"""Periodic runs, the Merkle manifest and license notices against brute force, on rows made up for the tests."""

import random
import re
from hashlib import sha256

from stratalake.llm import license_scan, merkle_manifest, periodic_runs


def brute_runs(w, least=6, times=4):
    n, out = len(w), []
    for q in range(1, n // times + 1):
        a = 0
        while a + q < n:
            b = a
            while b + q < n and w[b] == w[b + q]:
                b += 1
            length = b - a + q
            if length >= max(least, times * q) and all(any(w[i] != w[i + p] for i in range(a, a + length - p)) for p in range(1, q)):
                out.append((a, length, q))
            a = b + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    r = random.Random(4)
    for case in range(400):
        letters = r.choice(["a", "ab", "abc", "abcdefgh"])
        parts = [[r.choice(letters) for _ in range(r.randrange(1, 12))] * r.choice([1, 1, 2, 4, 5, 7]) for _ in range(r.randrange(0, 5))]
        w = [x for p in parts for x in p]
        assert [tuple(x) for x in periodic_runs.runs_of(w).tolist()] == brute_runs(w), w


def test_run_report(spark):
    texts = [None, "", " \n\t", "a b c", "x " + "go  on\n" * 6 + "end", "z " * 50000, "é é " * 6]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)] + [(None, "k k k k k k", 1, 2)] * 2,
                                 "doc_id long, text string, runs int, start int")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert [tuple(got[i])[1:6] for i in range(4)] == [(0, None, None, None, None)] * 4
    assert tuple(got[4])[1:6] == (1, 1, 12, 2, 6000)
    assert got[4].runs_sha256 == sha256(b"1,12,2\n").hexdigest() and got[4].collapsed_sha256 == sha256(b"x go on end").hexdigest()
    assert tuple(got[5])[1:6] == (1, 0, 50000, 1, 50_000_000) and tuple(got[6])[1:5] == (1, 0, 6, 1)
    assert got[0].collapsed_sha256 == got[0].runs_sha256 == sha256(b"").hexdigest()
    assert got[None].n_runs == 1 and periodic_runs.run_report(docs).count() == 9
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves):
    """Root and, for each leaf, the siblings on its way there."""
    nodes, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, k in enumerate(at):
            proofs[i] += [nodes[j] for j in range(k // 3 * 3, min(k // 3 * 3 + 3, len(nodes))) if j != k]
        nodes, at = [h(*nodes[j:j + 3]) for j in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], proofs


def test_manifest_equals_brute_force(spark):
    r = random.Random(8)
    rows = [(i, f"text\n{i} é", "en", r.choice(["hot"] * 6 + ["b", "É", None]), i) for i in range(230)]
    rows += [(900, None, None, "solo", None), (901, "", "en", "ten", 0), (901, "", "en", "ten", 0), (None, "no id", "en", "ten", 5)]
    docs = spark.createDataFrame([(*row, row[1].replace("\n", "") if row[1] and i % 2 else row[1], "x") for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, received string, root string")

    def leaf(i, text, lang, source, n):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)])

    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append((-1 if row[0] is None else row[0], leaf(*row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: brute_tree([x for _, x in sorted(sources[s])]) for s in order}
    root, above = brute_tree([trees[s][0] for s in order])
    want = []
    for s in order:
        for (i, x), proof in zip(sorted(sources[s]), trees[s][1]):
            want.append((i, x, trees[s][0], root, h(*proof, *above[order.index(s)]), i < 0 or i >= 230 or i % 2 == 0))
    got = merkle_manifest.checked_manifest(docs, keep_proofs=True, depth=2).collect()  # a few rows fill several tiers
    assert sorted((-1 if g.doc_id is None else g.doc_id, g.leaf, g.subroot, g.root, g.proof_sha256, g.verified) for g in got) == sorted(want)
    assert all(h(*g.proof) == g.proof_sha256 and (g.folded_root == root) == g.verified for g in got)
    plain = merkle_manifest.checked_manifest(docs.drop("received").where("source = 'solo'")).first()
    assert plain.leaf == plain.subroot == plain.root == plain.folded_root and plain.proof_sha256 == h()
    assert merkle_manifest.checked_manifest(docs.limit(0)).count() == 0


def test_missing_nodes_are_the_least_union():
    assert list(merkle_manifest.missing_nodes([0, 1, 2], 0, 9)) == [(1, 1), (1, 2)]
    assert list(merkle_manifest.missing_nodes([1, 3], 0, 5)) == [(0, 0), (0, 2), (0, 4)]
    assert list(merkle_manifest.missing_nodes([0], 0, 1)) == []


def test_license_places_equal_brute_force(spark):
    r = random.Random(3)
    pieces = ["Under the MIT license!", "apache license, VERSION 2.0", "CC-BY-NC", "cc by", "under the", "mit license", "é", "nc", "word", "K"]
    texts = [None, "", "...", "cc by nc", "cc by nc cc by nc"] + [" ".join(r.choice(pieces) for _ in range(r.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)] + [(None, "CC BY NC 4.0", "x", 3)] * 2,
                                 "doc_id long, text string, label string, n_words int")
    got = {g.doc_id: g for g in license_scan.license_spans(docs).collect()}
    for i, t in enumerate(texts):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        want = sorted((k, label) for label, phrase in license_scan.PHRASES for k in range(len(w)) if w[k:k + len(phrase.split())] == phrase.split())
        assert (got[i].n_words, [(s.start, s.label) for s in got[i].spans if s.exact]) == (len(w), want), t
    assert [s.label for s in got[None].spans] == ["cc-by-nc"] and license_scan.license_spans(docs).count() == len(texts) + 2
    assert license_scan.license_spans(docs.limit(0)).count() == 0


def test_edited_notices_are_found(spark):
    notice = dict(license_scan.NOTICES)["bsd"].split()
    edited = notice[:5] + ["any"] + notice[5:12] + notice[13:]  # a word more and a word less
    filler = " ".join(f"w{k}" for k in range(50))
    texts = [f"{filler} {' '.join(edited)} {filler}", filler, " ".join(notice[:8]),
             "This work is licensed under the GNU General Public License, version 3."]
    got = {g.doc_id: g.spans for g in license_scan.license_spans(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(s.start, s.length, s.label) for s in got[0]] == [(50, len(edited), "bsd")] and got[0][0].score > 0.85
    assert got[1] == [] and got[2] == [] and [s.label for s in got[3]] == ["gpl-3"]
