"""Near duplicates by signatures against brute force, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wharf.llm import minhash

DOCS = "doc_id long, text string, run string, node int"


def sets_of(texts, words=3):
    found = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    return found


def roots_of(sets, percent=85):
    """Each set's component, by comparing all pairs."""
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(sets))]


@pytest.fixture(scope="module")
def texts():
    """A family of copies edited in a few places, chains of such edits, exact copies, short, empty and long texts."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgé") for _ in range(r.randint(2, 7)))
    edit = lambda text, n: " ".join(word() if i in set(r.sample(range(len(text.split())), n)) else w for i, w in enumerate(text.split()))
    base = " ".join(word() for _ in range(150))
    found = [edit(base, r.randint(1, 9)) for _ in range(80)] + [base]
    for _ in range(15):
        found.append(" ".join(word() for _ in range(r.randint(1, 200))))
        for _ in range(4):
            found.append(edit(found[-1], min(len(found[-1].split()), r.randint(0, 4))))
    found += [None, "", " \n", "one", "ONE", "One two", "one two", "a b c d e f g h", "a b c d e f g h i", " ".join(word() for _ in range(8000))]
    found.append(found[-1] + " end")
    r.shuffle(found)
    return found


@pytest.mark.parametrize("block", [1024, 8])
def test_components_equal_those_of_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    sets = sets_of(texts)
    roots = roots_of(sets)
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (len(s), root, root == i) for i, (s, root) in enumerate(zip(sets, roots))]


def test_shared_and_missing_identifiers(spark):
    long = " ".join(f"word{chr(97 + i % 26)}{i // 26}" for i in range(60))
    rows = [(5, long), (5, "another text"), (7, long + " end"), (None, long), (None, "alone"), (7, long + " end"), (8, None), (None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 58, 5, True), (5, 1, 5, True), (7, 59, 5, False), (7, 59, 5, False), (None, 58, 5, False), (None, 1, None, True),
                          (8, 0, 8, True), (None, 0, None, True)], key=str)
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_posterior_bounds_let_similar_pairs_stay():
    r = np.random.default_rng(4)
    kept = {}
    for share in (0.5, 0.82, 0.86):
        pairs = []
        for _ in range(300):
            common = r.integers(0, 2 ** 63, int(400 * share), np.uint64)
            own = lambda: r.integers(0, 2 ** 63, (400 - len(common)) // 2, np.uint64)
            pairs.append([np.concatenate([common, own()]) for _ in range(2)])
        a, b = (minhash.Signed.of([minhash.signature(p[side]).tobytes() for p in pairs], [minhash.parity(p[side]).tobytes() for p in pairs],
                                  np.array([len(p[side]) for p in pairs])) for side in range(2))
        kept[share] = len(minhash.outlasting(a, b, np.arange(300), np.arange(300)))
    assert kept == {0.5: 0, 0.82: 0, 0.86: 300}
