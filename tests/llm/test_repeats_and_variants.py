"""Near duplicates, periodic repeats and spelling variants against brute force. All texts here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mintmark.llm.near_duplicates import near_duplicates, signatures
from mintmark.llm.periodic_runs import PRIME, collapse_repeats, restore, transform
from mintmark.llm.shingles import shingle_sets
from mintmark.llm.spelling import count_words, group_variants

ODD = [(90, None), (91, ""), (92, "  \n "), (None, "no id here at all"), (93, "same row"), (93, "same row")]


def documents(spark, rows):
    """A document table with extra columns whose names the operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"_id": F.lit("x"), "n": F.lit(1), "node": F.lit("y"), "root": F.lit(2), "word": F.lit("z"), "runs": F.lit(0)})


def edited(rng, text, changes):
    text = list(text)
    for _ in range(changes):
        text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
    return text


def linked(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a_, b_ = sorted((find(a), find(b)))
                root[b_] = a_
    return {i: find(i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: f"{rng.choice('abcdefgh')}{rng.randrange(60)}"
    base, passage = [word() for _ in range(150)], [word() for _ in range(120)]
    texts = [edited(rng, base, rng.randrange(7)) for _ in range(80)] + [base] * 5
    texts += [passage + [word() for _ in range(rng.randrange(60))] for _ in range(40)]
    texts += [[word() for _ in range(rng.randrange(1, 14))] for _ in range(40)] + [base[:n] for n in (9, 10, 11, 12)]
    rows = [(i, rng.choice([" ", "\n\t"]).join(t).upper() if i % 3 else " ".join(t)) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, rows + ODD), k=5, percent=85).collect()}
    sets = {}
    for i, text in rows + [x for x in ODD if x[0]]:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    want = linked(sets, 85)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items() if i is not None} == {i: (len(sets[i]), want[i]) for i in sets}
    assert got[None]["component_id"] is None and got[None]["n_shingles"] == 1
    assert len(set(want.values())) < len(want) - 50
    assert near_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_signatures_estimate_similarity():
    import pyarrow as pa

    words = [f"w{i}" for i in range(400)]
    sets = list(shingle_sets(pa.array([" ".join(words[a:a + 200]) for a in range(0, 200, 20)] + ["one two", ""]), 1))
    rows = signatures(sets)
    for i in range(10):
        similar = len(np.intersect1d(sets[0], sets[i])) / len(np.union1d(sets[0], sets[i]))
        assert np.mean(rows[0] == rows[i]) == pytest.approx(similar, abs=0.1)
    assert (rows[10] < 2**64 - 1).all() and (rows[11] == 2**64 - 1).all()


def brute_runs(w):
    """Every repeat of a list of words by trying all periods."""
    found = {}
    for q in range(1, len(w) // 3 + 1):
        start = 0
        for i in range(len(w) - q + 1):
            if i == len(w) - q or w[i] != w[i + q]:
                if i - start + q >= max(24, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def brute_collapse(w, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in dropped)


def test_repeats_equal_brute_force(spark):
    rng = random.Random(6)
    texts = []
    for i in range(120):
        w = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice("ab" if i % 2 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 70]))]
            times = rng.choice([1, 2, 3, 3.5, 4, 9])
            w += (unit * 10)[:int(len(unit) * times)]
        texts.append(w)
    texts += [["x"] * 5000, (["a"] * 40 + ["b"]) * 12, ["a", "b"] * 11 + ["a", "a"], list("abc") * 7]
    rows = list(enumerate(map(" \n".join, texts), 100)) + ODD
    got = Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["text"]) for r in collapse_repeats(documents(spark, rows)).collect())
    want = Counter()
    for i, text in rows:
        w = (text or "").split()
        runs = brute_runs(w) if len(w) < 5000 else [(0, 5000, 1)]
        want[i, tuple(runs), brute_collapse(w, runs)] += 1
    assert got == want and sum(len(runs) for _, runs, _ in want) > 100
    assert collapse_repeats(documents(spark, rows).limit(0)).count() == 0


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, PRIME, (2, 3, 16))
    got = restore(transform(np.pad(a, ((0, 0), (0, 16)))) * transform(np.pad(b, ((0, 0), (0, 16)))) % PRIME)
    for x, y, z in zip(a.tolist(), b.tolist(), got.tolist()):
        assert z == [sum(x[i] * y[k - i] for i in range(16) if 0 <= k - i < 16) % PRIME for k in range(32)]


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "ÿ" * 40, "ÿ" * 39 + "z"]
    times = {w: rng.choice([1, 3, 4, 7, 9, 20, 50]) for w in base}
    tokens = [w.upper().replace("É", "é").replace("Ÿ", "ÿ") if rng.random() < 0.3 else w for w, n in times.items() for _ in range(n)] + ["tiny"] * 9
    rng.shuffle(tokens)
    rows = [(i, rng.choice([" ", ", ", "1"]).join(tokens[i::20])) for i in range(20)] + ODD
    vocabulary = {w: n for w, n in times.items() if n >= 3}
    words = count_words(documents(spark, rows))
    assert {r["word"]: r["n"] for r in words.collect()} == vocabulary
    want = {}
    for w, n in vocabulary.items():
        close = [v for v in vocabulary if near(v, w)]
        best = min(close, key=lambda v: (-vocabulary[v], v), default=None)
        form = best if best and vocabulary[best] >= 2 * n else None
        want[w] = (form, n, len(close), vocabulary.get(form))
    got = {r["word"]: r for r in group_variants(words).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    for w in want:
        root = w
        while want[root][0]:
            root = want[root][0]
        assert got[w]["root"] == root
    assert group_variants(words.limit(0)).count() == 0
