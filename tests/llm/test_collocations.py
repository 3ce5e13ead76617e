"""Collocations against a plain-Python version, on small rows made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from agora.llm import collocations

DOCS = "doc_id long, text string, lang string, rank int, f int"


def plain_collocations(rows, k):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inner = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * found[part]}
        rows = []
        for p, a in found.items():
            if p not in inner:
                score, cut = min((10**6 * a * a // (f[p[:c]] * f[p[c:]]), c) for c in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        total = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, r + 1, p.decode(), -a, l, right, total, -s) for r, (s, a, p, l, right) in enumerate(sorted(rows)[:k])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = ["The", "the", "of", "É", "é", "new", "york", "city", "x-y", *(f"w{i}" for i in range(30))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", ". "]) for _ in range(n))
    rows = [(text(rng.choice([1, 20, 200])), rng.choice(["en", "de", None, "und", ""])) for _ in range(150)]
    rows += [("new york city " * 30, "en")] * 20 + [(text(50_000), "fr"), ("", "en"), (None, "en"), (None, None), (" , ", "de")]
    return rows


@pytest.mark.parametrize(("k", "numbered"), [(2000, 1 << 18), (7, 1 << 18), (2000, 12), (2000, 0)])
def test_equals_plain_counts(spark, monkeypatch, k, numbered):
    monkeypatch.setattr(collocations, "NUMBERED", numbered)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, lang, 0, 0) for i, (t, lang) in enumerate(rows)], DOCS).repartition(3)
    found = collocations.collocations(docs, k)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, k)


def test_tables_without_phrases(spark):
    for rows in ([], [(1, None, None, 0, 0)], [(1, "a b c", "en", 0, 0)]):
        assert collocations.collocations(spark.createDataFrame(rows, DOCS)).collect() == []


def test_pairs_in_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.integers(1, 400, 300_000), rng.integers(1, 1 << 18, 1000), -rng.integers(1, 9, 1000)])
    right = np.concatenate([rng.integers(1, 400, 300_000), rng.integers(1, 1 << 18, 1000), rng.integers(1, 9, 1000)])
    found = collocations.count_pairs(left, right)
    want = collections.Counter(zip(left.tolist(), right.tolist(), strict=True))
    assert {(a, b): n for a, b, n in zip(*(x.tolist() for x in found), strict=True)} == want
    assert len(found[0]) == len(want)
