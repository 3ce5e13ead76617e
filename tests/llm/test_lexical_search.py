"""Ranked search against a plain-Python version, on small rows made up for the tests."""

import collections
import math
import random
import re

import pytest

from agora.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, QUERIES = "doc_id long, text string, score int", "item_id long, text string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, k):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None]
    texts, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = collections.Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * texts + 2) / (2 * d + 1))) for w, d in df.items()}
    out = []
    for item, query in queries:
        found = []
        for i, c in counts:
            m = 75 + 25 * c.total() * texts // total if total else 0
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in terms(query) if w in c)
            found += [(-score, i)] if score > 0 else []
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


def run(spark, docs, queries, k):
    found = lexical_search.search(
        spark.createDataFrame([(*d, 0) for d in docs], DOCS).repartition(3), spark.createDataFrame([(*q, 0) for q in queries], QUERIES), k
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("k", [1, 5, 500])
def test_equals_plain_search(spark, k):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "naïve", "A", "a", "x-y", "7"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 5, 5, 5, 30, 400]))) for i in range(300)]
    # ties, repeated texts, very long, empty and null ones
    docs += [(1000 + i, "w1 w2 w3") for i in range(50)] + [(2000, text(60_000)), (2001, ""), (2002, None), (2003, "--"), (None, "w1")]
    queries = [(i, text(rng.choice([1, 3, 20]))) for i in range(20)] + [(90, None), (91, ""), (92, "nowhere"), (93, "w1 w1 W1"), (None, "w2")]
    assert run(spark, docs, queries, k) == plain_search(docs, queries, k)


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 2)
    docs, queries = [(i, f"w{i % 7} w{i % 3}") for i in range(50)], [(i, f"w{i}") for i in range(7)]
    assert run(spark, docs, queries, 4) == plain_search(docs, queries, 4)


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")], 3) == run(spark, [(1, "a")], [], 3) == run(spark, [], [], 3) == []
