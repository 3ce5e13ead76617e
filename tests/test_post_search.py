"""Phrase search from the saved index against a plain-Python version."""

import math

import pytest
import regex

from agora.operators import post_search
from agora.operators.posts import distinct_post_texts
from agora.sources import read_table


def plain_search(texts, phrases, k):
    cut = lambda t: [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", t)]
    words = {i: cut(t) for i, t in texts}
    mean, out = sum(map(len, words.values())) / len(words), {}
    for phrase in phrases:
        own = cut(phrase)
        times = {i: sum(w[j : j + len(own)] == own for j in range(len(w))) for i, w in words.items()}
        times = {i: f for i, f in times.items() if f and own}
        rarity = math.log(1 + (len(words) - len(times) + 0.5) / (len(times) + 0.5))
        scores = {i: rarity * 2.2 * f / (f + 0.3 + 0.9 * len(words[i]) / mean) for i, f in times.items()}
        for place, i in enumerate(sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:k]):
            out[phrase, place + 1] = (i, round(scores[i], 9))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_plain_search(spark, request, which, scratch):
    posts = read_table(spark, request.getfixturevalue(which), "posts")
    post_search.write_post_index(posts, f"{scratch}/index")
    phrases = ["the news", "Corona UPDATE!", "good news", "the", "the the", "no such phrase", "", "#corona"]
    found = post_search.search_posts(spark, f"{scratch}/index", phrases, 7).collect()
    want = plain_search([tuple(r) for r in distinct_post_texts(posts).collect()], phrases, 7)
    assert {(r.phrase, r.position): (r.post_id, round(r.score, 9)) for r in found} == want
    assert len(found) == len(want) > 20


def test_overlapping_and_repeated_words(spark, scratch):
    rows = [(1, "a b a b a", None, 1), (2, "b a", "B, a-b a? É1", 1), (3, "", None, 1), (1, "a b a", None, 2)]
    posts = spark.createDataFrame(rows, "post_id long, text string, full_text string, received_at int")
    post_search.write_post_index(posts, f"{scratch}/index")
    found = post_search.search_posts(spark, f"{scratch}/index", ["a b a", "é1", "a a"]).collect()
    assert sorted((r.phrase, r.position, r.post_id) for r in found) == [("a b a", 1, 1), ("a b a", 2, 2), ("é1", 1, 2)]
