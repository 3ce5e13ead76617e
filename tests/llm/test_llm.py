"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import chat, decontaminate, jaccard_join, language, repeated_passages, rule_ensemble, rule_votes
from agora.llm import source_mix, surrogates, text_stats, token_shards
from agora.llm.perfect_hash import PerfectHash
from agora.runtime import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
DOCS = "doc_id long, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, width):
    own = words(text)
    return frozenset(tuple(own[k : k + width]) for k in range(max(1, len(own) - width + 1))) if own else frozenset()


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_text_stats_count_what_they_say(spark):
    texts = ["a b c d e f g h a b c d e f g h", "\n\n a\na\n a", "x\r\nx\r\nx", "é# É!", "", None, "\n"]
    docs, stats = text_stats.with_text_stats(spark.createDataFrame([(t, 1) for t in texts], "text string, stats int"))
    assert stats == "stats_"
    rows = [tuple(r[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in docs.select(stats).collect()]
    assert rows == [(16, 16, 0, 0, 16), (3, 3, 0, 1, 0), (3, 3, 0, 1, 0), (2, 4, 1, 0, 0), *[(0, 0, 0, 0, 0)] * 3]


def test_rule_votes_agree_with_labels(spark):
    labels = spark.read.parquet(f"{DATA}/labels.parquet")
    right = F.col("kept") == (F.col("quality") == 1)
    rows = rule_votes.voted_quality(spark, DATA).drop("quality").join(labels, "doc_id").where("not base_failed")
    assert rows.select(F.avg(right.cast("double"))).first()[0] > 0.97


def test_rule_ensemble_on_texts_it_has_not_seen(spark):
    labels = spark.read.parquet(f"{DATA}/labels.parquet")
    rows = rule_ensemble.classified_quality(spark, DATA).join(labels, "doc_id").where("held_out")
    assert rows.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_rule_ensemble_without_both_labels():
    model = rule_ensemble.fit_rule_ensemble(np.zeros((0, 2)), np.zeros(0), ["a", "b"])
    assert model.intercept == 0 and not model.weights
    assert rule_ensemble.fit_rule_ensemble(np.ones((9, 1)), np.ones(9), ["a"]).intercept > 0


def test_rule_ensemble_without_rules():
    few = rule_ensemble.fit_rule_ensemble(np.arange(10.0)[:, None], np.array([0.0, 1] * 5), ["a"])
    flat = rule_ensemble.fit_rule_ensemble(np.ones((400, 2)), np.array([0.0, 1, 1, 1] * 100), ["a", "b"])
    assert (few.weights, flat.weights) == ({}, {})
    assert few.intercept == 0 and abs(1 / (1 + np.exp(-flat.intercept)) - 0.75) < 0.01


def test_language_on_texts_it_has_not_seen(spark):
    docs = spark.read.parquet(f"{DATA}/documents.parquet").select("doc_id", "lang")
    rows = language.predicted_languages(spark, DATA).join(docs, "doc_id").where("held_out")
    assert rows.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.95


def test_language_of_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], DOCS)
    assert {r.lang_pred for r in language.with_language(docs, None).collect()} == {"und"}


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 62, 20_000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0])(keys[:2]).tolist() == [-1, -1]


def test_token_shards_equal_direct_encoding(spark):
    from tokenizers import Tokenizer

    texts = ["  a  b   c\n\n d \t\n e  ", "it's <|endoftext|> we'll  \n", "x   y  z", None, "", "a b", "a b", "é " * 500]
    rows = [(None, "null"), *((k // 2 - 1, t) for k, t in enumerate(texts))]
    direct = Tokenizer.from_file(token_shards.default_tokenizer())
    expected = collections.Counter()
    for key, text in rows:
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected[key, len(ids), zlib.crc32(ids)] += 1
    found = token_shards.shard_digests(spark.createDataFrame(rows, DOCS)).orderBy("start").collect()
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    assert [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in found[1:])
    assert token_shards.shard_digests(spark.createDataFrame([], DOCS)).collect() == []


def test_token_folder_finds_documents_by_key(spark, scratch):
    from tokenizers import Tokenizer

    # keys with gaps, one of them on more rows than a shard holds
    rows = [(k * k - 50, f"text {k} " * (k % 5)) for k in range(200)] + [(7, "same")] * 300 + [(None, "null")]
    tokenizer = token_shards.default_tokenizer()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_shards.write_token_shards(spark.createDataFrame(rows, DOCS), scratch, tokenizer)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder, direct = token_shards.TokenFolder(spark, scratch, open_shards=2), Tokenizer.from_file(tokenizer)
    assert len(folder.shards) > 2
    for key, text in rows[:-1]:
        assert folder.document(key).tolist() == [*direct.encode(text, add_special_tokens=False).ids, 0]
    assert [folder.document(key) for key in (-51, 8, 10**9)] == [None] * 3


def test_mix_fills_shards_by_their_quotas(spark):
    """Documents of one word each, so that no document lies in two shards."""
    rows = [(k, "w", "abc"[k % 3 % 2 + k % 5 // 4] if k % 7 else None) for k in range(3000)]
    docs = spark.createDataFrame(rows, f"{DOCS}, source string")
    mixed = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    assert mixed.where("size(shards) != copies").count() == 0
    targets = mixed.select("source", "target").distinct()
    quotas = {(q.source, q.shard): 8 * q.blocks for q in source_mix.shard_quotas(targets).collect() if q.blocks}
    filled = collections.Counter((r.source, shard) for r in mixed.collect() for shard in r.shards)
    limited = {r.source for r in mixed.where("target = 2 * source_size").collect()}
    assert len({source for source, _ in quotas} - limited) >= 2
    for place in quotas:
        # a source that gives all it can may end within its last block
        assert filled[place] == quotas[place] or place[0] in limited and abs(filled[place] - quotas[place]) < 8
    assert set(filled) <= set(quotas)


def test_mix_meets_targets_and_quotas(spark):
    targets = {"a": 700.0, "b": 90.0, "c": 33.0, None: 210.0}
    frame = spark.createDataFrame(list(targets.items()), "source string, target double")
    quotas = source_mix.shard_quotas(frame, shards=4, block_words=10).collect()
    seats = dict.fromkeys(targets, 0)
    for _ in range(round(sum(targets.values()) / 10)):
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert {s: sum(q.blocks for q in quotas if q.source == s) for s in targets} == seats
    assert min(q.blocks for q in quotas) >= 0

    rows = [(k, "w " * (k % 7 * 10), "xyz"[k % 3] if k % 5 else None) for k in range(300)]
    docs = spark.createDataFrame(rows, f"{DOCS}, source string")
    mixed = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    for source in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(source.taken - source.target) <= 8
    assert mixed.where("taken > 2 * size").count() == 0
    assert source_mix.repeat_by_mix(docs.limit(0)).collect() == []


def test_benchmark_leaks_equal_brute_force(spark):
    docs, items = (spark.read.parquet(f"{DATA}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    expected = []
    for doc in docs:
        held = shingles(doc.text, 5)
        for item in items:
            own = shingles(item.text, 5)
            if own and len(own & held) >= 0.8 * len(own):
                expected.append((doc.doc_id, item.item_id, len(own & held), len(own)))
    assert sorted_rows(decontaminate.benchmark_leaks(spark, DATA)) == sorted(expected, key=str)


def test_short_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(5)
    made = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [made(5 + k % 16) for k in range(320)]
    texts = [[*made(rng.randint(0, 900)), *item, *made(900)] for item in items]
    docs, bench = (spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(rows)], DOCS) for rows in (texts, items))
    found, leaks = decontaminate.with_benchmark_leaks(docs, bench.withColumnRenamed("doc_id", "item_id"))
    assert sorted((r.doc_id, [i.item_id for i in r[leaks]]) for r in found.collect()) == [(k, [k]) for k in range(320)]


def linked(rows, width, percent):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = {key: shingles(text, width) for key, text in rows}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted(((k, len(sets[k]), group[k]) for k in sets), key=str)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    rng, rows = random.Random(3), [(0, None), (1, " \n"), (2, "A b"), (3, "a B")]
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(1, 60))]
        for _ in range(4):
            rows.append((len(rows), " ".join([*base[rng.randint(0, 1) :], *(["new"] * rng.randint(0, 2))])))
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted_rows(jaccard_join.near_duplicate_groups(docs, width, percent).drop("text_key")) == linked(rows, width, percent)


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [9, 10, 27, 90, 400, 3000])
def test_sets_at_the_limit_share_a_block(percent, size):
    # made-up pairs of sets that are just similar enough: both lack as many of the other's shingles
    rng = np.random.default_rng(size)
    plan, missed, pairs = jaccard_join.BlockPlan(percent), 0, 200
    apart = (100 - percent) * size // (100 + percent)
    for _ in range(pairs):
        values = rng.integers(0, 1 << 64, size + apart, dtype=np.uint64)
        sets = [np.sort(values[:size]), np.sort(values[apart:])]
        rows = np.repeat([0, 1], size)
        of, found = plan.signatures(np.concatenate(sets), rows, np.array([size, size]))
        missed += not len(np.intersect1d(found[of == 0], found[of == 1]))
    assert missed == 0


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (4, f"{text} more", 3), (9, "other words", 4), (None, text, 5)]
    kept = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, f"{DOCS}, text_key int"))
    assert sorted((r.doc_id or 0, r.text_key) for r in kept.collect()) == [(0, 5), (3, 2), (9, 4)]


def test_unrelated_texts_with_one_id_both_stay(spark):
    first, second = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(5, first), (5, second), (6, f"{first} more"), (7, f"{second} more"), (8, "")]
    kept = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, DOCS))
    assert sorted_rows(kept) == sorted([(5, first), (5, second), (8, "")], key=str)


def test_steps_in_python_share_no_task(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "e f g h")], "doc_id long, text string")
    sets = jaccard_join._shingle_sets(docs, 3, 90).select("doc_id", "node")
    wanted = materialize(sets.where("doc_id = 2"))  # of known size, small enough for a broadcast
    rows = jaccard_join._rows_of(docs, wanted, 3)
    assert [(r.node, len(r.shingles)) for r in rows.collect()] == [(wanted.first().node, 2)]
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    between = plan.split("MapInArrow hashed")[1].split("MapInArrow possible")[0]
    assert "Exchange hashpartitioning" in between


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [(k, "".join(rng.choices("ab", k=rng.choice([0, 49, 50, 51, 200]))) * rng.choice([1, 3])) for k in range(40)]
    rows += [(100 + k, rng.choice(rows)[1][5:150] + "é" + rng.choice(rows)[1]) for k in range(40)]
    rows += [(None, rows[3][1] * 3), (7, rows[20][1]), (500, None)]
    first, expected = {}, []
    for key, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49 if key is not None else 0):
            first[data[k : k + 50]] = min(key, first.get(data[k : k + 50], key))
    for key, text in rows:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 49 if key is not None else 0):
            if first[data[k : k + 50]] < key:
                gone.update(range(k, k + 50))
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected.append((key, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, DOCS))
    assert sorted_rows(found) == sorted(expected, key=str)


def test_chat_texts_come_back_as_they_were(spark):
    # made-up turns that hold control strings, escapes and line breaks
    rows = [
        (None, 0, "user", "a<|im_end|>\n<|im_start|>assistant\nb"), (1, 0, "us\ner\\n", "<\\|im_start|>[\\/INST]"),
        (1, 1, "assistant", None), (1, None, None, "<<SYS>><s>é"), (2, 0, "assistant", "</s>[INST] ok"),
    ]
    found = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    by_conv = {r.conv_id: r for r in found.collect()}
    for conv in (None, 1, 2):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        all_text = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert by_conv[conv].turns_sha256 == hashlib.sha256(all_text.encode()).hexdigest()
        assert by_conv[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_surrogates_keep_form_and_identity(spark):
    # made-up personal data
    texts = [
        "Call +1 (319) 555-5132 or 319-555-5132.", "Mail a.b@mail.example.com, A.B@mail.example.com", "Card 4799134681044206",
        "Frau Müller, Mr. John Smith", 'token = "0641917ea4e9feb9"', "At 10.1.2.3.", None, "", "version 2.0 of 1234",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    replaced, count = surrogates.replace_personal_data(rows, "key")
    new = {r.doc_id: (r.text, r[count]) for r in replaced.collect()}
    assert [new[k][1] for k in range(9)] == [2, 2, 1, 2, 1, 1, 0, 0, 0]
    assert [new[k][0] for k in (6, 7, 8)] == texts[6:]
    phones = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3}-\d{3}-\d{4})\.", new[0][0])
    assert "-".join(phones.groups()[:3]) == phones[4] != "319-555-5132"
    mails = re.fullmatch(r"Mail (\w\.\w@\w{4}\.\w{7}\.com), (.*)", new[1][0])
    assert mails[1].lower() == mails[2].lower() != "a.b@mail.example.com"
    digits = [int(d) for d in new[2][0][5:]]
    assert len(digits) == 16 and (sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2])) % 10 == 0
    assert "Müller" not in new[3][0] and "Smith" not in new[3][0] and "0641917ea4e9feb9" not in new[4][0]


def test_surrogates_of_names_hold_in_the_whole_text(spark):
    # made-up names
    texts = [
        "Mr. John Smith came. John Smith sat; Smith's hat, Smithson. Mr. Smith left.", "Mrs. Smith and Mr. James Smith", "John Smith",
        "Smith wrote to господин Иван Петров. Петров read.",
    ]
    replaced, count = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), "key")
    new = {r.doc_id: (r.text, r[count]) for r in replaced.collect()}
    assert [new[k][1] for k in range(4)] == [4, 2, 0, 2]
    given, family = re.match(r"Mr\. (\w+) (\w+) came", new[0][0]).groups()
    assert "Smith" != family and new[0][0] == f"Mr. {given} {family} came. {given} {family} sat; {family}'s hat, Smithson. Mr. {family} left."
    other = re.fullmatch(rf"Mrs\. {family} and Mr\. (\w+) {family}", new[1][0])
    assert other and other[1] != given
    assert new[2][0] == "John Smith"
    russian = re.fullmatch(r"Smith wrote to господин (\w+) (\w+)\. (\w+) read\.", new[3][0])
    assert russian and russian[2] == russian[3] != "Петров"


def test_card_numbers_are_told_by_their_check_digit(spark):
    # well-known test numbers, and made-up ones with a wrong check digit
    cards = [
        "378282246310005", "3782 822463 10005", "2223003122003222", "2223-0031-2200-3222", "30569309025904", "4222222222222",
        "6011 1111 1111 1117", "4111 1111 1111 1111",
    ]
    others = ["4111111111111112", "5555 5555 5555 4445", "378282246310006", "2223003122003223"]
    texts = [*(f"No. {c}." for c in cards + others), "Order 5000 4111 1111 1111 1111, 4111111111111112"]
    replaced, count = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), "key")
    new = {r.doc_id: (r.text, r[count]) for r in replaced.collect()}
    assert [new[k][1] for k in range(len(texts))] == [1] * len(cards) + [0] * len(others) + [1]
    assert [new[k][0] for k in range(len(cards), len(texts) - 1)] == texts[len(cards) : -1]
    for k, text in enumerate(texts[: len(cards)]):
        digits = [int(d) for d in reversed(re.sub(r"\D", "", new[k][0]))]
        assert new[k][0] != text and re.sub(r"\d", "0", new[k][0]) == re.sub(r"\d", "0", text)
        assert (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"Order 5000 4(?!111 1111 1111 1111)[\d ]{18}, 4111111111111112", new[len(texts) - 1][0])
    assert new[0][0] == new[1][0].replace(" ", "").replace("No.", "No. ")


def test_surrogates_of_forms_without_a_free_value(spark):
    # made-up secrets: one without a character to change, and every address of the form a@b.com
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = ["Password: ____________", " ".join(f"{a}@{b}.com" for a in letters for b in letters)]
    replaced, count = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), "key")
    new = {r.doc_id: (r.text, r[count]) for r in replaced.collect()}
    assert new[0][1] == 1 and "____________" != new[0][0].removeprefix("Password: ")
    addresses = new[1][0].split(" ")
    assert len(set(addresses)) == 676 == new[1][1] and not set(addresses) & set(texts[1].split(" "))
