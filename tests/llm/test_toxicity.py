"""The toxicity classifier on held-out labels and on small tables made up for the tests."""

import os

import numpy as np
from pyspark.sql import functions as F

from agora.llm import toxicity

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
LABELS = "doc_id long, toxic int"


def test_texts_it_has_not_seen(spark):
    labels = spark.read.parquet(f"{DATA}/labels.parquet")
    rows = toxicity.classified_toxicity(spark, DATA).join(labels, "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    # some 350 toxic texts in four languages teach most insults, not all
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] >= 0.99 * (counts[0, 0] + counts.get((0, 1), 0))


def test_grams_are_those_of_each_text():
    texts = ["Ab é1", "abab", "", "x"]
    part = next(iter(toxicity.text_slices(toxicity.pa.array(texts), lower=True)))
    rows, slots = toxicity.held_grams(part)
    for i, text in enumerate(t.lower() for t in texts):
        own = {text[k : k + n] for n in toxicity.GRAMS for k in range(len(text) - n + 1)}
        assert (rows == i).sum() == len(own)
    assert len(np.intersect1d(slots[rows == 0], slots[rows == 1])) == 0


def test_odd_rows_and_clashing_columns(spark):
    # Made-up rows: nulls, repeated ids and a column that has the name of the score.
    rows = [(k, "you bad zzz thing" if k % 2 else "a fine day out", 0) for k in range(40)]
    rows += [(None, "you bad zzz thing", 0), (41, None, 0), (42, "", 0), (1, "you bad zzz thing", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Toxicity int")
    labels = spark.createDataFrame([*((k, k % 2) for k in range(40)), (None, 1), (41, None)], LABELS)
    model = toxicity.train_toxicity_model(docs, labels)
    scored, name = toxicity.with_toxicity(docs, model)
    assert name == "toxicity_" and scored.columns == [*docs.columns, name]
    found = {(r.doc_id, r.text): r[name] for r in scored.collect()}
    assert scored.count() == len(rows)
    assert found[1, "you bad zzz thing"] > 0.5 > found[2, "a fine day out"]
    assert found[41, None] == found[42, ""]


def test_labels_of_one_kind_and_empty_tables(spark):
    docs = spark.createDataFrame([(k, "some text") for k in range(9)], "doc_id long, text string")
    clean = toxicity.train_toxicity_model(docs, spark.createDataFrame([(k, 0) for k in range(9)], LABELS))
    none = toxicity.train_toxicity_model(docs.limit(0), spark.createDataFrame([], LABELS))
    for model, low, high in ((clean, 0.0, 0.1), (none, 0.5, 0.5)):
        scored, name = toxicity.with_toxicity(docs, model)
        assert {low <= r[name] <= high for r in scored.collect()} == {True}
        assert toxicity.with_toxicity(docs.limit(0), model)[0].count() == 0


def test_long_text_with_few_insults(spark):
    model = toxicity.train_toxicity_model(*(spark.read.parquet(f"{DATA}/{t}.parquet") for t in ("documents", "labels")))
    toxic = spark.read.parquet(f"{DATA}/labels.parquet").where("toxic = 1")
    texts = spark.read.parquet(f"{DATA}/documents.parquet").join(toxic, "doc_id").orderBy(F.desc(F.length("text"))).limit(5)
    scored, name = toxicity.with_toxicity(texts, model)
    assert scored.where(F.col(name) >= 0.5).count() >= 4
