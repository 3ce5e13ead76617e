"""Toxicity classifier: a linear model over character n-grams, scaled by naive Bayes ratios.

A text is the set of its character n-grams.  Each n-gram's value is the logarithm of how
much likelier toxic texts are to hold it than others, as naive Bayes would have it; a
logistic regression over these values then weighs n-grams that occur together.  N-grams are
known by a slot of a fixed table, so a model is one array of weights whatever the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.rule_ensemble import is_held_out
from agora.llm.textarrays import TextSlice, fresh_name, row_of, text_slices
from agora.sources import read_table

#: Lengths of the n-grams in characters.
GRAMS = (3, 4, 5, 6)
SLOTS = 1 << 20

#: A model learns from at most so many labelled texts, and weighs so many n-grams.
SAMPLE_ROWS = 8_000
MAX_GRAMS = 4_000


def held_grams(part: TextSlice, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every n-gram that a text of the slice holds, each once and in order.

    With ``wanted``, only slots for which it is true."""
    begins = np.flatnonzero((part.data & 0xC0) != 0x80)
    edges = np.append(begins, len(part.data))
    chars = np.searchsorted(begins, part.offsets)
    rows = row_of(chars)
    left = chars[1:][rows] - np.arange(len(rows))  # characters from each place to its text's end
    found = []
    for size in GRAMS:
        at = np.flatnonzero(left >= size)
        slots = (part.span_hashes(edges[at], edges[at + size]) & np.uint64(SLOTS - 1)).astype(np.int64)
        if wanted is not None:
            kept = wanted[slots]
            at, slots = at[kept], slots[kept]
        found.append(rows[at] * SLOTS + slots)
    held = np.unique(np.concatenate(found))
    return held // SLOTS, held % SLOTS


@dataclass(frozen=True)
class GramModel:
    """The weight of each slot; the score is the logistic function of the weights held."""

    intercept: float
    slots: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score of 0 to 1 for each text; a null text counts as empty."""
        table = np.zeros(SLOTS)
        table[self.slots] = self.weights
        total = np.full(len(texts), self.intercept)
        for part in text_slices(texts, lower=True):
            rows, slots = held_grams(part, table != 0)
            total[part.first : part.first + part.rows] += np.bincount(rows, table[slots], part.rows)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_logistic(columns: np.ndarray, offsets: np.ndarray, values: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 1_000) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L2 penalty.

    Row i holds the columns ``columns[offsets[i]:offsets[i + 1]]``, each with the value that
    ``values`` gives it.  Accelerated gradient steps, as long as the largest singular value
    of the rows allows."""
    rows = row_of(offsets)
    held = values[columns]
    across = lambda w: w[-1] + np.bincount(rows, held * w[columns], len(y))
    back = lambda x: np.append(np.bincount(columns, held * x[rows], len(values)), x.sum())
    w = np.ones(len(values) + 1)
    for _ in range(30):
        w = back(across(w / np.linalg.norm(w)))
    step = 1 / (1.1 * np.linalg.norm(w) / len(y) / 4 + penalty)
    w = ahead = np.zeros(len(values) + 1)
    for k in range(rounds):
        slope = back(1 / (1 + np.exp(-np.clip(across(ahead), -500, 500))) - y) / len(y)
        slope[:-1] += penalty * ahead[:-1]
        moved = ahead - step * slope
        w, ahead = moved, moved + k / (k + 3) * (moved - w)
    return float(w[-1]), w[:-1]


def _gram_counts(texts: DataFrame, label: str) -> DataFrame:
    """``slot``, ``toxic`` and ``other``: how many texts of each label hold an n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(0), lower=True):
                rows, slots = held_grams(part)
                toxic = labels[part.first + rows] == 1
                totals[0] += np.bincount(slots[toxic], minlength=SLOTS)
                totals[1] += np.bincount(slots[~toxic], minlength=SLOTS)
        slots = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), *(pa.array(t[slots]) for t in totals)], names=["slot", "toxic", "other"])

    parts = texts.select("text", label).mapInArrow(count, "slot long, toxic long, other long")
    return parts.groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS, max_grams: int = MAX_GRAMS, penalty: float = 1e-4) -> GramModel:
    """Fit on at most ``max_rows`` labelled texts, drawn by a hash of ``doc_id``.

    Texts and labels (``doc_id``, ``toxic``) meet on ``doc_id``; rows with a null in either
    column are left out.  Of all n-grams, the ``max_grams`` whose share among toxic texts
    is most surely another than among the rest get a weight.  With labels of one kind only, or none, every text
    gets the same score, close to that label or one half.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sizes = texts.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("other")).first()
    if not sizes.toxic or not sizes.other:
        share = (sizes.toxic + 0.5) / (sizes.toxic + sizes.other + 1)
        return GramModel(float(np.log(share / (1 - share))), np.zeros(0, np.int64), np.zeros(0))

    toxic, other = ((F.col(c) + 1) / (sizes[c] + 2) for c in ("toxic", "other"))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    ratios = _gram_counts(texts, "toxic").select("slot", F.log(toxic / other).alias("ratio"), spread.alias("spread"))
    chosen = ratios.orderBy(F.desc(F.abs(F.col("ratio") / F.col("spread"))), "slot").limit(max_grams).toPandas().sort_values("slot")
    slots, ratio = chosen["slot"].to_numpy(), chosen["ratio"].to_numpy()

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(SLOTS, bool)
        wanted[slots] = True
        for batch in batches:
            for part in text_slices(batch.column(1), lower=True):
                rows, found = held_grams(part, wanted)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.rows))]).astype(np.int32)
                columns = pa.array(np.searchsorted(slots, found).astype(np.int32))
                ids, kinds = (batch.column(k).slice(part.first, part.rows) for k in (0, 2))
                yield pa.RecordBatch.from_arrays([ids, kinds, pa.ListArray.from_arrays(offsets, columns)], names=["doc_id", "toxic", "held"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", "text", "toxic").mapInArrow(held, f"doc_id {kind}, toxic int, held array<int>").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"], ignore_index=True)
    offsets = np.concatenate([[0], np.cumsum(rows["held"].map(len))])
    columns = np.concatenate(rows["held"].to_list()).astype(np.int64)
    intercept, weights = fit_logistic(columns, offsets, ratio, (rows["toxic"] == 1).to_numpy(float), penalty)
    return GramModel(intercept, slots, weights * ratio)


def with_toxicity(docs: DataFrame, model: GramModel, text: str = "text") -> tuple[DataFrame, str]:
    """Append the model's score of each text; return the table with the new column's name.

    All rows and columns stay.  The column is called ``toxicity``, or longer if ``docs`` has
    such a column.  Null and empty texts get the score of a text without n-grams."""
    name = fresh_name(docs, "toxicity")
    position = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(position)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema), name


def classified_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one row for each of the table.

    Returns ``doc_id``, ``held_out`` (a fifth of the ids, whose labels are not learned from),
    ``score`` (0 to 1, higher for toxic texts) and ``predicted`` (1 from a score of one half).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out("doc_id", 5, 0)
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored, score = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
