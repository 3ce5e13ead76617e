"""Language identification with a small convolutional network over bytes.

Filters of several widths pass over windows of fixed length; the greatest response of each
filter in a window feeds a softmax over the languages.  A text's language is the one with
the highest mean log-probability over all its windows.  Training and inference are numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.rule_ensemble import is_held_out
from agora.llm.textarrays import row_of, text_slices
from agora.sources import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TEXTS_PER_LANGUAGE = 800
EXCERPT_CHARS = 600
UNKNOWN = "und"

_BATCH = 2048
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as windows of lower-cased bytes, and the text each window is from.

    A text's last window ends with the text and may overlap the one before; texts shorter
    than a window are filled up with zeros, and empty texts have no window.
    """
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    rows = row_of(firsts)
    starts = WINDOW * (np.arange(len(rows)) - firsts[rows])
    starts = offsets[rows] + np.minimum(starts, np.maximum(sizes[rows] - WINDOW, 0))
    places = starts[:, None] + np.arange(WINDOW)
    inside = places < offsets[rows + 1][:, None]
    return np.where(inside, _LOWER[data[np.minimum(places, len(data) - 1)]], 0), rows


@dataclass
class ByteNetwork:
    """``filters`` holds a table of [offset, byte, filter] for each width."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every place of every window.

        Two neighbouring bytes are looked up together, in tables of all pairs."""
        pairs = windows[:, :-1].astype(np.int64) * 256 + windows[:, 1:]
        for table in self.filters:
            width, places = len(table), WINDOW - len(table) + 1
            total = np.zeros((len(windows), places, table.shape[2]), np.float32)
            for k in range(0, width - 1, 2):
                both = (table[k][:, None] + table[k + 1][None]).reshape(1 << 16, -1)
                total += both[pairs[:, k : k + places]]
            if width % 2:
                total += table[-1][windows[:, width - 1 :]]
            yield total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each language, for each window."""
        return _log_softmax(np.hstack([r.max(axis=1) for r in self.responses(windows)]) @ self.weights + self.bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit_byte_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4, seed: int = 5) -> ByteNetwork:
    """Train by gradient steps with a per-parameter rate (Adagrad).

    Only the place of its greatest response passes a filter's gradient on.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parameters = [*net.filters, net.weights, net.bias]
    squares = [np.full_like(p, 1e-3) for p in parameters]
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            x, y = windows[batch], labels[batch]
            responses = list(net.responses(x))
            best = [r.argmax(axis=1) for r in responses]
            pooled = np.hstack([np.take_along_axis(r, b[:, None], axis=1)[:, 0] for r, b in zip(responses, best, strict=True)])
            error = np.exp(_log_softmax(pooled @ net.weights + net.bias))
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = np.hsplit(error @ net.weights.T, len(WIDTHS))
            slopes = [np.zeros_like(t) for t in net.filters]
            for slope, place, part in zip(slopes, best, back, strict=True):
                for k in range(len(slope)):
                    seen = np.take_along_axis(x, place + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None]), part)
            slopes += [pooled.T @ error, error.sum(axis=0)]
            for p, g, s in zip(parameters, slopes, squares, strict=True):
                s += g * g
                p -= 0.05 * g / np.sqrt(s)
    return net


def train_language_model(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit on an excerpt of at most ``per_language`` texts of each value of ``lang``.

    Texts are drawn and cut by their hash; those without ``lang`` or text are left out.
    None without any such text.
    """
    order = F.xxhash64("text")
    place = F.pmod(order, F.greatest(F.lit(1), F.length("text") - EXCERPT_CHARS)).cast("int") + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt"))
    excerpts = docs.where("lang is not null and text is not null and text != ''").select(
        "lang", order.alias("order"), F.col("text").substr(place, F.lit(EXCERPT_CHARS)).alias("excerpt")
    )
    rows = excerpts.withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("lang", "rank").toPandas()
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    code = rows["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    cut = [(part.first, *cut_windows(part.data, part.offsets)) for part in text_slices(pa.array(rows["excerpt"]))]
    return fit_byte_network(np.vstack([w for _, w, _ in cut]), code[np.concatenate([f + r for f, _, r in cut])], languages)


def with_language(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``docs``, which has the columns ``text`` and others, with ``lang_pred`` and ``score``.

    The score is the predicted language's probability by the mean over all windows.  Null
    texts, texts without a letter, and all texts without a model are ``und`` with score 0.
    """
    position = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(position)):
                rows = batch.slice(part.first, part.rows)
                known = pc.match_substring_regex(rows.column(position), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                names, score = np.full(part.rows, UNKNOWN, object), np.zeros(part.rows)
                if model and len(part.data):
                    windows, own = cut_windows(part.data, part.offsets)
                    chances = [model.log_probabilities(windows[k : k + _BATCH]) for k in range(0, len(windows), _BATCH)]
                    total = np.zeros((part.rows, len(model.languages)))
                    np.add.at(total, own, np.vstack(chances))
                    chance = np.exp(_log_softmax(total / np.maximum(np.bincount(own, minlength=part.rows), 1)[:, None]))
                    names[known] = np.array(model.languages, object)[chance.argmax(axis=1)[known]]
                    score[known] = chance.max(axis=1)[known]
                columns = [*rows.columns, pa.array(names, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, *added]))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the ids.

    Returns ``doc_id``, ``held_out`` (whether the id's text was kept out of training),
    ``lang_pred`` and ``score``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out("doc_id", 4, 2)
    model = train_language_model(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
