"""Phrases whose words occur together far more often than apart, by direct-address tiling.

Words are numbered by frequency.  A pair of words is then a cell of a square table, cut into
tiles.  Tiles of frequent words fill up and are counted with `numpy.bincount`; the cells of
sparse tiles are sorted and counted as coordinates.  Frequent pairs are numbered in the same
way and paired with the word after them, which gives the triples.

Only the most frequent words and pairs get a number, so that their table is small enough
for every task.  The others go by their hash, and a bitmap of fixed size tells most of those
too rare to matter; what it lets through is dropped after counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textarrays import TextSlice, in_bitmap, key_bitmap, mix, row_of, text_slices
from agora.runtime import materialize
from agora.sources import read_table

MIN_COUNT = 10
NO_LANGUAGE = "und"

#: So many words, and so many pairs, are numbered.
NUMBERED = 1 << 18
TILE_BITS = 10

#: A task counts so many pairs at a time.
BUFFERED = 1 << 20

#: Texts are cut into words about so many bytes at a time.
SLICE_BYTES = 1 << 19

#: Bits of the map of frequent words, and of that of frequent pairs.
FILTER_BITS = 1 << 27

_MARKS = np.zeros(256, bool)
_MARKS[[*b".,;:!?", *range(10, 14)]] = True
_GAPS = _MARKS.copy()
_GAPS[[9, 32]] = True


class PhraseSlice(TextSlice):
    """A slice whose words end at spaces, tabs, line breaks and marks."""

    @cached_property
    def spaces(self) -> np.ndarray:
        return _GAPS[self.data]

    @cached_property
    def pieces(self) -> np.ndarray:
        """A number for each word, equal for words with no mark, line or text end between."""
        marks = np.concatenate([[0], np.cumsum(_MARKS[self.data])])
        return marks[self.word_spans[0]] + row_of(self.word_offsets)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[PhraseSlice, np.ndarray]]:
    """The slices of a batch (``text``, hash of the language) with a key for each word."""
    languages = batch.column(1).to_numpy().view(np.uint64)
    for part in text_slices(batch.column(0), lower=True, size=SLICE_BYTES, kind=PhraseSlice):
        own = languages[part.first : part.first + part.rows]
        yield part, mix(part.word_hashes + own[row_of(part.word_offsets)])


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``key`` and how often it occurs (``f``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys in _slices(batch):
                own, first, counts = np.unique(keys, return_index=True, return_counts=True)
                begins, ends = (s[first] for s in part.word_spans)
                lengths = ends - begins
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                letters = part.data[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], lengths)]
                letters[(letters >= 65) & (letters <= 90)] += 32
                words = pa.StringArray.from_buffers(len(own), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
                languages = batch.column(2).take(pa.array(part.first + row_of(part.word_offsets)[first]))
                yield pa.RecordBatch.from_arrays([languages, words, pa.array(own.view(np.int64)), pa.array(counts)], names=["lang", "word", "key", "f"])

    parts = texts.mapInArrow(count, "lang string, word string, key long, f long")
    return parts.groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("f").alias("f"))


class Frequent:
    """The numbers of the most frequent keys, and a bitmap that holds every frequent key."""

    def __init__(self, counts: DataFrame) -> None:
        """From ``key`` and ``f``; brings at most `NUMBERED` keys and the bitmap to the driver."""
        level = F.floor(8 * F.log2("f"))
        levels = counts.groupBy(level.alias("level")).count().toArrow().to_pandas().sort_values("level", ascending=False)
        above = levels["level"][levels["count"].cumsum() <= NUMBERED]
        top = counts.where(level >= int(above.min())) if len(above) else counts.limit(0)
        ranked = top.select("key", "f").toArrow().to_pandas().sort_values(["f", "key"], ascending=False)["key"].to_numpy(np.int64).view(np.uint64)
        self.order = np.argsort(ranked).astype(np.int32)
        self.keys = ranked[self.order]
        self.bits = key_bitmap(counts, FILTER_BITS)

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for others the key itself, made negative; 0 if rare.

        Numbers begin with 1.
        """
        out = np.where(in_bitmap(self.bits, keys.view(np.int64)), keys.view(np.int64) | np.int64(-1 << 63), 0)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            out = np.where(self.keys[at] == keys, self.order[at] + 1, out)
        return out


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of codes, and how often each occurs."""
    numbered = (left > 0) & (right > 0)
    a, b = left[numbered], right[numbered]
    side = NUMBERED // (1 << TILE_BITS) + 1
    tiles = (a >> TILE_BITS) * side + (b >> TILE_BITS)
    sizes = np.bincount(tiles, minlength=side * side)
    dense = np.flatnonzero(sizes > 1 << 2 * TILE_BITS - 5)
    found = []
    for tile in dense:
        own = tiles == tile
        low = (1 << TILE_BITS) - 1
        cells = np.bincount((a[own] & low) << TILE_BITS | b[own] & low)
        held = np.flatnonzero(cells)
        found.append(((tile // side << TILE_BITS) + (held >> TILE_BITS), (tile % side << TILE_BITS) + (held & low), cells[held]))
    sparse = ~np.isin(tiles, dense)
    cells, counts = np.unique(a[sparse] << 32 | b[sparse], return_counts=True)
    found.append((cells >> 32, cells & 0xFFFFFFFF, counts))
    a, b = left[~numbered], right[~numbered]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    firsts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[: len(a)]
    found.append((a[firsts], b[firsts], np.diff(np.append(firsts, len(a)))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for each pair of codes."""
    return mix(mix(left.view(np.uint64)) + right.view(np.uint64))


def _phrase_counts(texts: DataFrame, words: Frequent, pairs: Frequent | None = None) -> DataFrame:
    """``left``, ``right`` and ``f``, at least `MIN_COUNT`: pairs of word codes, or with ``pairs``
    a pair's code with the code of the word after it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            if held:
                left, right, f = count_pairs(*(np.concatenate(x) for x in zip(*held, strict=True)))
                held.clear()
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(f)], names=["left", "right", "f"])

        waiting = 0
        for batch in batches:
            for part, keys in _slices(batch):
                codes, pieces = words.codes(keys), part.pieces
                left, right = codes[:-1], codes[1:]
                at = (pieces[1:] == pieces[:-1]) & (left != 0) & (right != 0)
                if pairs:
                    joined = np.zeros(len(left), np.int64)
                    joined[at] = pairs.codes(pair_keys(left[at], right[at]))
                    left, right = joined[:-1], right[1:]
                    at = (left != 0) & (joined[1:] != 0)
                held.append((left[at], right[at]))
                waiting += len(held[-1][0])
                if waiting > BUFFERED:
                    yield from counted()
                    waiting = 0
        yield from counted()

    parts = texts.mapInArrow(count, "left long, right long, f long")
    return parts.groupBy("left", "right").agg(F.sum("f").alias("f")).where(F.col("f") >= MIN_COUNT)


def _with_keys(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the ``key`` that stands for both codes."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pair_keys(*(batch.column(c).to_numpy() for c in ("left", "right"))).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=[*batch.schema.names, "key"])

    return pairs.mapInArrow(key, "left long, right long, f long, key long")


def _with_codes(counts: DataFrame, frequent: Frequent) -> DataFrame:
    """``counts`` with the ``code`` that `Frequent.codes` gives to each ``key``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = frequent.codes(batch.column("key").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], names=[*batch.schema.names, "code"])

    return counts.mapInArrow(code, counts.withColumn("code", F.lit(0).cast("long")).schema)


def _cut_score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts below 10^15."""
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    together = exact(a) * exact(a) * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", together, exact(left) * exact(right))


def collocations(docs: DataFrame, k: int = 2_000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``k`` phrases of two or three words per language that hold together best.

    Texts are lower-cased (A-Z), and cut into pieces at ``.,;:!?`` and line breaks; phrases lie
    within a piece.  A phrase that occurs ``a`` times, at least 10, is cut in two where that
    scores least; ``l`` and ``r`` count its parts, ``n`` all words of the language, and
    ``score`` is floor(1000000 * a * a / (l * r)).  A pair is left out if one longer phrase
    holds half of its occurrences or more.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, by score, ``a``
    and phrase.  A null language counts as ``und``; null and empty texts hold no words.  Each
    row counts, also if it repeats another.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(language).alias("key"), language.alias("lang"))
    counts = materialize(_word_counts(texts), "word-counts")
    sizes = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    common = counts.where(F.col("f") >= MIN_COUNT)
    numbered = Frequent(common.select("key", "f"))
    words = materialize(_with_codes(common, numbered).select("code", "lang", "word", "f"), "words")

    pairs = materialize(_with_keys(_phrase_counts(texts, numbered)), "pairs")
    numbered_pairs = Frequent(pairs.select("key", "f"))
    triples = materialize(_phrase_counts(texts, numbered, numbered_pairs), "triples")

    first, second, third = (words.withColumnsRenamed({"code": f"c{i}", "word": f"w{i}", "f": f"f{i}"}) for i in (1, 2, 3))
    named = pairs.withColumnsRenamed({"left": "c1", "right": "c2", "f": "f12"})
    named = named.join(first, "c1").join(second.drop("lang"), "c2")
    named = materialize(_with_codes(named, numbered_pairs), "named-pairs")

    ahead = named.select(F.col("code").alias("left"), "lang", "c1", "w1", "f1", "c2", "w2", "f12")
    behind = pairs.select(F.col("left").alias("c2"), F.col("right").alias("c3"), F.col("f").alias("f23"))
    longer = triples.select("left", F.col("right").alias("c3"), F.col("f").alias("a"))
    longer = materialize(longer.join(ahead, "left").join(third.drop("lang"), "c3").join(behind, ["c2", "c3"]), "named-triples")

    inside = longer.select("c1", "c2", "a").unionByName(longer.select(F.col("c2").alias("c1"), F.col("c3").alias("c2"), "a"))
    inside = inside.groupBy("c1", "c2").agg(F.max("a").alias("most"))
    free = named.join(inside, ["c1", "c2"], "left").where(100 * F.coalesce("most", F.lit(0)) < 50 * F.col("f12"))
    two = free.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("f12").alias("a"), F.col("f1").alias("l"), F.col("f2").alias("r"))
    two = two.withColumn("score", _cut_score("a", "l", "r"))

    cuts = longer.select("*", _cut_score("a", "f1", "f23").alias("early"), _cut_score("a", "f12", "f3").alias("late"))
    is_early = F.col("early") <= F.col("late")
    three = cuts.select(
        "lang",
        F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"),
        "a",
        F.when(is_early, F.col("f1")).otherwise(F.col("f12")).alias("l"),
        F.when(is_early, F.col("f23")).otherwise(F.col("f3")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = two.unionByName(three).withColumn("rank", place).where(F.col("rank") <= k).join(sizes, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the table ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
