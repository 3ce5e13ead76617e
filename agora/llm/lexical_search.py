"""Ranked lexical search over a length-stratified index.

How much an occurrence of a term adds to a document's score depends on the document only
through its length normaliser ``m``.  So documents of equal ``m`` form a stratum, in which
all postings of a term with the same frequency have the same impact, computed once.  The
largest impacts in a stratum bound every score in it: strata are visited in the order of
their bounds, and a query is done when no bound left reaches its worst kept score.

One pass turns texts into postings, of terms of the queries alone.  They are dealt to tasks
by range of ``m``, so a task holds few strata, and a large stratum is split over several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textarrays import TextSlice, row_of, text_slices
from agora.runtime import materialize
from agora.sources import read_table

#: Queries are answered in blocks of so many, each with one pass over the texts.
BLOCK_QUERIES = 2_000

#: Small neighbouring strata are visited together, so that a batch has at most so many visits.
MAX_VISITS = 16

_BREAK = np.zeros(256, bool)
_BREAK[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


class TermSlice(TextSlice):
    """A slice whose words are the maximal runs of ASCII letters, digits and non-ASCII characters."""

    @cached_property
    def spaces(self) -> np.ndarray:
        return _BREAK[self.data]


def term_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of all terms of each text, in order."""
    parts = text_slices(pa.array(texts, pa.string()), lower=True, kind=TermSlice)
    return [p.word_hashes[a:b] for p in parts for a, b in zip(p.word_offsets[:-1], p.word_offsets[1:], strict=True)]


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and, of the sorted hashes ``terms``, the
    places (``terms``) of those that the text holds, with their frequencies (``tfs``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(terms, np.uint64(0))
        for batch in batches:
            for part in text_slices(batch.column(1), lower=True, kind=TermSlice):
                place = np.searchsorted(terms, part.word_hashes)
                held = known[place] == part.word_hashes if len(terms) else np.zeros(len(place), bool)
                pairs, tfs = np.unique(row_of(part.word_offsets)[held] * len(known) + place[held], return_counts=True)
                rows = np.bincount(pairs // len(known), minlength=part.rows)
                offsets = np.concatenate([[0], np.cumsum(rows)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (pairs % len(known), tfs)]
                ids = batch.column(0).slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(part.word_offsets)), *lists], names=["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>")


def _document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])

    parts = postings.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    found = np.zeros(size, np.int64)
    found[parts["term"]] = parts["df"]
    return found


class Strata:
    """The postings of a batch of documents, ordered by term and then by stratum."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        ids, m = batch.column("doc_id").to_numpy(), batch.column("m").to_numpy()
        order = np.lexsort((ids, m))
        self.ids, m = ids[order], m[order]
        batch = batch.take(pa.array(order))
        lists = batch.column("terms")
        docs = row_of(np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64))
        terms, tfs = lists.flatten().to_numpy(), batch.column("tfs").flatten().to_numpy().astype(np.int64)
        order = np.argsort(terms, kind="stable")
        terms, self.docs, tfs = terms[order], docs[order], tfs[order]
        # the impact of each frequency in each stratum, computed once
        strata = m[self.docs]
        kinds, which = np.unique(strata << 32 | tfs, return_inverse=True)
        tf, norm = kinds & (1 << 32) - 1, kinds >> 32
        self.impacts = (1_000_000_000 * tf // (1000 * tf + 12 * norm))[which]
        # visits are runs of whole strata
        firsts = np.flatnonzero(np.append(True, m[1:] != m[:-1]))
        self.edges = np.append(np.unique(firsts[np.searchsorted(firsts, np.arange(0, len(m), -(-len(m) // MAX_VISITS)), side="right") - 1]), len(m))
        visit = np.searchsorted(self.edges, self.docs, side="right") - 1
        starts = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (visit[1:] != visit[:-1])))[: len(terms)]
        #: Where the postings of each (term, visit) lie, and their largest impact.
        self.keys = terms[starts].astype(np.int64) * MAX_VISITS + visit[starts]
        self.starts = np.append(starts, len(terms))
        self.most = np.maximum.reduceat(self.impacts, starts) if len(terms) else self.impacts

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that score at least ``least``, in no
        order; ``weights`` are the terms' weights in the query."""
        visits = len(self.edges) - 1
        keys = terms[:, None] * MAX_VISITS + np.arange(visits)
        found = np.searchsorted(self.keys, keys)
        there = np.append(self.keys, -1)[found] == keys
        bounds = (np.where(there, np.append(self.most, 0)[found], 0) * weights[:, None]).sum(axis=0)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for visit in np.argsort(-bounds, kind="stable"):
            if bounds[visit] < max(least, 1):
                break
            first, last = self.edges[visit : visit + 2]
            sums = np.zeros(last - first, np.int64)
            for at, weight in zip(found[there[:, visit], visit], weights[there[:, visit]], strict=True):
                a, b = self.starts[at : at + 2]
                sums[self.docs[a:b] - first] += weight * self.impacts[a:b]
            high = np.flatnonzero(sums >= max(least, 1))
            ids, scores = top(np.append(ids, self.ids[first:last][high]), np.append(scores, sums[high]), k)
            least = max(least, scores[-1]) if len(scores) == k else least
        return ids, scores


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores in order, equal ones by ascending id."""
    if len(scores) > 8 * k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _answer(docs: DataFrame, queries: list[Row], item_type: str, k: int) -> DataFrame:
    """`search` for one block of queries, with ``query``, their place in the block."""
    hashes = term_hashes([q.text for q in queries])
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    postings = materialize(_postings(docs.where("doc_id is not null"), terms), "postings")
    total = postings.agg(F.count_if(F.col("n") > 0).alias("texts"), F.sum("n").alias("terms")).first()
    n, size = total.texts, total.terms or 1
    df = _document_frequencies(postings, len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    asked = [np.unique(np.searchsorted(terms, h), return_counts=True) for h in hashes]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            if batch.num_rows:
                strata = Strata(batch)
                for q, (own, times) in enumerate(asked):
                    ids, scores = kept[q]
                    more, high = strata.best(own, times * weight[own], k, scores[-1] if len(scores) == k else 1)
                    kept[q] = top(np.append(ids, more), np.append(scores, high), k)
        rows = np.repeat(np.arange(len(kept)), np.array([len(s) for _, s in kept], np.int64))
        columns = [np.concatenate([np.zeros(0, np.int64), *(x[c] for x in kept)]) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, columns)], names=["query", "doc_id", "score"])

    m = F.lit(75) + F.expr(f"(25 * n * {n}L) div {size}L")
    strata = postings.where(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "tfs").repartitionByRange("m", "doc_id")
    best = strata.sortWithinPartitions("m").mapInArrow(rank, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", place).where(F.col("rank") <= k)
    kind = f"query long, item_id {item_type}"
    ids = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], kind)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each query, with scores above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored.  Terms are the maximal runs of ASCII letters, digits and non-ASCII
    characters, A-Z as a-z.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    equal scores by ascending ``doc_id``.

    A null or empty text has no terms, so it finds nothing and is not found.  Rows without
    ``doc_id`` are left out, also from the statistics.  Each row of either table counts on
    its own: repeated queries get repeated answers, repeated documents several ranks.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    answers = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text").collect()
        if block or answers is None:
            answer = _answer(docs, block, queries.schema["item_id"].dataType.simpleString(), k)
            answer = materialize(answer, "answers") if blocks > 1 else answer
            answers = answers.unionByName(answer) if answers else answer
    return answers


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their words."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
