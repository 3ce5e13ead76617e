"""Finding benchmark items inside documents by size-partitioned MinHash containment.

An item of a few dozen words is a tiny part of a long document, so their sets as wholes
are never similar.  Here items are partitioned by size, and for each partition a document
is cut into overlapping windows, each long enough to hold any item of the partition at any
place.  A window that holds an item shares a good part of its shingles with it, so some of
their MinHash values agree.  The least hash of a window is rarely one of a very short item,
so short items are looked up by their shingles instead.  The pairs found are then verified
by exact containment: the share of the item's shingles that the whole document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.textarrays import fresh_name, row_of, text_slices
from agora.sources import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 32
BLOCK_ITEMS = 5_000

#: Items of at most so many distinct shingles are looked up by them.  It is also the most
#: shingles of an item in the first partition; each next partition doubles it.
STRIDE = 16

#: Odd factors, each of which orders all 64-bit hashes anew.
_ORDERS = np.random.default_rng(17).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64(0xFFFF)
_KEY_BITS = np.uint64(0xFFFFF)


class ItemIndex:
    """A block of benchmark items, ready to be found in texts.

    Partition p holds the items of up to ``STRIDE * 2**p`` shingles.  Its windows are two
    such strides long and begin at every stride, so any item lies whole in one of them.

    A short item has keys instead: one shingle more than a text that holds it can lack, so
    every such text has a key.
    """

    def __init__(self, texts: list[str | None]) -> None:
        parts = [p.shingles(SHINGLE_WORDS) for p in text_slices(pa.array(texts, pa.string()), lower=True)]
        runs = [hashes[a:b] for hashes, o in parts for a, b in zip(o[:-1], o[1:], strict=True)]
        self.shingles = [np.unique(r) for r in runs]
        #: For each partition and order: the items by their least hash, and a quick filter.
        self.least: dict[int, list[tuple[dict[int, list[int]], np.ndarray]]] = {}
        values, common = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]), return_counts=True)
        keys: list[tuple[int, int]] = []
        for item, run in enumerate(runs):
            own = self.shingles[item]
            if 0 < len(own) <= STRIDE:
                # shingles that few items share lead to few wrong pairs
                rarest = own[np.argsort(common[np.searchsorted(values, own)], kind="stable")]
                keys += [(int(k), item) for k in rarest[: len(own) - int(np.ceil(MIN_CONTAINMENT * len(own))) + 1]]
            elif len(run):
                partition = max(0, int(np.ceil(np.log2(len(run) / STRIDE))))
                orders = self.least.setdefault(partition, [({}, np.zeros(1 << 16, bool)) for _ in _ORDERS])
                for (items, seen), least in zip(orders, (run[:, None] * _ORDERS).min(axis=0), strict=True):
                    items.setdefault(int(least), []).append(item)
                    seen[int(least & _LOW_BITS)] = True
        keys.sort()
        self.keys = np.array([k for k, _ in keys], np.uint64)
        self.key_items = np.array([item for _, item in keys], np.int64)
        self.key_seen = np.zeros(1 << 20, bool)
        self.key_seen[self.keys & _KEY_BITS] = True

    def _short_candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs of which the text has a key of the short item."""
        at = np.flatnonzero(self.key_seen[shingles & _KEY_BITS])
        first, last = (np.searchsorted(self.keys, shingles[at], side) for side in ("left", "right"))
        counts = last - first
        place = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        rows = np.searchsorted(offsets, np.repeat(at, counts), side="right") - 1
        return set(zip(rows.tolist(), self.key_items[place].tolist(), strict=True))

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs of which a window and the item agree in a MinHash value."""
        if not self.least:
            return set()
        blocks = -(-np.diff(offsets) // STRIDE)
        rows = row_of(np.concatenate([[0], np.cumsum(blocks)]))
        place = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = offsets[rows] + STRIDE * place
        found = set()
        for h, order in enumerate(_ORDERS):
            # least hash in each stride of each text; two neighbours make a window
            least, row, at = np.minimum.reduceat(shingles * order, starts), rows, place
            for partition in range(max(self.least) + 1):
                if partition in self.least:
                    items, seen = self.least[partition][h]
                    window = least.copy()
                    window[:-1] = np.where(row[1:] == row[:-1], np.minimum(least[1:], least[:-1]), least[:-1])
                    for k in np.flatnonzero(seen[window & _LOW_BITS]):
                        found.update((int(row[k]), item) for item in items.get(int(window[k]), ()))
                even = np.flatnonzero(at % 2 == 0)
                least, row, at = np.minimum.reduceat(least, even), row[even], at[even] // 2
        return found

    def find(self, shingles: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, shared shingles) wherever a text holds enough of an item.

        The texts' shingles lie end to end, from one offset to the next.
        """
        if not len(shingles):
            return []
        out = []
        for row, item in sorted(self._candidates(shingles, offsets) | self._short_candidates(shingles, offsets)):
            own = self.shingles[item]
            shared = int(np.isin(own, shingles[offsets[row] : offsets[row + 1]]).sum())
            if shared >= MIN_CONTAINMENT * len(own):
                out.append((row, item, shared))
        return out


_LEAK = T.StructType([T.StructField(n, T.LongType()) for n in ("item_id", "n_shared", "n_shingles")])


def _with_leaks(docs: DataFrame, ids: list[int | None], index: ItemIndex, text: str, name: str) -> DataFrame:
    position = docs.columns.index(text)
    sizes = [len(s) for s in index.shingles]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(position), lower=True):
                leaks: list[list[dict]] = [[] for _ in range(part.rows)]
                for row, item, shared in index.find(*part.shingles(SHINGLE_WORDS)):
                    leaks[row].append({"item_id": ids[item], "n_shared": shared, "n_shingles": sizes[item]})
                kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in _LEAK]))
                rows = batch.slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(leaks, kind)], names=[*rows.schema.names, name])

    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(_LEAK))]))


def with_benchmark_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """Append an array of the benchmark items that each text holds; return it with its name.

    ``items`` has ``item_id`` and ``text``.  Words are compared without regard to ASCII case
    and white space.  An item counts as held when the text has 80% of its 5-word shingles;
    one of fewer words is a single shingle, found only in a text of the same words.  Null
    and empty texts hold and are nothing.  Items of up to 16 shingles are always found.  A
    longer one must stand in one place, and can be missed: by calculation at most one in
    10,000 that stand whole, and one in 1,000 of which 80% is there.  The items go to the tasks in blocks of about
    5,000, one pass over the texts for each block.
    """
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    name, found = fresh_name(docs, "leaks"), []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text")
        rows = block.orderBy("item_id", "text").collect()
        found.append(fresh_name(docs, "leaks"))
        docs = _with_leaks(docs, [r[0] for r in rows], ItemIndex([r[1] for r in rows]), text, found[-1])
    together = F.concat(*found)
    return docs.withColumn(name, together).drop(*found[1:]), name


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, columns unchanged."""
    searched, leaks = with_benchmark_leaks(docs, items)
    return searched.where(F.size(leaks) == 0).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item.

    Returns ``doc_id``, ``item_id``, ``n_shared`` (shingles of the item in the document) and
    ``n_shingles`` (those of the item); a document with several items gives several rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    searched, leaks = with_benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return searched.select("doc_id", F.inline(leaks))
