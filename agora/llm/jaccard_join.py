"""Near-duplicate texts: candidates by shared blocks of shingles, then exact overlaps.

Texts are rows of an incidence matrix with a column for each word shingle.  The columns are
dealt at random into blocks, more of them for larger sets: two sets that are similar enough
differ in few columns, so they agree on some whole block, and a hash of each block finds
them.  Sizes and a parity sketch then bound the overlap of rows that share a block from
above, and for what is left the overlap is counted exactly.

A group of near copies is not compared pair by pair.  First each block's members are
compared with the one among them that shares most blocks.  Members that are then linked to
each other, directly or not, need no further look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.textarrays import TextSlice, fresh_name, in_bitmap, key_bitmap, mix, row_of, text_slices
from agora.operators.graph_algorithms import connected_components
from agora.runtime import materialize
from agora.sources import read_table

#: Bits of the map that tells which texts can be wanted again.
FILTER_BITS = 1 << 26

#: Texts are cut into shingles about so many bytes at a time.
SLICE_BYTES = 1 << 19

SKETCH_WORDS = 8
_SKETCH_BITS = 64 * SKETCH_WORDS
_SKETCH = [f"s{k}" for k in range(SKETCH_WORDS)]
_LOW = np.uint64(0xFFFFFFFF)


class BlockPlan:
    """How many blocks sets of each size class use for a similarity of ``percent``.

    Sets can only be similar within a class or with the next, so a set is dealt by the plan
    of its own class and, if it is large enough for a partner there, of the next.  Of d
    columns at most that two similar sets differ in, d + 1 blocks leave one untouched for
    certain; as columns fall at random, about two thirds as many leave over ten.  Small sets
    are dealt several times, as a small block can be empty.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        firsts = [1]
        while firsts[-1] < 1 << 40:
            firsts.append(100 * firsts[-1] // percent + 1)
        self.firsts = np.array(firsts)
        most = (100 - percent) * 2 * (self.firsts[1:] - 1) // (100 + percent)
        self.blocks = np.minimum(most + 1, 10 + -(-2 * most // 3))
        self.deals = np.where(self.blocks > 1, 1 + 64 // self.firsts[:-1], 1)

    def signatures(self, shingles: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, signature) of every block that is not empty, for sets of distinct shingles."""
        own = np.searchsorted(self.firsts, sizes, side="right") - 1
        reaches = (sizes > 0) & (100 * sizes // self.percent >= self.firsts[own + 1])
        found_rows, found = [], []
        for step, used in ((0, sizes > 0), (1, reaches)):
            level = own + step
            for deal in range(int(self.deals[level[used]].max()) if used.any() else 0):
                active = used & (self.deals[np.maximum(level, 0)] > deal)
                blocks = np.where(active, self.blocks[np.maximum(level, 0)], 0)
                ends = np.cumsum(blocks)
                chosen = active[rows]
                row, x = rows[chosen], mix(shingles[chosen] + np.uint64(deal))
                place = (ends - blocks)[row] + (x % blocks[row].astype(np.uint64)).astype(np.int64)
                total = int(ends[-1])
                # sums of both halves are exact in doubles; together they identify the subset
                halves = [np.bincount(place, part.astype(np.float64), total) for part in (x & _LOW, x >> np.uint64(32))]
                full = np.flatnonzero(np.bincount(place, minlength=total))
                of = row_of(np.append(0, ends))[full]
                block = (full - (ends - blocks)[of]).astype(np.uint64)
                code = (level[of].astype(np.uint64) << np.uint64(40)) + (np.uint64(deal) << np.uint64(32)) + block
                low, high = (h[full].astype(np.uint64) for h in halves)
                found.append(mix(mix(mix(low) + high) + code))
                found_rows.append(of)
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return np.concatenate(found_rows), np.concatenate(found)


def _distinct(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts of a slice, sorted within each, and their texts."""
    hashes, offsets = part.shingles(width)
    rows = row_of(offsets)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    return hashes[new], rows[new]


def _set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(77)))])
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``, ``node`` (a hash of the set, null if empty), the parity
    sketch and the ``signatures`` of the set's blocks."""
    plan = BlockPlan(percent)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), lower=True, size=SLICE_BYTES):
                shingles, rows = _distinct(part, width)
                sizes = np.bincount(rows, minlength=part.rows)
                bits = np.bincount(rows * _SKETCH_BITS + (shingles >> np.uint64(40)).astype(np.int64) % _SKETCH_BITS, minlength=part.rows * _SKETCH_BITS)
                sketch = np.packbits((bits & 1).astype(bool)).view(np.int64).reshape(part.rows, SKETCH_WORDS)
                own, found = plan.signatures(shingles, rows, sizes)
                order = np.argsort(own, kind="stable")
                offsets = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=part.rows))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, found[order].view(np.int64))
                columns = [*(batch.column(k).slice(part.first, part.rows) for k in (0, 2)), pa.array(sizes), pa.array(_set_ids(shingles, sizes), mask=sizes == 0)]
                columns += [*(pa.array(np.ascontiguousarray(s)) for s in sketch.T), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "node", *_SKETCH, "signatures"])

    kind = f"doc_id long, text_key long, n_shingles long, node long, {', '.join(f'{s} long' for s in _SKETCH)}, signatures array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text")).mapInArrow(dealt, kind)


def _rows_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The matrix rows (``node``, ``shingles``) of the sets in ``wanted``, each from the
    text of one of its documents (``doc_id``, ``node``)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), lower=True, size=SLICE_BYTES):
                shingles, rows = _distinct(part, width)
                sizes = np.bincount(rows, minlength=part.rows)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                columns = [
                    batch.column(0).slice(part.first, part.rows),
                    pa.array(_set_ids(shingles, sizes)),
                    pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "found", "shingles"])

    bits = key_bitmap(wanted.select(F.xxhash64("doc_id").alias("key")), FILTER_BITS)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(bits, batch.column(2).to_numpy()))).select([0, 1])

    # few texts are wanted, and the others stay out of the shuffle
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    near = named.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(possible, "doc_id long, text string")
    # never a broadcast: both steps in Python would run in the same task, each in a process of its own
    texts = near.join(wanted.hint("merge"), "doc_id").select("node", "text")
    rows = texts.mapInArrow(hashed, "node long, found long, shingles array<long>")
    # ids can repeat with other texts, or with the same
    return rows.where("node = found").groupBy("node").agg(F.first("shingles").alias("shingles"))


def _may_link(percent: int) -> Column:
    """Whether sets a and b can reach the similarity, by their sizes and parity sketches.

    Two sets differ in at least as many shingles as their sketches differ in bits."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    differ = sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in _SKETCH), F.lit(0))
    return (percent * F.greatest(a, b) <= 100 * F.least(a, b)) & ((100 + percent) * differ <= (100 - percent) * (a + b))


def _links(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``user_a``, ``user_b``) whose exact overlap suffices."""
    a, b = (rows.select(F.col("node").alias(f"user_{k}"), F.col("shingles").alias(k)) for k in "ab")
    both = pairs.join(a, "user_a").join(b, "user_b")
    overlap = F.size(F.array_intersect("a", "b"))
    return both.where(100 * overlap >= percent * (F.size("a") + F.size("b") - overlap)).select("user_a", "user_b")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and
    ``text_key``, a hash of the text.

    Texts are sets of shingles of ``width`` words, without regard to ASCII case; a shorter
    text is one shingle.  Two link when their overlap is at least ``percent`` of their
    union.  ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts without
    words, and rows without ``doc_id``, link with nothing and keep their own id.  Where ids
    repeat with other texts, separate groups can have the same ``component_id``.
    """
    return _keyed_groups(docs, width, percent).drop("group")


def _keyed_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """`near_duplicate_groups` with ``group``, a key that no two groups share even where ids
    repeat; null for texts without words and rows without ``doc_id``."""
    sets = materialize(_shingle_sets(docs, width, percent), "shingle-sets")
    named = sets.where("doc_id is not null and node is not null")
    dealt = named.select("node", F.explode("signatures").alias("signature"))
    met = dealt.groupBy("signature").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    members = materialize(dealt.join(met.select("signature"), "signature").distinct(), "block-members")

    nodes = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", *_SKETCH)])
    nodes = materialize(nodes.join(members.select("node").distinct(), "node", "left_semi"), "block-nodes")
    rows = materialize(_rows_of(docs, nodes.select("doc_id", "node"), width), "matrix-rows")

    sizes = members.groupBy("signature").agg(F.count(F.lit(1)).alias("size"))
    weight = members.join(sizes, "signature").groupBy("node").agg(F.sum("size").alias("weight"))
    centres = members.join(weight, "node").groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    spokes = members.join(centres, "signature").where("node != centre").select(F.least("node", "centre").alias("x"), F.greatest("node", "centre").alias("y"))
    close = spokes.distinct().join(nodes.alias("a"), F.col("x") == F.col("a.node")).join(nodes.alias("b"), F.col("y") == F.col("b.node")).where(_may_link(percent))
    links = materialize(_links(close.select(F.col("x").alias("user_a"), F.col("y").alias("user_b")), rows, percent), "links")

    groups = connected_components(links, nodes.select(F.col("node").alias("user_id")))
    known = materialize(members.join(nodes, "node").join(groups.withColumnRenamed("user_id", "node"), "node"), "known")
    apart = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.component_id") != F.col("b.component_id"))
    rest = known.alias("a").join(known.alias("b"), apart & _may_link(percent))
    rest = rest.select(F.col("a.node").alias("user_a"), F.col("b.node").alias("user_b")).distinct()
    more = materialize(_links(rest, rows, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), nodes.select(F.col("node").alias("user_id")))

    firsts = named.groupBy("node").agg(F.min("doc_id").alias("first"))
    grouped = firsts.join(groups.withColumnRenamed("user_id", "node"), "node", "left")
    grouped = materialize(grouped.select("node", "first", F.coalesce("component_id", "node").alias("group")), "groups")
    least = materialize(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "least")
    labels = materialize(grouped.join(least, "group").select("node", "component_id", "group"), "labels")
    kept = sets.select("doc_id", "n_shingles", "text_key", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
    return kept.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "group"
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates, columns unchanged: of each group one row of the
    smallest ``doc_id`` stays.

    Rows without ``doc_id`` all stay.  Of texts without words one per ``doc_id`` stays."""
    groups = _keyed_groups(docs, width, percent).where("doc_id is not null")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    firsts = groups.groupBy("group", F.when(F.col("group").isNull(), F.col("doc_id"))).agg(first).select("first.*")
    key = fresh_name(docs, "text_key")
    firsts = firsts.withColumnRenamed("text_key", key)
    keyed = docs.withColumn(key, F.xxhash64("text"))
    kept = keyed.join(firsts, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 90% of their 3-word shingles with another."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=90).drop("text_key")
