"""Removing passages that an earlier document already holds, judged on bytes.

A byte goes when some 50-byte string over it also starts in a document with a smaller id.
Sorting all suffixes of a corpus would move many times its size, so suffixes are sampled:
of every 50-byte window the place where its least 16-byte hash begins.  Equal windows have
their sample at the same place, so equal strings meet in one bucket.  Only samples that two
documents share go on, with the bytes around them; each bucket is then sorted by document
and compared window by window, with only the bucket at hand in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textarrays import TextSlice, text_slices
from agora.runtime import materialize
from agora.sources import read_table

LENGTH = 50
GRAM = 16
REACH = LENGTH - GRAM  # most bytes between a window's start and its sample
AROUND = REACH + LENGTH

_PLACE_BITS = np.uint64((1 << 30) - 1)
_BUCKET_ROWS = 20_000
_POWERS = np.multiply.accumulate(np.append(np.uint64(1), np.full(AROUND, 0x9E3779B97F4A7C15, np.uint64)))


def samples(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sampled places of all texts: text, place, first and last window, and 16-byte hash.

    Places and windows are byte positions in the slice."""
    size = len(part.data)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    grams = part.run_hashes(GRAM)
    least, width = (grams & ~_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= REACH + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    windows = np.maximum(np.diff(part.offsets) - LENGTH + 1, 0)
    rows = np.repeat(np.arange(part.rows), windows)
    inside = np.arange(len(rows)) + np.repeat(part.offsets[:-1] - np.cumsum(windows) + windows, windows)
    places = (least[inside] & _PLACE_BITS).astype(np.int64)
    new = np.append(True, (places[1:] != places[:-1]) | (rows[1:] != rows[:-1]))[: len(places)]
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(places))[: len(firsts)] - 1
    return rows[firsts], places[firsts], inside[firsts], inside[lasts], grams[places[firsts]]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(2)):
            rows, places, _, _, grams = samples(part)
            taken = pa.array(part.first + rows)
            columns = [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(places - part.offsets[rows]), pa.array(grams.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "place", "gram"])


def _surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the places listed with each text, the bytes around and the windows to judge."""
    for batch in batches:
        for part in text_slices(batch.column(2)):
            rows, places, first, last, grams = samples(part)
            listed = batch.column(3).slice(part.first, part.rows)
            wanted = listed.flatten().to_numpy() + np.repeat(part.offsets[:-1], listed.value_lengths().to_numpy())
            chosen = np.isin(places, wanted)
            rows, places, first, last, grams = (x[chosen] for x in (rows, places, first, last, grams))
            around = part.data[np.clip(places[:, None] + np.arange(-REACH, LENGTH), 0, len(part.data) - 1)]
            taken = pa.array(part.first + rows)
            columns = [
                batch.column(0).take(taken), batch.column(1).take(taken), pa.array(places - part.offsets[rows]),
                pa.array((places - last).astype(np.int32)), pa.array((places - first).astype(np.int32)), pa.array(grams.view(np.int64)),
                pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * AROUND).astype(np.int32)), pa.py_buffer(around.tobytes())]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "place", "least", "most", "gram", "around"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which windows of each sample an earlier document holds, as bits by distance.

    Rows come sorted by bucket and document, so a window's first document is the one with
    the smallest id; those of the bucket still open are kept for the next rows."""
    open_gram, known, owners = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for whole in batches:
        for k in range(0, len(whole), _BUCKET_ROWS):
            batch = whole.slice(k, _BUCKET_ROWS)
            docs, least, most, grams = (batch.column(c).to_numpy() for c in (0, 3, 4, 5))
            data = np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint8).reshape(-1, AROUND)
            codes = (data.astype(np.uint64) + np.uint64(1)) * _POWERS[:AROUND]
            sums = np.concatenate([np.zeros((len(docs), 1), np.uint64), np.cumsum(codes, axis=1)], axis=1)
            rows, shifts, keys = [], [], []
            for shift in range(REACH + 1):
                row = np.flatnonzero((least <= shift) & (shift <= most))
                rows.append(row)
                shifts.append(np.full(len(row), shift))
                keys.append((sums[row, AROUND - shift] - sums[row, REACH - shift]) * _POWERS[shift] + grams[row].view(np.uint64) * np.uint64(31))
            rows, shifts, keys = np.concatenate(rows), np.concatenate(shifts), np.concatenate(keys)
            order = np.argsort(rows, kind="stable")
            rows, shifts, keys = rows[order], shifts[order], keys[order]
            if open_gram != grams[0]:
                known, owners = known[:0], owners[:0]
            every, first, same = np.unique(np.concatenate([known, keys]), return_index=True, return_inverse=True)
            owner = np.concatenate([owners, docs[rows]])[first]
            repeated = owner[same[len(known) :]] < docs[rows]
            bits = np.zeros(len(docs), np.int64)
            np.bitwise_or.at(bits, rows[repeated], np.int64(1) << shifts[repeated])
            of = np.concatenate([np.full(len(known), grams[0]), grams[rows]])[first]
            open_gram, known, owners = grams[-1], every[of == grams[-1]], owner[of == grams[-1]]
            hit = pa.array(np.flatnonzero(bits))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(hit) for c in (0, 1, 2)), pa.array(bits).take(hit)], names=["doc_id", "text_key", "place", "bits"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for batch in batches:
        out = []
        for k in range(len(batch)):
            data = np.frombuffer((batch.column(1)[k].as_py() or "").encode(), np.uint8)
            marks = np.zeros(len(data) + 1, np.int64)
            if batch.column(3)[k].as_py() and len(data) >= LENGTH:
                marks[0] = 1
            elif batch.column(2)[k].is_valid:
                found = batch.column(2)[k].values
                places, bits = found.field(0).to_numpy(), found.field(1).to_numpy()
                row, shift = np.nonzero((bits[:, None] >> np.arange(REACH + 1)) & 1)
                np.add.at(marks, places[row] - shift, 1)
                np.add.at(marks, places[row] - shift + LENGTH, -1)
            gone = np.cumsum(marks[:-1]) > 0
            spans = int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())
            out.append([batch.column(0)[k].as_py(), len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "kept_sha256" else pa.int64()) for c, n in zip(zip(*out, strict=True), names, strict=True)], names=names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove repeated passages; one row per row of ``docs``, described by its digest.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the bytes that stay.  Null texts are empty.  Rows without ``doc_id``
    lose nothing and take nothing from others; rows that share an id do not affect each
    other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text", F.length("text")).alias("text_key"), "text")
    named = texts.where("doc_id is not null and text is not null")
    rows = named.mapInArrow(_sampled, "doc_id long, text_key long, place long, gram long").repartition("gram")
    # of equal texts only the first is compared; the others go whole
    single = rows.groupBy("gram", "text_key", "place").agg(F.min("doc_id").alias("doc_id"))
    bucket = Window.partitionBy("gram")
    shared = single.withColumns({"low": F.min("doc_id").over(bucket), "high": F.max("doc_id").over(bucket)}).where("low < high")
    shared = materialize(shared.select("doc_id", "text_key", "place"), "shared-samples")
    listed = shared.groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("places"))
    around = named.join(listed, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "places")
    kind = "doc_id long, text_key long, place long, least int, most int, gram long, around binary"
    ordered = around.mapInArrow(_surrounded, kind).repartition("gram").sortWithinPartitions("gram", "doc_id")
    found = materialize(ordered.mapInArrow(_compared, "doc_id long, text_key long, place long, bits long"), "repeats")
    found = found.distinct().groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("place", "bits")).alias("found"))

    ids = materialize(named.select("doc_id", "text_key"), "text-keys")
    firsts = materialize(ids.groupBy("text_key").agg(F.min("doc_id").alias("first")), "first-texts")
    copies = ids.join(firsts, "text_key").where("doc_id > first").select("doc_id", "text_key", F.lit(True).alias("copy")).distinct()
    marks = found.join(copies, ["doc_id", "text_key"], "full")
    final = texts.join(marks, ["doc_id", "text_key"], "left").select("doc_id", "text", "found", F.coalesce("copy", F.lit(False)).alias("copy"))
    return final.mapInArrow(_cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of all ``documents`` without passages of 50 bytes from earlier ones."""
    return without_repeats(read_table(spark, data_dir, "documents"))
