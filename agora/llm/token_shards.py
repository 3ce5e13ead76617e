"""Token ids in binary shards, with a minimal perfect hash index per shard.

A folder holds one pair of files for each shard and a ``manifest`` table:

* ``*.ids``: the ids of the shard's documents end to end, as little-endian unsigned
  integers of two or four bytes, each document closed by the end id.
* ``*.idx``: a numpy archive.  ``keys`` and ``starts`` list the documents in order.
  ``sizes``, ``words`` and ``counts`` are the perfect hash of the keys; its numbers lead to ``rows``,
  a key's first document, and ``prints``, 32 bits that tell other keys apart.
* ``manifest``: per shard its number, files, first and last key, and counts.

Shards hold ascending key ranges.  One look into the manifest names the shard of a key,
and the hash gives its place in constant time.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.perfect_hash import PerfectHash
from agora.llm.textarrays import mix, text_slices
from agora.llm.tokens import column_encoder
from agora.runtime import scratch_path
from agora.sources import read_table

SLICE_BYTES = 1 << 20
READ_IDS = 1 << 20

MANIFEST = "shard long, name string, first_key long, last_key long, n_docs long, n_ids long, id_bytes int"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, for plain paths and for URIs of shared stores."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _index(keys: np.ndarray, has_key: np.ndarray, lengths: np.ndarray) -> bytes:
    """The ``.idx`` file of documents with these keys, in order, and id counts."""
    named = np.flatnonzero(has_key)
    distinct, first = np.unique(keys[named], return_index=True)
    codes = distinct.astype(np.uint64)
    perfect = PerfectHash.build(codes)
    rows, prints = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.uint32)
    place = perfect(codes)
    rows[place], prints[place] = named[first], _prints(codes)
    out = io.BytesIO()
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    np.savez(
        out, keys=keys, has_key=has_key, starts=starts, rows=rows, prints=prints,
        sizes=perfect.sizes, words=perfect.words, counts=perfect.counts,
    )
    return out.getvalue()


class TokenShard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, name: str, id_bytes: int) -> None:
        store, base = _store(folder)
        with store.open_input_file(f"{base}/{name}.idx") as file:
            held = np.load(io.BytesIO(file.read()))
            self.keys, self.has_key, self.starts = held["keys"], held["has_key"], held["starts"]
            self.rows, self.prints = held["rows"], held["prints"]
            self.perfect = PerfectHash(held["sizes"], held["words"], held["counts"])
        self.payload = store.open_input_file(f"{base}/{name}.ids")
        self.kind = np.dtype(f"<u{id_bytes}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key's first document, -1 for keys that the shard lacks."""
        codes = keys.astype(np.uint64)
        place = self.perfect(codes)
        known = (place >= 0) & (len(self.rows) > 0)
        known[known] = self.prints[place[known]] == _prints(codes[known])
        return np.where(known, self.rows[np.where(known, place, 0)] if len(self.rows) else -1, -1)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from one position of the shard to another."""
        size = self.kind.itemsize
        return np.frombuffer(self.payload.read_at((end - start) * size, start * size), self.kind)

    def document(self, key: int) -> np.ndarray | None:
        """The ids of the first document with this key."""
        row = int(self.find(np.array([key]))[0])
        return None if row < 0 else self.ids(self.starts[row], self.starts[row + 1])


class TokenFolder:
    """A folder of shards, opened to look up documents by key.

    The manifest, one row for each shard, is held in memory, and so are the indexes of the
    ``open_shards`` shards used last.
    """

    def __init__(self, spark: SparkSession, folder: str, open_shards: int = 16) -> None:
        manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").where("last_key IS NOT NULL")
        self.shards = manifest.orderBy("shard").collect()
        self.last_keys = [shard.last_key for shard in self.shards]
        self.open = lru_cache(open_shards)(lambda name, id_bytes: TokenShard(folder, name, id_bytes))

    def document(self, key: int) -> np.ndarray | None:
        """The ids of the first document with this key, or nothing for an unknown key."""
        place = bisect_left(self.last_keys, key)
        if place == len(self.shards):
            return None
        return self.open(self.shards[place].name, self.shards[place].id_bytes).document(key)


def write_token_shards(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Encode ``docs`` into a new ``folder`` of shards, in ascending order of ``key``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, read by the driver.  Null keys
    come first and cannot be looked up; null texts are empty; rows that share a key lie
    side by side, ordered by a hash of the text.  The number of shards follows the
    session's shuffle partitions.  A task that is run again writes new files, and the
    manifest names only those of the attempt that counted.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    id_bytes = 2 if column_encoder(definition).tokenizer.get_vocab_size() <= 1 << 16 else 4
    store, base = _store(folder)
    store.create_dir(base)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store_here = column_encoder(definition), _store(folder)[0]
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        keys, lengths = [], []
        with store_here.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0))
                for part in text_slices(batch.column(1), size=SLICE_BYTES):
                    ids, sizes = encoder.encode(part, end_id)
                    out.write(ids.astype(f"<u{id_bytes}").tobytes())
                    lengths.append(sizes)
        if not lengths:
            store_here.delete_file(f"{base}/{name}.ids")
            return
        own = pa.chunked_array(keys, pa.int64())
        has_key = own.is_valid().to_numpy()
        plain, sizes = own.fill_null(0).to_numpy(), np.concatenate(lengths)
        with store_here.open_output_stream(f"{base}/{name}.idx") as out:
            out.write(_index(plain, has_key, sizes))
        named = plain[has_key]
        ends = [int(named[0]), int(named[-1])] if len(named) else [None, None]
        row = [shard, name, *ends, len(sizes), int(sizes.sum()), id_bytes]
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4, pa.int32()]
        names = ["shard", "name", "first_key", "last_key", "n_docs", "n_ids", "id_bytes"]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    shards = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    shards.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of shards, from its files alone.

    Returns the document's ``key``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of the ids as four-byte little-endian integers).
    Each task reads whole shards, a few megabytes of ids at a time.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("shard", "name", "id_bytes", F.coalesce(before, F.lit(0)).alias("before"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = TokenShard(folder, row["name"], row["id_bytes"])
            # by the index where a key has one document, else by the order of the file
            rows = np.arange(len(shard.keys))
            found = shard.find(shard.keys)
            single = shard.has_key & (np.bincount(found[shard.has_key], minlength=len(rows))[found] == 1)
            rows[single] = found[single]
            starts, ends = shard.starts[rows], shard.starts[rows + 1]
            first = 0
            while first < len(rows):
                last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_IDS, side="right")))
                ids = shard.ids(starts[first], ends[last - 1]).astype("<u4")
                cut = zip(starts[first:last] - starts[first], ends[first:last] - starts[first], strict=True)
                sums = [zlib.crc32(ids[a:b]) for a, b in cut]
                keys = pa.array(shard.keys[first:last], mask=~shard.has_key[first:last])
                columns = [keys, starts[first:last] + row["before"], (ends - starts)[first:last], np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "start", "n_tokens", "ids_crc32"])
                first = last

    spread = shards.repartition(max(1, manifest.count()), "shard")
    return spread.mapInArrow(digest, "key long, start long, n_tokens long, ids_crc32 long")


def token_shards(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all ``documents`` into shards and return each one's place and checksum.

    The shards go to a new folder under the session's checkpoint folder.  ``tokenizer``
    defaults to ``byte_bpe_50k.json`` in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    return shard_digests(read_table(spark, data_dir, "documents"), tokenizer)


def shard_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as shards into a new folder and read their digests back."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "token-shards")
    write_token_shards(docs, folder, tokenizer or default_tokenizer())
    return read_token_digests(spark, folder).withColumnRenamed("key", "doc_id")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
