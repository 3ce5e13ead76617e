"""Text columns as numpy arrays: bytes, words, shingles and their 64-bit hashes.

Operators that look at every byte or word of a text work on whole Arrow batches here, a
few megabytes at a time, so a task's memory depends on its longest text and not on the
number of rows.  A word is a maximal run of bytes other than the space and the control
characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finaliser)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=False)
        x = x ^ (x >> np.uint64(30))
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _size_class(n: int) -> int:
    return max(1 << 16, 1 << int(n).bit_length())


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their bytes end to end, and where each begins.

    ``first`` is the row of the batch that the slice starts with; null texts are empty.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    lower: bool = False

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def prefix(self) -> np.ndarray:
        """Running polynomial hash before each byte, from which `span_hashes` takes any
        substring's hash."""
        codes = (_LOWER_CODES if self.lower else _BYTE_CODES)[self.data]
        codes *= _powers(_size_class(len(codes)), _BASE)[: len(codes)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, equal for equal strings."""
        shift = _powers(_size_class(len(self.data)), _INVERSE)
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.prefix[ends] - self.prefix[starts]) * shift[starts] + lengths)

    def run_hashes(self, size: int) -> np.ndarray:
        """A hash of the ``size`` bytes from each place of the slice on."""
        count = len(self.data) - size + 1
        return mix((self.prefix[size:] - self.prefix[:count]) * _powers(_size_class(len(self.data)), _INVERSE)[:count])

    @cached_property
    def spaces(self) -> np.ndarray:
        return _SPACE[self.data]

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word; words never cross texts."""
        solid = np.concatenate([[False], ~self.spaces, [False]])
        begins = solid[1:] & ~solid[:-1]
        stops = solid[:-1] & ~solid[1:]
        inner = self.offsets[1:-1]
        inside = inner[solid[inner] & solid[inner + 1]]
        begins[inside] = True
        stops[inside] = True
        return np.flatnonzero(begins), np.flatnonzero(stops)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.word_spans)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and the offsets of each text's runs.

        A text with fewer words, but at least one, has its whole word sequence as its
        single shingle.
        """
        words, offsets = self.word_hashes, self.word_offsets
        counts = np.diff(offsets)
        runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        out_offsets = np.concatenate([[0], np.cumsum(runs)])
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        starts = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], runs)
        short = np.repeat(np.where(counts < width, counts, width), runs)
        total = np.zeros(len(starts), np.uint64)
        factors = _powers(1 << 16, 0xD6E8FEB86659FD93)
        for k in range(width):
            part = padded[starts + k] * factors[k + 1]
            total += part if (counts >= width).all() else np.where(k < short, part, np.uint64(0))
        return mix(total + short.astype(np.uint64)), out_offsets


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each element belongs to, given the rows' offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def seen_before(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, whether its row holds the same key earlier, and whether it holds
    it elsewhere at all."""
    own = mix(keys + mix(rows.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    earlier, anywhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return earlier, anywhere


def text_slices(column: pa.Array, lower: bool = False, size: int = SLICE_BYTES, kind: type[TextSlice] = TextSlice) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``size`` bytes, at least one text each.

    With ``lower``, hashes treat A-Z as a-z.  A ``kind`` of slice can have words of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(n, max(start + 1, end))
        cut = offsets[start : end + 1]
        yield kind(start, data[cut[0] : cut[-1]], cut - cut[0], lower)
        start = end


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def key_bitmap(table: DataFrame, size: int) -> np.ndarray:
    """A map of ``size`` bits, in which those of all values of the long column ``key`` are set.

    It costs the driver and each task ``size / 8`` bytes, however many keys there are; with
    more keys it lets more others through (see `in_bitmap`)."""
    place = F.pmod("key", F.lit(size))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = table.groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the signed ``keys`` can be in the map: true for all that are."""
    place = keys % (64 * len(bits))
    return (bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
