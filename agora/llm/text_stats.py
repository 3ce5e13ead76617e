"""Counts of every text that quality rules and classifiers read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.textarrays import TextSlice, fresh_name, row_of, seen_before, text_slices

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: First bytes of the UTF-8 characters that can stand in words.
_WORD_CHAR_STARTS = [b for b in range(256) if not 128 <= b < 192 and b not in (32, *range(9, 14))]

#: What each count holds.
TEXT_STATS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line of the text",
    "n_repeat_words": f"words in {REPEAT_WINDOW}-word windows that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_upper": "letters A to Z",
    "n_lower": "letters a to z",
    "n_digits": "digits 0 to 9",
    "n_marks": "characters of .,;:!?",
    "n_shouts": "exclamation marks",
    "n_distinct_words": "different words",
}


def _lines(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Which text each line with a word belongs to, and whether it repeats an earlier one."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.union1d(part.offsets[:-1], breaks + 1)
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data))
    ends = np.where((ends > starts) & (part.data[ends - 1] == 10), ends - 1, ends)
    words = part.word_spans[0]
    full = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[full], ends[full]
    rows = np.searchsorted(part.offsets, starts, side="right") - 1
    return rows, seen_before(part.span_hashes(starts, ends), rows)[0]


def _repeated_words(part: TextSlice) -> np.ndarray:
    """Whether each word lies in a window that its text holds twice or more."""
    words = len(part.word_hashes)
    hashes, offsets = part.shingles(REPEAT_WINDOW)
    rows = row_of(offsets)
    repeated = np.flatnonzero(seen_before(hashes, rows)[1])
    starts = repeated + (part.word_offsets[:-1] - offsets[:-1])[rows[repeated]]
    cover = np.zeros(words + REPEAT_WINDOW + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + REPEAT_WINDOW, -1)
    return np.cumsum(cover)[:words] > 0


def slice_stats(part: TextSlice) -> dict[str, np.ndarray]:
    """The counts of `TEXT_STATS` for each text of a slice."""
    # how often each text holds each byte value
    bytes_held = np.bincount(row_of(part.offsets) * 256 + part.data, minlength=256 * part.rows).reshape(-1, 256)
    count = lambda values: bytes_held[:, list(values)].sum(axis=1)
    line_rows, line_repeats = _lines(part)
    word_rows = row_of(part.word_offsets)
    word_repeats = seen_before(part.word_hashes, word_rows)[0]
    by_row = lambda rows: np.bincount(rows, minlength=part.rows)
    return {
        "n_words": np.diff(part.word_offsets),
        "word_chars": count(_WORD_CHAR_STARTS),
        "n_symbols": count(SYMBOLS.encode()),
        "n_dup_lines": by_row(line_rows[line_repeats]),
        "n_repeat_words": by_row(word_rows[_repeated_words(part)]),
        "n_lines": by_row(line_rows),
        "n_upper": count(range(65, 91)),
        "n_lower": count(range(97, 123)),
        "n_digits": count(range(48, 58)),
        "n_marks": count(b".,;:!?"),
        "n_shouts": count(b"!"),
        "n_distinct_words": by_row(word_rows[~word_repeats]),
    }


def with_text_stats(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """Append one struct column with the counts of `TEXT_STATS`; return it with its name.

    All rows and columns stay.  The struct's name is ``stats``, or longer if ``docs`` has
    such a column.  A null text counts as empty: all counts are 0.
    """
    name = fresh_name(docs, "stats")
    kind = T.StructType([T.StructField(c, T.LongType(), False) for c in TEXT_STATS])
    schema = T.StructType([*docs.schema.fields, T.StructField(name, kind, False)])
    position = docs.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(position)):
                rows = batch.slice(part.first, part.rows)
                values = [pa.array(v.astype(np.int64)) for v in slice_stats(part).values()]
                stats = pa.StructArray.from_arrays(values, names=list(TEXT_STATS))
                yield pa.RecordBatch.from_arrays([*rows.columns, stats], names=[*rows.schema.names, name])

    return docs.mapInArrow(count, schema), name


def stat_ratios(stats: str) -> dict[str, F.Column]:
    """Shares and means that do not depend on a text's length, from a struct of counts."""
    part = lambda a, b: F.coalesce(F.try_divide(F.col(stats)[a].cast("double"), F.col(stats)[b]), F.lit(0.0))
    return {
        "words": F.log1p(F.col(stats)["n_words"].cast("double")),
        "word_length": part("word_chars", "n_words"),
        "symbols": part("n_symbols", "n_words"),
        "repeated_lines": part("n_dup_lines", "n_lines"),
        "repeated_words": part("n_repeat_words", "n_words"),
        "capitals": part("n_upper", "word_chars"),
        "digits": part("n_digits", "word_chars"),
        "marks": part("n_marks", "n_words"),
        "shouts": part("n_shouts", "n_words"),
        "distinct_words": part("n_distinct_words", "n_words"),
    }
