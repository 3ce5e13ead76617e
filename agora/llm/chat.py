"""Chat conversations as training text, assembled column-wise, and their loss mask.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
break.  Control strings of common templates get a backslash after their first character
where they stand in a text or role, so none can be taken for a real one, and reading takes
it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.runtime import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"

#: What follows the first character of each control string.
_AFTER_ANGLE = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>"
_AFTER_BRACKET = r"/?INST\]"
_ESCAPES = ((f"<(\\\\*)({_AFTER_ANGLE})", r"<\\\1\2"), (f"\\[(\\\\*)({_AFTER_BRACKET})", r"[\\\1\2"))
_UNESCAPE = re.compile(f"<\\\\(\\\\*(?:{_AFTER_ANGLE}))|\\[\\\\(\\\\*{_AFTER_BRACKET})")
_TURN = re.compile(re.escape(START) + "(.*?)\n(.*?)" + re.escape(END), re.DOTALL)

SLICE_BYTES = 4 << 20
PART_BYTES = 16 << 20

FORMATTED = "conv_id long, part int, text string, loss_starts array<long>, loss_ends array<long>"


def escape(column: pa.Array) -> pa.Array:
    """Disarm the control strings in a column of texts."""
    for pattern, disarmed in _ESCAPES:
        column = pc.replace_substring_regex(column, pattern, disarmed)
    return column


def unescape(text: str) -> str:
    """The text as it was before `escape`."""
    return _UNESCAPE.sub(lambda m: "<" + m[1] if m[1] is not None else "[" + m[2], text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(column.buffers()[2] or b"", np.uint8)


def _assemble(turns: pa.Table, firsts: np.ndarray, part: int) -> pa.RecordBatch:
    """One row per conversation, of which ``firsts`` are the first turns.

    Every turn is five segments: marker, role, line break, text, marker.  Their lengths
    give each segment's place in one buffer, which a single gather fills.
    """
    n = len(turns)
    role = pc.replace_substring(pc.replace_substring(turns["role"].combine_chunks(), "\\", "\\\\"), "\n", "\\n")
    (role_at, roles), (text_at, texts) = _bytes(escape(role)), _bytes(escape(turns["text"].combine_chunks()))
    fixed = np.frombuffer(f"{START}\n{END}".encode(), np.uint8)
    begin, size = np.zeros((2, n, 5), np.int64)
    begin[:, 1], size[:, 1] = role_at[:-1] + len(fixed), np.diff(role_at)
    begin[:, 3], size[:, 3] = text_at[:-1] + len(fixed) + len(roles), np.diff(text_at)
    size[:, 0], size[:, 2], size[:, 4] = len(START), 1, len(END)
    begin[:, 2], begin[:, 4] = len(START), len(START) + 1
    stops = np.cumsum(size)
    shift = np.repeat(begin.ravel() - stops + size.ravel(), size.ravel())
    out = np.concatenate([fixed, roles, texts])[np.arange(stops[-1]) + shift]
    ends = np.append(firsts[1:], n)
    bounds = np.concatenate([[0], stops[5 * ends - 1]])
    learned = np.flatnonzero(pc.equal(turns["role"], LOSS_ROLE).to_numpy())
    own = np.searchsorted(firsts, learned, side="right") - 1
    spans = np.searchsorted(learned, np.append(firsts, n)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(spans, stops[5 * learned + k] - bounds[own]) for k in (2, 3)]
    text = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())
    parts = np.zeros(len(firsts), np.int32)
    parts[0] = part
    conv = turns["conv_id"].combine_chunks().take(pa.array(firsts))
    return pa.RecordBatch.from_arrays([conv, pa.array(parts), text, *lists], names=["conv_id", "part", "text", "loss_starts", "loss_ends"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; only the conversation that is still open is held back.

    Of a conversation beyond `PART_BYTES`, ``part`` rows went out and ``begun`` is its id.
    """
    held, part, begun = None, 0, None
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for k in range(0, len(batch), step):
            turns = pa.Table.from_batches([batch.slice(k, step)])
            if held is not None:
                turns = pa.concat_tables([held, turns])
            ids = turns["conv_id"]
            if part and ids[0].as_py() != begun:
                part = 0
            codes = np.stack([ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy()])
            firsts = np.flatnonzero(np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0)))
            last = int(firsts[-1])
            if last:
                yield _assemble(turns.slice(0, last), firsts[:-1], part)
                part = 0
            held = turns.slice(last)
            if held.nbytes > PART_BYTES:
                yield _assemble(held, np.zeros(1, np.int64), part)
                held, part, begun = None, part + 1, ids[last].as_py()
    if held is not None:
        yield _assemble(held, np.zeros(1, np.int64), part)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``part``, ``text`` and the spans to learn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns stand in the order of ``turn``, then role and text; null texts and roles are
    empty, and turns without a conversation id form one conversation.  ``loss_starts`` and
    ``loss_ends`` are byte positions in ``text`` around each assistant text.  Only a
    conversation of many megabytes takes several rows, numbered by ``part`` and cut between
    turns, so that a task never holds more.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
    )
    order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return order.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse sorted rows of `format_conversations`, hashing as they pass."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    out: list[list] = []
    for row in (row for batch in batches for part in _small(batch) for row in part.to_pylist()):
        if row["part"] == 0:
            if len(out) > 1000:
                yield _finished(out, names)
                out = []
            out.append([row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
        now, text = out[-1], row["text"]
        now[5] += len(text)
        for role, said in _TURN.findall(text):
            now[1] += 1
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
            now[2].update(f"{role}\n{unescape(said)}\n".encode())
        raw = text.encode()
        for start, end in zip(row["loss_starts"], row["loss_ends"], strict=True):
            learned = unescape(raw[start:end].decode())
            now[3] += len(learned)
            now[4].update(learned.encode())
    if out:
        yield _finished(out, names)


def _small(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    step = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
    return (batch.slice(k, step) for k in range(0, len(batch), step))


def _finished(rows: list[list], names: list[str]) -> pa.RecordBatch:
    columns = [[v if k not in (2, 4) else v.hexdigest() for v in column] for k, column in enumerate(zip(*rows, strict=True))]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, write them out and describe each from what was written.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and text, a line
    break after both), ``loss_chars`` and ``loss_sha256`` (of the texts under the loss mask)
    and ``formatted_chars``.  All hashes are of texts as they were before formatting.
    """
    written = materialize(format_conversations(turns), "chat")
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return written.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_digest, kind)
