"""Encoding whole columns of text with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from agora.llm.textarrays import TextSlice

CACHED_PIECES = 1_000_000
CACHED_IDS = 6_000_000
PIECES_PER_CALL = 50

#: White space beyond ASCII, which joins with spaces beside it when a text is split.
_OTHER_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class ColumnEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces that it has met.

    A byte-level tokenizer first splits a text into words with the space before them, and
    never merges across such a split.  So a text may be cut where white space begins, each
    different piece encoded once, and the ids laid end to end: the same ids as for the
    whole text, in a fraction of the time.  For other tokenizers, and for texts with
    non-ASCII white space, a piece is the whole text.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.cuts = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not parts.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in parts.get("added_tokens", []))
        )
        special = [t for t in parts.get("added_tokens", []) if t["special"]]
        self.bar, self.bar_id = (special[0]["content"], special[0]["id"]) if special else ("", -1)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _pieces(self, part: TextSlice) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in order, and the number of pieces before each text."""
        cut = np.zeros(len(part.data) + 1, bool)
        if self.cuts:
            cut[1:-1] = part.spaces[1:] & ~part.spaces[:-1]
            texts = pa.LargeStringArray.from_buffers(
                part.rows, pa.py_buffer(part.offsets.astype(np.int64)), pa.py_buffer(part.data)
            )
            for row in np.flatnonzero(pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False)):
                cut[part.offsets[row] : part.offsets[row + 1]] = False
        cut[part.offsets] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(part.data))
        return pieces, np.searchsorted(starts, part.offsets)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and each piece's length.

        A call costs more than a word, so pieces go in together, with a special token
        between them; those that hold this token themselves, or are long, go alone.
        """
        joined, alone = [], []
        for k, piece in enumerate(pieces):
            (alone if not self.cuts or not self.bar or len(piece) > 200 or self.bar in piece else joined).append(k)
        groups = [joined[k : k + PIECES_PER_CALL] for k in range(0, len(joined), PIECES_PER_CALL)]
        texts = [self.bar.join([pieces[k] for k in group]) + self.bar for group in groups]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        bars = np.flatnonzero(flat == self.bar_id)
        own = [e.ids for e in self.tokenizer.encode_batch_fast([pieces[k] for k in alone], add_special_tokens=False)]
        lengths = np.zeros(len(pieces), np.int64)
        lengths[joined] = np.diff(bars, prepend=-1) - 1
        lengths[alone] = [len(ids) for ids in own]
        out = np.zeros(lengths.sum(), np.uint32)
        is_joined = np.zeros(len(pieces), bool)
        is_joined[joined] = True
        from_joined = np.repeat(is_joined, lengths)
        out[from_joined] = flat[flat != self.bar_id]
        out[~from_joined] = np.fromiter(chain.from_iterable(own), np.int64)
        return out, lengths

    def encode(self, part: TextSlice, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each closed by ``end_id``, and each text's length."""
        pieces, before = self._pieces(part)
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES or len(self.ids) > CACHED_IDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        flat, lengths = self._encode_pieces(new)
        first = len(self.starts) - 1
        self.known |= dict(zip(new, range(first, first + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        slots = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        # the end id is one more piece, placed after the last of each text
        ids = np.append(self.ids, np.uint32(end_id))
        begin, size = self.starts, np.append(np.diff(self.starts), 1)
        order = np.insert(slots[coded.indices.to_numpy()], before[1:], len(begin) - 1)
        sizes = size[order]
        stops = np.cumsum(sizes)
        out = ids[np.arange(stops[-1]) + np.repeat(begin[order] - stops + sizes, sizes)]
        ends = stops[before[1:] + np.arange(part.rows)]
        return out, np.diff(ends, prepend=0)


@lru_cache(maxsize=2)
def column_encoder(definition: str) -> ColumnEncoder:
    """The encoder for a tokenizer's JSON definition, kept for later tasks of the process."""
    return ColumnEncoder(definition)
