"""Byte-pair token ids for whole Arrow columns, with a bounded cache of encoded pieces.

A byte-level tokenizer never merges across a space that starts a word, so texts
are cut there and each distinct piece is encoded once. The end marker of the
vocabulary is one id wherever a text has it. A fixed number of cache
slots, found by the piece's hash, holds where its ids lie; a piece that finds
its slot taken replaces the older one. Memory stays bounded on any input.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

from wardseries.llm.spans import hash_spans, text_blocks

SLOTS = 1 << 21
KEPT_IDS = 1 << 24
# The split pattern of the rank files: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token of the vocabulary; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
# Bytes that surely begin a character other than white space: printable ASCII, and
# lead bytes under which Unicode has no white space.
_BEGINS_WORD = np.zeros(256, bool)
_BEGINS_WORD[0x21:0x7F] = True
_BEGINS_WORD[0xC3:0xF5] = True
_BEGINS_WORD[0xE1:0xE4] = False


class PieceEncoder:
    """Encodes text columns with the vocabulary in ``ranks_file``."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.starts = np.zeros(SLOTS, np.int64)
        self.counts = np.zeros(SLOTS, np.int64)
        self.ids = np.empty(KEPT_IDS // 8, np.uint32)
        self.used = 0

    def _keep(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Append the ids of new pieces; where each one's ids start and how many they are."""
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        ends = self.used + np.cumsum(counts)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:ends[-1]] = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
        self.used = int(ends[-1])
        return ends - counts, counts

    def _pieces(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each piece's ids start, how many they are, and each row's place among the pieces."""
        size = int(offsets[-1])
        cut = (buf[:size] == 0x20) & _BEGINS_WORD[buf[1:size + 1]]
        raw = buf.tobytes()
        # The marker ends what stands before it, so a space there belongs to the white space it follows.
        marked = [found.start() for found in re.finditer(re.escape(END_OF_TEXT.encode()), raw)]
        cut[[at - 1 for at in marked if at]] = False
        filled = offsets[:-1] < offsets[1:]
        cut[offsets[1:][filled] - 1] = False
        cut[offsets[:-1][filled]] = True
        begins = np.flatnonzero(cut)
        lengths = np.diff(begins, append=size)
        keys = hash_spans(buf, begins, lengths)
        slots = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        starts, counts = self.starts[slots], self.counts[slots]
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(missing):
            new, where, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            where = missing[where]
            encode = functools.partial(self.encoding.encode, allowed_special="all") if marked else self.encoding.encode_ordinary
            new_starts, new_counts = self._keep([encode(raw[begin:end].decode()) for begin, end in zip(
                begins[where].tolist(), (begins + lengths)[where].tolist())])
            starts[missing], counts[missing] = new_starts[which], new_counts[which]
            to = slots[where]
            self.keys[to], self.starts[to], self.counts[to] = new, new_starts, new_counts
        return starts, counts, np.searchsorted(begins, offsets)

    def count(self, column: pa.Array) -> Iterator[int]:
        """The number of ids of each row; null counts as empty."""
        for _, buf, offsets in text_blocks(column):
            _, counts, rows = self._pieces(buf, offsets)
            yield from np.diff(np.concatenate(([0], np.cumsum(counts)))[rows]).tolist()
            if self.used > KEPT_IDS:
                self._forget()

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each row as uint32; null counts as empty."""
        for _, buf, offsets in text_blocks(column):
            starts, counts, rows = self._pieces(buf, offsets)
            ends = np.concatenate(([0], np.cumsum(counts)))
            ids = self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
            yield from np.split(ids, ends[rows[1:-1]])
            if self.used > KEPT_IDS:
                self._forget()


@functools.cache
def piece_encoder(tokenizer_dir: str, name: str = "byte_bpe_50k.tiktoken") -> PieceEncoder:
    """This process's encoder for one rank file; made on first use, so each Python worker has its own."""
    return PieceEncoder(os.path.join(tokenizer_dir, name))
