"""Vectorised work on the bytes of Arrow text columns: words, shingles and their hashes.

Texts are handled a block at a time, so the temporary arrays stay near a fixed
multiple of ``BLOCK_BYTES`` (or of the longest single text).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PIECE_BYTES = 256
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_MASK = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that their order is as good as random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def white_bytes(buf: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _WHITE[buf]


def text_blocks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows; eight zero bytes follow the last row.

    ``lower`` turns A-Z into a-z and leaves every other byte alone. Null counts as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = memoryview(column.buffers()[2] or b"")
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        raw = bytes(data[offsets[first]:offsets[last]]) + bytes(8)
        yield first, np.frombuffer(raw.lower() if lower else raw, np.uint8), offsets[first:last + 1] - offsets[first]
        first = last


def hash_spans(buf: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a time; ``buf`` has eight bytes to spare.

    A long span is hashed by pieces and then by their hashes, so that one very long
    span doesn't keep the others waiting.
    """
    if len(lengths) and lengths.max() > PIECE_BYTES:
        out, long = np.empty(len(starts), np.uint64), lengths > PIECE_BYTES
        out[~long] = hash_spans(buf, starts[~long], lengths[~long])
        pieces = -(-lengths[long] // PIECE_BYTES)
        first = np.cumsum(pieces) - pieces
        at = (np.arange(pieces.sum()) - np.repeat(first, pieces)) * PIECE_BYTES
        hashes = hash_spans(buf, np.repeat(starts[long], pieces) + at, np.minimum(np.repeat(lengths[long], pieces) - at, PIECE_BYTES))
        out[long] = hash_spans(np.append(hashes, np.uint64(0)).view(np.uint8), first * 8, pieces * 8)
        return out
    eights = np.ndarray(len(buf) - 7, "<u8", buf, strides=(1,))
    out = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    which, at, left = None, starts, lengths
    while len(at):
        part = mix((eights[at] & _MASK[np.minimum(left, 8)]) ^ (out if which is None else out[which]))
        if which is None:
            out, more = part, left > 8
            which = np.flatnonzero(more)
        else:
            out[which] = part
            more = left > 8
            which = which[more]
        at, left = at[more] + 8, left[more] - 8
    return out


@functools.lru_cache(2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        out[done:2 * done] = out[:min(done, count - done)] * np.uint64(pow(base, done, 1 << 64))
        done *= 2
    return out


class SubstringHashes:
    """Hashes of any substrings of one block, each in constant time, from running sums over its bytes."""

    BASE = 0x9E3779B97F4A7C15
    _LETTERS = mix(np.arange(1, 257, dtype=np.uint64))

    def __init__(self, buf: np.ndarray):
        room = 1 << max(20, len(buf).bit_length())
        self.back = _powers(pow(self.BASE, -1, 1 << 64), room)
        self.sums = np.zeros(len(buf) + 1, np.uint64)
        np.cumsum(self._LETTERS[buf] * _powers(self.BASE, room)[:len(buf)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])


def word_hashes(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes other than ASCII white space) and each row's place among them."""
    size = int(offsets[-1])
    solid = ~_WHITE[buf[:size]]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    begins[edge] = solid[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = solid[edge]
    starts = np.flatnonzero(begins)
    return hash_spans(buf, starts, np.flatnonzero(ends) + 1 - starts), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``width`` consecutive words.

    A row with fewer words, but at least one, has its whole sequence as the only shingle.
    """
    def rolled(size: int) -> np.ndarray:
        out = np.full(max(len(words) - size + 1, 0), size, np.uint64)
        for i in range(size):
            out = out * np.uint64(0xD6E8FEB86659FD93) + words[i:i + len(out)]
        return mix(out)

    full, short, sets = rolled(width), {}, []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if stop - start >= width:
            part = np.sort(full[start:stop - width + 1])
            sets.append(part[np.concatenate(([True], part[1:] != part[:-1]))])
        elif stop > start:
            size = stop - start
            if size not in short:
                short[size] = rolled(size)
            sets.append(short[size][start:start + 1])
        else:
            sets.append(full[:0])
    return sets


def text_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each row of a text column, with A-Z lower-cased."""
    for _, buf, offsets in text_blocks(column, lower=True):
        yield from shingle_hashes(*word_hashes(buf, offsets), width)


DEALT = "range int, owners binary, hashes binary"


def dealt_to_ranges(hashes: np.ndarray, owners: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Pack (hash, owner) entries into one row for each of ``ranges`` parts of the hashes; their lowest bit doesn't count."""
    to = (mix(hashes >> np.uint64(1)) % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    to, hashes, owners = to[order], hashes[order], owners[order]
    present = np.unique(to)
    cuts = np.append(np.searchsorted(to, present), len(to))
    return pa.RecordBatch.from_arrays(
        [pa.array(present, pa.int32()),
         pa.array([owners[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
         pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
        ["range", "owners", "hashes"])

