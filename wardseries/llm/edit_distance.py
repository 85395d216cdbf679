"""Edit distance of many pairs at once, by bit vectors over a narrow band."""

from __future__ import annotations

import numpy as np


def within_edits(buf: np.ndarray, starts_a: np.ndarray, lengths_a: np.ndarray, starts_b: np.ndarray,
                 lengths_b: np.ndarray, edits: int) -> np.ndarray:
    """Whether spans a and b of ``buf`` differ by at most ``edits`` inserted, deleted or replaced bytes.

    Column j of the distance matrix is kept for the rows j - edits to j + edits, as
    one bit each for a step up and a step down between rows. All pairs advance by a
    column together; the distance is followed along the band's lower edge and read
    back up to the last row at the end.
    """
    result = np.zeros(len(starts_a), bool)
    near = np.flatnonzero(np.abs(lengths_a - lengths_b) <= edits)
    near = near[np.argsort(lengths_b[near], kind="stable")]
    a, size_a, b, size_b = (x[near].astype(np.int64) for x in (starts_a, lengths_a, starts_b, lengths_b))
    band = np.uint64((1 << 2 * edits + 1) - 1)
    bottom, one = np.uint64(2 * edits), np.uint64(1)
    up = np.full(len(near), band & ~np.uint64((1 << edits) - 1), np.uint64)
    down, distance, done = np.zeros_like(up), np.full(len(near), edits), 0
    for column in range(int(size_b[-1]) + 1 if len(near) else 0):
        if column:
            match = np.zeros(len(a), np.uint64)
            letter = buf[b + column - 1]
            for bit in range(2 * edits + 1):
                row = column - edits + bit
                if row > 0:
                    same = (buf[np.minimum(a + row - 1, len(buf) - 1)] == letter) & (row <= size_a)
                    match |= same.astype(np.uint64) << np.uint64(bit)
            diagonal = (((match & up) + up) ^ up) | match | down
            right_up, right_down = (down | ~(diagonal | up)) & band, diagonal & up & band
            distance += 1 - ((diagonal >> bottom) & one).astype(np.int64)
            shifted = (diagonal & band) >> one
            up, down = (right_down | ~(shifted | right_up)) & band, shifted & right_up
        ended = int(np.searchsorted(size_b, column, "right")) - done
        if ended:
            final = distance[:ended].copy()
            for back in range(2 * edits):
                row, bit = column + edits - back, np.uint64(2 * edits - 1 - back)
                above = row > size_a[:ended]
                step = ((up[:ended] >> bit) & one).astype(np.int64) - ((down[:ended] >> bit) & one).astype(np.int64)
                final -= np.where(above, step, 0)
            result[near[done:done + ended]] = final <= edits
            a, size_a, b, up, down, distance = (x[ended:] for x in (a, size_a, b, up, down, distance))
            done += ended
    return result
