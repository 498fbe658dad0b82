"""Vectorised access to the text of Arrow batches.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so a task's
memory does not depend on the batch size. White space is the six ASCII
characters ``[\\x20\\x09-\\x0D]`` and only A-Z have a lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# An odd base makes powers invertible modulo 2**64, so the hash of any stretch
# follows from two running sums.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Some documents of a batch: their rows, their bytes and where each begins and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte ranges, 64-bit hashes of the lower-cased words, and each document's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes of the (non-null) text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        array = batch.column(column)
        width = np.int64 if pa.types.is_large_string(array.type) else np.int32
        _, ends, values = array.buffers()
        ends = np.frombuffer(ends, width)[array.offset:array.offset + len(array) + 1].astype(np.int64)
        data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
        first = 0
        while first < len(array):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
            last = min(last, len(array))
            yield Block(batch.slice(first, last - first), data[ends[first]:ends[last]],
                        ends[first:last + 1] - ends[first])
            first = last


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for every pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts]
    return mix(h ^ ((ends - starts).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)))


def words_of(block: Block) -> Words:
    """Find and hash all words of a block; no word spans two documents."""
    data, bounds = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
    space = IS_SPACE[data]
    before = np.empty_like(space)
    before[1:] = space[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = True
    after = np.empty_like(space)
    after[:-1] = space[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return Words(starts, ends, stretch_hashes(LOWER[data], starts, ends), np.searchsorted(starts, bounds))
