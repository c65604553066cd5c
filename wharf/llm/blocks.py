"""UTF-8 text of Arrow batches as NumPy blocks: word hashes without Python strings.

A block is a run of whole documents of one Arrow column, viewed as bytes, so memory follows the
block size (or the longest single document) and not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C13
_U64 = (1 << 64) - 1

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Block(NamedTuple):
    """Documents ``first`` to ``first + len(bounds) - 1`` of a batch; document i is data[bounds[i]:bounds[i+1]]."""

    first: int
    bounds: np.ndarray
    data: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole documents; NULL counts as empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, "right")) - 1)
        hi = min(hi, n)
        yield Block(lo, offsets[lo:hi + 1] - offsets[lo], data[offsets[lo]:offsets[hi]])
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    def run(base: int) -> np.ndarray:
        step = np.full(size, base, np.uint64)
        step[0] = 1
        return np.cumprod(step, dtype=np.uint64)
    return run(_MULTIPLIER), run(pow(_MULTIPLIER, -1, 1 << 64))


def run_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the 64-bit hashes of those runs of 64-bit values; equal runs give
    equal hashes wherever they stand."""
    power, inverse = _powers(1 << max(18, (len(values) + 1).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of 64-bit values."""
    return run_hasher(values)(starts, ends)


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the 64-bit hashes of those byte spans."""
    return run_hasher(_LETTERS[data])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span."""
    return run_hashes(_LETTERS[data], starts, ends)


def word_spans(block: Block, white: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of non-white bytes within documents, and each document's
    first word: words of document i are first[i]:first[i+1]."""
    solid = ~white[block.data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = block.bounds[(block.bounds > 0) & (block.bounds < len(solid))]
    opens[inner] = solid[inner]
    closes = np.zeros(len(solid) + 1, bool)
    closes[1:] = solid
    closes[1:-1] &= ~solid[1:]
    closes[inner] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, block.bounds)


def word_hashes(block: Block, lower: bool = True, white: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the block in order, and each document's first word."""
    starts, ends, first = word_spans(block, white)
    return span_hashes(LOWER[block.data] if lower else block.data, starts, ends), first
