"""Vectorised work on the UTF-8 bytes of many texts at once: blocks of whole texts, word
boundaries, and 64-bit hashes of any run of bytes or words.

A run's hash is a difference of two prefix sums, so hashing every overlapping window of a text
costs the same as hashing its words once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
# Odd multipliers of the two independent hash families.
FIRST, SECOND = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

# ASCII white space: the separators of words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Bytes with A-Z lower-cased, all others unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts of about block_bytes (a longer text is a
    block of its own): (index of the first text, bytes, bounds), text i of a block being
    bytes[bounds[i]:bounds[i + 1]]. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, body = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + block_bytes, "right")) - 1)
        yield lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        lo = hi


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the range of its words: text i holds
    words ranges[i] to ranges[i + 1]. Words never cross from one text into the next."""
    inside = ~SPACES[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[bounds] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


@lru_cache(maxsize=8)
def _powers(multiplier: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(multiplier, -1, 1 << 64)
    out = []
    for m in (multiplier, inverse):
        steps = np.full(size, m, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, multiplier: int = FIRST) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every pair of starts and ends. Equal runs have
    equal hashes wherever they stand."""
    size = 1 << max(BLOCK_BYTES.bit_length(), int(len(values)).bit_length())
    power, inverse = _powers(multiplier, size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(words: np.ndarray, ranges: np.ndarray, width: int, multiplier: int = FIRST) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of width consecutive words that lie within one text, and the index of
    each run's first word. words: one hash per word; ranges: as word_bounds returns them."""
    last = np.repeat(ranges[1:], np.diff(ranges))
    first = np.flatnonzero(np.arange(len(words)) + width <= last)
    return run_hashes(words, first, first + width, multiplier), first
