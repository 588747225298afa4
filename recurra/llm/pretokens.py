"""Split texts into the pre-tokens of byte-level BPE, many texts at a time.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Whether a pre-token starts at a character follows from the classes of that character and its two
neighbours, so the split is a handful of array comparisons instead of a regular expression.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

from recurra.llm.spans import BLOCK_BYTES, run_hashes

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of UTF-8 bytes and the offset of each one's first byte."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    if len(at) == len(data):
        return data.astype(np.uint32), at
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), at


def pretokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset at which each pre-token starts, in order, with len(data) at the end, and for
    each text the range of its pre-tokens. Texts are data[bounds[i]:bounds[i + 1]]."""
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(bounds), np.int64)
    chars, at = _code_points(data)
    kind = _classes()[chars]
    edge = np.zeros(len(chars) + 1, bool)      # a text starts here
    edge[np.searchsorted(at, bounds)] = True
    before = np.empty_like(kind)
    before[0], before[1:] = OTHER, kind[:-1]
    space = kind == SPACE
    was_space = before == SPACE
    follows = np.zeros(len(chars), bool)       # the next character belongs to the text and is no space
    follows[:-1] = ~space[1:]
    follows &= ~edge[1:]
    blank = np.zeros(len(chars), bool)         # the character before is a plain space, taken along
    blank[1:] = chars[:-1] == 0x20
    start = np.where(space, ~was_space | follows, np.where(was_space, ~blank, before != kind))
    start |= edge[:-1]
    quotes = np.flatnonzero((chars == 0x27) & start)
    for tail in CONTRACTIONS:
        if not len(quotes):
            break
        size = len(tail)
        q = quotes[quotes + size < len(chars)]
        for k, letter in enumerate(tail, 1):
            q = q[(chars[q + k] == ord(letter)) & ~edge[q + k]]
        start[q + 1] = False
        after = q + size + 1
        after = after[after < len(chars)]
        start[after[kind[after] == LETTER]] = True
        quotes = np.setdiff1d(quotes, q, assume_unique=True)
    starts = at[start]
    return np.append(starts, len(data)), np.searchsorted(starts, bounds)


def distinct_pretokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pre-tokens of a block: their hashes, the index of one occurrence of each, and for
    every pre-token of the block the index of its distinct one."""
    cuts = np.unique(np.append(np.searchsorted(starts[:-1], np.arange(0, len(data), BLOCK_BYTES)), len(starts) - 1))
    hashes = [run_hashes(data[starts[a]:starts[b]], starts[a:b] - starts[a], starts[a + 1:b + 1] - starts[a]) for a, b in zip(cuts[:-1], cuts[1:])]
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return np.unique(hashes, return_index=True, return_inverse=True)


def gathered(values: np.ndarray, cuts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists values[cuts[p]:cuts[p + 1]] for every p of picks; also where each
    one starts in the result, with its length at the end."""
    sizes = (cuts[1:] - cuts[:-1])[picks]
    ends = np.zeros(len(picks) + 1, np.int64)
    np.cumsum(sizes, out=ends[1:])
    return values[np.arange(ends[-1]) + np.repeat(cuts[:-1][picks] - ends[:-1], sizes)], ends
