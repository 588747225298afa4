"""Find benchmark items inside documents, also with a few edits.

An item may differ from its copy by one edit for every 20 bytes, less one. It is split into one
piece more than that, so at least one piece survives unchanged in every copy. Documents are searched
for all pieces at once by hash, and Myers' bit-parallel algorithm measures the edit distance around
each hit. Case does not count in Latin letters, and a run of white space counts as one space.

The items go to every executor in blocks of a fixed size, each block in one pass over the documents.

Null and empty texts, and null and empty items, match nothing. Items that occur twice are reported
under each of their ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recurra.llm.spans import LOWER, SPACES, run_hashes, text_blocks
from recurra.llm.tables import read_table

BYTES_PER_EDIT = 20
PROBE = 16              # bytes of a piece that are looked up
BLOCK_ITEM_BYTES = 16 << 20     # text of the benchmark items searched for in one pass


def normalized(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case with single spaces, their new bounds, and each byte's old offset."""
    space = SPACES[data]
    again = np.zeros(len(data) + 1, bool)
    again[1:] = space
    again[bounds] = False
    at = np.flatnonzero(~(space & again[:-1]))
    lower = np.where(space, np.uint8(32), LOWER[data])
    # Accented Latin letters: C3 80 to C3 9E are the capitals of C3 A0 to C3 BE, but for the sign C3 97.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
    lower[accented] += 0x20
    return lower[at], np.searchsorted(at, bounds), at


def edit_budget(size: int) -> int:
    return max(0, size // BYTES_PER_EDIT - 1)


def best_match(pattern: bytes, text: bytes) -> tuple[int, int]:
    """The smallest edit distance between the pattern and any part of the text, and where the first
    such part ends. The columns of the distance table are held as bits of two integers."""
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        if score < best[0]:
            best = score, end
    return best


class Pieces:
    """The pieces of a block of items, ready to be looked up by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.short, hashes, owners = [], [], [], []
        for item_id, text in items:
            raw = np.frombuffer(text.encode().strip(), np.uint8)
            body = normalized(raw, np.array([0, len(raw)]))[0]
            if not len(body):
                continue
            owner = len(self.items)
            self.items.append((item_id, body.tobytes()))
            if len(body) < PROBE:
                self.short.append(owner)
                continue
            pieces = edit_budget(len(body)) + 1
            starts = np.arange(pieces) * (len(body) // pieces)
            hashes.append(run_hashes(body, starts, starts + PROBE))
            owners += [(owner, int(s)) for s in starts]
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], np.array(owners, np.int64).reshape(-1, 2)[order]
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.hashes >> np.uint64(42)] = True

    def hits(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, offset at which the item would begin) for every piece found in data."""
        starts = np.arange(len(data) - PROBE + 1)
        if len(starts) and len(self.hashes):
            found = run_hashes(data, starts, starts + PROBE)
            at = np.flatnonzero(self.marks[found >> np.uint64(42)])
            low, high = (np.searchsorted(self.hashes, found[at], side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low):
                for owner, offset in self.owners[low[k]:high[k]]:
                    yield int(owner), int(at[k] - offset)
        body = data.tobytes() if self.short else b""
        for owner in self.short:
            place = body.find(self.items[owner][1])
            while place >= 0:
                yield owner, place
                place = body.find(self.items[owner][1], place + 1)

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, distance, start, end) of the best occurrence of each item in each text."""
        places = defaultdict(list)
        for owner, start in self.hits(data):
            pattern = self.items[owner][1]
            # A piece may only straddle two texts by chance; the text holding its middle is searched.
            text = int(np.searchsorted(bounds, min(max(start + len(pattern) // 2, 0), len(data) - 1), "right")) - 1
            for other in {text, max(0, text - 1), min(len(bounds) - 2, text + 1)}:
                if bounds[other] < start + len(pattern) and start < bounds[other + 1]:
                    places[other, owner].append(start)
        for (text, owner), starts in places.items():
            item_id, pattern = self.items[owner]
            budget, best = edit_budget(len(pattern)), None
            lo = hi = None
            for start in [*sorted(set(starts)), None]:
                if lo is not None and (start is None or start - budget > hi):
                    body = data[lo:hi].tobytes()
                    distance, end = best_match(pattern, body)
                    if distance <= budget and (best is None or distance < best[0]):
                        _, size = best_match(pattern[::-1], body[:end][::-1])
                        best = distance, lo + end - size, lo + end
                    lo = None
                if start is not None:
                    lo = max(int(bounds[text]), start - budget) if lo is None else lo
                    hi = min(int(bounds[text + 1]), start + len(pattern) + budget)
            if best:
                yield text, item_id, *best


_MATCHES = "doc_id long, item_id long, distance int, start long, `end` long"


def _search(pieces):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for row, data, bounds in text_blocks(batch.column("text")):
                clean, edges, source = normalized(data, bounds)
                found = []
                for text, item_id, distance, start, end in pieces.value.matches(clean, edges):
                    begin, first, last = int(bounds[text]), int(source[start]), int(source[end - 1]) + 1
                    chars = [len(data[begin:x].tobytes().decode(errors="ignore")) for x in (first, last)]
                    found.append((ids[row + text].as_py(), item_id, distance, *chars))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds)], names=["doc_id", "item_id", "distance", "start", "end"])
    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text)
        if size >= BLOCK_ITEM_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark(item_id, text) found in each of docs(doc_id, text): doc_id,
    item_id, distance (edits between the two), start and end of the copy in characters, end
    exclusive. Of several copies in one document, the closest and then the first is reported.
    Documents without an item have no row. Other columns of either table are not read."""
    context = docs.sparkSession.sparkContext
    passes = [docs.select("doc_id", "text").mapInArrow(_search(context.broadcast(Pieces(block))), _MATCHES) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, passes)


def benchmark_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
