"""Group documents that share most of their text, by an LSH forest over MinHash signatures.

A document's set holds its distinct runs of five lower-cased words. Two documents are linked if
the intersection of their sets is at least 75 % of the union, and a group is everything that
links connect.

* Documents with equal sets become one class; everything below works on classes.
* Each class gets a MinHash signature. The forest puts all signatures into 24 sorted orders, each
  reading other hashes of the signature. Rows of an order that share three hashes or more form a
  run. In a run of up to three rows all are paired; a pair at the threshold is in no run of any
  order about twice in a million. In a longer run each row is paired with the next one, which
  shares the longest prefix, and its texts count as crowded.
* Signatures rate each pair. In a large group most members are linked through its most central
  member; only pairs that this leaves apart are compared as well.
* Crowded texts may have partners further away in their runs. So those of different groups are
  joined exactly: two linked sets share one of their rarest runs of words, near the start of both
  if each set is sorted by how common its runs are. Runs that only one group has are passed over.
* Every link is confirmed on the full sets.

A text with one to four words is one run as a whole. Null texts and texts without words have no
set and are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recurra.llm.components import connected_components
from recurra.llm.spans import FIRST, LOWER, run_hashes, text_blocks, window_hashes, word_bounds
from recurra.llm.tables import read_table, stored

SHINGLE_WORDS = 5
PERCENT = 75
HASHES = 96             # length of a signature
ORDERS, DEPTH = 24, 6   # sorted orders of the forest, and the hashes each reads
LEAST_PREFIX = 3        # hashes that the rows of a run share
RUN = 3                 # rows of a run that are all paired with each other
CELL_BITS = 21          # crowded texts' runs of words are counted in 2**21 cells
# Pairs rated lower than this are not compared: four standard deviations of a rating below 0.75.
LEAST_RATING = 0.57

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_READS = np.array([_rng.permutation(HASHES)[:DEPTH] for _ in range(ORDERS)])


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words."""
    data = LOWER[data]
    starts, ends, ranges = word_bounds(data, bounds)
    words = run_hashes(data, starts, ends)
    hashes, first = window_hashes(words, ranges, SHINGLE_WORDS)
    cuts = np.searchsorted(first, ranges)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for i in np.flatnonzero((np.diff(ranges) > 0) & (np.diff(ranges) < SHINGLE_WORDS)):
        sets[i] = run_hashes(words, ranges[i:i + 1], ranges[i + 1:i + 2], FIRST)
    return sets


def _signature(hashes: np.ndarray) -> bytes:
    """The smallest value of the set under each hash function, 32 bits of it."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for lo in range(0, len(hashes), 4096):
        lowest = np.minimum(lowest, (hashes[None, lo:lo + 4096] * _FACTORS[:, None]).min(axis=1))
    return (lowest >> np.uint64(32)).astype(">u4").tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_blocks(batch.column("text")):
            sets = shingle_sets(data, bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, len(sets)).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_key", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each class and order: the hashes that the order reads, as sortable bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        for order, read in enumerate(_READS):
            keys = np.ascontiguousarray(signatures[:, read]).tobytes()
            size = 4 * DEPTH
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(batch.num_rows, order), pa.int32()),
                pa.array([keys[i:i + size] for i in range(0, len(keys), size)], pa.binary()), batch.column("doc_id"),
            ], names=["order", "key", "doc_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows of one run, and each crowded row paired with itself.

    A run may go on in the partition before or after, so the rows at either end are repeated: this
    makes their runs long enough to count as crowded."""
    def rows() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint32).reshape(-1, DEPTH)[:, :LEAST_PREFIX]
            keys = np.column_stack([batch.column("order").to_numpy().astype(np.uint32), keys])
            ids = batch.column("doc_id").to_numpy()
            if last is None:
                yield keys[:1].repeat(RUN, axis=0), ids[:1].repeat(RUN)
            yield keys, ids
            last = keys[-1:], ids[-1:]
        if last is not None:
            yield last[0].repeat(RUN, axis=0), last[1].repeat(RUN)

    keys, ids = np.zeros((0, 1 + LEAST_PREFIX), np.uint32), np.zeros(0, np.int64)
    for more_keys, more_ids in rows():
        keys, ids = np.concatenate([keys, more_keys]), np.concatenate([ids, more_ids])
        crowded = np.zeros(len(ids), bool)
        long = (keys[RUN:] == keys[:-RUN]).all(axis=1)
        for k in range(RUN + 1):
            crowded[k:k + len(long)] |= long
        at = np.arange(RUN, len(ids) - RUN)     # rows whose whole surroundings are at hand
        found = [(at[crowded[at]], 0)]
        for step in range(1, RUN):
            near = at if step == 1 else at[~crowded[at]]
            found.append((near[(keys[near] == keys[near + step]).all(axis=1)], step))
        a, b = (np.concatenate(x) for x in zip(*((ids[i], ids[i + step]) for i, step in found)))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
        keys, ids = keys[-2 * RUN:], ids[-2 * RUN:]


def _ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of equal hashes in two signatures estimates the similarity of their sets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array((left == right).mean(axis=1))], names=["a", "b", "rating"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_blocks(batch.column("text")):
            ids, crowded = (batch.column(c).slice(row, len(bounds) - 1) for c in ("doc_id", "crowded"))
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), crowded, pa.array([s.tobytes() for s in shingle_sets(data, bounds)], pa.binary())],
                                             names=["doc_id", "crowded", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
            both = np.concatenate([left, right])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_values(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """pairs(a, b, ...) with the column of either node as left and right."""
    of = lambda node, name: values.select(F.col("doc_id").alias(node), F.col(column).alias(name))
    return pairs.join(of("a", "left"), "a").join(of("b", "right"), "b")


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return stored(_with_values(pairs, sets, "shingles").select("a", "b", "left", "right").mapInArrow(_confirmed, "a long, b long"), "near_links")


def _rate(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    return (_with_values(pairs, classes, "signature").select("a", "b", "left", "right")
            .mapInArrow(_ratings, "a long, b long, rating double").where(F.col("rating") >= LEAST_RATING))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many hashes of the sets fall into each cell."""
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in batches:
        for x in batch.column("shingles"):
            np.add.at(counts, np.frombuffer(x.as_buffer(), np.uint64) >> np.uint64(64 - CELL_BITS), 1)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], names=["cell", "n"])


def _rarest(levels: np.ndarray):
    """The first hashes of each set, rarest first: as many as must hold one of any linked set.

    The hashes from one place on bound what two sets can share if that place is the first they
    have in common. So they also bound the size of the other set: `most`."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, x in zip(batch.column("doc_id").to_pylist(), batch.column("shingles")):
                hashes = np.frombuffer(x.as_buffer(), np.uint64)
                level = levels[hashes >> np.uint64(64 - CELL_BITS)].astype(np.uint64)
                size = len(hashes)
                first = np.sort((level << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1)))[:size + 1 - -(-PERCENT * size // 100)]
                most = (100 + PERCENT) * (size - np.arange(len(first))) // PERCENT - size
                yield pa.RecordBatch.from_arrays([pa.array(first.view(np.int64)), pa.array(np.full(len(first), doc_id)),
                                                  pa.array(np.full(len(first), size)), pa.array(most)], names=["shingle", "doc_id", "size", "most"])
    return rarest


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """sets(doc_id, shingles) to (shingle, doc_id, size, most) for the rarest shingles of each set."""
    counts = sets.mapInArrow(_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    common = counts.select("cell", F.least(F.lit(255), F.floor(4 * F.log2("n"))).cast("int").alias("level")).toArrow()
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    levels[common.column("cell").to_numpy()] = common.column("level").to_numpy()
    return stored(sets.mapInArrow(_rarest(levels), "shingle long, doc_id long, size long, most long"), "near_rarest")


def _across(rarest: DataFrame, groups: DataFrame, members: bool) -> DataFrame:
    """Pairs of texts from different groups(node, component) that may be linked: all of them, or
    without members one pair for each shingle that two groups share."""
    rows = rarest.join(groups, rarest.doc_id == groups.node, "left").select(*rarest.columns, F.coalesce("component", "doc_id").alias("component"))
    shared = rows.groupBy("shingle").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.min("size").alias("smallest"))
    rows = stored(rows.join(shared.where("first < last"), "shingle").where("most >= smallest").select(rows.columns), "near_shared")

    # Groups meet first, so that the members of one group are never paired with each other.
    held = rows.groupBy("shingle", "component").agg(F.min("size").alias("least"), F.max("most").alias("most"), F.max_by("doc_id", "most").alias("best"))
    held = stored(held, "near_held")
    side = lambda node: held.select("shingle", *(F.col(c).alias(f"{c}_{node}") for c in ("component", "least", "most", "best")))
    met = side("a").join(side("b"), "shingle").where("component_a < component_b and most_a >= least_b and most_b >= least_a")
    if members:
        member = lambda node: rows.select("shingle", F.col("component").alias(f"component_{node}"), F.col("doc_id").alias(node),
                                          F.col("size").alias(f"size_{node}"), F.col("most").alias(f"reach_{node}"))
        pairs = (met.join(member("a"), ["shingle", "component_a"]).where("reach_a >= least_b and most_b >= size_a")
                 .join(member("b"), ["shingle", "component_b"]).where("reach_a >= size_b and reach_b >= size_a"))
    else:
        pairs = met.select(F.col("best_a").alias("a"), F.col("best_b").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between classes(doc_id, signature), enough to connect every group: (a, b), a < b."""
    keys = classes.select("doc_id", "signature").mapInArrow(_keys, "`order` int, key binary, doc_id long")
    ordered = keys.repartitionByRange("order", "key").sortWithinPartitions("order", "key")
    found = stored(ordered.mapInArrow(_neighbours, "a long, b long").distinct(), "near_candidates")
    rated = stored(_rate(found.where("a < b"), classes), "near_rated")
    ends = rated.select(F.explode(F.array("a", "b")).alias("doc_id"), "rating")
    nodes = stored(ends.groupBy("doc_id").agg(F.avg("rating").alias("rating")), "near_nodes")
    crowded = found.where("a = b").select(F.col("a").alias("doc_id"), F.lit(True).alias("crowded"))
    wanted = nodes.select("doc_id", F.lit(False).alias("crowded")).union(crowded).groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    # Stored first: while these ids are few, the texts need no shuffle.
    wanted = stored(wanted, "near_wanted").join(docs.select("doc_id", "text"), "doc_id")
    sets = stored(wanted.mapInArrow(_sets, "doc_id long, crowded boolean, shingles binary"), "near_sets")

    # The most central member of each likely group: its average rating is the highest.
    likely = connected_components(rated.where(F.col("rating") >= PERCENT / 100))
    rough = stored(nodes.join(likely, nodes.doc_id == likely.node).select("doc_id", "rating", "component"), "near_rough")
    centres = stored(rough.groupBy("component").agg(F.max(F.struct("rating", (-F.col("doc_id")).alias("id"))).alias("top"))
                     .select("component", (-F.col("top.id")).alias("centre")), "near_centres")
    spokes = rough.join(centres, "component").where("doc_id <> centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"), "doc_id", "centre")
    spokes = stored(spokes, "near_spokes")
    hub = _confirm(spokes.select("a", "b"), sets)
    # A member that its centre confirms stands with it; every other one stands alone.
    at = stored(spokes.join(hub, ["a", "b"]).select("doc_id", "centre"), "near_hubs")
    apart = (rated.join(at.select(F.col("doc_id").alias("a"), F.col("centre").alias("of_a")), "a", "left")
             .join(at.select(F.col("doc_id").alias("b"), F.col("centre").alias("of_b")), "b", "left")
             .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))
    links = hub.unionByName(_confirm(apart, sets))
    rarest = _rarest_shingles(sets.where("crowded"))
    # The members with the fewest rare shingles connect most groups, which leaves few pairs to the full join.
    for members in (False, True):
        links = links.unionByName(_confirm(_across(rarest, connected_components(links), members), sets))
    return links


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text) to one row for each document: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id of its group, itself included) and kept (whether it is that
    document). doc_id is unique; other columns of docs are not read."""
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, signature binary"), "near_sketches")
    keys = stored(sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "near_keys")
    members = sketches.select("doc_id", "n_shingles", "set_key").join(keys, "set_key", "left").select("doc_id", "n_shingles", "class_id")
    members = stored(members, "near_members")
    classes = stored(sketches.select("doc_id", "signature").join(keys.select(F.col("class_id").alias("doc_id")), "doc_id"), "near_classes")
    groups = connected_components(near_links(docs, classes))
    component = F.coalesce("component", "class_id", "doc_id")
    return (members.join(groups, members.class_id == groups.node, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of a folder."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
