"""Near duplicates among embeddings: vectors of one label whose cosine is at least 0.98.

Filters are caps on the sphere, each around a direction of a random product code: one code word for
either half of the (rotated) vector. Every vector is listed under all filters whose direction it comes
close enough to, and under its 16 best ones at least. The list is decoded from the scores of the two
halves alone, so there can be many more filters than vectors. Two vectors at the threshold share a
filter all but surely, while most others share none: the number of filters grows with the table.

* Equal vectors of a label are compared once and counted with their copies.
* Filters that hold one vector are dropped before any vector is moved. What large filters hold is
  dealt into parts, and each two parts meet in a task of their own.
* A pair counts under the first filter that both share. Tasks return sums and the groups that they
  see, never pairs.

Vectors that are null or zero, hold a null or a number that is not finite, or have no label are linked
with nothing. Vectors of different length are never compared. Repeated rows are separate vectors;
otherwise vec_id is unique. Other columns are not read. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recurra.llm.components import connected_components
from recurra.llm.tables import read_table, stored

COSINE = 0.98
LEAST_FILTERS = 16      # of each vector
FILTERS_PER_VECTOR = 4  # directions for each vector of the table
PART_VECTORS = 1000     # vectors of one filter that a task compares with as many others

# Pairs of places in two falling lists among which the 16 largest sums are.
_CORNER = np.array([(i, j) for i in range(LEAST_FILTERS) for j in range(LEAST_FILTERS) if (i + 1) * (j + 1) <= LEAST_FILTERS]).T


@lru_cache(4)
def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation, and unit code words for either half of a vector."""
    rng = np.random.default_rng(size)
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    halves = [rng.normal(size=(words, n)) for n in (size - size // 2, size // 2)]
    return rotation, *(x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None] for x in halves)


def filters_of(vectors: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors to (row, filter) for every filter that they pass."""
    size = vectors.shape[1]
    rotation, left, right = _code(size, words)
    turned = vectors @ rotation
    a, b = turned[:, :left.shape[1]] @ left.T, turned[:, left.shape[1]:] @ right.T
    order = np.argsort(-b, axis=1)
    b = np.take_along_axis(b, order, 1)
    least = min(LEAST_FILTERS, words)
    best = -np.sort(-a, axis=1)[:, :least]
    i, j = _CORNER[:, (_CORNER < words).all(0)]
    sums = best[:, i] + b[:, j]
    # The score that a random vector reaches for 16 of all directions.
    bar = NormalDist(0, sqrt(2 / size)).inv_cdf(1 - LEAST_FILTERS / words**2)
    bars = np.minimum(bar, np.partition(sums, -LEAST_FILTERS, axis=1)[:, -LEAST_FILTERS]) - 1e-9
    rows, first = np.nonzero(a >= (bars - b[:, 0])[:, None])
    # One search over all rows at once: scores stay within 2 of zero, so rows 8 apart don't mix.
    ends = np.searchsorted((np.arange(len(b))[:, None] * 8.0 - b).ravel(), rows * 8.0 - (bars[rows] - a[rows, first]), "right") - rows * words
    each = np.repeat(np.arange(len(rows)), ends)
    second = order[rows[each], np.arange(len(each)) - np.repeat(np.cumsum(ends) - ends, ends)]
    return rows[each], first[each].astype(np.int64) * words + second


def _units(column: pa.Array, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(1)[:, None]     # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _listed(words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 2_000_000 // words)
        for batch in batches:
            for size in set(batch.column("size").to_pylist()):
                rows = batch.filter(pa.compute.equal(batch.column("size"), size))
                for at in range(0, rows.num_rows, step):
                    some = rows.slice(at, step)
                    row, filters = filters_of(_units(some.column("embedding"), size), words)
                    cuts = np.searchsorted(row, np.arange(some.num_rows + 1))
                    yield pa.RecordBatch.from_arrays([some.column("vector"), some.column("label"), some.column("size"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(filters))],
                                                     names=["vector", "label", "size", "filters"])
    return find


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    group = np.arange(len(linked))
    while True:
        lowest = np.minimum(group, np.where(linked, group, len(linked)).min(1))
        lowest = lowest[lowest]
        if (lowest == group).all():
            return group
        group = lowest


def linked_in_filter(units: np.ndarray, copies: np.ndarray, parts: np.ndarray, earlier: list[np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors under one filter to those with links: their rows, how many vectors they link to here and
    under no earlier filter, and the first row of their group. With two parts, only pairs across count."""
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if parts.min() != parts.max():
        linked &= parts[:, None] != parts
    rows = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(rows, rows)]
    lists = [earlier[i] for i in rows]
    names, place = np.unique(np.concatenate([*lists, np.zeros(0, np.int64)]), return_inverse=True)
    under = np.zeros((len(rows), len(names)), np.float32)
    under[np.repeat(np.arange(len(rows)), [len(x) for x in lists]), place] = 1
    return rows, (linked & (under @ under.T == 0)) @ copies[rows], rows[_groups(linked)] if len(rows) else rows


_CELL = ("label", "size", "filter", "low", "high")


def _linked(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            size, name = cell.column("size")[0].as_py(), cell.column("filter")[0].as_py()
            vectors, copies, parts = (cell.column(c).to_numpy() for c in ("vector", "copies", "part"))
            lists = [x.values.to_numpy() for x in cell.column("filters").combine_chunks()]
            rows, counts, groups = linked_in_filter(_units(cell.column("embedding").combine_chunks(), size), copies, parts, [x[x < name] for x in lists], cosine)
            if len(rows):
                yield pa.RecordBatch.from_arrays([pa.array(vectors[rows]), pa.array(counts.astype(np.int64)), pa.array(vectors[groups])], names=["vector", "links", "other"])
    return compare


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches that are sorted by cell."""
    held, last = [], None
    for batch in batches:
        keys = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in _CELL])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows] if batch.num_rows else []
        for start, end in zip(cuts, cuts[1:]):
            if held and tuple(keys[:, start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(keys[:, start])
    if held:
        yield pa.Table.from_batches(held)


def link_near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vectors(vec_id, embedding, label) to one row each: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id that links lead to) and kept (whether that is its own)."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    # Two hashes stand for the vector wherever it need not be moved.
    keyed = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.when(sound & F.col("label").isNotNull(), F.struct(
        F.xxhash64("embedding").alias("first"), F.xxhash64(F.lit(1), "embedding").alias("second"))).alias("content"))
    single = stored(keyed.where("content is not null").groupBy("label", "content").agg(
        F.min("vec_id").cast("long").alias("vector"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")), "single_vectors")
    words = max(LEAST_FILTERS, ceil(sqrt(FILTERS_PER_VECTOR * single.count())))
    listed = stored(single.mapInArrow(_listed(words), "vector long, label long, size int, filters array<long>"), "vector_filters")

    members = listed.select("vector", "label", "size", F.explode("filters").alias("filter"))
    shared = members.groupBy("label", "size", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    busy = members.join(shared, ["label", "size", "filter"]).groupBy("label", "vector").agg(
        F.collect_list(F.struct("filter", "n")).alias("shared"))
    parts = F.ceil(F.col("n") / PART_VECTORS).cast("int")
    part = F.pmod(F.xxhash64("vector", "filter"), parts).cast("int")
    cells = (busy.join(single.select("label", "vector", "copies", "size", "embedding"), ["label", "vector"])
             .select("*", F.col("shared.filter").alias("filters"), F.explode("shared").alias("one")).select("*", "one.*").withColumn("part", part)
             .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("label", "size", "filter", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "vector", "copies", "filters", "embedding"))
    found = stored(cells.repartition(*_CELL).sortWithinPartitions(*_CELL).mapInArrow(_linked(cosine), "vector long, links long, other long"), "vector_links")

    groups = connected_components(found.select(F.col("vector").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    by_content = (single.select("label", "content", "vector", "copies").join(links, "vector", "left")
                  .join(groups.withColumnRenamed("node", "vector"), "vector", "left")
                  .select("label", "content", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vector").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return keyed.drop("embedding").join(by_content, ["label", "content"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of every vector of a folder."""
    return link_near_vectors(read_table(spark, folder, "embeddings"))
