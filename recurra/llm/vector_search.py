"""Approximate nearest neighbours by inner product, over a neighbour graph.

NN-descent builds the graph: every vector keeps a list of near ones, and in each round the vectors
that share a neighbour meet there and compare themselves. Meeting is a Spark shuffle by neighbour;
a neighbour that very many share splits its visitors into parties of a fixed size, drawn anew each
round. The rounds end when hardly any list still changes. The first lists come from sorted random projections.

Queries walk the graph greedily: from their own neighbours to the neighbours of the best vectors
seen so far, until all of a query's nearest ones have been visited. The graph works on copies of one byte a component,
with one more component that makes all lengths equal, so near vectors have large products;
results are measured on the original vectors in double precision. Each copy has its own scale, so
a few very long vectors leave the others as exact as they were; walks also start at the longest
vectors, which are near by inner product from afar.

The search suits vectors of similar length, as embeddings are: where lengths differ by a factor of
four, about half of the nearest were found in a test.

Equal vectors are one node of the graph. Vectors that are null, empty or zero, or that hold null
or non-finite components, take no part. All vectors have the same number of components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from recurra.llm.tables import read_table, stored

NEAREST = 20
LIST = 72               # neighbours that a vector keeps
ORDERS, PARTY = 8, 72   # random orders for the first lists; vectors that meet at once
OFFERS = 8              # better neighbours that a vector takes from one meeting
SETTLED = 0.001         # NN-descent ends when a round replaces a smaller share of all list entries


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 200_000) -> Iterator[pa.Table]:
    """Rows that come sorted by key, in tables of about this many rows that never split a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.int8) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _packed(vectors: np.ndarray, rest: np.ndarray) -> list[bytes]:
    """Each vector's scale and its last component as floats, then the others as whole numbers from
    -127 to 127 times that scale."""
    scale = abs(vectors).max(axis=1) / 127
    head = np.column_stack([scale, rest]).astype(np.float32)
    return [a.tobytes() + b.tobytes() for a, b in zip(head, np.rint(vectors / scale[:, None]).astype(np.int8))]


def _unpacked(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers of each vector, and its scale and last component."""
    data = _matrix(column)
    return data[:, 8:], np.ascontiguousarray(data[:, :8]).view(np.float32)


def _places(keys: np.ndarray) -> np.ndarray:
    """Each row's place within its run of equal keys."""
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    return np.arange(len(keys)) - np.flatnonzero(first)[np.cumsum(first) - 1]


def _compared(ids: np.ndarray, vectors: tuple[np.ndarray, np.ndarray], least: np.ndarray, parties: np.ndarray) -> pa.RecordBatch:
    """Each row's best partners within its party, if better than the worst that it has already.
    parties: one row of indexes for each party, -1 where it has fewer members. The score is minus
    half the squared distance: for equal lengths it orders as the product does, and small
    differences are not lost beside a large last component."""
    found, (whole, head) = [], vectors
    for lo in range(0, len(parties), 256):
        at = parties[lo:lo + 256]
        x, rest = whole[at] * head[at, :1], head[at, 1]
        half = np.einsum("pij,pij->pi", x, x) / 2
        scores = x @ x.transpose(0, 2, 1)
        scores -= half[:, :, None]
        scores -= half[:, None, :]
        if np.ptp(rest) > 0:
            scores -= (rest[:, :, None] - rest[:, None, :]) ** 2 / 2
        scores[np.broadcast_to((at < 0)[:, None, :], scores.shape)] = -np.inf
        scores[ids[at][:, :, None] == ids[at][:, None, :]] = -np.inf
        best = np.argpartition(-scores, min(OFFERS, scores.shape[2] - 1), axis=2)[:, :, :OFFERS]
        score = np.take_along_axis(scores, best, 2)
        # Rounding errors are no improvement: lists of nearly equal vectors would change forever.
        party, row, k = np.nonzero((score > least[at][:, :, None] + 4e-6 * half[:, :, None]) & (at >= 0)[:, :, None])
        found.append((ids[at[party, row]], ids[at[party, best[party, row, k]]], score[party, row, k]))
    a, b, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(score.astype(np.float32))], names=["id", "other", "score"])


def _parties(keys: np.ndarray) -> np.ndarray:
    """Indexes of the rows of each key, in parties of at most PARTY."""
    place = _places(keys)
    first = place % PARTY == 0
    out = np.full((int(first.sum()), PARTY), -1)
    out[np.cumsum(first) - 1, place % PARTY] = np.arange(len(keys))
    return out


def _projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's place in every random order: the sides of some planes, then a distance."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _unpacked(batch.column("vector"))[0].astype(np.float32)
        vectors *= 127 / np.linalg.norm(vectors, axis=1, keepdims=True)
        rng = np.random.default_rng(5)
        for order in range(ORDERS):
            planes = vectors @ rng.normal(size=(vectors.shape[1], 13)).astype(np.float32)
            side = (planes[:, :12] > 0) @ (1 << np.arange(12)[::-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(vectors), order), pa.int32()), pa.array(side + 0.5 + np.tanh(planes[:, 12]) / 2.1),
                                              batch.column("id"), batch.column("vector")], names=["order", "place", "id", "vector"])


def _first_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, "order", 20_000):
        ids, vectors = table.column("id").to_numpy(), _unpacked(table.column("vector"))
        yield _compared(ids, vectors, np.full(len(ids), -np.inf), _parties(table.column("order").to_numpy()))


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector visits its neighbours, and itself to meet its own visitors."""
    for batch in batches:
        n = len(batch)
        others = batch.column("others")
        sizes = np.diff(others.offsets.to_numpy())
        row = np.concatenate([np.repeat(np.arange(n), sizes), np.arange(n)])
        least = np.array([s[-1] if len(s) == LIST else -np.inf for s in batch.column("scores").to_pylist()], np.float32)
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([others.flatten(), batch.column("id")]), batch.column("id").take(pa.array(row)),
                                          batch.column("vector").take(pa.array(row)), pa.array(least[row])], names=["host", "id", "vector", "least"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, "host", 50_000):
        yield _compared(table.column("id").to_numpy(), _unpacked(table.column("vector")), table.column("least").to_numpy(), _parties(table.column("host").to_numpy()))


def _best_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's LIST best distinct partners, and how many of them are new to it."""
    for table in _whole_groups(batches, "id"):
        a, b, score, new = (table.column(c).to_numpy() for c in ("id", "other", "score", "new"))
        order = np.lexsort((new, b, a))
        order = order[np.concatenate([[True], (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])])]
        order = order[np.lexsort((b[order], -score[order], a[order]))]
        order = order[_places(a[order]) < LIST]
        ids, first, sizes = np.unique(a[order], return_index=True, return_counts=True)
        cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(cuts, pa.array(b[order])), pa.ListArray.from_arrays(cuts, pa.array(score[order])),
                                          pa.array(np.add.reduceat(new[order], first).astype(np.int32))], names=["id", "others", "scores", "changes"])


def _lists(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    lists = pairs.repartition("id").sortWithinPartitions("id").mapInArrow(_best_lists, "id long, others array<long>, scores array<float>, changes int")
    return stored(nodes.join(lists, "id").select("id", "vector", "others", "scores", "changes"), "vector_graph")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """nodes(id, vector) to (id, vector, others, scores): the near vectors found for each one."""
    order = nodes.mapInArrow(_projected, "`order` int, place double, id long, vector binary").repartitionByRange("order", "place").sortWithinPartitions("order", "place")
    graph = _lists(order.mapInArrow(_first_lists, "id long, other long, score float").withColumn("new", F.lit(1)), nodes)
    for turn in itertools.count():
        visits = graph.mapInArrow(_visits, "host long, id long, vector binary, least float")
        met = visits.repartition("host").sortWithinPartitions("host", F.xxhash64("id", F.lit(turn))).mapInArrow(_meetings, "id long, other long, score float")
        known = graph.select("id", F.explode(F.arrays_zip("others", "scores")).alias("x")).select("id", F.col("x.others").alias("other"), F.col("x.scores").alias("score"))
        graph = _lists(known.withColumn("new", F.lit(0)).unionByName(met.withColumn("new", F.lit(1))), nodes)
        size = graph.agg(F.sum("changes").alias("changes"), F.sum(F.size("others")).alias("entries")).first()
        if (size.changes or 0) <= SETTLED * (size.entries or 0):
            return graph


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            left, right = (_matrix(batch.column(c), np.float64) for c in ("query", "vector"))
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("id"), pa.array(np.einsum("ij,ij->i", left, right))], names=["query_id", "id", "score"])


def _as_doubles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components as bytes, without vectors that take no part."""
    for batch in batches:
        rows = [(i, np.array(v, np.float64)) for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()) if v and None not in v]
        rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([(v + 0.0).tobytes() for _, v in rows], pa.binary()),
                                          pa.array([float(v @ v) for _, v in rows], pa.float64())], names=["vec_id", "exact", "square"])


def _levelled(largest: float):
    """Copies scaled to at most length one, with one more component that makes up the rest."""
    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("exact"), np.float64) / largest ** 0.5
                rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_packed(x, rest), pa.binary())], names=["id", "vector"])
    return level


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """For each vec_id of queries(vec_id), which are rows of vectors(vec_id, embedding), the nearest
    other vectors found: query_id, rank (from 1), vec_id and score, the inner product. Ties go to
    the smaller vec_id. vec_id is unique; other columns are not read."""
    exact = stored(vectors.select("vec_id", "embedding").mapInArrow(_as_doubles, "vec_id long, exact binary, square double"), "vectors")
    # Of equal vectors, the smallest ids are all that a result can hold.
    place = F.row_number().over(Window.partitionBy("exact").orderBy("vec_id"))
    members = exact.withColumn("place", place).where(F.col("place") <= nearest + 1)
    node = F.min("vec_id").over(Window.partitionBy("exact"))
    members = stored(members.select(node.alias("id"), "vec_id", "exact", "square"), "vector_members")
    nodes = members.where("id = vec_id").select("id", "exact")
    longest = members.where("id = vec_id").orderBy(F.desc("square"), "id").limit(nearest).select("id", "square").collect()
    largest = longest[0].square if longest else 1.0
    graph = neighbour_graph(stored(nodes.mapInArrow(_levelled(largest), "id long, vector binary"), "vector_nodes"))

    wanted = exact.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), F.col("exact").alias("query"))
    wanted = stored(wanted.join(nodes.select("id", F.col("exact").alias("query")), "query"), "vector_queries")
    links = graph.select("id", "others")

    def measure(pairs: DataFrame) -> DataFrame:
        rows = pairs.join(nodes.withColumnRenamed("exact", "vector"), "id").join(wanted.select("query_id", "query"), "query_id")
        return rows.select("query_id", "id", "query", "vector").mapInArrow(_measured, "query_id long, id long, score double")

    first = F.array_union(F.array("id"), F.array(*(F.lit(r.id) for r in longest)).cast("array<long>"))
    own = wanted.select("query_id", F.explode(first).alias("id"))
    around = wanted.select("query_id", "id").join(links, "id").select("query_id", F.explode("others").alias("id"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def best_of(rows: DataFrame) -> DataFrame:
        return stored(rows.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= nearest + 1).drop("place"), "vector_walk")

    best = best_of(measure(own.unionByName(around).distinct()).withColumn("visited", F.lit(False)))
    while not best.where("not visited").isEmpty():
        reached = best.where("not visited").select("query_id", "id").join(links, "id").select("query_id", F.explode("others").alias("id")).distinct()
        new = measure(reached.join(best.select("query_id", "id"), ["query_id", "id"], "left_anti")).withColumn("visited", F.lit(False))
        best = best_of(best.withColumn("visited", F.lit(True)).unionByName(new))
    found = best.join(members.select("id", "vec_id"), "id").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding of a folder, by id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
