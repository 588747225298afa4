"""Near duplicates among embeddings, against all pairs."""

import numpy as np
import pytest

from recurra.llm.near_vectors import filters_of, link_near_vectors, linked_in_filter

SCHEMA = "vec_id long, embedding array<float>, label int, filters string"


def brute_force(rows, cosine=0.98):
    """vec_id to (n_links, component_id, kept); ids are unique here."""
    good = [(i, np.array(v, np.float32).astype(float), k) for i, v, k, *_ in rows
            if v and k is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: [j for j, w, m in good if j != i and m == k and len(w) == len(v) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine] for i, v, k in good}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            for j in near.get(todo.pop(), ()):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[i] = len(near.get(i, ())), min(seen), min(seen) == i
    return out


@pytest.fixture(scope="module")
def rows():
    """Scattered vectors, one large group around a centre, chains, exact copies of other lengths, and odd rows."""
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v)
    scattered = [unit(rng.normal(size=24)) for _ in range(400)]
    centre = unit(rng.normal(size=24))
    crowd = [unit(centre + 0.028 * rng.normal(size=24)) for _ in range(250)]
    step = unit(rng.normal(size=24))
    chain = [unit(centre * np.cos(a) + (step - step @ centre * centre) * np.sin(a)) for a in np.arange(1, 2, 0.15)]
    vectors = scattered + crowd + chain + [crowd[0]] * 30 + [2.5 * crowd[1]] * 3 + [1e-30 * crowd[2]]
    rows = [(5000 - i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 0.0], [2.0, 0.0], [3.0], [-3.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(bad)]
    return rows + [(200 + i, [float(x) for x in crowd[0]], None) for i in range(2)]


def test_every_link_is_found(spark, rows):
    table = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(table).collect()}
    assert got == brute_force(rows)


def test_large_filters_are_dealt_into_parts(spark, rows, monkeypatch):
    monkeypatch.setattr("recurra.llm.near_vectors.PART_VECTORS", 40)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_repeated_ids_and_empty_table(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.0, 1.0], 1, "")], SCHEMA)
    assert sorted(map(tuple, link_near_vectors(table).collect())) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
    assert link_near_vectors(table.limit(0)).collect() == []


def test_filters_of_large_tables_still_meet():
    """Pairs at the threshold share a filter also when there are millions of them, and few others do."""
    rng = np.random.default_rng(8)
    a = rng.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(1)[:, None] * a
    b = 0.9801 * a + np.sqrt(1 - 0.9801**2) * side / np.linalg.norm(side, axis=1)[:, None]
    lists = []
    for x in (a, b):
        row, filters = filters_of(x, 3000)
        assert np.bincount(row).min() >= 16
        lists.append(np.split(filters, np.searchsorted(row, np.arange(1, len(x)))))
    assert sum(not np.intersect1d(x, y).size for x, y in zip(*lists)) <= 3
    assert sum(np.intersect1d(x, y).size > 0 for x, y in zip(lists[0], lists[0][1:])) <= 3


def test_pairs_count_under_their_first_filter_only():
    same = np.ones((3, 1))
    rows, links, groups = linked_in_filter(same, np.array([1, 2, 4]), np.zeros(3), [np.array([7]), np.array([7]), np.array([], int)], 0.98)
    assert (rows.tolist(), links.tolist(), groups.tolist()) == ([0, 1, 2], [4, 4, 3], [0, 0, 0])
