"""Drift of landed files against a plain comparison with all earlier lines. All rows are made up."""

import random

import pytest

from recurra.plans.drift import file_drift

COLUMNS = ("subscription_id", "customer_id", "plan", "status", "mrr", "start_date", "end_date", "billing_cycle")
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + ", _source_file string, _line_no long"


def bronze(spark, lines):
    """lines: (file, line number, plan, mrr)"""
    return spark.createDataFrame([(None, None, plan, "active", mrr, None, None, None, file, n) for file, n, plan, mrr in lines], SCHEMA)


def expected(lines):
    lines, out = sorted(set(lines), key=str), {}
    for file in sorted({x[0] for x in lines})[1:]:
        new, old = [x for x in lines if x[0] == file], [x for x in lines if x[0] < file]
        plans = {x[2] for x in lines}
        share = lambda rows, plan: sum(x[2] == plan for x in rows) / len(rows)
        out[file, "plan"] = sum(abs(share(new, p) - share(old, p)) for p in plans) / 2
        number = lambda x: float("-inf") if x[3] in (None, "tbd") else float(x[3])
        below = lambda rows, v: sum(number(x) <= v for x in rows) / len(rows)
        out[file, "mrr"] = max(abs(below(new, v) - below(old, v)) for v in {number(x) for x in lines})
    return out


def test_equals_a_plain_comparison(spark):
    rnd, lines = random.Random(5), []
    for f in range(11):
        for n in range(rnd.choice([1, 3, 60, 400])):
            mrr = rnd.choice(["99", "349", "tbd", None, f"{rnd.uniform(50, 900 if f != 7 else 9000):.2f}", f"{rnd.uniform(50, 900):.2f}"])
            lines.append((f"subscriptions_{f:02}.csv", n, rnd.choice(["starter", "growth", None] if f != 4 else ["premium", "growth"]), mrr))
    want = expected(lines)
    got = {(r.src_file, r.column_name): r for r in file_drift(bronze(spark, lines + lines[:300]), "subscriptions").collect()}
    assert len(got) == 10 * 4 and set(want) < set(got)
    for key, distance in want.items():
        assert got[key].distance == pytest.approx(distance, abs=1e-12 if key[1] == "plan" else 0.01)
        assert got[key].drifted == (got[key].distance > 0.2)
    assert all(got[f, c].distance == 0 for f, c in got if c in ("status", "billing_cycle"))
    sizes = {f: len([x for x in lines if x[0] == f]) for f, _ in got}
    assert all(r.row_count == sizes[f] and r.baseline_count == len([x for x in lines if x[0] < f]) for (f, _), r in got.items())


def test_spelling_is_no_drift_but_an_empty_column_is(spark):
    lines = [("a.csv", n, "growth", "349") for n in range(10)] + [("b.csv", n, " GROWTH ", "349.00") for n in range(10)] + [("c.csv", n, None, None) for n in range(10)]
    got = {(r.src_file, r.column_name): (r.distance, r.drifted) for r in file_drift(bronze(spark, lines), "subscriptions").collect()}
    assert got["b.csv", "plan"] == got["b.csv", "mrr"] == (0.0, False)
    assert got["c.csv", "plan"] == got["c.csv", "mrr"] == (1.0, True)


def test_one_file_or_none_has_nothing_to_differ_from(spark):
    assert file_drift(bronze(spark, [("a.csv", 1, "growth", "1")]), "subscriptions").count() == 0
    assert file_drift(bronze(spark, []), "subscriptions").count() == 0
