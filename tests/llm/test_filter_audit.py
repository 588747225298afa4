"""The filter audit against a plain count. All texts here are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from recurra.llm.filter_audit import count_failures, filter_audit_job, order_report
from recurra.sources.tables import read_newest

SCHEMA = "doc_id long, text string, lang string, part string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = ["", None, "Short.", "A B C " * 80, "word " * 300, "\t\n ", "é" * 50_000]
    for i in range(60):
        words = [f"w{rng.randrange(120 if i % 3 else 5000)}" for _ in range(rng.choice((150, 199, 200, 260)))]
        texts.append(rng.choice((" ", "\n", "  ")).join(words) + rng.choice(("", "", " #", " CAPITALS" * 9)))
    texts += [texts[20]] * 25 + [texts[30]] * 3
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(("de", "en", None)), "extra") for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def labels(rows):
    return [(i, i % 2, int(i % 5 == 0)) for i, *_ in rows[::2]] + [(5000, 1, 1), (rows[1][0], None, None)]


def plain_report(rows, labels):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    good, toxic = ({row[0] for row in labels if row[k] == 1} for k in (1, 2))
    docs = []
    for i, text, lang, _ in rows:
        t = text or ""
        n = len(words(t))
        fails = {"A": n < 200, "B": 100 * len(set(words(t))) < 50 * n, "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": any(j < i and (u or "") == t for j, u, *_ in rows)}
        docs.append((i, lang or "", {k for k, failed in fails.items() if failed}))
    out, first = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {lang for _, lang, _ in docs}:
            left = [(i, fails) for i, lang, fails in docs if lang == part]
            every = left
            for step, f in enumerate(order, 1):
                removed = [i for i, fails in left if f in fails]
                left = [(i, fails) for i, fails in left if f not in fails]
                first[part, f] = first.get((part, f), 0) + len(removed)
                out[part, order, step] = [len(left), len(removed), sum(f in fails for _, fails in every) - len(removed), sum(fails == {f} for _, fails in every),
                                          len(good.intersection(removed)), len(toxic.intersection(removed))]
    return {key: (*x, first[key[0], key[1][key[2] - 1]]) for key, x in out.items()}


def by_key(report):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in report.collect()}


def test_report_over_many_batches(spark, rows, labels, scratch):
    """Smaller ids arrive in later files, so earlier counts are taken back."""
    for n, some in enumerate((rows[60:], rows[:30], rows[30:60])):
        spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
    assert by_key(filter_audit_job(spark, scratch, files_per_batch=1)) == plain_report(rows, labels)


def test_a_later_run_reads_new_files_only(spark, rows, labels, scratch):
    for some in (rows[40:], rows[:40]):
        spark.createDataFrame(some, SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        count_failures(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in"), spark.createDataFrame(labels, LABELS), f"{scratch}/audit", keys=7)
    assert by_key(order_report(read_newest(spark, f"{scratch}/audit/counters"))) == plain_report(rows, labels)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    assert filter_audit_job(spark, scratch).collect() == []
