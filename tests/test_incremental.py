"""Loads of newly landed files end in the same tables as cleaning everything at once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recurra.context import RunContext
from recurra.plans import incremental
from recurra.plans.gold import KPI_TABLES, churn_by_dimension, customer_subscription_wide, feedback_kpis_by_dimension, kpi_rows, mrr_by_dimension
from recurra.plans.silver import bronze_rows, clean_customers, clean_feedbacks, clean_subscriptions
from recurra.operators import stack
from recurra.sources.tables import Loads
from tests.conftest import data_dir
from tests.helpers import rows

CTX = RunContext()
TABLES = ("crm_customers", "billing_subscriptions", "feedback_entries")


def _list_files(spark, source, folder, files):
    """A landing folder that lists only some files; the lines of all of them are there."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLES:
        if not os.path.exists(f"{folder}/{name}.parquet"):
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    files.write.mode("overwrite").parquet(f"{folder}/extract_files.parquet")


@pytest.fixture(scope="module")
def listing(spark):
    """The files in two halves, later ones first; one file lacks a column."""
    source = os.path.join(data_dir(), "sf0.01")
    # Written out as rows, as the tests replace the table that they come from.
    names = spark.read.parquet(f"{source}/extract_files.parquet").dropDuplicates(["file_name"]).orderBy("file_name").collect()
    broken = next(r.file_name for r in names if r.entity == "customers")
    files = [(r.file_name, r.entity, r.header.replace(",email", "") if r.file_name == broken else r.header, r.landed_at) for r in names]
    frame = lambda some: spark.createDataFrame(some, "file_name string, entity string, header string, landed_at timestamp_ntz")
    return source, broken, frame(files[1::2]), frame(files + files[:2])


def test_refresh_takes_each_file_once(spark, scratch, listing):
    source, broken, some, every = listing
    landing, root = f"{scratch}/landing", f"{scratch}/wh"
    _list_files(spark, source, landing, some)
    incremental.incremental_refresh(spark, landing, root, CTX)
    _list_files(spark, source, landing, every)
    got = incremental.incremental_refresh(spark, landing, root, CTX)

    reasons = {r.file_name: r.reason for r in incremental.rejected_files(spark, root).collect()}
    assert reasons.pop(broken) == "missing columns: email"
    assert set(reasons.values()) <= {"no data rows", "missing columns: country"} and "no data rows" in reasons.values()
    accepted = every.where(~F.col("file_name").isin(broken, *reasons)).select(F.col("file_name").alias("_source_file")).distinct()
    c, s, f = (clean(bronze_rows(spark, source, e).join(accepted, "_source_file", "left_semi"), CTX) for e, clean in
               (("customers", clean_customers), ("subscriptions", clean_subscriptions), ("feedbacks", clean_feedbacks)))
    wide = customer_subscription_wide(s, c, CTX)
    want = stack([kpi_rows(k, name) for name, k in zip(KPI_TABLES, (mrr_by_dimension(wide), churn_by_dimension(wide), feedback_kpis_by_dimension(f, c)))])
    assert rows(got.toPandas()) == rows(want.toPandas())

    taken = Loads(spark, root).recorded()
    assert taken.count() == taken.select("file_name").distinct().count() == every.select("file_name").distinct().count()
    again = incremental.incremental_refresh(spark, landing, root, CTX)
    assert rows(again.toPandas()) == rows(want.toPandas()) and Loads(spark, root).recorded().select("load").distinct().count() == 2


@pytest.mark.parametrize("entity, clean", [("customers", clean_customers), ("subscriptions", clean_subscriptions)])
def test_upserts_match_full_cleaning_after_a_stop(spark, scratch, listing, entity, clean, monkeypatch):
    source, _, some, every = listing
    landing, root = f"{scratch}/landing", f"{scratch}/silver"
    _list_files(spark, source, landing, some)
    incremental.incremental_upsert(spark, landing, entity, root, CTX)
    _list_files(spark, source, landing, every)
    with monkeypatch.context() as broken:
        broken.setattr(Loads, "record", lambda *_: 1 / 0)       # the load stops after it wrote its rows
        with pytest.raises(ZeroDivisionError):
            incremental.incremental_upsert(spark, landing, entity, root, CTX)
    got = incremental.incremental_upsert(spark, landing, entity, root, CTX)
    assert rows(got.toPandas()) == rows(clean(bronze_rows(spark, source, entity), CTX).toPandas())


def test_a_one_line_file_writes_one_row(spark, scratch):
    """Made-up customers: the second file corrects one of five hundred."""
    line = lambda i, plan, file, n: (f"CUST-{i}", "Firm", "e", plan, "SMB", "active", "2024-01-01", None, file, n)
    customers = [line(i, "starter", "customers_1.csv", i) for i in range(500)] + [line(7, " Growth", "customers_2.csv", 1)]
    spark.createDataFrame(customers, "customer_id string, name string, email string, plan string, segment string, status string, created_at string, "
                          "country string, src_file string, line_no long").write.parquet(f"{scratch}/in/crm_customers.parquet")
    for names in (["customers_1.csv"], ["customers_1.csv", "customers_2.csv"]):
        spark.createDataFrame([(n, "customers", "", dt.datetime(2024, 1, 1)) for n in names], "file_name string, entity string, header string, landed_at timestamp_ntz"
                              ).write.mode("overwrite").parquet(f"{scratch}/in/extract_files.parquet")
        got = incremental.incremental_upsert(spark, f"{scratch}/in", "customers", f"{scratch}/out", CTX)
    assert got.count() == 500 and got.where("customer_id = 'CUST-7'").first().plan == "growth"
    sizes = spark.read.parquet(f"{scratch}/out/silver_customers_changes").groupBy("load").count().collect()
    assert sorted(r["count"] for r in sizes) == [1, 500]
