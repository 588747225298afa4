"""CSV extracts read into landing shape: columns bind by header name, padding survives, and
the order key keeps file order so keep-latest works on CSV input."""

import os

import pytest

from recurra.operators import keep_latest
from recurra.plans.quality import check_source_files_job
from recurra.sources import land_csv, read_landing, read_table, scan_csv, to_bronze, write_table
from recurra.sources.tables import Loads


def test_csv_values_go_to_the_columns_of_their_own_header(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    # Made-up extracts: one reordered with an extra column and Windows line ends, one without country.
    files = {
        "customers_20240101_0000_n00.csv": "name,extra,customer_id,email,plan,segment,status,created_at,country\r\n"
                                           + "".join(f"Firm {i},?,CUST-{i % 10},e, Growth ,SMB,active,2024-01-01,NA\r\n" for i in range(300)),
        "customers_20240201_0001_n00.csv": '\ufeffcustomer_id,name,email,plan,segment,status,created_at\n'
                                           'CUST-1,"Silva, ""S""\nLtda ",e,starter,SMB,active,2024-01-01\n',
        "customers_20240301_0002_n00.csv": "customer_id,name,email,plan,segment,status,created_at,country\n",
        "notes.csv": "a,b\n1,2\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    landed = land_csv(spark, folder, f"{scratch}/landing")
    bronze = to_bronze(read_landing(spark, landed, "customers"), "customers")
    first = bronze.where("_source_file = 'customers_20240101_0000_n00.csv'").orderBy("_line_no").collect()
    assert [r.name for r in first] == [f"Firm {i}" for i in range(300)]
    assert first[0].plan == " Growth " and first[0].country is None
    latest = {r.customer_id: r.name for r in keep_latest(bronze, ["customer_id"]).collect()}
    assert len(latest) == 10 and latest["CUST-1"] == 'Silva, "S"\nLtda ' and latest["CUST-2"] == "Firm 292"
    checks = {r.file_name: (r.data_rows, r.missing_columns) for r in check_source_files_job(spark, landed).collect()}
    assert checks == {"customers_20240101_0000_n00.csv": (300, []), "customers_20240201_0001_n00.csv": (1, ["country"]),
                      "customers_20240301_0002_n00.csv": (0, [])}
    assert read_landing(spark, landed, "feedbacks").count() == 0


def test_csv_files_with_different_headers_are_read_together(spark, scratch):
    for name, text in {"customers_1.csv": "a,b\n1,2\n", "customers_2.csv": "b,c,a\n2,3,1\n", "feedbacks_1.csv": "a\n9\n"}.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    rows = scan_csv(spark, scratch, "customers", 3)
    assert {r.src_file: r.cells for r in rows.collect()} == {"customers_1.csv": ["1", "2", None], "customers_2.csv": ["2", "3", "1"]}


def test_replaced_tables_keep_their_old_folders(spark, scratch):
    root = f"{scratch}/wh"
    first = write_table(spark.range(3), root, "t")
    write_table(read_table(spark, root, "t").limit(2), root, "t")
    assert read_table(spark, root, "t").count() == 2 and spark.read.parquet(first).count() == 3
    # A write that stopped before its end counts for nothing.
    os.makedirs(f"{root}/t/00000009-stopped")
    assert read_table(spark, root, "t").count() == 2
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "other")


def test_rows_of_unfinished_loads_are_left_out(spark, scratch):
    loads = Loads(spark, scratch)
    assert loads.recorded() is None
    files = lambda name: spark.createDataFrame([(name,)], "file_name string")
    loads.append(spark.range(2), "t", "load-a")
    loads.record(files("a.csv"), "load-a")
    loads.append(spark.range(10, 15), "t", "load-b")            # stops here
    assert sorted(r.id for r in loads.read("t").collect()) == [0, 1]
    loads.append(spark.range(20, 21), "t", "load-c")
    loads.record(files("b.csv"), "load-c")
    assert sorted(r.id for r in loads.read("t").collect()) == [0, 1, 20]
    assert sorted(r.file_name for r in loads.recorded().collect()) == ["a.csv", "b.csv"]
