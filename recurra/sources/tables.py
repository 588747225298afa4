"""Stored tables, as plain Parquet folders under one root.

A table that is replaced as a whole gets a new folder for each write, and readers take the newest
finished one. A table that grows gets a new folder for each load, and readers take those of the loads
that were recorded as done (see Loads). Nothing is overwritten or deleted: a write that fails changes
nothing for readers, and old folders stay until a retention policy removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _finished(spark: SparkSession, path: str) -> list[str]:
    """The folders of all finished writes under a path, oldest first. Spark marks each when it ends."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = mark.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(mark)
    return sorted(x.getPath().getParent().toString() for x in found or ())


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Replace the content of table `name` under root by df and return the folder written. Safe even
    when df reads the same table."""
    path = table_path(root, name)
    last = _finished(df.sparkSession, path)[-1:]
    number = int(last[0].rpartition("/")[2].partition("-")[0]) + 1 if last else 1
    folder = f"{path}/{number:08d}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current content of table `name` under root."""
    found = _finished(spark, table_path(root, name))
    if not found:
        raise FileNotFoundError(f"table {name} has no finished write under {root}")
    return spark.read.parquet(found[-1])


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    """The current content of all tables under root together, such as one table for each batch."""
    newest = {folder.rpartition("/")[0]: folder for folder in _finished(spark, f"{root.rstrip('/')}/*")}
    return spark.read.parquet(*newest.values())


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the content of table `name` and return it as stored, whatever is written later."""
    return df.sparkSession.read.parquet(write_table(df, root, name))


def register_views(spark: SparkSession, root: str, names) -> None:
    """Expose stored tables as temporary views so they can be queried with spark.sql."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


class Loads:
    """The loads that tables under one root have taken.

    A load first appends its rows to each table, under a name of its own, and is then recorded in the
    table `loads`, together with the files it took. Readers leave out rows of loads that are not
    recorded, so a load that stopped half-way counts for nothing and its files are taken again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def recorded(self) -> DataFrame | None:
        """One row for each file that a finished load took, with the columns given to record()."""
        found = _finished(self.spark, table_path(self.root, "loads"))
        return self.spark.read.parquet(*found) if found else None

    def append(self, rows: DataFrame, name: str, load: str) -> None:
        rows.write.mode("append").parquet(f"{table_path(self.root, name)}/load={load}")

    def of(self, name: str, load: str) -> DataFrame:
        """The rows that one load appended to a table, recorded or not."""
        return self.spark.read.parquet(f"{table_path(self.root, name)}/load={load}")

    def record(self, files: DataFrame, load: str) -> None:
        files.withColumn("load", F.lit(load)).coalesce(1).write.parquet(f"{table_path(self.root, 'loads')}/{load}")

    def read(self, name: str) -> DataFrame:
        """All rows that finished loads appended to a table."""
        done = self.recorded().select("load").distinct()
        return self.spark.read.parquet(table_path(self.root, name)).join(done, "load", "left_semi").drop("load")
