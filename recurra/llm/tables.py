"""Reading the input tables and storing intermediate results where every executor can read them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recurra.session import state_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once under the shared state folder and read back. Later steps
    start from the written files, so a lost executor costs no more than its running tasks."""
    path = state_path(df.sparkSession, name, fresh=True)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
