"""CSV extracts: files that each carry their own header, read into the landing tables."""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.sources.landing import ENTITIES

OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "inferSchema": False,
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, path, header, landed_at) of every CSV file under folder. The header is the file's
    first line; a file without one is left out. landed_at is the file's modification time."""
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder)
             .select("value", "_metadata.*", F.monotonically_increasing_id().alias("position")))
    return lines.where(F.col("file_block_start") == 0).groupBy("file_name", F.col("file_path").alias("path")).agg(
        F.regexp_replace(F.min_by("value", "position"), "^\ufeff", "").alias("header"),
        F.max("file_modification_time").cast("timestamp_ntz").alias("landed_at"))


def scan_csv(spark: SparkSession, folder: str, entity: str, width: int) -> DataFrame:
    """Data rows of an entity's CSV files under folder, with path, src_file and line_no. Their first `width`
    values are in an array of text named `cells`, in file order.

    Quoted values may hold commas, quotes and line breaks, so a file is read by one task. Spark keeps
    no line numbers for CSV: line_no grows in file order, but has gaps where a task reads several files."""
    cells = [f"_{i}" for i in range(width)]
    rows = (spark.read.options(**OPTIONS).option("recursiveFileLookup", True).option("pathGlobFilter", f"{entity}_*.csv")
            .schema(", ".join(f"{c} string" for c in cells)).csv(folder))
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33) + 1
    return rows.select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_name").alias("src_file"), position.alias("line_no"))


def land_csv(spark: SparkSession, folder: str, target: str) -> str:
    """Read a folder of CSV extracts into landing tables in a new folder under target, and return it.

    A file belongs to the entity that its name begins with (customers_, subscriptions_, feedbacks_).
    Its values go to the columns that its own header names: the order does not matter, columns that
    are not expected are ignored, and missing ones are null. An entity's files are read together, each row
    by the places that its file's header gives, so neither layouts nor files add reads of their own."""
    out = f"{target.rstrip('/')}/{uuid.uuid4().hex}"
    known = F.coalesce(*[F.when(F.startswith("file_name", F.lit(f"{e}_")), F.lit(e)) for e in ENTITIES])
    csv_headers(spark, folder).withColumn("entity", known).where(F.col("entity").isNotNull()).write.parquet(f"{out}/headers")
    files = spark.read.parquet(f"{out}/headers")
    layouts = {(f["entity"], f["header"]): _unique([n.strip() for n in next(csv.reader([f["header"]]), [])])
               for f in files.select("entity", "header").distinct().collect()}
    for name, ent in ENTITIES.items():
        headers = {header: names for (entity, header), names in layouts.items() if entity == name}
        places = spark.createDataFrame([(header, [names.index(c) if c in names else None for c in ent.columns]) for header, names in headers.items()],
                                       "header string, places array<int>")
        of_file = files.where(F.col("entity") == name).join(F.broadcast(places), "header").select("path", "places")
        rows = scan_csv(spark, folder, name, max([1, *map(len, headers.values())])).join(F.broadcast(of_file), "path")     # a row for each file
        rows.select(*[F.get("cells", F.col("places")[i]).alias(c) for i, c in enumerate(ent.columns)],
                    "src_file", "line_no").write.parquet(f"{out}/{ent.landing_table}.parquet")
    plain = F.regexp_replace("header", '"', "")
    files.select("file_name", "entity", plain.alias("header"), "landed_at").write.parquet(f"{out}/extract_files.parquet")
    return out


def _unique(header: list[str]) -> list[str]:
    """Column names with repeated and empty ones renamed: the first of each name counts."""
    seen: set[str] = set()
    out = []
    for i, name in enumerate(header):
        out.append(name if name and name.lower() not in seen else f"__{i}")
        seen.add(name.lower())
    return out
