"""Landed files whose values differ from those of all earlier files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.functions import normalize_category, read_number
from recurra.operators import stack
from recurra.plans.silver import bronze_rows

CATEGORIES = {
    "customers": ("plan", "segment", "status", "country"),
    "subscriptions": ("plan", "status", "billing_cycle"),
    "feedbacks": ("type", "channel", "sentiment", "resolved"),
}
NUMBERS = {"subscriptions": ("mrr",), "feedbacks": ("nps_score",)}
THRESHOLD = 0.2

# A file's numbers are kept as this many values of equal weight, read from a quantile sketch. Each share
# is then off by at most half a step and the sketch's own error: 0.0021 for a file, 0.0042 for a distance.
STEPS = 250
SKETCH_ACCURACY = 10_000
BELOW_ALL = float("-inf")       # where lines without a readable number rank


def _by_column(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One row for each row and column: src_file, column_name and what the column holds, as `name`."""
    return rows.select("src_file", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(name)) for c in columns])))


def category_distance(values: DataFrame, files: DataFrame) -> DataFrame:
    """Half the sum of absolute differences between a file's shares and those of all earlier files.

    Only a file's own values are visited: those that it lacks add what is left of the earlier shares."""
    keys = ["column_name", "value"]
    counts = values.groupBy("src_file", *keys).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*keys).orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    whole = "decimal(19,0)"     # products of two counts can exceed a long
    n, before = F.col("n").cast(whole), F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast(whole)
    rows, base = F.col("row_count").cast(whole), F.col("baseline_count").cast(whole)
    compared = counts.select("*", before.alias("before")).join(files, "src_file").where("baseline_count > 0")
    apart = F.sum(F.abs(n * base - F.col("before") * rows)) + F.first(rows * base) - F.sum(F.col("before") * rows)
    return compared.groupBy("src_file", "column_name").agg((apart.cast("double") / (2 * F.first(rows * base).cast("double"))).alias("distance"))


def number_distance(sketches: DataFrame, files: DataFrame) -> DataFrame:
    """The largest difference, over all x, between the shares of lines at or below x in a file and in all
    earlier files. sketches: src_file, column_name and its STEPS points.

    The files before one with position p split into blocks of 1, 2, 4, ... files, one for each bit set in
    p. Every file's sketch joins one block of each size and is compared with one at most, so the work grows
    with the number of files times its logarithm, not with its square."""
    points = (sketches.select("src_file", "column_name", F.explode("points").alias("x")).groupBy("src_file", "column_name", "x").agg(F.count("*").alias("n"))
              .join(files, "src_file"))
    level = F.explode(F.sequence(F.lit(0), F.ceil(F.log2(F.col("files").cast("double"))).cast("int"))).alias("level")
    block = F.expr("shiftright(position, level)")
    leveled = points.select("*", level)
    members = leveled.where(block % 2 == 0).select("column_name", "level", block.alias("block"), "x", (F.col("n") * F.col("row_count")).alias("weight"),
                                                   F.lit(None).cast("string").alias("src_file"))
    asked = leveled.where(block % 2 == 1).select("column_name", "level", (block - 1).alias("block"), "x", F.lit(0).cast("long").alias("weight"), "src_file")
    within = Window.partitionBy("column_name", "level", "block")
    up_to = F.sum("weight").over(within.orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    equal = F.sum("weight").over(Window.partitionBy("column_name", "level", "block", "x"))
    base = (members.unionByName(asked).select("src_file", "column_name", "x", up_to.alias("up_to"), (up_to - equal).alias("below")).where("src_file IS NOT NULL")
            .groupBy("src_file", "column_name", "x").agg(F.sum("up_to").alias("up_to"), F.sum("below").alias("below")))
    own = F.sum("n").over(Window.partitionBy("src_file", "column_name").orderBy("x"))
    total = F.col("baseline_count") * F.lit(float(STEPS))
    apart = F.greatest(F.abs(F.col("own") / STEPS - F.col("up_to") / total), F.abs((F.col("own") - F.col("n")) / STEPS - F.col("below") / total))
    return (points.where("baseline_count > 0").withColumn("own", own).join(base, ["src_file", "column_name", "x"])
            .groupBy("src_file", "column_name").agg(F.max(apart).alias("distance")))


def file_drift(bronze: DataFrame, entity: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each file after the first and each watched column: how far its values are from those of
    all files that sort before it (0 to 1), and whether that is more than threshold.

    A line counts once, however often its file was delivered. Categories are compared as cleaning reads
    them, null being a value of its own."""
    categories, numbers = CATEGORIES[entity], NUMBERS.get(entity, ())
    lines = bronze.select(F.col("_source_file").alias("src_file"), "_line_no", *[normalize_category(c).alias(c) for c in categories],
                          *[F.coalesce(read_number(c), F.lit(BELOW_ALL)).alias(c) for c in numbers]).distinct()
    halves = [(i + 0.5) / STEPS for i in range(STEPS)]
    # One row for each file. The steps below read it several times, the lines only once more.
    seen = lines.groupBy("src_file").agg(F.count("*").alias("row_count"), *[F.percentile_approx(c, halves, SKETCH_ACCURACY).alias(c) for c in numbers]).checkpoint()
    by_name = Window.orderBy("src_file")
    files = seen.select("src_file", "row_count", (F.sum("row_count").over(by_name) - F.col("row_count")).alias("baseline_count"),
                        (F.row_number().over(by_name) - 1).alias("position"), F.count("*").over(Window.partitionBy()).alias("files"))
    distances = [category_distance(_by_column(lines, categories, "value"), files)]
    if numbers:
        distances.append(number_distance(_by_column(seen, numbers, "points"), files))
    return stack(distances).join(files, "src_file").select(
        F.lit(entity).alias("table_name"), "src_file", "column_name", "row_count", "baseline_count", "distance", (F.col("distance") > threshold).alias("drifted"))


def file_drift_report_job(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Drift of every landed file of the three extracts."""
    return stack([file_drift(bronze_rows(spark, source_dir, entity), entity, threshold) for entity in CATEGORIES])
