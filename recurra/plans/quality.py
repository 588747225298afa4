"""Data-quality checks on bronze rows, returned as report rows.

Severities: fail (stops the run before cleaning), warn and info (reported only). Each check
is one aggregation over the table, so a table is scanned once per check family no matter
how many columns are checked; only the final report rows are ever small enough to collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions import normalize_category, read_number
from recurra.functions.numeric import exact_sum
from recurra.operators import check_rows
from recurra.plans import duck
from recurra.sources import ENTITIES, read_extract_files, read_landing, to_bronze

FAIL, WARN, INFO = "fail", "warn", "info"
TABLE_NAMES = ("customers", "subscriptions", "feedbacks")


class QualityGateError(RuntimeError):
    """Raised when a fail-severity check failed; the message names every failed check."""


def _unpivot(df: DataFrame, items: list[tuple[str, object]], key: str = "column_name",
             value: str = "null_count") -> DataFrame:
    """One aggregation row -> one row per (key, aggregated value)."""
    aggs = [F.struct(F.lit(k).alias(key), v.cast("long").alias(value)) for k, v in items]
    return df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("r")).select("r.*")


# ---------------------------------------------------------------- per-check functions over bronze rows

def required_null_counts(bronze: DataFrame, table_name: str) -> DataFrame:
    """Null count of each required column; passed when 0."""
    cols = ENTITIES[table_name].required
    out = _unpivot(bronze, [(c, F.count_if(F.col(c).isNull())) for c in cols])
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "null_count",
                      (F.col("null_count") == 0).alias("passed"))


def optional_null_profile(bronze: DataFrame, table_name: str) -> DataFrame:
    """Null count of each optional column, with the table's row count (one aggregation)."""
    cols = ENTITIES[table_name].optional
    items = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).cast("long").alias("null_count"),
                      F.count("*").cast("long").alias("row_count")) for c in cols]
    return bronze.agg(F.array(*items).alias("a")).select(F.explode("a").alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.*")


def _exploded(bronze: DataFrame, columns) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return bronze.select(F.explode(pairs).alias("p")).select("p.*")


def domain_violations(bronze: DataFrame, table_name: str) -> DataFrame:
    """Distinct values outside each declared domain (exact comparison, null outside), with
    the number of rows carrying them. One scan; grouped with map-side partial counts."""
    domains = ENTITIES[table_name].domains
    if not domains:
        return None
    outside = F.lit(False)
    pairs = _exploded(bronze, list(domains))
    for c, allowed in domains.items():
        outside = outside | ((F.col("column_name") == c) & (F.col("value").isNull() | ~F.col("value").isin(*allowed)))
    return pairs.where(outside).groupBy("column_name", "value").agg(F.count("*").cast("long").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "row_count")


def category_value_profile(bronze: DataFrame, table_name: str) -> DataFrame:
    """Every raw spelling of each category column with its normalised form and row count."""
    pairs = _exploded(bronze, ENTITIES[table_name].categories)
    return pairs.groupBy("column_name", "value").agg(F.count("*").cast("long").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("value").alias("raw_value"),
        normalize_category("value").alias("normalized_value"), "row_count")


def negative_mrr_check(bronze_subs: DataFrame) -> DataFrame:
    """Rows whose mrr reads as a number below zero; passed when none."""
    return bronze_subs.agg(F.count_if(read_number("mrr") < 0).cast("long").alias("negative_count")).select(
        "negative_count", (F.col("negative_count") == 0).alias("passed"))


def mrr_profile(bronze_subs: DataFrame) -> DataFrame:
    """Min, max and exact mean of every mrr that reads as a number, and how many read."""
    v = read_number("mrr")
    return bronze_subs.agg(
        F.min(v).alias("min_mrr"), F.max(v).alias("max_mrr"),
        exact_sum(v).alias("__sum"),
        F.count(v).cast("long").alias("readable_count"),
    ).select("min_mrr", "max_mrr", F.try_divide(F.col("__sum"), F.col("readable_count").cast("double")).alias("avg_mrr"),
             "readable_count")


def nps_range_check(bronze_feedbacks: DataFrame) -> DataFrame:
    """Scores that read as numbers outside [0, 10] on any channel (warn)."""
    v = read_number("nps_score")
    return bronze_feedbacks.agg(F.count_if((v < 0) | (v > 10)).cast("long").alias("out_of_range_count")).select(
        "out_of_range_count", (F.col("out_of_range_count") == 0).alias("passed"))


SUBSCRIPTION_ID_PREFIXES = ("SUB-", "sub_")


def subscription_id_formats(bronze_subs: DataFrame) -> DataFrame:
    """Rows whose raw id starts exactly (case-sensitive, untrimmed) with each known prefix."""
    return _unpivot(bronze_subs, [(p, F.count_if(F.col("subscription_id").startswith(p)))
                                  for p in SUBSCRIPTION_ID_PREFIXES], key="prefix", value="row_count")


def nps_fill_by_channel(bronze_feedbacks: DataFrame) -> DataFrame:
    """Filled scores on rows whose channel is exactly 'nps', and on all other rows."""
    filled = F.col("nps_score").isNotNull()
    is_nps = F.col("channel").eqNullSafe("nps")
    return _unpivot(bronze_feedbacks, [("nps", F.count_if(filled & is_nps)), ("other", F.count_if(filled & ~is_nps))],
                    key="scope", value="filled_count")


# ---------------------------------------------------------------- source files

EXPECTED_BY_ENTITY = {name: ent.columns for name, ent in ENTITIES.items()}


def landing_lines(spark: SparkSession, source_dir: str, max_line: int | None = None,
                   with_sample: bool = False) -> DataFrame:
    """(entity, src_file, line_no[, sample_id]) of every landing row of the three tables."""
    parts = []
    for name, ent in ENTITIES.items():
        df = read_landing(spark, source_dir, name)
        if max_line is not None:
            df = df.where(F.col("line_no") <= max_line)
        cols = [F.lit(name).alias("entity"), "src_file", F.col("line_no").cast("long").alias("line_no")]
        if with_sample:
            cols.append(F.col(ent.columns[0]).alias("sample_id"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_source_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: expected columns missing from its header (in expected order), count
    of distinct data lines in its entity's table, and whether it passes (fail severity)."""
    expected = F.coalesce(*[F.when(F.col("entity") == e, F.array(*[F.lit(c) for c in cols]))
                            for e, cols in EXPECTED_BY_ENTITY.items()], F.array().cast("array<string>"))
    header = F.split(F.col("header"), ",")
    listed = files.dropDuplicates(["file_name"]).select(
        "file_name", "entity", F.filter(expected, lambda c: ~F.array_contains(header, c)).alias("missing_columns"))
    counts = (lines.select("entity", "src_file", "line_no").distinct()
              .groupBy("entity", "src_file").agg(F.count("*").cast("long").alias("data_rows")))
    joined = listed.join(counts, (listed.file_name == counts.src_file) & (listed.entity == counts.entity), "left")
    rows = F.coalesce(F.col("data_rows"), F.lit(0).cast("long"))
    return joined.select(
        "file_name", listed.entity, "missing_columns", rows.alias("data_rows"),
        ((F.size("missing_columns") == 0) & (rows > 0)).alias("passed"))


def source_preview(files: DataFrame, lines_1_to_5: DataFrame) -> DataFrame:
    """The first five data lines of every listed file, with the line's first business
    column as sent. Reads only lines 1..5: the filter reaches the Parquet scan."""
    listed = files.select("file_name", "entity").distinct()
    head = lines_1_to_5.where(F.col("line_no").between(1, 5)).distinct()
    return listed.join(head, (listed.file_name == head.src_file) & (listed.entity == head.entity), "inner").select(
        "file_name", listed.entity, "line_no", "sample_id")


# ---------------------------------------------------------------- report and gate

def bronze_checks(bronze: DataFrame, table_name: str) -> DataFrame:
    """Every bronze check of one table as report rows
    (table_name, check, target, severity, observed, passed).

    All counters are evaluated by ONE aggregation over the table (one scan, partial
    aggregates per task, a single-row result), then unpivoted into report rows."""
    ent = ENTITIES[table_name]
    t = lambda c: f"{table_name}.{c}"
    checks = [("required_not_null", t(c), FAIL, F.count_if(F.col(c).isNull()), lambda o: o == 0)
              for c in ent.required]
    checks += [("optional_nulls", t(c), INFO, F.count_if(F.col(c).isNull()), None) for c in ent.optional]
    for c, allowed in ent.domains.items():
        outside = F.col(c).isNull() | ~F.col(c).isin(*allowed)
        checks.append(("domain", t(c), WARN, F.count_if(outside), lambda o: o == 0))
    if table_name == "subscriptions":
        mrr = read_number("mrr")
        checks += [
            ("non_negative_mrr", t("mrr"), FAIL, F.count_if(mrr < 0), lambda o: o == 0),
            ("mrr_readable", t("mrr"), INFO, F.count(mrr), None),
        ]
        checks += [("id_prefix", f"{t('subscription_id')}:{p}", WARN,
                    F.count_if(F.col("subscription_id").startswith(p)), None) for p in SUBSCRIPTION_ID_PREFIXES]
    if table_name == "feedbacks":
        score = read_number("nps_score")
        filled, is_nps = F.col("nps_score").isNotNull(), F.col("channel").eqNullSafe("nps")
        checks += [
            ("nps_range", t("nps_score"), WARN, F.count_if((score < 0) | (score > 10)), lambda o: o == 0),
            ("nps_filled", f"{t('nps_score')}:nps", INFO, F.count_if(filled & is_nps), None),
            ("nps_filled", f"{t('nps_score')}:other", INFO, F.count_if(filled & ~is_nps), None),
        ]
    return check_rows(bronze, table_name, checks)


def source_file_rows(source_checks: DataFrame) -> DataFrame:
    return source_checks.select(
        F.col("entity").alias("table_name"), F.lit("source_file").alias("check"),
        F.col("file_name").alias("target"), F.lit(FAIL).alias("severity"),
        F.col("data_rows").alias("observed"), F.col("passed"))


def quality_gate(source_checks: DataFrame, required: DataFrame, negative: DataFrame) -> DataFrame:
    """Every failed fail-severity check: (check, target, observed). Empty means cleaning may run."""
    a = source_checks.where(~F.col("passed")).select(
        F.lit("source_file").alias("check"), F.col("file_name").alias("target"), F.col("data_rows").alias("observed"))
    b = required.where(~F.col("passed")).select(
        F.lit("required_not_null").alias("check"), F.concat_ws(".", "table_name", "column_name").alias("target"),
        F.col("null_count").alias("observed"))
    c = negative.where(~F.col("passed")).select(
        F.lit("non_negative_mrr").alias("check"), F.lit("subscriptions.mrr").alias("target"),
        F.col("negative_count").alias("observed"))
    return a.unionByName(b).unionByName(c)


def failed_checks(report: DataFrame) -> DataFrame:
    """Failed fail-severity rows of a quality report, as (check, target, observed)."""
    return report.where((F.col("severity") == FAIL) & ~F.col("passed")).select("check", "target", "observed")


def enforce_gate(gate: DataFrame) -> None:
    """Raise QualityGateError naming every failed check when the gate is not empty. The
    gate holds one row per failed check, so collecting it is bounded by the check list."""
    failed = gate.collect()
    if failed:
        names = ", ".join(f"{r['check']}:{r['target']}={r['observed']}" for r in failed)
        raise QualityGateError(f"{len(failed)} fail-severity checks failed: {names}")


# ---------------------------------------------------------------- jobs over the landing folder

def _bronze(spark, source_dir, name):
    return to_bronze(read_landing(spark, source_dir, name), name)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_source_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-load check of every listed extract file."""
    return check_source_files(read_extract_files(spark, source_dir), landing_lines(spark, source_dir))


def source_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five data lines of every listed extract file."""
    return source_preview(read_extract_files(spark, source_dir),
                          landing_lines(spark, source_dir, max_line=5, with_sample=True))


def required_null_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([required_null_counts(_bronze(spark, source_dir, t), t) for t in TABLE_NAMES])


def optional_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([optional_null_profile(_bronze(spark, source_dir, t), t) for t in TABLE_NAMES])


def domain_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([domain_violations(_bronze(spark, source_dir, t), t) for t in TABLE_NAMES])


def category_value_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([category_value_profile(_bronze(spark, source_dir, t), t) for t in TABLE_NAMES])


def negative_mrr_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_mrr_check(_bronze(spark, source_dir, "subscriptions"))


def mrr_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mrr_profile(_bronze(spark, source_dir, "subscriptions"))


def nps_range_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nps_range_check(_bronze(spark, source_dir, "feedbacks"))


def subscription_id_formats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscription_id_formats(_bronze(spark, source_dir, "subscriptions"))


def nps_fill_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nps_fill_by_channel(_bronze(spark, source_dir, "feedbacks"))


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze check of the three tables, plus the source-file checks, as report rows."""
    return _union([source_file_rows(check_source_files_job(spark, source_dir))] +
                  [bronze_checks(_bronze(spark, source_dir, t), t) for t in TABLE_NAMES])


def quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed fail-severity checks; call enforce_gate on the result to stop a run."""
    return quality_gate(check_source_files_job(spark, source_dir), required_null_counts_job(spark, source_dir),
                        negative_mrr_check_job(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _required_sql(table_name: str, optional: bool = False) -> str:
    ent = ENTITIES[table_name]
    cols = ent.optional if optional else ent.required
    b = duck.bronze(table_name)
    extra = ", count(*)::BIGINT AS row_count" if optional else ""
    pass_col = "" if optional else ", count(*) FILTER (WHERE " + "{c}" + " IS NULL) = 0 AS passed"
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count"
        f"{extra}{pass_col.format(c=c)} FROM ({b})" for c in cols)


REQUIRED_NULL_COUNTS_SQL = " UNION ALL ".join(_required_sql(t) for t in TABLE_NAMES)
OPTIONAL_NULL_PROFILE_SQL = " UNION ALL ".join(_required_sql(t, optional=True) for t in TABLE_NAMES)

DOMAIN_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS row_count "
    f"FROM ({duck.bronze(t)}) WHERE {c} IS NULL OR {c} NOT IN ({', '.join(duck.q(v) for v in allowed)}) GROUP BY {c}"
    for t in TABLE_NAMES for c, allowed in ENTITIES[t].domains.items())

CATEGORY_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, {duck.norm(c)} AS normalized_value, "
    f"count(*)::BIGINT AS row_count FROM ({duck.bronze(t)}) GROUP BY {c}"
    for t in TABLE_NAMES for c in ENTITIES[t].categories)

NEGATIVE_MRR_CHECK_SQL = f"""SELECT count(*) FILTER (WHERE {duck.num('mrr')} < 0)::BIGINT AS negative_count,
  count(*) FILTER (WHERE {duck.num('mrr')} < 0) = 0 AS passed FROM ({duck.bronze('subscriptions')})"""

MRR_PROFILE_SQL = f"""SELECT min(v) AS min_mrr, max(v) AS max_mrr, {duck.exact_sum('v')} / NULLIF(count(v), 0) AS avg_mrr,
  count(v)::BIGINT AS readable_count FROM (SELECT {duck.num('mrr')} AS v FROM ({duck.bronze('subscriptions')}))"""

NPS_RANGE_CHECK_SQL = f"""SELECT count(*) FILTER (WHERE v < 0 OR v > 10)::BIGINT AS out_of_range_count,
  count(*) FILTER (WHERE v < 0 OR v > 10) = 0 AS passed
FROM (SELECT {duck.num('nps_score')} AS v FROM ({duck.bronze('feedbacks')}))"""

SUBSCRIPTION_ID_FORMATS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS prefix, count(*) FILTER (WHERE starts_with(subscription_id, '{p}'))::BIGINT AS row_count "
    f"FROM ({duck.bronze('subscriptions')})" for p in SUBSCRIPTION_ID_PREFIXES)

NPS_FILL_BY_CHANNEL_SQL = f"""
SELECT 'nps' AS scope, count(*) FILTER (WHERE nps_score IS NOT NULL AND channel IS NOT DISTINCT FROM 'nps')::BIGINT AS filled_count
FROM ({duck.bronze('feedbacks')})
UNION ALL
SELECT 'other', count(*) FILTER (WHERE nps_score IS NOT NULL AND channel IS DISTINCT FROM 'nps')::BIGINT
FROM ({duck.bronze('feedbacks')})"""

_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, src_file, CAST(line_no AS BIGINT) AS line_no, {ENTITIES[e].columns[0]} AS sample_id "
    f"FROM {ENTITIES[e].landing_table}" for e in TABLE_NAMES)

CHECK_SOURCE_FILES_CTE = f"""
SELECT f.file_name, f.entity, f.missing_columns, coalesce(n.data_rows, 0)::BIGINT AS data_rows,
       len(f.missing_columns) = 0 AND coalesce(n.data_rows, 0) > 0 AS passed
FROM (SELECT DISTINCT file_name, entity,
        list_filter(CASE entity {' '.join(f"WHEN '{e}' THEN [{', '.join(duck.q(c) for c in cols)}]" for e, cols in EXPECTED_BY_ENTITY.items())}
                    ELSE []::VARCHAR[] END, lambda x: NOT list_contains(string_split(header, ','), x)) AS missing_columns
      FROM extract_files) f
LEFT JOIN (SELECT entity, src_file, count(DISTINCT line_no) AS data_rows FROM ({_LINES_SQL}) GROUP BY entity, src_file) n
  ON f.file_name = n.src_file AND f.entity = n.entity"""

CHECK_SOURCE_FILES_SQL = f"SELECT * FROM ({CHECK_SOURCE_FILES_CTE})"

SOURCE_PREVIEW_SQL = f"""
SELECT DISTINCT f.file_name, f.entity, l.line_no, l.sample_id
FROM (SELECT DISTINCT file_name, entity FROM extract_files) f
JOIN ({_LINES_SQL}) l ON f.file_name = l.src_file AND f.entity = l.entity
WHERE l.line_no BETWEEN 1 AND 5"""

QUALITY_GATE_SQL = f"""
SELECT 'source_file' AS "check", file_name AS target, data_rows AS observed FROM ({CHECK_SOURCE_FILES_CTE}) WHERE NOT passed
UNION ALL
SELECT 'required_not_null', table_name || '.' || column_name, null_count FROM ({REQUIRED_NULL_COUNTS_SQL}) WHERE NOT passed
UNION ALL
SELECT 'non_negative_mrr', 'subscriptions.mrr', negative_count FROM ({NEGATIVE_MRR_CHECK_SQL}) WHERE NOT passed"""
