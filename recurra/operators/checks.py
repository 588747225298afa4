"""Quality-check results as report rows rather than exceptions, so one report can carry
every check and a separate gate decides what stops a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "check", "target", "severity", "observed", "passed")


def check_rows(df: DataFrame, table_name: str, checks: list[tuple[str, str, str, Column, Column | None]]) -> DataFrame:
    """Evaluate many counters over df in ONE aggregation and unpivot them into report rows.

    checks: (check, target, severity, observed aggregate, passed expression over the
    observed value `o`, or None for information-only rows that always pass).
    """
    aggs = [obs.cast("long").alias(f"__o{i}") for i, (_, _, _, obs, _) in enumerate(checks)]
    one = df.agg(*aggs)
    rows = []
    for i, (check, target, severity, _, passed) in enumerate(checks):
        o = F.col(f"__o{i}")
        ok = F.lit(True) if passed is None else passed(o) if callable(passed) else passed
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(check).alias("check"),
            F.lit(target).alias("target"), F.lit(severity).alias("severity"),
            o.alias("observed"), F.coalesce(ok, F.lit(False)).alias("passed"),
        ))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
