"""DuckDB text of the shared expressions, used to state what a job returns as reference SQL
over the landing tables (registered as views under their own names). Each fragment mirrors
the Spark expression of the same name in recurra.functions."""

from __future__ import annotations

from recurra.context import DEFAULT_AS_OF, DEFAULT_NOW, DEFAULT_RUN_ID
from recurra.functions.parse import NUMBER_PATTERN, TIMESTAMP_PATTERN, TRUTHY
from recurra.functions.text import NULL_TOKENS, WHITESPACE
from recurra.sources.landing import ENTITIES


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


WS = q(WHITESPACE)
AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF.isoformat()} 00:00:00'"
NOW = f"TIMESTAMP '{DEFAULT_NOW.isoformat(sep=' ')}'"
RUN_ID = q(DEFAULT_RUN_ID)


def tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({', '.join(q(t) for t in NULL_TOKENS)}) THEN NULL ELSE {c} END"


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def norm(c: str) -> str:
    return f"lower({strip(c)})"


def num(c: str) -> str:
    t = strip(c)
    return (f"CASE WHEN regexp_matches({t}, {q(NUMBER_PATTERN)}) AND abs(TRY_CAST({t} AS DOUBLE)) < 'inf'::DOUBLE "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def ts(c: str) -> str:
    t = strip(c)
    return f"CASE WHEN regexp_matches({t}, {q(TIMESTAMP_PATTERN)}) THEN TRY_CAST({t} AS TIMESTAMP) END"


def truthy(c: str) -> str:
    return f"coalesce({norm(c)} IN ({', '.join(q(t) for t in TRUTHY)}), false)"


def days(start: str, end: str = AS_OF) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


def r2(x: str) -> str:
    return f"(round_even(CAST({x} AS DOUBLE) * 100, 0) / 100)"


def pct(part: str, whole: str) -> str:
    return f"(CAST({part} AS DOUBLE) / NULLIF(CAST({whole} AS DOUBLE), 0) * 100)"


def exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,10))) AS DOUBLE)"


def canon(c: str, prefix: str = "SUB") -> str:
    return (f"regexp_replace(replace(upper({strip(c)}), '{prefix}_', '{prefix}-'), "
            f"'^{prefix}([0-9])', '{prefix}-\\1')")


def bronze(entity_name: str, lineage: bool = False) -> str:
    """SELECT of bronze rows of an entity from its landing view."""
    ent = ENTITIES[entity_name]
    cols = [f"{tok(c)} AS {c}" for c in ent.columns]
    cols += ["src_file AS _source_file", "CAST(line_no AS BIGINT) AS _line_no"]
    if lineage:
        cols += [f"{NOW} AS _ingested_at", f"{RUN_ID} AS _dag_run_id"]
    return f"SELECT {', '.join(cols)} FROM {ent.landing_table}"
