"""Run parameters shared by every job: the snapshot date, the run time and the run id."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Fixed defaults so that a rerun over the same sources produces byte-identical tables.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_NOW = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_RUN_ID = "daily_refresh__2025-01-01"


@dataclass(frozen=True)
class RunContext:
    """as_of: snapshot date (ages and the active flag are measured at its midnight).
    now: run time stamped into lineage columns. run_id: identifier of the run."""

    as_of: dt.date = DEFAULT_AS_OF
    now: dt.datetime = DEFAULT_NOW
    run_id: str = DEFAULT_RUN_ID

    @staticmethod
    def today(run_id: str | None = None) -> "RunContext":
        """Context for a live run: as_of is today in UTC, now is the wall clock in UTC."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        return RunContext(as_of=now.date(), now=now, run_id=run_id or f"run__{now.isoformat()}")
