"""Key repair for ids that senders spell several ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.functions.text import _col, strip_ws


def _canonical_prefix(c: Column | str, prefix: str) -> Column:
    t = F.upper(strip_ws(_col(c)))
    t = F.replace(t, F.lit(f"{prefix}_"), F.lit(f"{prefix}-"))
    return F.regexp_replace(t, rf"^{prefix}(?=[0-9])", f"{prefix}-")


def canonical_subscription_id(c: Column | str) -> Column:
    """Trim, upper-case, turn every 'SUB_' into 'SUB-' and hyphenate a leading 'SUB<digit>'.
    No padding or other change; null stays null; idempotent."""
    return _canonical_prefix(c, "SUB")


def repair_customer_id(c: Column | str) -> Column:
    """The same repair for customer ids: 'CUST_' and a leading 'CUST<digit>' become 'CUST-'."""
    return _canonical_prefix(c, "CUST")
