"""Column expressions shared by the operators: text cleanup, parsing, ids and rounding."""

from recurra.functions.text import NULL_TOKENS, WHITESPACE, null_if_token, strip_ws, normalize_category
from recurra.functions.parse import ntz_lit, read_number, read_timestamp, read_truthy, whole_days_between
from recurra.functions.ids import canonical_subscription_id, repair_customer_id
from recurra.functions.numeric import r2, pct, exact_sum

__all__ = [
    "NULL_TOKENS", "WHITESPACE", "null_if_token", "strip_ws", "normalize_category",
    "ntz_lit", "read_number", "read_timestamp", "read_truthy", "whole_days_between",
    "canonical_subscription_id", "repair_customer_id", "r2", "pct", "exact_sum",
]
