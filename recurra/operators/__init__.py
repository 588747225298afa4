"""Reusable DataFrame operators: dedup, labelled multi-dimension aggregation, ranking,
reshaping and quality-check report rows."""

from recurra.operators.dedup import keep_latest, SOURCE_ORDER
from recurra.operators.grouping import by_dimensions
from recurra.operators.ranking import rank_within
from recurra.operators.reshape import pivot_counts, share_of_total
from recurra.operators.checks import check_rows, REPORT_COLUMNS
from recurra.operators.cleaning import (
    drop_null_keys, fill_and_upper, flag_active, keep_valid_amounts, null_out_of_range, preview_source, stamp_layer,
)
from recurra.operators.frames import (
    count_by, distinct_values, slice_dimension, sort_by_measure, stack, value_counts,
)

__all__ = [
    "keep_latest", "SOURCE_ORDER", "by_dimensions", "rank_within",
    "pivot_counts", "share_of_total", "check_rows", "REPORT_COLUMNS", "count_by", "distinct_values",
    "slice_dimension", "sort_by_measure", "stack", "value_counts", "drop_null_keys", "fill_and_upper",
    "flag_active", "keep_valid_amounts", "null_out_of_range", "preview_source", "stamp_layer",
]
