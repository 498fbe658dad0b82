"""Reusable DataFrame operators; each works on any table given its column names."""

from terralens.operators.aggregates import (
    approx_distinct,
    count_by_group,
    count_distinct_values,
    count_non_null,
    profile_duplicates,
    profile_nulls,
    share_by_group,
)
from terralens.operators.joins import null_safe_condition, split_join
from terralens.operators.ordered import (
    DEFAULT_BUCKET_WIDTH,
    assign_row_ids,
    carry_forward,
    first_delivery,
    running_total,
    with_order_bucket,
)
from terralens.operators.ranking import top_k, top_n_per_group, top_values_per_group

__all__ = [
    "DEFAULT_BUCKET_WIDTH", "approx_distinct", "assign_row_ids", "carry_forward",
    "count_by_group", "count_distinct_values", "count_non_null", "first_delivery",
    "null_safe_condition", "profile_duplicates", "profile_nulls", "running_total",
    "share_by_group", "split_join", "top_k", "top_n_per_group", "top_values_per_group",
    "with_order_bucket",
]
