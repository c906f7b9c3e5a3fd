"""Generic DataFrame operators: keys, lookups, aggregates, checks and ordering."""

from starmart.operators.aggregates import centroid_component, dominant_value, first_non_null, item_and_order_counts
from starmart.operators.checks import (
    DataQualityError,
    check_not_null,
    check_unique,
    check_unmatched,
    count_orphans,
    require_empty,
    require_zero,
)
from starmart.operators.joins import (
    attach_rollup,
    broadcast_if_small,
    code_list,
    lookup_key,
    with_group_total,
)
from starmart.operators.keys import add_surrogate_key, number_ranged, range_checkpoint, with_unknown_member
from starmart.operators.ordering import row_counts, sort_key, sort_rows, top_k, union_all

__all__ = [
    "DataQualityError",
    "add_surrogate_key",
    "attach_rollup",
    "broadcast_if_small",
    "centroid_component",
    "check_not_null",
    "check_unique",
    "check_unmatched",
    "code_list",
    "count_orphans",
    "dominant_value",
    "first_non_null",
    "item_and_order_counts",
    "lookup_key",
    "number_ranged",
    "range_checkpoint",
    "require_empty",
    "require_zero",
    "row_counts",
    "sort_key",
    "sort_rows",
    "top_k",
    "union_all",
    "with_group_total",
    "with_unknown_member",
]
