"""Relational and column-level steps on DataFrames."""

from .columns import (
    MISSING_VALUE_TOKENS,
    MissingColumnError,
    NameRule,
    audit_stamp,
    audit_stamp_text,
    cast_by_name,
    col,
    drop_columns_if_present,
    drop_columns_strict,
    normalize_column_names,
    null_missing_tokens,
    rename_columns,
    replace_sentinel,
    require_columns,
    select_rename,
)
from .relational import (
    dedupe_rows,
    drop_incomplete_rows,
    drop_last_rows,
    explode_range,
    filter_any_of,
    filter_contains,
    filter_not_null,
    filter_present,
    filter_threshold,
    full_outer_merge,
    group_count_non_null,
    group_sum,
    latest_per_key,
    row_count,
    sort_asc_nulls_last,
    sort_desc_nulls_first,
    sort_desc_nulls_last,
)

__all__ = [
    "MISSING_VALUE_TOKENS",
    "MissingColumnError",
    "NameRule",
    "audit_stamp",
    "audit_stamp_text",
    "cast_by_name",
    "col",
    "dedupe_rows",
    "drop_columns_if_present",
    "drop_columns_strict",
    "drop_incomplete_rows",
    "drop_last_rows",
    "explode_range",
    "filter_any_of",
    "filter_contains",
    "filter_not_null",
    "filter_present",
    "filter_threshold",
    "full_outer_merge",
    "group_count_non_null",
    "group_sum",
    "latest_per_key",
    "normalize_column_names",
    "null_missing_tokens",
    "rename_columns",
    "replace_sentinel",
    "require_columns",
    "row_count",
    "select_rename",
    "sort_asc_nulls_last",
    "sort_desc_nulls_first",
    "sort_desc_nulls_last",
]
