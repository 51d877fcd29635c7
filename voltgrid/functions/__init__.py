"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from voltgrid.functions.columns import (
    bin_order,
    archive_month,
    bucketize,
    csv_field_count,
    csv_fields,
    date_from_parts,
    is_csv_name,
    map_values,
    minutes_between,
    month_key,
    name_part,
    normalize_name,
    occurred,
    parse_report_ts,
    season,
    strip_cr,
    to_double,
    to_doubles,
)

__all__ = [
    "archive_month", "bin_order", "bucketize", "csv_field_count", "is_csv_name", "name_part", "csv_fields", "date_from_parts", "map_values", "minutes_between", "month_key",
    "normalize_name", "occurred", "parse_report_ts", "season", "strip_cr", "to_double", "to_doubles",
]
