"""Column expressions shared by all jobs."""

from vitalflow.functions.columns import (
    duration_hours,
    exact_avg,
    exact_sum,
    json_quantity,
    json_text,
    json_truthy,
    local_date,
    parse_number,
    parse_timestamp,
    period_key,
    report_round,
    seq_struct,
    sleep_night,
    strip_identifier,
    utc_date,
)

__all__ = [
    "duration_hours",
    "exact_avg",
    "exact_sum",
    "json_quantity",
    "json_text",
    "json_truthy",
    "local_date",
    "parse_number",
    "parse_timestamp",
    "period_key",
    "report_round",
    "seq_struct",
    "sleep_night",
    "strip_identifier",
    "utc_date",
]
