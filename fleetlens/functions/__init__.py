"""Column expressions shared by the operators. All are built-in Spark expressions."""

from fleetlens.functions.dates import (
    as_date,
    as_timestamp,
    calendar_age,
    malformed_date,
    month_start,
    parse_date_lenient,
    parse_date_strict,
)
from fleetlens.functions.numeric import (
    line_total,
    round_exact,
    round_scaled,
    safe_ratio,
    sum_or_zero,
)
from fleetlens.functions.text import (
    WHITESPACE,
    clean_text,
    is_blank,
    normalize_key,
    normalize_name,
    status_flag,
    strip,
)

__all__ = [
    "WHITESPACE",
    "as_date",
    "as_timestamp",
    "calendar_age",
    "clean_text",
    "is_blank",
    "line_total",
    "malformed_date",
    "month_start",
    "normalize_key",
    "normalize_name",
    "parse_date_lenient",
    "parse_date_strict",
    "round_exact",
    "round_scaled",
    "safe_ratio",
    "status_flag",
    "strip",
    "sum_or_zero",
]
