"""Column expressions shared by the operators: labels, numbers, times, units."""

from hostlens.functions.columns import (
    ceil_whole,
    clean_labels,
    epoch_seconds,
    finite_or_null,
    format_epoch,
    format_utc,
    from_utc_text,
    is_finite,
    label,
    once,
    parse_elements,
    parse_json,
    parse_number,
    series_key,
    text_only,
    utc_wall_time,
)

__all__ = [
    "ceil_whole",
    "clean_labels",
    "epoch_seconds",
    "finite_or_null",
    "format_epoch",
    "format_utc",
    "from_utc_text",
    "is_finite",
    "label",
    "once",
    "parse_elements",
    "parse_json",
    "parse_number",
    "series_key",
    "text_only",
    "utc_wall_time",
]
