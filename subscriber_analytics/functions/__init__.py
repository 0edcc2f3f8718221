"""Column expressions: safe parsing, arithmetic and code mapping, all JVM-side."""

from subscriber_analytics.functions.expressions import (
    band_left_closed,
    band_right_closed,
    exact_mean,
    map_codes,
    removed_percent,
    service_line,
    tenure_days,
)
from subscriber_analytics.functions.parsing import (
    is_number_text,
    is_time_text,
    parse_decimal,
    parse_number,
    parse_timestamp,
    seconds_field,
)

__all__ = [
    "band_left_closed", "band_right_closed", "exact_mean", "map_codes", "removed_percent",
    "service_line", "tenure_days", "is_number_text", "is_time_text", "parse_decimal",
    "parse_number", "parse_timestamp", "seconds_field",
]
