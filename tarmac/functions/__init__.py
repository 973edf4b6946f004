"""Column expressions: strict text parsers, labels and check-in lead times."""

from tarmac.functions.labels import (
    checkin_lead_seconds,
    label_number,
    minus_seconds,
    prefixed_label,
)
from tarmac.functions.parsing import (
    blank_to_null,
    parse_int32,
    parse_time_of_day,
    parse_travel_date,
)

__all__ = [
    "blank_to_null",
    "checkin_lead_seconds",
    "label_number",
    "minus_seconds",
    "parse_int32",
    "parse_time_of_day",
    "parse_travel_date",
    "prefixed_label",
]
