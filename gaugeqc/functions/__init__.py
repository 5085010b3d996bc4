"""Column expressions shared by the operators (all JVM-side built-ins, no UDFs)."""

from gaugeqc.functions.text import has_text, is_blank, normalize_identifier, strip_ws, to_number, is_number_text
from gaugeqc.functions.timefmt import epoch_seconds, from_epoch_seconds, parse_reading_time, seconds_between
from gaugeqc.functions.exact import (
    hours_from_tenths,
    minutes_tenths,
    round_ratio,
    round_tenths,
    tenths_to_double,
)

__all__ = [
    "has_text",
    "is_blank",
    "normalize_identifier",
    "strip_ws",
    "to_number",
    "is_number_text",
    "parse_reading_time",
    "seconds_between",
    "epoch_seconds",
    "from_epoch_seconds",
    "round_ratio",
    "round_tenths",
    "hours_from_tenths",
    "tenths_to_double",
    "minutes_tenths",
]
