"""Column expressions shared by the operators; all are built-in Spark expressions."""

from pantry.functions.text import (
    blank_missing, first_number_run, id_list, is_missing, keep_ascii_digits,
    plain_number_text, strict_timestamp,
)
from pantry.functions.numbers import round_ratio, scaled_units
from pantry.functions.dates import minute_boundaries, seconds_between, sunday_week_index

__all__ = [
    "blank_missing", "first_number_run", "id_list", "is_missing", "keep_ascii_digits",
    "plain_number_text", "strict_timestamp", "round_ratio", "scaled_units",
    "minute_boundaries", "seconds_between", "sunday_week_index",
]
