"""Column expressions: everything here returns a ``Column`` and stays inside codegen."""
from quarry.functions.numeric import fahrenheit_to_celsius, is_prime
from quarry.functions.parsing import (
    csv_field_count,
    decimal_text,
    is_decimal_text,
    is_whole_number_text,
    split_on,
)
from quarry.functions.temporal import instant_to_wall_time, wall_time_to_instant
from quarry.functions.text import rstrip_whitespace

__all__ = [
    "csv_field_count",
    "decimal_text",
    "fahrenheit_to_celsius",
    "instant_to_wall_time",
    "is_decimal_text",
    "is_prime",
    "is_whole_number_text",
    "rstrip_whitespace",
    "split_on",
    "wall_time_to_instant",
]
