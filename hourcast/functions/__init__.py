"""Column expressions shared by the operators."""

from hourcast.functions.calendar import (
    hour_number,
    hour_start,
    hour_start_of,
    shift_hours,
)
from hourcast.functions.factors import DW_FACTOR, FACTORS, HOUR_FACTOR, Factor

__all__ = [
    "DW_FACTOR",
    "FACTORS",
    "HOUR_FACTOR",
    "Factor",
    "hour_number",
    "hour_start",
    "hour_start_of",
    "shift_hours",
]
