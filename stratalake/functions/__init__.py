"""Column-level functions: date parts, weekday, surrogate key, durations, exact sums."""

from stratalake.functions.columns import (
    cents_sum,
    datetime_parts,
    day_of_week,
    duration_minutes,
    surrogate_key,
)

__all__ = [
    "cents_sum",
    "datetime_parts",
    "day_of_week",
    "duration_minutes",
    "surrogate_key",
]
