"""Column-level business rules (Column -> Column), all built-in Spark expressions."""

from floorpace.functions.rules import (
    bonus_period_end,
    bonus_period_start,
    calendar_fields,
    effective_hours,
    in_shift,
    microseconds,
    moves_per_hour,
    pool_rate,
    ratio_2dp,
    valid_move,
    wall_clock,
    week_start,
    weighted_pallets,
    work_day,
)

__all__ = [
    "bonus_period_end",
    "bonus_period_start",
    "calendar_fields",
    "effective_hours",
    "in_shift",
    "microseconds",
    "moves_per_hour",
    "pool_rate",
    "ratio_2dp",
    "valid_move",
    "wall_clock",
    "week_start",
    "weighted_pallets",
    "work_day",
]
