"""Column expressions shared by the operators (all JVM-side built-ins, no UDFs)."""

from basketlab.functions.sets import (
    exact_ratio,
    item_set,
    is_subset,
    leave_one_out,
    round_half_up_ratio,
    set_key,
    utc_date,
    utc_day_start_micros,
)

__all__ = [
    "exact_ratio",
    "item_set",
    "is_subset",
    "leave_one_out",
    "round_half_up_ratio",
    "set_key",
    "utc_date",
    "utc_day_start_micros",
]
