"""Column-level functions: conversions, phone cleaning, keys and calendar."""
from comtam.functions.columns import (
    business_date,
    date_key,
    epoch_micros_to_timestamp,
    local_wall_clock,
    mask_phone,
    month_text,
    normalize_phone,
    string_to_decimal,
    surrogate_key,
)

__all__ = [
    "business_date",
    "date_key",
    "epoch_micros_to_timestamp",
    "local_wall_clock",
    "mask_phone",
    "month_text",
    "normalize_phone",
    "string_to_decimal",
    "surrogate_key",
]
