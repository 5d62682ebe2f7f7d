"""Column expressions shared by the operators (all JVM-side built-ins)."""

from nftlens.functions.columns import (
    canonical_pair,
    coerce_numeric,
    credits_half_even,
    full_address,
    is_utc_midnight,
    month_start,
    short_address,
    utc_date,
    utc_day_bounds,
    utc_hour,
)
