"""Column expressions: calendar buckets, energy, rounding, shares and file-name parsing."""

from gridledger.functions.columns import (
    canonical_code,
    capacity_factor_pct,
    days_in_month,
    file_name_date,
    file_revision,
    fuel_category,
    hours_in_month,
    in_month,
    interval_date,
    is_blank,
    is_daily_file,
    is_non_finite,
    is_on_grid,
    landing_source,
    market_deadline,
    market_instant,
    mw_to_mwh,
    ntz_seconds,
    report_month,
    round_half_up,
    share_pct,
    trading_day,
)

__all__ = [
    "canonical_code",
    "capacity_factor_pct",
    "days_in_month",
    "file_name_date",
    "file_revision",
    "fuel_category",
    "hours_in_month",
    "in_month",
    "interval_date",
    "is_blank",
    "is_daily_file",
    "is_non_finite",
    "is_on_grid",
    "landing_source",
    "market_deadline",
    "market_instant",
    "mw_to_mwh",
    "ntz_seconds",
    "report_month",
    "round_half_up",
    "share_pct",
    "trading_day",
]
