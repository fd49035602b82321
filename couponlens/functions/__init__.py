"""Column-level rules of the coupon logs (missing values, dates, features)."""

from couponlens.functions.columns import (
    DECIMAL_PATTERN,
    NULL_TOKEN,
    REDEMPTION_WINDOW_DAYS,
    blank_to_null,
    consumption_class,
    days_between,
    discount_paid_fraction,
    distance_value,
    is_missing,
    is_present,
    month_period,
    month_text,
    parse_day,
    ratio,
    receive_weekday,
    redemption_label,
    share_half_up,
)

__all__ = [
    "DECIMAL_PATTERN",
    "NULL_TOKEN",
    "REDEMPTION_WINDOW_DAYS",
    "blank_to_null",
    "consumption_class",
    "days_between",
    "discount_paid_fraction",
    "distance_value",
    "is_missing",
    "is_present",
    "month_period",
    "month_text",
    "parse_day",
    "ratio",
    "receive_weekday",
    "redemption_label",
    "share_half_up",
]
