"""Column expressions shared by the operators."""

from panelcast.functions.cleaning import (
    fill_non_finite,
    is_bad,
    nan_to_null,
    nans_to_nulls,
    sanitize,
    sanitize_scaled,
)
from panelcast.functions.dates import date_from_parts, parse_iso_date, to_calendar_date
from panelcast.functions.huber import huber, huber_value

__all__ = [
    "date_from_parts",
    "fill_non_finite",
    "huber",
    "huber_value",
    "is_bad",
    "nan_to_null",
    "nans_to_nulls",
    "parse_iso_date",
    "sanitize",
    "sanitize_scaled",
    "to_calendar_date",
]
