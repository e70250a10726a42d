"""Column expressions shared by the analyses."""

from cadenza.functions.dates import (
    as_of_date,
    days_since,
    in_window,
    midnight,
    month_label,
    months_before,
)
from cadenza.functions.money import (
    MONEY,
    exact_mean,
    line_revenue,
    money_sum,
    percent,
    ratio,
)

__all__ = [
    "MONEY",
    "as_of_date",
    "days_since",
    "exact_mean",
    "in_window",
    "line_revenue",
    "midnight",
    "money_sum",
    "month_label",
    "months_before",
    "percent",
    "ratio",
]
