"""Shared Column expressions used by every operator."""

from orderlens.functions.measures import (
    LINE_PROFIT,
    MONEY,
    as_double,
    avg_r2,
    exact_ratio,
    integer_quotient,
    margin_percent,
    mean_r2,
    r2,
    r2_double,
    sum_r2,
)
from orderlens.functions.rules import Rules

__all__ = [
    "LINE_PROFIT",
    "MONEY",
    "Rules",
    "as_double",
    "avg_r2",
    "exact_ratio",
    "integer_quotient",
    "margin_percent",
    "mean_r2",
    "r2",
    "r2_double",
    "sum_r2",
]
