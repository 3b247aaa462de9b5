"""Business thresholds and the labels derived from them.

Every rule is a ``when`` chain tried in order.  A comparison with NULL does not
match, so a NULL measure falls through to the last label.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rules:
    """Thresholds used by the metric tables and reports."""

    # customer value segment: total sales strictly above these
    segment_high: float = 10000
    segment_medium: float = 5000
    # activity status: days since the last order
    active_days: int = 30
    inactive_days: int = 90
    # product performance flag
    min_margin: float = 15
    min_units: int = 5
    # product performance tier: margin at or above these
    tier_high: float = 20
    tier_good: float = 10
    # lifetime value segment: profit at or above these
    clv_high: float = 1000
    clv_medium: float = 500
    # reference date for recency; None means the session's current date
    as_of: dt.date | None = None

    def __post_init__(self) -> None:
        if not self.segment_high > self.segment_medium:
            raise ValueError("segment_high must be greater than segment_medium")
        if not self.inactive_days >= self.active_days:
            raise ValueError("inactive_days must not be below active_days")

    def as_of_column(self) -> Column:
        return F.current_date() if self.as_of is None else F.lit(self.as_of)


DEFAULT_RULES = Rules()


def customer_segment(total_sales: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.when(total_sales > rules.segment_high, "High Value")
        .when(total_sales > rules.segment_medium, "Medium Value")
        .otherwise("Regular")
    )


def activity_status(days_since_order: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.when(days_since_order <= rules.active_days, "Active")
        .when(days_since_order > rules.inactive_days, "Inactive")
        .otherwise("At Risk")
    )


def performance_flag(margin: Column, units_sold: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.when(margin < rules.min_margin, "Low Margin")
        .when(units_sold < rules.min_units, "Low Stock")
        .otherwise("Normal")
    )


def performance_tier(margin: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.when(margin >= rules.tier_high, "High Performing")
        .when(margin >= rules.tier_good, "Good Performing")
        .otherwise("Needs Improvement")
    )


def margin_range(margin: Column) -> Column:
    # product margin bands, in percent
    return (
        F.when(margin >= 25, "Excellent (25%+)")
        .when(margin >= 15, "Good (15-25%)")
        .when(margin >= 5, "Fair (5-15%)")
        .otherwise("Poor (<5%)")
    )


def ratio_at_least(num: Column, den: Column, threshold: float) -> Column:
    """Exact test ``num / den >= threshold`` for decimals; NULL when ``den`` is 0 or NULL."""
    t = F.lit(threshold).cast("decimal(10,4)")
    return F.when(den > 0, num >= den * t).when(den < 0, num <= den * t)


def margin_band(profit_total: Column, sales_total: Column) -> Column:
    """Band of the unrounded ratio profit / sales (a fraction), tested exactly; no ratio gives the low band."""
    return (
        F.when(ratio_at_least(profit_total, sales_total, 0.25), "High Margin (25%+)")
        .when(ratio_at_least(profit_total, sales_total, 0.15), "Medium Margin (15-25%)")
        .otherwise("Low Margin (<15%)")
    )


def season(month: Column) -> Column:
    # meteorological seasons of the northern hemisphere; NULL month gives NULL
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .when(month.isin(9, 10, 11), "Fall")
    )


def loyalty_segment(years_active: Column) -> Column:
    return (
        F.when(years_active >= 3, "Loyal (3+ years)")
        .when(years_active == 2, "Regular (2 years)")
        .otherwise("New (1 year)")
    )


def cross_sell_type(categories: Column) -> Column:
    return (
        F.when(categories == 1, "Single Category (Cross-sell Opportunity)")
        .when(categories == 2, "Multi-Category Customer")
        .otherwise("Comprehensive Buyer")
    )


def value_segment(total_profit: Column, years_active: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.when((total_profit >= rules.clv_high) & (years_active >= 2), "High Value")
        .when((total_profit >= rules.clv_medium) & (years_active >= 1), "Medium Value")
        .otherwise("Low Value")
    )
