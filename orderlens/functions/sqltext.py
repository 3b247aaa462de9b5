"""DuckDB SQL fragments for the reference queries that test each report.

They state the same measures as ``orderlens.functions.measures`` in plain SQL:
sums of exact decimals rounded half away from zero, and ratios rounded with
integer (HUGEINT) arithmetic.
"""

from __future__ import annotations


def r2_sum_sql(expr: str) -> str:
    return f"CAST(round(sum({expr}), 2) AS DOUBLE)"


def ratio_sql(num: str, den: str, num_scale: int, den_scale: int = 0, factor: int = 1, digits: int = 2) -> str:
    """``round(factor * num / den, digits)`` half away from zero; NULL for a zero divisor."""
    shift = factor * 10**digits
    b_mult = 10**den_scale
    if den_scale > num_scale:
        shift *= 10 ** (den_scale - num_scale)
    elif num_scale > den_scale:
        b_mult *= 10 ** (num_scale - den_scale)
    a = f"(CAST(({num}) * {10**num_scale} AS HUGEINT) * {shift})"
    b = f"CAST(({den}) * {b_mult} AS HUGEINT)"
    return (
        f"(CASE WHEN {b} <> 0 THEN CAST((CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END)"
        f" * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / {10**digits} END)"
    )


def avg_r2_sql(expr: str, scale: int) -> str:
    return ratio_sql(f"sum({expr})", f"count({expr})", scale, 0)


def margin_sql(profit: str, sales: str, profit_scale: int, sales_scale: int) -> str:
    return ratio_sql(profit, sales, profit_scale, sales_scale, factor=100)


# Measures over enriched lines (profit has 2 decimals, sales 4).
S_SQL = r2_sum_sql("sales")
P_SQL = r2_sum_sql("profit")
AP_SQL = avg_r2_sql("profit", 2)
AVG_SALES_SQL = avg_r2_sql("sales", 4)
M_SQL = margin_sql("sum(profit)", "sum(sales)", 2, 4)
