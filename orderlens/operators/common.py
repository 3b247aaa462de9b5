"""Measures over enriched lines, defined once and shared by the reports.

Enriched ``profit`` is already rounded per line (2 decimals); ``sales`` keeps
4 decimals.  ``S``, ``P`` and ``AP`` are rounded sums and means; ``M`` is the
margin percent of the unrounded sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import avg_r2, margin_percent, sum_r2


def S() -> Column:
    return sum_r2("sales")


def P() -> Column:
    return sum_r2("profit")


def AP() -> Column:
    return avg_r2("profit", 2)


def AVG_SALES() -> Column:
    return avg_r2("sales", 4)


def M() -> Column:
    return margin_percent(F.sum("profit"), F.sum("sales"), 2, 4)


def N() -> Column:
    return F.count(F.lit(1))


def cd(column: str) -> Column:
    """Exact count of distinct non-NULL values."""
    return F.countDistinct(column)


def top_k(df: DataFrame, k: int, measure: str, keys: list[str]) -> DataFrame:
    """The k rows with the highest measure (NULL last); ties by keys ascending, NULLs last.

    Spark plans this as a per-partition top-k followed by a merge of k rows
    per partition, so no full sort happens.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(k_).asc_nulls_last() for k_ in keys]
    return df.orderBy(*order).limit(k)
