"""Profit reports over enriched lines, including the profit mart.

All of them are a single ``groupBy().agg()``: Spark aggregates partially
before the shuffle, so a hot customer or product contributes one partial row
per map task rather than all its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import margin_percent
from orderlens.functions.sqltext import AVG_SALES_SQL, M_SQL, P_SQL, S_SQL, margin_sql
from orderlens.operators.common import AVG_SALES, M, N, P, S, cd
from orderlens.operators.enrich import ENRICHED_LINES_CTE
from orderlens.sources.schemas import require_columns

MART_KEYS = ["order_year", "category", "sub_category", "customer_name"]


def monthly_category_sales(enriched: DataFrame) -> DataFrame:
    """Sales and profit per (order_year, order_month, category)."""
    return enriched.groupBy("order_year", "order_month", "category").agg(
        S().alias("monthly_sales"), P().alias("monthly_profit")
    )


def customer_spend(enriched: DataFrame) -> DataFrame:
    """Per (customer_id, customer_name): lines, mean line sales and total spend."""
    return enriched.groupBy("customer_id", "customer_name").agg(
        N().alias("number_of_orders"), AVG_SALES().alias("average_order_value"), S().alias("total_spend")
    )


def profit_aggregations(enriched: DataFrame) -> DataFrame:
    """The profit mart: one row per observed (year, category, sub-category, customer name).

    ``order_count`` counts lines.  ``profit_margin`` divides the rounded totals.
    """
    require_columns(enriched, MART_KEYS + ["profit", "sales"], "enriched lines")
    grouped = enriched.groupBy(*MART_KEYS).agg(
        F.round(F.sum("profit"), 2).alias("profit_r2"),
        F.round(F.sum("sales"), 2).alias("sales_r2"),
        N().alias("order_count"),
    )
    return grouped.select(
        *MART_KEYS,
        F.col("profit_r2").cast("double").alias("total_profit"),
        F.col("sales_r2").cast("double").alias("total_sales"),
        "order_count",
        margin_percent(F.col("profit_r2"), F.col("sales_r2"), 2, 2).alias("profit_margin"),
    )


def _profit_report(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return enriched.groupBy(*keys).agg(
        P().alias("total_profit"),
        S().alias("total_sales"),
        cd("order_id").alias("order_count"),
        M().alias("profit_margin"),
    )


def yearly_profit(enriched: DataFrame) -> DataFrame:
    """Profit, sales, distinct orders and margin per order year."""
    return _profit_report(enriched, ["order_year"]).orderBy("order_year")


def category_profit(enriched: DataFrame) -> DataFrame:
    """Profit, sales, distinct orders and margin per (order_year, category)."""
    return _profit_report(enriched, ["order_year", "category"]).orderBy(
        "order_year", F.col("total_profit").desc()
    )


def customer_profit(enriched: DataFrame) -> DataFrame:
    """Profit, sales, distinct orders, margin and mean line sales per customer name."""
    return enriched.groupBy("customer_name").agg(
        P().alias("total_profit"),
        S().alias("total_sales"),
        cd("order_id").alias("order_count"),
        M().alias("profit_margin"),
        AVG_SALES().alias("avg_order_value"),
    )


def customer_yearly_profit(enriched: DataFrame) -> DataFrame:
    """Profit, sales, distinct orders and margin per (customer_name, order_year)."""
    return _profit_report(enriched, ["customer_name", "order_year"])


# Reference queries (DuckDB) over views named order_records, customer_sheet, product_catalog.
MONTHLY_CATEGORY_SALES_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_year, order_month, category, {S_SQL} AS monthly_sales, {P_SQL} AS monthly_profit
FROM enriched GROUP BY order_year, order_month, category"""

CUSTOMER_SPEND_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT customer_id, customer_name, count(*) AS number_of_orders, {AVG_SALES_SQL} AS average_order_value,
       {S_SQL} AS total_spend
FROM enriched GROUP BY customer_id, customer_name"""

PROFIT_MART_SQL = f"""WITH {ENRICHED_LINES_CTE},
g AS (SELECT order_year, category, sub_category, customer_name, round(sum(profit), 2) AS p,
             round(sum(sales), 2) AS s, count(*) AS n
      FROM enriched GROUP BY order_year, category, sub_category, customer_name)
SELECT order_year, category, sub_category, customer_name, CAST(p AS DOUBLE) AS total_profit,
       CAST(s AS DOUBLE) AS total_sales, n AS order_count, {margin_sql('p', 's', 2, 2)} AS profit_margin
FROM g"""

_PROFIT_MEASURES_SQL = f"{P_SQL} AS total_profit, {S_SQL} AS total_sales, count(DISTINCT order_id) AS order_count, {M_SQL} AS profit_margin"

YEARLY_PROFIT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_year, {_PROFIT_MEASURES_SQL} FROM enriched GROUP BY order_year"""

CATEGORY_PROFIT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_year, category, {_PROFIT_MEASURES_SQL} FROM enriched GROUP BY order_year, category"""

CUSTOMER_PROFIT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT customer_name, {_PROFIT_MEASURES_SQL}, {AVG_SALES_SQL} AS avg_order_value
FROM enriched GROUP BY customer_name"""

CUSTOMER_YEARLY_PROFIT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT customer_name, order_year, {_PROFIT_MEASURES_SQL} FROM enriched GROUP BY customer_name, order_year"""
