"""Reports over the profit mart.

The mart is small relative to the lines (one row per year, category,
sub-category and customer name).  Its ``total_profit`` values carry two
decimals, so sums over mart rows are taken exactly as ``decimal(18,2)`` and
unrounded means are ``double(exact sum) / count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import mean_r2
from orderlens.operators.common import N, cd, top_k
from orderlens.operators.profit import PROFIT_MART_SQL

_CENTS = "decimal(18,2)"


def _profit_dec() -> Column:
    return F.col("total_profit").cast(_CENTS)


def T() -> Column:
    """Exact sum of mart profit, as a double."""
    return F.sum(_profit_dec()).cast("double")


def AT() -> Column:
    """Unrounded mean of mart profit over rows with a profit."""
    return F.sum(_profit_dec()).cast("double") / F.count("total_profit")


def mart_by_year(mart: DataFrame) -> DataFrame:
    return mart.groupBy("order_year").agg(
        T().alias("total_year_profit"), N().alias("number_of_combinations"), AT().alias("avg_profit_per_combination")
    )


def mart_by_category(mart: DataFrame) -> DataFrame:
    return mart.groupBy("category").agg(
        T().alias("total_category_profit"),
        N().alias("number_of_combinations"),
        AT().alias("avg_profit_per_combination"),
    )


def mart_by_subcategory(mart: DataFrame) -> DataFrame:
    return mart.groupBy("category", "sub_category").agg(
        T().alias("total_subcategory_profit"),
        N().alias("number_of_combinations"),
        AT().alias("avg_profit_per_combination"),
    )


def mart_by_customer(mart: DataFrame) -> DataFrame:
    return mart.groupBy("customer_name").agg(
        T().alias("customer_total_profit"),
        N().alias("number_of_combinations"),
        cd("order_year").alias("years_active"),
        cd("category").alias("categories_purchased"),
    )


def mart_by_customer_year(mart: DataFrame) -> DataFrame:
    return mart.groupBy("customer_name", "order_year").agg(
        T().alias("yearly_customer_profit"), N().alias("product_combinations")
    )


def mart_by_year_category(mart: DataFrame) -> DataFrame:
    return mart.groupBy("order_year", "category").agg(
        T().alias("total_profit"),
        N().alias("customer_product_combinations"),
        cd("customer_name").alias("unique_customers"),
        cd("sub_category").alias("sub_categories"),
    )


def mart_by_customer_category(mart: DataFrame) -> DataFrame:
    return mart.groupBy("customer_name", "category").agg(
        T().alias("total_profit"),
        N().alias("year_product_combinations"),
        cd("order_year").alias("years_active"),
        cd("sub_category").alias("sub_categories"),
    )


def mart_yearly_summary(mart: DataFrame) -> DataFrame:
    return mart.groupBy("order_year").agg(
        T().alias("total_profit"), cd("customer_name").alias("active_customers"), cd("category").alias("categories_sold")
    )


def mart_category_comparison(mart: DataFrame) -> DataFrame:
    return mart.groupBy("category").agg(
        T().alias("total_profit"),
        cd("customer_name").alias("customer_reach"),
        cd("order_year").alias("years_sold"),
        AT().alias("avg_profit_per_combination"),
    )


def mart_category_year_reach(mart: DataFrame) -> DataFrame:
    return mart.groupBy("order_year", "category").agg(
        F.round(F.sum(_profit_dec()), 2).cast("double").alias("category_year_profit"),
        cd("customer_name").alias("customers"),
    )


def mart_subcategory_reach(mart: DataFrame) -> DataFrame:
    return mart.groupBy("category", "sub_category").agg(
        F.round(F.sum(_profit_dec()), 2).cast("double").alias("subcategory_total_profit"),
        cd("customer_name").alias("customer_count"),
        cd("order_year").alias("years_active"),
    )


def top_profit_combinations(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k mart rows with the highest profit."""
    cols = ["order_year", "customer_name", "category", "sub_category", "total_profit"]
    return top_k(mart.select(*cols), k, "total_profit", ["order_year", "category", "sub_category", "customer_name"])


def mart_top_customers(mart: DataFrame, k: int = 5) -> DataFrame:
    """The k customer names with the highest summed mart profit."""
    per_name = mart.groupBy("customer_name").agg(
        F.round(F.sum(_profit_dec()), 2).cast("double").alias("total_customer_profit"),
        N().alias("total_combinations"),
    )
    return top_k(per_name, k, "total_customer_profit", ["customer_name"])


def mean_rounded(values: Column) -> Column:
    """``r2`` of the mean of two-decimal values (NULLs skipped)."""
    return mean_r2(F.sum(values.cast(_CENTS)), F.count(values), 2)


# Reference queries (DuckDB).  ``mart`` is the profit mart of the same inputs.
_MART_WITH = "WITH mart AS (" + PROFIT_MART_SQL + ")\n"
_T_SQL = "CAST(sum(CAST(total_profit AS DECIMAL(18,2))) AS DOUBLE)"
_AT_SQL = "CAST(sum(CAST(total_profit AS DECIMAL(18,2))) AS DOUBLE) / count(total_profit)"
_R2T_SQL = "CAST(round(sum(CAST(total_profit AS DECIMAL(18,2))), 2) AS DOUBLE)"

MART_BY_YEAR_SQL = (
    _MART_WITH
    + f"SELECT order_year, {_T_SQL} AS total_year_profit, count(*) AS number_of_combinations, {_AT_SQL} AS avg_profit_per_combination FROM mart GROUP BY order_year"
)
MART_BY_CATEGORY_SQL = (
    _MART_WITH
    + f"SELECT category, {_T_SQL} AS total_category_profit, count(*) AS number_of_combinations, {_AT_SQL} AS avg_profit_per_combination FROM mart GROUP BY category"
)
MART_BY_SUBCATEGORY_SQL = (
    _MART_WITH
    + f"SELECT category, sub_category, {_T_SQL} AS total_subcategory_profit, count(*) AS number_of_combinations, {_AT_SQL} AS avg_profit_per_combination FROM mart GROUP BY category, sub_category"
)
MART_BY_CUSTOMER_SQL = (
    _MART_WITH
    + f"SELECT customer_name, {_T_SQL} AS customer_total_profit, count(*) AS number_of_combinations, count(DISTINCT order_year) AS years_active, count(DISTINCT category) AS categories_purchased FROM mart GROUP BY customer_name"
)
MART_BY_CUSTOMER_YEAR_SQL = (
    _MART_WITH
    + f"SELECT customer_name, order_year, {_T_SQL} AS yearly_customer_profit, count(*) AS product_combinations FROM mart GROUP BY customer_name, order_year"
)
MART_BY_YEAR_CATEGORY_SQL = (
    _MART_WITH
    + f"SELECT order_year, category, {_T_SQL} AS total_profit, count(*) AS customer_product_combinations, count(DISTINCT customer_name) AS unique_customers, count(DISTINCT sub_category) AS sub_categories FROM mart GROUP BY order_year, category"
)
MART_BY_CUSTOMER_CATEGORY_SQL = (
    _MART_WITH
    + f"SELECT customer_name, category, {_T_SQL} AS total_profit, count(*) AS year_product_combinations, count(DISTINCT order_year) AS years_active, count(DISTINCT sub_category) AS sub_categories FROM mart GROUP BY customer_name, category"
)
MART_YEARLY_SUMMARY_SQL = (
    _MART_WITH
    + f"SELECT order_year, {_T_SQL} AS total_profit, count(DISTINCT customer_name) AS active_customers, count(DISTINCT category) AS categories_sold FROM mart GROUP BY order_year"
)
MART_CATEGORY_COMPARISON_SQL = (
    _MART_WITH
    + f"SELECT category, {_T_SQL} AS total_profit, count(DISTINCT customer_name) AS customer_reach, count(DISTINCT order_year) AS years_sold, {_AT_SQL} AS avg_profit_per_combination FROM mart GROUP BY category"
)
MART_CATEGORY_YEAR_REACH_SQL = (
    _MART_WITH
    + f"SELECT order_year, category, {_R2T_SQL} AS category_year_profit, count(DISTINCT customer_name) AS customers FROM mart GROUP BY order_year, category"
)
MART_SUBCATEGORY_REACH_SQL = (
    _MART_WITH
    + f"SELECT category, sub_category, {_R2T_SQL} AS subcategory_total_profit, count(DISTINCT customer_name) AS customer_count, count(DISTINCT order_year) AS years_active FROM mart GROUP BY category, sub_category"
)
TOP_PROFIT_COMBINATIONS_SQL = (
    _MART_WITH
    + "SELECT order_year, customer_name, category, sub_category, total_profit FROM mart ORDER BY total_profit DESC NULLS LAST, order_year ASC NULLS LAST, category ASC NULLS LAST, sub_category ASC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10"
)
MART_TOP_CUSTOMERS_SQL = (
    _MART_WITH
    + f"SELECT customer_name, {_R2T_SQL} AS total_customer_profit, count(*) AS total_combinations FROM mart GROUP BY customer_name ORDER BY total_customer_profit DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 5"
)
