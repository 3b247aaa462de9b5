"""Enriched order lines and the customer and product metric tables.

Joins are inner equi-joins without hints: Spark broadcasts a dimension whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
sort-merge joins it, with the lines of a very frequent ID dealt over many tasks
(one wholesale customer can own a tenth of all lines).

The metric tables aggregate order lines per ID *before* joining the sheet, so
the join and the final aggregation see one row per ID and a hot customer or
product never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import LINE_PROFIT, margin_percent, mean_r2, r2
from orderlens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    activity_status,
    customer_segment,
    margin_range,
    performance_flag,
    performance_tier,
)
from orderlens.functions.spread_join import frequent_ids, spread_join
from orderlens.functions.sqltext import margin_sql, ratio_sql
from orderlens.sources.raw import TYPED_ORDER_LINES_CTE
from orderlens.sources.schemas import (
    CUSTOMER_COLUMNS,
    ORDER_LINE_COLUMNS,
    PRODUCT_COLUMNS,
    require_columns,
)


def enriched_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Order lines joined to every customer and product row of equal ID.

    Lines with a NULL or unmatched ID drop; a key listed twice yields two rows.
    ``profit`` is rounded per line; ``order_year`` and ``order_month`` come
    from ``order_date``.  Order columns named in ``carry`` are kept at the end.
    """
    require_columns(orders, ORDER_LINE_COLUMNS, "order lines")
    require_columns(customers, CUSTOMER_COLUMNS, "customers")
    require_columns(products, PRODUCT_COLUMNS, "products")
    c = customers.select(*CUSTOMER_COLUMNS)
    p = products.select(*PRODUCT_COLUMNS)
    frequent = frequent_ids(orders, "customer_id", "product_id")
    joined = spread_join(orders, c, "customer_id", frequent["customer_id"])
    joined = spread_join(joined, p, "product_id", frequent["product_id"])
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "sales",
        r2("profit").cast(LINE_PROFIT).alias("profit"),
        "customer_name",
        "country",
        "product_name",
        "category",
        "sub_category",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        "source_file",
        "received_at",
        *carry,
    )


def order_date_parts(orders: DataFrame) -> DataFrame:
    """Add ``order_year`` and ``order_month`` (1-12) from ``order_date``; NULL when the date is NULL."""
    return orders.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})


def round_profit(orders: DataFrame) -> DataFrame:
    """Replace ``profit`` by its value rounded half away from zero to two decimals."""
    return orders.withColumn("profit", r2("profit").cast(LINE_PROFIT))


def profit_margin(totals: DataFrame, profit: str = "total_profit", sales: str = "total_sales") -> DataFrame:
    """Add ``profit_margin = r2(profit / sales * 100)``; NULL for zero or NULL sales.

    The totals are read as two-decimal amounts, as the metric tables store them.
    """
    cents = "decimal(18,2)"
    return totals.withColumn(
        "profit_margin", margin_percent(F.col(profit).cast(cents), F.col(sales).cast(cents), 2, 2)
    )


def customer_recency(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer ID: the latest order date and the days since it."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
        .withColumn("days_since_order", F.datediff(rules.as_of_column(), F.col("last_order_date")))
    )


def customer_metrics(orders: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (customer_id, customer_name, country) with order metrics.

    Each line pairs with every sheet row of its customer ID, so a customer
    listed twice counts its lines twice.  Profit is summed unrounded.
    """
    require_columns(orders, ("customer_id", "order_date", "sales", "profit"), "order lines")
    require_columns(customers, CUSTOMER_COLUMNS, "customers")
    per_id = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales_sum"),
        F.count("sales").alias("sales_n"),
        F.sum("profit").alias("profit_sum"),
        F.max("order_date").alias("last_order_date"),
    )
    pairs = per_id.join(customers.select(*CUSTOMER_COLUMNS), "customer_id", "inner")
    grouped = pairs.groupBy(*CUSTOMER_COLUMNS).agg(
        F.sum("lines").alias("total_orders"),
        F.sum("sales_sum").alias("sales_sum"),
        F.sum("sales_n").alias("sales_n"),
        F.sum("profit_sum").alias("profit_sum"),
        F.max("last_order_date").alias("last_order_date"),
    )
    days = F.datediff(rules.as_of_column(), F.col("last_order_date"))
    return grouped.select(
        *CUSTOMER_COLUMNS,
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.round("sales_sum", 2).cast("double").alias("total_sales"),
        mean_r2(F.col("sales_sum"), F.col("sales_n"), 4).alias("average_order_value"),
        F.round("profit_sum", 2).cast("double").alias("total_profit"),
        "last_order_date",
        days.alias("days_since_order"),
        customer_segment(F.round("sales_sum", 2), rules).alias("customer_segment"),
        activity_status(days, rules).alias("activity_status"),
    )


def product_performance(orders: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (product_id, product_name, category, sub_category) with sales metrics.

    ``profit_margin`` divides the rounded totals.  The flag, tier and margin
    range are derived from it.
    """
    require_columns(orders, ("product_id", "quantity", "sales", "profit"), "order lines")
    require_columns(products, PRODUCT_COLUMNS, "products")
    per_id = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales").alias("sales_sum"),
        F.sum("profit").alias("profit_sum"),
    )
    pairs = per_id.join(products.select(*PRODUCT_COLUMNS), "product_id", "inner")
    grouped = pairs.groupBy(*PRODUCT_COLUMNS).agg(
        F.sum("lines").alias("total_orders"),
        F.sum("units").alias("units_sold"),
        F.round(F.sum("sales_sum"), 2).alias("sales_r2"),
        F.round(F.sum("profit_sum"), 2).alias("profit_r2"),
    )
    margin = margin_percent(F.col("profit_r2"), F.col("sales_r2"), 2, 2)
    out = grouped.select(
        *PRODUCT_COLUMNS,
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("sales_r2").cast("double").alias("total_sales"),
        F.col("profit_r2").cast("double").alias("total_profit"),
        margin.alias("profit_margin"),
    )
    return out.select(
        "*",
        performance_flag(F.col("profit_margin"), F.col("units_sold"), rules).alias("performance_flag"),
        performance_tier(F.col("profit_margin"), rules).alias("performance_tier"),
        margin_range(F.col("profit_margin")).alias("margin_range"),
    )


def customers_in_segment(cust: DataFrame, segment: str = "High Value") -> DataFrame:
    """Customers of one value segment."""
    return cust.where(F.col("customer_segment") == F.lit(segment)).select(
        "customer_id", "customer_name", "country", "total_sales", "total_profit", "total_orders"
    )


def high_value_customers(cust: DataFrame, metric: str = "total_sales", above: float = 1500) -> DataFrame:
    """Customers whose metric is strictly above a threshold (NULL never qualifies)."""
    return cust.where(F.col(metric) > F.lit(above)).select(
        "customer_id",
        "customer_name",
        "country",
        "total_sales",
        "total_profit",
        "total_orders",
        "customer_segment",
    )


def best_sellers(prod: DataFrame, metric: str = "total_sales", above: float = 5000) -> DataFrame:
    """Products whose metric is strictly above a threshold (NULL never qualifies)."""
    return prod.where(F.col(metric) > F.lit(above)).select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "total_orders",
        "total_sales",
        "total_profit",
        "profit_margin",
    )


__all__ = [
    "best_sellers",
    "customer_metrics",
    "customer_recency",
    "customers_in_segment",
    "enriched_orders",
    "high_value_customers",
    "product_performance",
]


# Reference queries (DuckDB) over views named order_records, customer_sheet, product_catalog.
ENRICHED_LINES_CTE = (
    TYPED_ORDER_LINES_CTE
    + """,
enriched AS (
    SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.sales,
           CAST(round(o.profit, 2) AS DECIMAL(18,2)) AS profit,
           c.customer_name, c.country, p.product_name, p.category, p.sub_category,
           CAST(year(o.order_date) AS INTEGER) AS order_year,
           CAST(month(o.order_date) AS INTEGER) AS order_month,
           o.source_file, o.received_at
    FROM typed_lines o
    JOIN customer_sheet c ON o.customer_id = c.customer_id
    JOIN product_catalog p ON o.product_id = p.product_id
)"""
)

ENRICHED_LINES_SQL = f"WITH {ENRICHED_LINES_CTE} SELECT * FROM enriched"

CUSTOMER_METRICS_SQL = f"""WITH {TYPED_ORDER_LINES_CTE},
last_dates AS (SELECT customer_id, max(order_date) AS last_order_date FROM typed_lines GROUP BY customer_id),
g AS (
    SELECT c.customer_id, c.customer_name, c.country, count(*) AS n,
           sum(o.sales) AS s, count(o.sales) AS sn, sum(o.profit) AS p
    FROM typed_lines o JOIN customer_sheet c ON o.customer_id = c.customer_id
    GROUP BY c.customer_id, c.customer_name, c.country
)
SELECT g.customer_id, g.customer_name, g.country, CAST(g.n AS BIGINT) AS total_orders,
       CAST(round(g.s, 2) AS DOUBLE) AS total_sales,
       {ratio_sql('g.s', 'g.sn', 4, 0)} AS average_order_value,
       CAST(round(g.p, 2) AS DOUBLE) AS total_profit,
       l.last_order_date,
       CAST(date_diff('day', l.last_order_date, DATE '2025-01-01') AS INTEGER) AS days_since_order,
       CASE WHEN round(g.s, 2) > 10000 THEN 'High Value' WHEN round(g.s, 2) > 5000 THEN 'Medium Value'
            ELSE 'Regular' END AS customer_segment,
       CASE WHEN date_diff('day', l.last_order_date, DATE '2025-01-01') <= 30 THEN 'Active'
            WHEN date_diff('day', l.last_order_date, DATE '2025-01-01') > 90 THEN 'Inactive'
            ELSE 'At Risk' END AS activity_status
FROM g JOIN last_dates l ON g.customer_id = l.customer_id"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {TYPED_ORDER_LINES_CTE},
g AS (
    SELECT p.product_id, p.product_name, p.category, p.sub_category, count(*) AS n,
           sum(o.quantity) AS units, round(sum(o.sales), 2) AS s, round(sum(o.profit), 2) AS pr
    FROM typed_lines o JOIN product_catalog p ON o.product_id = p.product_id
    GROUP BY p.product_id, p.product_name, p.category, p.sub_category
),
m AS (SELECT *, {margin_sql('pr', 's', 2, 2)} AS profit_margin FROM g)
SELECT product_id, product_name, category, sub_category, CAST(n AS BIGINT) AS total_orders,
       CAST(units AS BIGINT) AS units_sold, CAST(s AS DOUBLE) AS total_sales, CAST(pr AS DOUBLE) AS total_profit,
       profit_margin,
       CASE WHEN profit_margin < 15 THEN 'Low Margin' WHEN units < 5 THEN 'Low Stock' ELSE 'Normal' END
           AS performance_flag,
       CASE WHEN profit_margin >= 20 THEN 'High Performing' WHEN profit_margin >= 10 THEN 'Good Performing'
            ELSE 'Needs Improvement' END AS performance_tier,
       CASE WHEN profit_margin >= 25 THEN 'Excellent (25%+)' WHEN profit_margin >= 15 THEN 'Good (15-25%)'
            WHEN profit_margin >= 5 THEN 'Fair (5-15%)' ELSE 'Poor (<5%)' END AS margin_range
FROM m"""
