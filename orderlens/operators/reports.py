"""Reports over enriched lines: customer, product, country and time summaries.

Each report is one aggregation (two for the per-customer-then-per-bucket
reports).  Distinct counts are exact; Spark plans several of them in one
aggregate through ``Expand``, which shuffles on (group, value) so a hot group
is spread over many tasks.  Top-k reports use ``orderBy().limit()``, which
Spark executes as a per-partition top-k without a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import exact_ratio, margin_percent, mean_r2
from orderlens.functions.rules import (
    DEFAULT_RULES,
    Rules,
    cross_sell_type,
    loyalty_segment,
    margin_band,
    season,
    value_segment,
)
from orderlens.functions.sqltext import AP_SQL, AVG_SALES_SQL, M_SQL, P_SQL, S_SQL, ratio_sql
from orderlens.operators.common import AP, AVG_SALES, M, N, P, S, cd, top_k
from orderlens.operators.enrich import ENRICHED_LINES_CTE
from orderlens.sources.raw import TYPED_ORDER_LINES_CTE
from orderlens.sources.schemas import ORDER_LINE_COLUMNS


def customer_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("customer_name", "country").agg(
        F.count("order_id").alias("total_orders"),
        S().alias("total_sales"),
        P().alias("total_profit"),
        AVG_SALES().alias("avg_order_value"),
    )


def customer_order_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("customer_name", "country").agg(
        N().alias("total_orders"), S().alias("total_sales"), P().alias("total_profit")
    )


def subcategory_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("category", "sub_category").agg(
        N().alias("total_orders"), S().alias("total_sales"), P().alias("total_profit"), M().alias("profit_margin_percent")
    )


def country_summary(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("country").agg(
        N().alias("total_orders"),
        cd("customer_name").alias("unique_customers"),
        S().alias("total_sales"),
        P().alias("total_profit"),
    )


def yearly_customer_activity(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("order_year")
        .agg(
            cd("customer_name").alias("active_customers"),
            P().alias("total_profit"),
            AP().alias("avg_profit_per_order"),
            N().alias("total_orders"),
        )
        .orderBy("order_year")
    )


def _per_customer_name(enriched: DataFrame, *extra: Column) -> DataFrame:
    """One row per customer name (namesakes merge) with its exact profit sum."""
    return enriched.groupBy("customer_name").agg(F.sum("profit").alias("profit_sum"), *extra)


def customer_loyalty(enriched: DataFrame) -> DataFrame:
    """Customers grouped by how many distinct years they bought in."""
    per_name = _per_customer_name(enriched, cd("order_year").alias("years"))
    labelled = per_name.withColumn("customer_segment", loyalty_segment(F.col("years")))
    return labelled.groupBy("customer_segment").agg(
        N().alias("customer_count"),
        mean_r2(F.sum("profit_sum"), F.count("profit_sum"), 2).alias("avg_customer_profit"),
        F.round(F.sum("profit_sum"), 2).cast("double").alias("segment_total_profit"),
    )


def category_performance(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("category").agg(
        cd("sub_category").alias("sub_categories"),
        cd("product_name").alias("unique_products"),
        N().alias("total_orders"),
        S().alias("total_sales"),
        P().alias("total_profit"),
        M().alias("profit_margin_percent"),
        cd("customer_name").alias("unique_customers"),
    )


def subcategory_performance(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("category", "sub_category").agg(
        N().alias("orders"),
        S().alias("total_sales"),
        P().alias("total_profit"),
        AP().alias("avg_profit_per_order"),
        cd("customer_name").alias("customer_reach"),
        cd("order_year").alias("years_sold"),
    )


def monthly_trends(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("order_year", "order_month")
        .agg(
            N().alias("orders"),
            S().alias("total_sales"),
            P().alias("total_profit"),
            cd("customer_name").alias("active_customers"),
            cd("product_name").alias("products_sold"),
        )
        .orderBy("order_year", "order_month")
    )


def seasonal_performance(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(season(F.col("order_month")).alias("season")).agg(
        N().alias("orders"),
        P().alias("total_profit"),
        AP().alias("avg_profit_per_order"),
        cd("customer_name").alias("unique_customers"),
    )


def country_performance(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("country").agg(
        cd("customer_name").alias("customer_count"),
        N().alias("total_orders"),
        S().alias("total_sales"),
        P().alias("total_profit"),
        AP().alias("avg_profit_per_order"),
        cd("category").alias("categories_purchased"),
        cd("product_name").alias("products_purchased"),
    )


def market_penetration(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("country", "category").agg(
        cd("customer_name").alias("customers"),
        N().alias("orders"),
        P().alias("total_profit"),
        AP().alias("avg_profit"),
    )


def margin_analysis(enriched: DataFrame) -> DataFrame:
    grouped = enriched.groupBy("category", "sub_category").agg(
        N().alias("orders"),
        S().alias("total_sales"),
        P().alias("total_profit"),
        M().alias("profit_margin_percent"),
        F.sum("profit").alias("_p"),
        F.sum("sales").alias("_s"),
    )
    return grouped.withColumn("margin_category", margin_band(F.col("_p"), F.col("_s"))).drop("_p", "_s")


def cross_sell(enriched: DataFrame) -> DataFrame:
    """Customers grouped by the number of categories they bought from."""
    per_name = _per_customer_name(enriched, cd("category").alias("categories_purchased"))
    grouped = per_name.groupBy("categories_purchased").agg(
        N().alias("customer_count"),
        mean_r2(F.sum("profit_sum"), F.count("profit_sum"), 2).alias("avg_customer_profit"),
    )
    return grouped.withColumn("customer_type", cross_sell_type(F.col("categories_purchased"))).orderBy(
        "categories_purchased"
    )


def trend_summary(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("order_year")
        .agg(
            N().alias("orders"),
            P().alias("profit"),
            cd("customer_name").alias("active_customers"),
            cd("product_name").alias("products_sold"),
            AP().alias("avg_profit_per_order"),
        )
        .orderBy("order_year")
    )


def profitability_counts(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        N().alias("total_records"),
        cd("customer_name").alias("unique_customers"),
        cd("product_name").alias("unique_products"),
        F.count_if(F.col("profit") > 0).alias("profitable_orders"),
        F.count_if(F.col("profit") <= 0).alias("unprofitable_orders"),
    )


def yearly_date_range(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("order_year")
        .agg(N().alias("orders"), F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))
        .orderBy("order_year")
    )


def customer_lifetime_value(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (customer_name, country): activity span, annualized profit and a value segment."""
    grouped = enriched.groupBy("customer_name", "country").agg(
        N().alias("total_orders"),
        F.sum("profit").alias("_p"),
        cd("order_year").alias("years_active"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("days_active"),
    )
    p_r2 = F.round(F.col("_p"), 2)
    annualized = F.when(
        F.col("days_active") > 0, exact_ratio(F.col("_p"), F.col("days_active"), 2, 0, factor=365)
    ).otherwise(p_r2.cast("double"))
    return grouped.select(
        "customer_name",
        "country",
        "total_orders",
        p_r2.cast("double").alias("total_profit"),
        "years_active",
        "days_active",
        exact_ratio(F.col("_p"), F.col("total_orders"), 2, 0).alias("avg_profit_per_order"),
        annualized.alias("annualized_profit"),
        value_segment(p_r2, F.col("years_active"), rules).alias("customer_value_segment"),
    )


def order_profit_listing(enriched: DataFrame) -> DataFrame:
    """Every enriched line with order, customer, product, sales and profit."""
    return enriched.select("order_id", "customer_name", "product_name", "sales", "profit")


def top_orders_by_sales(enriched: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        order_profit_listing(enriched), k, "sales", ["order_id", "customer_name", "product_name", "profit"]
    )


def top_customers(enriched: DataFrame, k: int = 10) -> DataFrame:
    grouped = enriched.groupBy("customer_name", "country").agg(
        P().alias("total_profit"),
        N().alias("total_orders"),
        AP().alias("avg_profit_per_order"),
        cd("category").alias("categories_purchased"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return top_k(grouped, k, "total_profit", ["customer_name", "country"])


def top_products_by_profit(enriched: DataFrame, k: int = 10) -> DataFrame:
    grouped = enriched.groupBy("product_name", "category", "sub_category").agg(
        N().alias("times_ordered"),
        F.sum("quantity").alias("total_quantity_sold"),
        S().alias("total_sales"),
        P().alias("total_profit"),
        AP().alias("avg_profit_per_order"),
        cd("customer_name").alias("customer_reach"),
    )
    return top_k(grouped, k, "total_profit", ["product_name", "category", "sub_category"])


def distinct_order_customers(enriched: DataFrame) -> DataFrame:
    return enriched.select("order_id", "customer_id", "customer_name", "country").distinct()


def distinct_order_products(enriched: DataFrame) -> DataFrame:
    return enriched.select("order_id", "product_id", "product_name", "category", "sub_category").distinct()


def executive_summary(enriched: DataFrame, year: int = 2023) -> DataFrame:
    """All-time headline metrics and one year's, as two rows.

    Lines are first summed by customer name and country, and by product name, with a
    mark for names seen in the year; the distinct names are counted over those few rows.
    An empty year gives zero counts and NULL sums and margin.
    """
    in_year = F.col("order_year") == year
    seen = F.coalesce(F.max(in_year), F.lit(False))
    buyers = enriched.groupBy("customer_name", "country").agg(
        seen.alias("y_seen"), F.lit(True).alias("a_seen"), N().alias("a_lines"), F.count_if(in_year).alias("y_lines"),
        *(F.sum(c).alias(f"a_{c}") for c in ("sales", "profit")),
        *(F.sum(F.when(in_year, F.col(c))).alias(f"y_{c}") for c in ("sales", "profit")),
    )
    products = enriched.where("product_name is not null").groupBy("product_name").agg(seen.alias("seen"))

    def total(c: str) -> Column:
        return F.sum(c).cast("decimal(28,4)")

    def measures(p: str) -> list[Column]:
        def names(c: str) -> Column:
            return F.countDistinct(F.when(F.col(f"{p}seen"), F.col(c)))

        return [
            names("customer_name").alias(f"{p}customers"),
            names("country").alias(f"{p}countries"),
            F.coalesce(F.sum(f"{p}lines"), F.lit(0)).alias(f"{p}orders"),
            F.round(total(f"{p}sales"), 2).cast("double").alias(f"{p}sales"),
            F.round(total(f"{p}profit"), 2).cast("double").alias(f"{p}profit"),
            margin_percent(total(f"{p}profit"), total(f"{p}sales"), 2, 4).alias(f"{p}margin"),
        ]

    sold = products.agg(N().alias("a_products"), F.count_if("seen").alias("y_products"))
    # both sides are a single row
    wide = buyers.agg(*measures("a_"), *measures("y_")).join(F.broadcast(sold), F.lit(True))

    def row(label: str, prefix: str) -> Column:
        return F.struct(
            F.lit(label).alias("metric_category"),
            F.col(f"{prefix}customers").alias("total_customers"),
            F.col(f"{prefix}products").alias("total_products"),
            F.col(f"{prefix}orders").cast("bigint").alias("total_orders"),
            F.col(f"{prefix}sales").alias("total_sales"),
            F.col(f"{prefix}profit").alias("total_profit"),
            F.col(f"{prefix}margin").alias("overall_profit_margin"),
            F.col(f"{prefix}countries").alias("countries_served"),
        )

    both = F.array(row("Total Business Metrics", "a_"), row(f"{year} Performance", "y_"))
    return wide.select(F.explode(both).alias("r")).select("r.*")


def top_performers(enriched: DataFrame) -> DataFrame:
    """The top customer, product and country by profit, as three rows, from one pass over the lines.

    Each line is counted once under each dimension, the sums are taken in one
    aggregation, and the best group per dimension is picked by ``min_by``:
    highest exact sum first, NULL sums last, ties by the group keys ascending
    (NULLs last).
    """
    none = F.lit(None).cast("string")
    keyed = enriched.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_d"), F.col("customer_name").alias("name"), none.alias("category"), F.col("profit").alias("p")),
                F.struct(F.lit(1).alias("_d"), F.col("product_name").alias("name"), F.col("category").alias("category"), F.col("profit").alias("p")),
                F.struct(F.lit(2).alias("_d"), F.col("country").alias("name"), none.alias("category"), F.col("profit").alias("p")),
            )
        ).alias("r")
    ).select("r.*")
    sums = keyed.groupBy("_d", "name", "category").agg(F.sum("p").alias("_s"))
    order = F.struct(
        F.col("_s").isNull(), -F.col("_s"), F.col("name").isNull(), F.col("name"), F.col("category").isNull(), F.col("category")
    )
    best = sums.groupBy("_d").agg(F.min_by(F.struct("name", "category", "_s"), order).alias("b"))
    dimension = F.when(F.col("_d") == 0, "Top Customer").when(F.col("_d") == 1, "Top Product").otherwise("Top Country")
    return best.select(
        dimension.alias("dimension"),
        F.col("b.name").alias("name"),
        F.col("b.category").alias("category"),
        F.round(F.col("b._s"), 2).cast("double").alias("total_profit"),
    )


def table_preview(
    orders: DataFrame, n: int = 20, columns: list[str] | None = None, order_by: list[str] | None = None
) -> DataFrame:
    """The first n rows by ``order_by`` (then the other columns), projected to ``columns``.

    By default: typed order lines ordered by order, customer, product and
    arrival, NULLs first.  The order always covers every column, so the rows
    returned do not depend on how the input is partitioned.
    """
    columns = list(columns or ORDER_LINE_COLUMNS)
    first = list(order_by or ["order_id", "customer_id", "product_id", "received_at"])
    rest = [c for c in columns if c not in first]
    return orders.select(*columns).orderBy(*(F.col(c).asc_nulls_first() for c in first + rest)).limit(n)


# Reference queries (DuckDB) over views named order_records, customer_sheet, product_catalog.
_E = f"WITH {ENRICHED_LINES_CTE}\n"

CUSTOMER_SUMMARY_SQL = (
    _E
    + f"SELECT customer_name, country, count(order_id) AS total_orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {AVG_SALES_SQL} AS avg_order_value FROM enriched GROUP BY customer_name, country"
)
CUSTOMER_ORDER_SUMMARY_SQL = (
    _E
    + f"SELECT customer_name, country, count(*) AS total_orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit FROM enriched GROUP BY customer_name, country"
)
SUBCATEGORY_SUMMARY_SQL = (
    _E
    + f"SELECT category, sub_category, count(*) AS total_orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {M_SQL} AS profit_margin_percent FROM enriched GROUP BY category, sub_category"
)
COUNTRY_SUMMARY_SQL = (
    _E
    + f"SELECT country, count(*) AS total_orders, count(DISTINCT customer_name) AS unique_customers, {S_SQL} AS total_sales, {P_SQL} AS total_profit FROM enriched GROUP BY country"
)
YEARLY_CUSTOMER_ACTIVITY_SQL = (
    _E
    + f"SELECT order_year, count(DISTINCT customer_name) AS active_customers, {P_SQL} AS total_profit, {AP_SQL} AS avg_profit_per_order, count(*) AS total_orders FROM enriched GROUP BY order_year"
)
CUSTOMER_LOYALTY_SQL = (
    _E
    + ", per_name AS (SELECT customer_name, sum(profit) AS p, count(DISTINCT order_year) AS years FROM enriched GROUP BY customer_name),\n"
    + "lab AS (SELECT *, CASE WHEN years >= 3 THEN 'Loyal (3+ years)' WHEN years = 2 THEN 'Regular (2 years)' ELSE 'New (1 year)' END AS customer_segment FROM per_name)\n"
    + f"SELECT customer_segment, count(*) AS customer_count, {ratio_sql('sum(p)', 'count(p)', 2, 0)} AS avg_customer_profit, CAST(round(sum(p), 2) AS DOUBLE) AS segment_total_profit FROM lab GROUP BY customer_segment"
)
CATEGORY_PERFORMANCE_SQL = (
    _E
    + f"SELECT category, count(DISTINCT sub_category) AS sub_categories, count(DISTINCT product_name) AS unique_products, count(*) AS total_orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {M_SQL} AS profit_margin_percent, count(DISTINCT customer_name) AS unique_customers FROM enriched GROUP BY category"
)
SUBCATEGORY_PERFORMANCE_SQL = (
    _E
    + f"SELECT category, sub_category, count(*) AS orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {AP_SQL} AS avg_profit_per_order, count(DISTINCT customer_name) AS customer_reach, count(DISTINCT order_year) AS years_sold FROM enriched GROUP BY category, sub_category"
)
MONTHLY_TRENDS_SQL = (
    _E
    + f"SELECT order_year, order_month, count(*) AS orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, count(DISTINCT customer_name) AS active_customers, count(DISTINCT product_name) AS products_sold FROM enriched GROUP BY order_year, order_month"
)
SEASONAL_PERFORMANCE_SQL = (
    _E
    + ", s AS (SELECT *, CASE WHEN order_month IN (12, 1, 2) THEN 'Winter' WHEN order_month IN (3, 4, 5) THEN 'Spring' WHEN order_month IN (6, 7, 8) THEN 'Summer' WHEN order_month IN (9, 10, 11) THEN 'Fall' END AS season FROM enriched)\n"
    + f"SELECT season, count(*) AS orders, {P_SQL} AS total_profit, {AP_SQL} AS avg_profit_per_order, count(DISTINCT customer_name) AS unique_customers FROM s GROUP BY season"
)
COUNTRY_PERFORMANCE_SQL = (
    _E
    + f"SELECT country, count(DISTINCT customer_name) AS customer_count, count(*) AS total_orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {AP_SQL} AS avg_profit_per_order, count(DISTINCT category) AS categories_purchased, count(DISTINCT product_name) AS products_purchased FROM enriched GROUP BY country"
)
MARKET_PENETRATION_SQL = (
    _E
    + f"SELECT country, category, count(DISTINCT customer_name) AS customers, count(*) AS orders, {P_SQL} AS total_profit, {AP_SQL} AS avg_profit FROM enriched GROUP BY country, category"
)
MARGIN_ANALYSIS_SQL = (
    _E
    + f", g AS (SELECT category, sub_category, count(*) AS orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {M_SQL} AS profit_margin_percent, sum(profit) AS p, sum(sales) AS s FROM enriched GROUP BY category, sub_category)\n"
    + "SELECT category, sub_category, orders, total_sales, total_profit, profit_margin_percent, CASE WHEN s <> 0 AND p / s >= 0.25 THEN 'High Margin (25%+)' WHEN s <> 0 AND p / s >= 0.15 THEN 'Medium Margin (15-25%)' ELSE 'Low Margin (<15%)' END AS margin_category FROM g"
)
CROSS_SELL_SQL = (
    _E
    + ", per_name AS (SELECT customer_name, sum(profit) AS p, count(DISTINCT category) AS categories_purchased FROM enriched GROUP BY customer_name)\n"
    + f"SELECT categories_purchased, count(*) AS customer_count, {ratio_sql('sum(p)', 'count(p)', 2, 0)} AS avg_customer_profit, CASE WHEN categories_purchased = 1 THEN 'Single Category (Cross-sell Opportunity)' WHEN categories_purchased = 2 THEN 'Multi-Category Customer' ELSE 'Comprehensive Buyer' END AS customer_type FROM per_name GROUP BY categories_purchased"
)
TREND_SUMMARY_SQL = (
    _E
    + f"SELECT order_year, count(*) AS orders, {P_SQL} AS profit, count(DISTINCT customer_name) AS active_customers, count(DISTINCT product_name) AS products_sold, {AP_SQL} AS avg_profit_per_order FROM enriched GROUP BY order_year"
)
PROFITABILITY_COUNTS_SQL = (
    _E
    + "SELECT count(*) AS total_records, count(DISTINCT customer_name) AS unique_customers, count(DISTINCT product_name) AS unique_products, count_if(profit > 0) AS profitable_orders, count_if(profit <= 0) AS unprofitable_orders FROM enriched"
)
YEARLY_DATE_RANGE_SQL = (
    _E
    + "SELECT order_year, count(*) AS orders, min(order_date) AS min_date, max(order_date) AS max_date FROM enriched GROUP BY order_year"
)
CUSTOMER_LIFETIME_VALUE_SQL = (
    _E
    + ", g AS (SELECT customer_name, country, count(*) AS total_orders, sum(profit) AS p, count(DISTINCT order_year) AS years_active, CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS days_active FROM enriched GROUP BY customer_name, country)\n"
    + "SELECT customer_name, country, total_orders, CAST(round(p, 2) AS DOUBLE) AS total_profit, years_active, days_active, "
    + f"{ratio_sql('p', 'total_orders', 2, 0)} AS avg_profit_per_order, "
    + f"CASE WHEN days_active > 0 THEN {ratio_sql('p', 'days_active', 2, 0, factor=365)} ELSE CAST(round(p, 2) AS DOUBLE) END AS annualized_profit, "
    + "CASE WHEN round(p, 2) >= 1000 AND years_active >= 2 THEN 'High Value' WHEN round(p, 2) >= 500 AND years_active >= 1 THEN 'Medium Value' ELSE 'Low Value' END AS customer_value_segment FROM g"
)
ORDER_PROFIT_LISTING_SQL = _E + "SELECT order_id, customer_name, product_name, sales, profit FROM enriched"
TOP_ORDERS_BY_SALES_SQL = (
    _E
    + "SELECT order_id, customer_name, product_name, sales, profit FROM enriched ORDER BY sales DESC NULLS LAST, order_id ASC NULLS LAST, customer_name ASC NULLS LAST, product_name ASC NULLS LAST, profit ASC NULLS LAST LIMIT 5"
)
TOP_CUSTOMERS_SQL = (
    _E
    + f"SELECT customer_name, country, {P_SQL} AS total_profit, count(*) AS total_orders, {AP_SQL} AS avg_profit_per_order, count(DISTINCT category) AS categories_purchased, min(order_date) AS first_order, max(order_date) AS last_order FROM enriched GROUP BY customer_name, country ORDER BY total_profit DESC NULLS LAST, customer_name ASC NULLS LAST, country ASC NULLS LAST LIMIT 10"
)
TOP_PRODUCTS_BY_PROFIT_SQL = (
    _E
    + f"SELECT product_name, category, sub_category, count(*) AS times_ordered, sum(quantity) AS total_quantity_sold, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {AP_SQL} AS avg_profit_per_order, count(DISTINCT customer_name) AS customer_reach FROM enriched GROUP BY product_name, category, sub_category ORDER BY total_profit DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST, sub_category ASC NULLS LAST LIMIT 10"
)
DISTINCT_ORDER_CUSTOMERS_SQL = _E + "SELECT DISTINCT order_id, customer_id, customer_name, country FROM enriched"
DISTINCT_ORDER_PRODUCTS_SQL = (
    _E + "SELECT DISTINCT order_id, product_id, product_name, category, sub_category FROM enriched"
)
_HEADLINE_SQL = f"count(DISTINCT customer_name) AS total_customers, count(DISTINCT product_name) AS total_products, count(*) AS total_orders, {S_SQL} AS total_sales, {P_SQL} AS total_profit, {M_SQL} AS overall_profit_margin, count(DISTINCT country) AS countries_served"
EXECUTIVE_SUMMARY_SQL = (
    _E
    + f"SELECT 'Total Business Metrics' AS metric_category, {_HEADLINE_SQL} FROM enriched\n"
    + f"UNION ALL SELECT '2023 Performance' AS metric_category, {_HEADLINE_SQL} FROM enriched WHERE order_year = 2023"
)
TOP_PERFORMERS_SQL = (
    _E
    + "SELECT * FROM (SELECT 'Top Customer' AS dimension, customer_name AS name, CAST(NULL AS VARCHAR) AS category, CAST(round(sum(profit), 2) AS DOUBLE) AS total_profit FROM enriched GROUP BY customer_name ORDER BY sum(profit) DESC NULLS LAST, customer_name ASC NULLS LAST LIMIT 1)\n"
    + "UNION ALL SELECT * FROM (SELECT 'Top Product', product_name, category, CAST(round(sum(profit), 2) AS DOUBLE) FROM enriched GROUP BY product_name, category ORDER BY sum(profit) DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST LIMIT 1)\n"
    + "UNION ALL SELECT * FROM (SELECT 'Top Country', country, CAST(NULL AS VARCHAR), CAST(round(sum(profit), 2) AS DOUBLE) FROM enriched GROUP BY country ORDER BY sum(profit) DESC NULLS LAST, country ASC NULLS LAST LIMIT 1)"
)
TABLE_PREVIEW_SQL = (
    f"WITH {TYPED_ORDER_LINES_CTE}\n"
    + "SELECT * FROM typed_lines ORDER BY order_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, received_at ASC NULLS FIRST, order_date ASC NULLS FIRST, quantity ASC NULLS FIRST, sales ASC NULLS FIRST, profit ASC NULLS FIRST, source_file ASC NULLS FIRST LIMIT 20"
)
