"""Named views for ad hoc SQL over raw and derived tables.

Views are session-scoped temp views over lazy plans; registering one runs no
job.  Names are fixed so that saved SQL keeps working.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.raw import RawTables, read_table
from orderlens.sources.schemas import normalise_names

RAW_VIEW_NAMES = ("customers_raw", "products_raw", "orders_raw", "customers", "products", "orders")
DERIVED_VIEW_NAMES = ("enriched_customers", "enriched_products", "enriched_orders", "profit_aggregations")


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame under its name; returns the names in order."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def register_raw_views(spark: SparkSession, data_dir: str, raw: RawTables) -> list[str]:
    """``customers_raw``, ``products_raw``, ``orders_raw`` (as stored, snake_case names)
    and the typed ``customers``, ``products``, ``orders``."""
    return register_views(
        {
            "customers_raw": normalise_names(read_table(spark, data_dir, "customer_sheet")),
            "products_raw": normalise_names(read_table(spark, data_dir, "product_catalog")),
            "orders_raw": normalise_names(read_table(spark, data_dir, "order_records")),
            "customers": raw.customers,
            "products": raw.products,
            "orders": raw.orders,
        }
    )


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register ``tables`` by name, then run ``query`` against them."""
    register_views(tables)
    return spark.sql(query)
