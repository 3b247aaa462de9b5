"""Declared schemas of the raw inputs and of the typed tables.

Column names are normalised to ``snake_case`` on load (``Sub-Category`` becomes
``sub_category``, ``Order ID`` becomes ``order_id``) so that DataFrame code and
SQL use one spelling.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.functions.measures import LINE_PROFIT, MONEY

# Raw inputs, as they land.
CUSTOMER_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]
)

ORDER_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Typed order lines, the input of enrichment.
ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sales", MONEY),
        T.StructField("profit", MONEY),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sales", MONEY),
        T.StructField("profit", LINE_PROFIT),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CUSTOMER_COLUMNS = tuple(CUSTOMER_SHEET_SCHEMA.fieldNames())
PRODUCT_COLUMNS = tuple(PRODUCT_CATALOG_SCHEMA.fieldNames())
ORDER_LINE_COLUMNS = tuple(ORDER_LINES_SCHEMA.fieldNames())
ENRICHED_COLUMNS = tuple(ENRICHED_SCHEMA.fieldNames())

# Columns an order source must carry; ``price`` may arrive as ``sales``.
REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "profit")


def snake_case(name: str) -> str:
    """``Sub-Category`` -> ``sub_category``; ``Order ID`` -> ``order_id``."""
    name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    name = re.sub(r"[^0-9A-Za-z]+", "_", name).strip("_")
    return name.lower()


def normalise_names(df: DataFrame) -> DataFrame:
    """Rename every column to ``snake_case``; fail if two names collide."""
    mapping = {c: snake_case(c) for c in df.columns}
    seen: dict[str, str] = {}
    for original, new in mapping.items():
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    if all(k == v for k, v in mapping.items()):
        return df
    return df.withColumnsRenamed(mapping)


def require_columns(df: DataFrame, required, what: str) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
