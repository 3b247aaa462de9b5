"""Typed raw tables: customers, products and order lines.

``type_order_lines`` is the one place where order text becomes typed values:

* ``price`` becomes ``sales``; ``sales`` and ``profit`` become exact
  ``decimal(18,4)`` values (inputs carry at most three decimals);
* ``order_date`` becomes a date only when the text is exactly a valid
  ``yyyy-MM-dd`` date; anything else (empty, other formats, padded text,
  impossible dates) becomes NULL.  Sentinel dates such as 1900-01-01 parse.

Every input row is kept, repeated rows included.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlens.functions.measures import MONEY
from orderlens.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SHEET_SCHEMA,
    ORDER_LINE_COLUMNS,
    ORDER_RECORDS_SCHEMA,
    PRODUCT_CATALOG_SCHEMA,
    PRODUCT_COLUMNS,
    REQUIRED_ORDER_COLUMNS,
    normalise_names,
    require_columns,
    snake_case,
)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# File names of the three inputs inside a data folder.
TABLE_FILES = {
    "customer_sheet": "customer_sheet.parquet",
    "product_catalog": "product_catalog.parquet",
    "order_records": "order_records.parquet",
}


def parse_iso_date(text: Column) -> Column:
    """Date of an exact ``yyyy-MM-dd`` text, else NULL (never an error).

    The pattern admits only the exact shape; the cast then rejects impossible
    dates such as 2022-02-30.  A cast is a plain parser, much cheaper per row
    than a pattern-based ``to_date``.
    """
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def type_customers(raw: DataFrame) -> DataFrame:
    """Customer sheet rows with string IDs and text kept exactly as stored."""
    df = normalise_names(raw)
    require_columns(df, CUSTOMER_COLUMNS, "customer sheet")
    return df.select(*(F.col(c).cast("string").alias(c) for c in CUSTOMER_COLUMNS))


def type_products(raw: DataFrame) -> DataFrame:
    """Product catalog rows with string IDs and text kept exactly as stored."""
    df = normalise_names(raw)
    require_columns(df, PRODUCT_COLUMNS, "product catalog")
    return df.select(*(F.col(c).cast("string").alias(c) for c in PRODUCT_COLUMNS))


def type_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines from raw order records (one row per input row)."""
    df = normalise_names(raw)
    require_columns(df, REQUIRED_ORDER_COLUMNS, "order records")
    if "price" in df.columns:
        sales = F.col("price")
    elif "sales" in df.columns:
        sales = F.col("sales")
    else:
        raise ValueError("order records lacks required column(s): price")
    source_file = F.col("source_file") if "source_file" in df.columns else F.lit(None)
    received_at = F.col("received_at") if "received_at" in df.columns else F.lit(None)
    return df.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        parse_iso_date(F.col("order_date").cast("string")).alias("order_date"),
        F.col("quantity").cast("int").alias("quantity"),
        sales.cast(MONEY).alias("sales"),
        F.col("profit").cast(MONEY).alias("profit"),
        source_file.cast("string").alias("source_file"),
        received_at.cast("timestamp_ntz").alias("received_at"),
    )


@dataclass(frozen=True)
class RawTables:
    """The three typed inputs."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, TABLE_FILES[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input of a data folder as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


DECLARED = {
    "customer_sheet": (CUSTOMER_SHEET_SCHEMA, CUSTOMER_COLUMNS),
    "product_catalog": (PRODUCT_CATALOG_SCHEMA, PRODUCT_COLUMNS),
    "order_records": (ORDER_RECORDS_SCHEMA, REQUIRED_ORDER_COLUMNS),
}


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input with its declared column types; other columns are left out.

    The file's own schema only tells which columns it has and how it spells them.  A
    missing required column fails here, by name, as would a column stored as another type
    when it is read.
    """
    schema, required = DECLARED[name]
    found = read_table(spark, data_dir, name)
    require_columns(normalise_names(found), required, name.replace("_", " "))
    types = {f.name: f.dataType for f in schema} | {"sales": schema["price"].dataType if "price" in schema.names else None}
    declared = [StructField(c, types[snake_case(c)]) for c in found.columns if types.get(snake_case(c))]
    return spark.read.schema(StructType(declared)).parquet(table_path(data_dir, name))


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    fallbacks: dict[str, DataFrame] | None = None,
    allow_fallback: bool = False,
) -> RawTables:
    """Typed customers, products and order lines of one data folder.

    With ``allow_fallback``, a table that cannot be read is replaced by the
    caller's substitute in ``fallbacks`` (keyed by table name); otherwise the
    read error is raised.
    """
    from orderlens.sources.files import source_with_fallback

    def read(name: str) -> DataFrame:
        substitute = (fallbacks or {}).get(name)
        return source_with_fallback(lambda: read_declared(spark, data_dir, name), substitute, allow_fallback)

    return RawTables(
        customers=type_customers(read("customer_sheet")),
        products=type_products(read("product_catalog")),
        orders=type_order_lines(read("order_records")),
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_order_lines(read_table(spark, data_dir, "order_records"))


__all__ = [
    "ORDER_LINE_COLUMNS",
    "RawTables",
    "load_raw_tables",
    "order_lines",
    "parse_iso_date",
    "read_declared",
    "read_table",
    "table_path",
    "type_customers",
    "type_order_lines",
    "type_products",
]


# Reference query (DuckDB) for the typed order lines, over a view named order_records.
TYPED_ORDER_LINES_CTE = """typed_lines AS (
    SELECT CAST(order_id AS BIGINT) AS order_id,
           CAST(customer_id AS VARCHAR) AS customer_id,
           CAST(product_id AS VARCHAR) AS product_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
           CAST(quantity AS INTEGER) AS quantity,
           CAST(price AS DECIMAL(18,4)) AS sales,
           CAST(profit AS DECIMAL(18,4)) AS profit,
           source_file,
           CAST(received_at AS TIMESTAMP) AS received_at
    FROM order_records
)"""

TYPED_ORDER_LINES_SQL = f"WITH {TYPED_ORDER_LINES_CTE} SELECT * FROM typed_lines"
