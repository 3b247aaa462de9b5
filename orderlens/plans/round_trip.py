"""Write the raw tables in their landing formats, read them back and compare.

Customers go out as spreadsheet workbooks, order records as JSON arrays (with
the price field spelled ``Price``, as the order files carry it) and products as
CSV, several files each.  Reading back uses the declared schemas, and every
table must come back as exactly the same multiset of rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.lineage import checkpoint_dir
from orderlens.sources.files import source_csv, source_excel, source_json, write_csv, write_json_arrays, write_workbooks
from orderlens.sources.schemas import CUSTOMER_SHEET_SCHEMA, ORDER_RECORDS_SCHEMA, PRODUCT_CATALOG_SCHEMA

# Order files name the sales amount "Price".
ORDER_FILE_SCHEMA = T.StructType(
    [T.StructField("Price" if f.name == "price" else f.name, f.dataType) for f in ORDER_RECORDS_SCHEMA.fields]
)


def multiset_difference(source: DataFrame, read: DataFrame, table: str) -> DataFrame:
    """Rows of either side without an equal row on the other, counting repeats.

    Both sides are grouped together, so each row is shuffled once.
    """
    cols = source.columns
    both = source.withColumn("_read", F.lit(False)).unionByName(read.select(*cols, F.lit(True).alias("_read")))
    rows = both.groupBy(*cols).agg(F.count_if(~F.col("_read")).alias("_a"), F.count_if("_read").alias("_b"))
    stats = rows.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("read_rows"),
        F.coalesce(F.sum(F.abs(F.col("_a") - F.col("_b"))), F.lit(0)).alias("mismatched_rows"),
    )
    return stats.select(
        F.lit(table).alias("table_name"),
        F.col("source_rows").cast("bigint"),
        F.col("read_rows").cast("bigint"),
        F.col("mismatched_rows").cast("bigint"),
        ((F.col("mismatched_rows") == 0) & (F.col("source_rows") == F.col("read_rows"))).alias("passed"),
    )


def file_format_round_trip(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    folder: str,
    rows_per_file: int = 50_000,
) -> DataFrame:
    """Write stand-in files under ``folder`` and report how each table reads back."""
    write_workbooks(customers, f"{folder}/customer_sheet", rows_per_file)
    write_json_arrays(orders.withColumnRenamed("price", "Price"), f"{folder}/order_records", rows_per_file)
    write_csv(products, f"{folder}/product_catalog", rows_per_file)
    customers_back = source_excel(spark, f"{folder}/customer_sheet", CUSTOMER_SHEET_SCHEMA)
    orders_back = source_json(spark, f"{folder}/order_records", ORDER_FILE_SCHEMA)
    products_back = source_csv(spark, f"{folder}/product_catalog", PRODUCT_CATALOG_SCHEMA)
    return (
        multiset_difference(customers, customers_back, "customer_sheet")
        .unionByName(multiset_difference(orders, orders_back, "order_records"))
        .unionByName(multiset_difference(products, products_back, "product_catalog"))
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: its type, filled values and distinct values among them; every value is looked at once."""
    names = [f"'{c}', cast(`{c}` as string)" for c in df.columns]
    values = df.selectExpr(f"stack({len(names)}, {', '.join(names)}) as (column_name, value)")
    distinct = values.groupBy("column_name", "value").agg(F.count("value").alias("filled"))
    types = F.create_map(*(F.lit(x) for f in df.schema.fields for x in (f.name, f.dataType.simpleString().removesuffix("_ntz"))))
    return distinct.groupBy("column_name").agg(F.sum("filled").alias("filled_cells"), F.count("value").alias("distinct_values")).select(
        F.lit(table).alias("table_name"), "column_name", types[F.col("column_name")].alias("inferred_type"), "filled_cells", "distinct_values"
    )


def workbook_type_inference(spark: SparkSession, tables: dict[str, DataFrame], folder: str, rows_per_file: int = 50_000) -> DataFrame:
    """Write each table as workbooks, load it with the types of its cells and profile its columns."""
    profiles = []
    for name, table in tables.items():
        write_workbooks(table, f"{folder}/{name}", rows_per_file)
        profiles.append(column_profile(source_excel(spark, f"{folder}/{name}"), name))
    return reduce(DataFrame.unionByName, profiles)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's checkpoint folder (shared storage on a cluster)."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
