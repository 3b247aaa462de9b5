"""Reports kept current while order files stream in.

Both jobs read order files with Structured Streaming (``availableNow`` by
default: process everything that has landed, in arrival order, then stop) and
keep their progress in a checkpoint folder, so a restarted job resumes where
it stopped.  No watermark is set: a line that arrives months after its order
date still updates its month.

Sinks use ``foreachBatch`` and overwrite the partition ``batch_id=N`` of their
output, so a micro-batch replayed after a failure rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.measures import LINE_PROFIT, r2
from orderlens.operators.reports import MONTHLY_TRENDS_SQL
from orderlens.sources.raw import TYPED_ORDER_LINES_CTE, type_order_lines
from orderlens.sources.schemas import CUSTOMER_COLUMNS, ORDER_RECORDS_SCHEMA, PRODUCT_COLUMNS

ORDER_FILES = "order_records*.parquet"


def order_stream(spark: SparkSession, source_dir: str, glob: str = ORDER_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order records as a stream of the landing files, or folders of files, that match ``glob`` in ``source_dir``.

    Raises an error if nothing matches.
    """
    path = f"{source_dir}/{glob}"
    # a stream would wait for files forever; a batch read of the same path fails
    spark.read.schema(ORDER_RECORDS_SCHEMA).parquet(path)
    reader = spark.readStream.schema(ORDER_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _run(stream_writer, state_dir: str, available_now: bool) -> None:
    writer = stream_writer.option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()


# --- last order per customer ---------------------------------------------------------------


def run_customer_recency(stream: DataFrame, state_dir: str, available_now: bool = True) -> None:
    """Keep the latest order date per customer ID; the running maximum lives in the stream's state."""
    typed = type_order_lines(stream)
    latest = typed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    path = f"{state_dir}/updates"
    writer = latest.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: _write_batch(df, path, batch_id))
    _run(writer, state_dir, available_now)


def customer_recency_table(spark: SparkSession, state_dir: str, as_of: dt.date) -> DataFrame:
    """Current last order date and days since it per customer ID."""
    updates = _read(spark, f"{state_dir}/updates", "customer_id string, last_order_date date, batch_id int")
    latest = updates.groupBy("customer_id").agg(F.max("last_order_date").alias("last_order_date"))
    return latest.withColumn("days_since_order", F.datediff(F.lit(as_of), F.col("last_order_date")))


# --- monthly trends ----------------------------------------------------------------------


def run_monthly_trends(
    stream: DataFrame, customers: DataFrame, products: DataFrame, state_dir: str, available_now: bool = True
) -> None:
    """Keep monthly totals and the distinct customers and products seen per month.

    Each micro-batch writes, under its ``batch_id``, the months it touched with
    their added lines, sales and profit, and the customer and product names
    newly seen in them; ``monthly_trends_table`` combines everything so far.
    """
    c = customers.select(*CUSTOMER_COLUMNS)
    p = products.select(*PRODUCT_COLUMNS)
    typed = type_order_lines(stream)
    enriched = typed.join(c, "customer_id").join(p, "product_id").select(
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        "sales",
        r2("profit").cast(LINE_PROFIT).alias("profit"),
        "customer_name",
        "product_name",
    )
    keys = ["order_year", "order_month"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        # the micro-batch feeds three outputs; keep it for the duration of this batch only
        batch = batch.persist()
        totals = batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales_sum"), F.sum("profit").alias("profit_sum")
        )
        _write_batch(totals, f"{state_dir}/totals", batch_id)
        _write_batch(batch.select(*keys, "customer_name").where(F.col("customer_name").isNotNull()).distinct(), f"{state_dir}/customers", batch_id)
        _write_batch(batch.select(*keys, "product_name").where(F.col("product_name").isNotNull()).distinct(), f"{state_dir}/products", batch_id)
        batch.unpersist()

    _run(enriched.writeStream.foreachBatch(sink), state_dir, available_now)


def monthly_trends_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Monthly trends over every line processed so far."""
    keys = ["order_year", "order_month"]
    totals = _read(
        spark,
        f"{state_dir}/totals",
        "order_year int, order_month int, orders bigint, sales_sum decimal(28,4), profit_sum decimal(28,2), batch_id int",
    ).groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        F.round(F.sum("sales_sum"), 2).cast("double").alias("total_sales"),
        F.round(F.sum("profit_sum"), 2).cast("double").alias("total_profit"),
    )
    customers = _read(spark, f"{state_dir}/customers", "order_year int, order_month int, customer_name string, batch_id int")
    products = _read(spark, f"{state_dir}/products", "order_year int, order_month int, product_name string, batch_id int")
    active = customers.groupBy(*keys).agg(F.countDistinct("customer_name").alias("active_customers"))
    sold = products.groupBy(*keys).agg(F.countDistinct("product_name").alias("products_sold"))

    def same_month(a: DataFrame, b: DataFrame):
        return a["order_year"].eqNullSafe(b["order_year"]) & a["order_month"].eqNullSafe(b["order_month"])

    with_active = totals.join(active, same_month(totals, active), "left").select(totals["*"], "active_customers")
    full = with_active.join(sold, same_month(with_active, sold), "left").select(with_active["*"], "products_sold")
    return full.select(
        "order_year",
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        "total_sales",
        "total_profit",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("products_sold", F.lit(0)).cast("bigint").alias("products_sold"),
    )


# Reference queries (DuckDB): once the stream has caught up, the results equal the batch reports.
STREAM_MONTHLY_TRENDS_SQL = MONTHLY_TRENDS_SQL
STREAM_CUSTOMER_RECENCY_SQL = f"""WITH {TYPED_ORDER_LINES_CTE}
SELECT customer_id, max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INTEGER) AS days_since_order
FROM typed_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""
