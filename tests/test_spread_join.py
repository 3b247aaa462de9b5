"""Order lines of a very frequent ID are joined in many tasks, with the rows of a plain join."""

import pytest
from pyspark.sql import functions as F

from orderlens.functions.spread_join import spread_join
from orderlens.operators.enrich import enriched_orders


@pytest.fixture
def shuffled_joins(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_of_one_customer_are_enriched_in_many_tasks(spark, shuffled_joins):
    orders = spark.range(4000).select(
        F.col("id").alias("order_id"), F.lit("c1").alias("customer_id"), F.lit("p1").alias("product_id"),
        F.lit("2024-01-01").cast("date").alias("order_date"), F.lit(1).alias("quantity"),
        F.lit(2).cast("decimal(18,4)").alias("sales"), F.lit(1).cast("decimal(18,4)").alias("profit"),
        F.lit("f").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    customers = spark.createDataFrame([("c1", "Ann", "NL"), ("c1", "Anna", "NL")], "customer_id string, customer_name string, country string")
    products = spark.createDataFrame([("p1", "Pen", "Office", "Pens")], "product_id string, product_name string, category string, sub_category string")
    rows = enriched_orders(orders, customers, products).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 8000
    assert max(r["count"] for r in rows) < 4000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_has_the_rows_of_a_plain_join(spark, how):
    lines = spark.createDataFrame([(n, k) for n in range(60) for k in ("a", "b", "c", None)], "order_id long, k string")
    lines = lines.unionByName(lines.where("order_id < 5"))
    sheet = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("d", 4), (None, 5)], "k string, v int")
    for frequent in ([], ["a"], ["a", "b", "c"]):
        found = spread_join(lines, sheet, "k", frequent, how).select("order_id", "k", "v")
        plain = lines.join(sheet, "k", how).select("order_id", "k", "v")
        assert found.count() == plain.count()
        assert found.exceptAll(plain).count() == 0
