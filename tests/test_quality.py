"""Data-quality checks pass on clean input and fail on deliberately damaged input."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import enrich, profit, quality
from orderlens.plans import jobs
from orderlens.sources.raw import parse_iso_date, type_order_lines

TS = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def clean(spark):
    # made-up customers, products and order rows for the test
    customers = spark.createDataFrame(
        [("c1", "Ann", "US"), ("c2", "Bo", "CA")], "customer_id string, customer_name string, country string"
    )
    products = spark.createDataFrame(
        [("p1", "Pen", "Office", "Pens"), ("p2", "Ink", "Office", "Ink")],
        "product_id string, product_name string, category string, sub_category string",
    )
    raw = spark.createDataFrame(
        [
            (1, "c1", "p1", "2022-03-14", 2, 10.5, 2.125, "f1", TS),
            (2, "c2", "p2", "2023-01-01", 1, 4.0, 1.0, "f1", TS),
            (3, "c1", "p2", "2024-12-31", 3, 9.0, -1.5, "f2", TS),
        ],
        "order_id bigint, customer_id string, product_id string, order_date string, quantity int, price double, profit double, source_file string, received_at timestamp_ntz",
    )
    return raw, type_order_lines(raw), customers, products


def _measured(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k).isNull() if v is None else (F.col(k) == v))
    rows = df.where(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_referential_integrity(spark, clean):
    raw, orders, customers, products = clean
    assert quality.dq_referential_integrity(orders, customers, "customer_id", "customer").count() == 0
    damaged = orders.unionByName(orders.limit(1).withColumn("customer_id", F.lit("ghost"))).unionByName(
        orders.limit(1).withColumn("customer_id", F.lit(None).cast("string"))
    )
    got = {r.missing_id: r.line_count for r in quality.dq_referential_integrity(damaged, customers, "customer_id", "customer").collect()}
    assert got == {"ghost": 1, None: 1}


def test_key_uniqueness(clean):
    _, orders, customers, _ = clean
    assert quality.dq_key_uniqueness(customers, "customer_sheet", "customer_id").collect()[0].passed
    dup = quality.dq_key_uniqueness(customers.unionByName(customers.limit(1)), "customer_sheet", "customer_id").collect()[0]
    assert (dup.row_count, dup.distinct_keys, dup.duplicate_rows, dup.passed) == (3, 2, 1, False)


def test_date_validity(spark, clean):
    raw, orders, customers, products = clean
    enriched = enrich.enriched_orders(orders, customers, products)
    report = quality.dq_date_validity(enriched, raw, (2020, 2025))
    assert report.where(~F.col("passed")).count() == 0
    # made-up damaged date texts
    bad_raw = raw.unionByName(raw.limit(1).withColumn("order_date", F.lit("2022-02-30"))).unionByName(
        raw.limit(1).withColumn("order_date", F.lit(" 2022-03-14"))
    )
    bad = quality.dq_date_validity(enrich.enriched_orders(type_order_lines(bad_raw), customers, products), bad_raw, (2023, 2025))
    got = {r.check_name: r.violations for r in bad.collect()}
    assert got["unparsed_date"] == 2 and got["year_missing"] == 2 and got["year_out_of_range"] == 1


def test_date_parsing_is_strict(spark):
    texts = ["2022-03-14", "2022-02-30", " 2022-03-14", "20220314", "14/03/2022", "2022-03-14 10:00", "1900-01-01", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("t"))).collect()]
    assert got == [dt.date(2022, 3, 14), None, None, None, None, None, dt.date(1900, 1, 1), None, None]


def test_validate_enriched_orders_flags_mismatches(clean):
    _, orders, customers, products = clean
    enriched = enrich.enriched_orders(orders, customers, products)
    ok = quality.validate_enriched_orders(orders, enriched, customers, products)
    assert ok.where(~F.col("passed")).count() == 0
    # a copied attribute that no dimension row carries
    tampered = enriched.withColumn("country", F.when(F.col("order_id") == 1, F.lit("XX")).otherwise(F.col("country")))
    bad = quality.validate_enriched_orders(orders, tampered, customers, products)
    assert _measured(bad, check_name="attribute_mismatch", column_name="country").measured == 1


def test_validate_profit_mart_detects_missing_group(clean):
    _, orders, customers, products = clean
    enriched = enrich.enriched_orders(orders, customers, products)
    mart = profit.profit_aggregations(enriched)
    assert quality.validate_profit_mart(enriched, mart).where(~F.col("passed")).count() == 0
    broken = quality.validate_profit_mart(enriched, mart.where(F.col("order_year") != 2022))
    assert _measured(broken, check_name="missing_combination").measured == 1
    assert _measured(broken, check_name="coverage_gap", column_name="order_year").measured == 1
    assert _measured(broken, check_name="total_mismatch", column_name="total_profit").measured == 1


def test_reconcile_totals(clean):
    _, orders, customers, products = clean
    enriched = enrich.enriched_orders(orders, customers, products)
    good = quality.dq_reconcile_report_totals(enriched, {"yearly_profit": profit.yearly_profit(enriched)})
    assert good.collect()[0].passed
    shifted = profit.yearly_profit(enriched).withColumn("total_profit", F.col("total_profit") + 5)
    assert not quality.dq_reconcile_report_totals(enriched, {"yearly_profit": shifted}).collect()[0].passed


def test_metric_bounds(spark):
    cust = spark.createDataFrame(
        [(1, 10.0, 5.0), (0, 10.0, None)], "total_orders bigint, total_sales double, average_order_value double"
    )
    prod = spark.createDataFrame(
        [(1, 1, 1.0, 20.0), (1, 1, 1.0, None), (1, 1, 1.0, 2000.0)],
        "total_orders bigint, units_sold bigint, total_sales double, profit_margin double",
    )
    got = {(r.table_name, r.column_name): r.violations for r in quality.dq_metric_bounds(cust, prod).collect()}
    assert got[("customers", "total_orders")] == 1 and got[("customers", "average_order_value")] == 1
    assert got[("products", "profit_margin")] == 2


def test_money_is_exact_decimal(clean):
    _, orders, _, _ = clean
    assert [r.profit for r in orders.orderBy("order_id").collect()] == [Decimal("2.1250"), Decimal("1.0000"), Decimal("-1.5000")]


def test_reconcile_totals_by_group(spark):
    lines = spark.createDataFrame([("a", 1.005), ("a", 2.0), (None, 5.0), ("b", 1.0)], "k string, v double")
    summary = spark.createDataFrame([("a", 3.01), (None, 5.0), ("c", 0.5)], "k string, total double")
    got = {r.k: r for r in quality.dq_reconcile_totals(lines, summary, "v", ["k"], 0.01, summary_measure="total").collect()}
    assert got["a"].passed and got[None].passed
    assert not got["b"].passed and not got["c"].passed
    overall = quality.dq_reconcile_totals(lines, summary, "v", (), 1.0, summary_measure="total").collect()[0]
    assert overall.difference == 0.495 and overall.passed


def test_table_profile_and_schema_contract(spark, clean):
    _, orders, customers, _ = clean
    profile = {r.table_name: r for r in quality.dq_table_profile({"orders": orders, "empty": customers.limit(0)}).collect()}
    assert (profile["orders"].row_count, profile["orders"].column_count, profile["orders"].passed) == (3, 9, True)
    assert not profile["empty"].passed
    contract = {r.column_name: r.measured for r in quality.dq_schema_contract(
        spark, orders, "orders", {"order_id": "integer", "order_date": "date", "sales": "numeric", "missing": "string", "customer_id": "date"}
    ).collect()}
    assert contract == {"order_id": 1, "order_date": 1, "sales": 1, "missing": 0, "customer_id": 0}


def test_combinations_and_coverage_match_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "y"), (3, "z")], "k int, v string")
    got = {r.check_name: r.measured for r in quality.dq_combination_completeness(a, b, ["k", "v"]).collect()}
    assert got == {"missing_combination": 1, "extra_combination": 1}
    gaps = {r.column_name: r.measured for r in quality.dq_dimension_coverage(a, b, ["k", "v"]).collect()}
    assert gaps == {"k": -1, "v": 0}


def test_rank_order(spark):
    ok = spark.createDataFrame([(1, 9.0), (2, 5.0), (2, 5.0), (4, 1.0)], "customer_rank int, customer_profit double")
    bad = spark.createDataFrame([(1, 9.0), (2, 10.0)], "customer_rank int, customer_profit double")
    assert quality.dq_rank_order(ok, "customer_rank", "customer_profit").first().measured == 0
    assert quality.dq_rank_order(bad, "customer_rank", "customer_profit").first().measured == 1


def _failed(report):
    return {(r.check_name, r.asDict().get("column_name")) for r in report.where(~F.col("passed")).collect()}


def test_validate_raw_tables(spark, clean):
    _, orders, customers, products = clean
    assert not _failed(quality.validate_raw_tables(spark, {"customers": customers, "products": products, "orders": orders}))
    damaged = {"customers": customers.limit(0), "products": products.drop("category"), "orders": orders.withColumn("sales", F.lit("x"))}
    assert _failed(quality.validate_raw_tables(spark, damaged)) == {
        ("row_count", None), ("required_column", "category"), ("required_column", "sales")
    }


def test_validate_customer_product_metrics(clean):
    _, orders, customers, products = clean
    cust = enrich.customer_metrics(orders, customers, jobs.JOB_RULES)
    prod = enrich.product_performance(orders, products, jobs.JOB_RULES)
    assert not _failed(quality.validate_customer_product_metrics(cust, prod, jobs.JOB_RULES))
    bad_cust = cust.withColumns({"customer_segment": F.lit("High Value"), "average_order_value": F.col("average_order_value") + 1})
    bad_prod = prod.withColumn("profit_margin", F.col("profit_margin") + 1)
    assert _failed(quality.validate_customer_product_metrics(bad_cust, bad_prod, jobs.JOB_RULES)) == {
        ("aov_mismatch", "average_order_value"), ("segment_mismatch", "customer_segment"), ("margin_mismatch", "profit_margin")
    }


def test_derived_metric_counts_missing_values(spark):
    df = spark.createDataFrame([(10.0, 2, 5.0), (10.0, 2, 5.5), (10.0, 2, None), (10.0, 0, 1.0)], "total double, n int, mean double")
    got = quality.dq_derived_metric(df, "t", "mean_mismatch", "mean", F.col("total") / F.col("n"), 0.01, where=F.col("n") > 0)
    assert (got.first().measured, got.first().passed) == (2, False)


def test_views_count_their_rows(spark, clean, tmp_path):
    raw, _, customers, products = clean

    def counts(folder, listed):
        for name, df in (("order_records", raw), ("customer_sheet", customers), ("product_catalog", listed)):
            df.write.parquet(f"{folder}/{name}.parquet")
        return {r.view_name: r.row_count for r in jobs.sql_over_views(spark, str(folder)).collect()}

    whole = counts(tmp_path / "whole", products)
    assert (whole["orders"], whole["enriched_orders"], whole["enriched_products"], whole["customers_raw"]) == (3, 3, 2, 2)
    # lines of an unlisted product are not enriched
    assert counts(tmp_path / "short", products.where("product_id = 'p1'"))["enriched_orders"] == 1
