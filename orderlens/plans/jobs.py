"""Batch jobs: each reads a data folder and returns one report as a DataFrame.

A data folder holds the three raw inputs (``customer_sheet``,
``product_catalog`` and ``order_records``, one Parquet dataset each).  Every
job takes ``(spark, data_dir)``, plans its report over the whole input and
returns it lazily; the caller decides how to write or collect it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.functions.rules import Rules
from orderlens.operators import (
    affinity,
    approx,
    cleaning,
    clusters,
    customer_scores,
    enrich,
    forecast,
    mart,
    metrics_reports,
    profit,
    quality,
    recommend,
    reports,
    tracing,
    trends,
)
from orderlens.plans.round_trip import scratch_folder
from orderlens.sources.raw import RawTables, load_raw_tables, read_table

# Parameters the jobs run with: recency is measured from a fixed date so that
# reruns give the same tables.
JOB_RULES = Rules(as_of=dt.date(2025, 1, 1))


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return load_raw_tables(spark, data_dir)


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return enrich.enriched_orders(raw.orders, raw.customers, raw.products)


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return enrich.customer_metrics(raw.orders, raw.customers, JOB_RULES)


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return enrich.product_performance(raw.orders, raw.products, JOB_RULES)


def mart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.profit_aggregations(enriched_lines(spark, data_dir))


# --- typed tables and builds -------------------------------------------------


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table under ``folder`` and return what was written."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def raw_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed customers, products and order lines, register them as views and return the lines."""
    from orderlens.sources.views import register_raw_views

    raw = raw_tables(spark, data_dir)
    folder = scratch_folder(spark, "typed")
    written = RawTables(
        customers=_written(raw.customers, folder, "customers"),
        products=_written(raw.products, folder, "products"),
        orders=_written(raw.orders, folder, "order_lines"),
    )
    register_raw_views(spark, data_dir, written)
    return written.orders


def enriched_orders_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(enriched_lines(spark, data_dir), scratch_folder(spark, "build"), "enriched_orders")


def customer_metrics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(customer_table(spark, data_dir), scratch_folder(spark, "build"), "customer_metrics")


def product_performance_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(product_table(spark, data_dir), scratch_folder(spark, "build"), "product_performance")


def profit_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(mart_table(spark, data_dir), scratch_folder(spark, "build"), "profit_mart")


def order_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable order lines as one table and the others, with their reasons, as another; return both."""
    sheets = (read_table(spark, data_dir, name) for name in ("customer_sheet", "product_catalog"))
    checked = materialize(cleaning.order_lines_clean(read_table(spark, data_dir, "order_records"), *sheets))
    folder, rejected = scratch_folder(spark, "clean"), F.col("reject_reason").isNotNull()
    return _written(checked.where(~rejected), folder, "order_lines").unionByName(
        _written(checked.where(rejected), folder, "order_lines_quarantine")
    )


def landing_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return tracing.landing_file_lineage(raw.orders, raw.customers, raw.products, enriched_orders_build(spark, data_dir))


def dq_reconcile_mart_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, then compare it as stored with the enriched lines, group by group."""
    enriched = enriched_orders_build(spark, data_dir)
    stored = _written(profit.profit_aggregations(enriched), scratch_folder(spark, "build"), "profit_mart")
    return tracing.dq_reconcile_mart_groups(enriched, stored)


# --- profit reports ----------------------------------------------------------


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.monthly_category_sales(enriched_lines(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.customer_spend(enriched_lines(spark, data_dir))


def yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.yearly_profit(enriched_lines(spark, data_dir))


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.category_profit(enriched_lines(spark, data_dir))


def customer_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.customer_profit(enriched_lines(spark, data_dir))


def customer_yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.customer_yearly_profit(enriched_lines(spark, data_dir))


# --- filters over the metric tables ------------------------------------------


def customers_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.customers_in_segment(customer_table(spark, data_dir), "High Value")


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.high_value_customers(customer_table(spark, data_dir), "total_sales", 1500)


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.best_sellers(product_table(spark, data_dir), "total_sales", 5000)


# --- reports over the profit mart --------------------------------------------


def mart_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_by_year(mart_table(spark, data_dir))


def mart_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_by_category(mart_table(spark, data_dir))


def mart_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_by_subcategory(mart_table(spark, data_dir))


def mart_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_by_customer(mart_table(spark, data_dir))


def mart_by_customer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_by_customer_year(mart_table(spark, data_dir))


def mart_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_by_year_category(mart_table(spark, data_dir))


def mart_by_customer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_by_customer_category(mart_table(spark, data_dir))


def mart_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_yearly_summary(mart_table(spark, data_dir))


def mart_category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_category_comparison(mart_table(spark, data_dir))


def mart_category_year_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_category_year_reach(mart_table(spark, data_dir))


def mart_subcategory_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_subcategory_reach(mart_table(spark, data_dir))


def top_profit_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.top_profit_combinations(mart_table(spark, data_dir))


def mart_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_top_customers(mart_table(spark, data_dir))


# --- reports over the customer and product metric tables ---------------------


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.segment_distribution(customer_table(spark, data_dir))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.activity_distribution(customer_table(spark, data_dir))


def segment_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.segment_activity_matrix(customer_table(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.segment_summary(customer_table(spark, data_dir))


def category_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.category_product_summary(product_table(spark, data_dir))


def margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.margin_distribution(product_table(spark, data_dir))


def subcategory_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.subcategory_profitability(product_table(spark, data_dir))


def performance_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.performance_flag_summary(product_table(spark, data_dir))


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_reports.top_products_by_sales(product_table(spark, data_dir))


# --- reports over enriched lines --------------------------------------------


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_summary(enriched_lines(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_order_summary(enriched_lines(spark, data_dir))


def subcategory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subcategory_summary(enriched_lines(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_summary(enriched_lines(spark, data_dir))


def yearly_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_customer_activity(enriched_lines(spark, data_dir))


def customer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_loyalty(enriched_lines(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(enriched_lines(spark, data_dir))


def subcategory_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subcategory_performance(enriched_lines(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trends(enriched_lines(spark, data_dir))


def seasonal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonal_performance(enriched_lines(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_performance(enriched_lines(spark, data_dir))


def market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_penetration(enriched_lines(spark, data_dir))


def margin_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.margin_analysis(enriched_lines(spark, data_dir))


def cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_sell(enriched_lines(spark, data_dir))


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_summary(enriched_lines(spark, data_dir))


def profitability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profitability_counts(enriched_lines(spark, data_dir))


def yearly_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_date_range(enriched_lines(spark, data_dir))


def order_profit_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_profit_listing(enriched_lines(spark, data_dir))


def top_orders_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_orders_by_sales(enriched_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(enriched_lines(spark, data_dir))


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_profit(enriched_lines(spark, data_dir))


def distinct_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_order_customers(enriched_lines(spark, data_dir))


def distinct_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_order_products(enriched_lines(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_performers(enriched_lines(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(enriched_lines(spark, data_dir), JOB_RULES)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_summary(enriched_lines(spark, data_dir), year=2023)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_preview(raw_tables(spark, data_dir).orders, n=20)


# --- growth, ranking and cohort reports -------------------------------------


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yoy_growth(enriched_lines(spark, data_dir))


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_ranking(enriched_lines(spark, data_dir))


def product_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.product_moving_average(enriched_lines(spark, data_dir))


def top_ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_ranked_customers(enriched_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_retention(enriched_lines(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_concentration(enriched_lines(spark, data_dir))


# --- approximate reports ----------------------------------------------------------


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(enriched_lines(spark, data_dir))


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_country_reach(enriched_lines(spark, data_dir))


def approx_customer_profit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customer_profit_quartiles(enriched_lines(spark, data_dir))


# --- data-quality checks and validation suites ---------------------------------------
# Suites that look at a table several times write it first and check what was written.

DATE_YEARS = (2020, 2025)


def _profit_reports(enriched: DataFrame) -> dict[str, DataFrame]:
    return {
        "yearly_profit": profit.yearly_profit(enriched),
        "category_profit": profit.category_profit(enriched),
        "customer_profit": profit.customer_profit(enriched),
        "customer_yearly_profit": profit.customer_yearly_profit(enriched),
        "profit_mart_build": profit.profit_aggregations(enriched),
    }


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return quality.dq_referential_integrity(raw.orders, raw.customers, "customer_id", "customer").unionByName(
        quality.dq_referential_integrity(raw.orders, raw.products, "product_id", "product")
    )


def dq_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return (
        quality.dq_key_uniqueness(raw.customers, "customer_sheet", "customer_id")
        .unionByName(quality.dq_key_uniqueness(raw.products, "product_catalog", "product_id"))
        .unionByName(quality.dq_key_uniqueness(raw.orders, "order_records", "order_id"))
    )


def dq_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_metric_bounds(customer_table(spark, data_dir), product_table(spark, data_dir))


def dq_date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_date_validity(
        enriched_lines(spark, data_dir), read_table(spark, data_dir, "order_records"), DATE_YEARS
    )


def dq_reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_orders_build(spark, data_dir)
    return quality.dq_reconcile_report_totals(enriched, _profit_reports(enriched))


def dq_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each landing table, as received."""
    return quality.dq_repeated_rows({name: read_table(spark, data_dir, name) for name in ("customer_sheet", "product_catalog", "order_records")})


def dq_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, how many lines arrived more than 30 days after the order date."""
    return quality.dq_late_arrivals(raw_tables(spark, data_dir).orders, late_days=30)


def dq_sheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product IDs listed more than once, and whether the listings differ."""
    raw = raw_tables(spark, data_dir)
    return quality.dq_sheet_conflicts(raw.customers, raw.products)


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return quality.validate_raw_tables(
        spark, {"customers": raw.customers, "products": raw.products, "orders": raw.orders}
    )


def validate_customer_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_customer_product_metrics(
        customer_metrics_build(spark, data_dir), product_performance_build(spark, data_dir), JOB_RULES
    )


def validate_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return quality.validate_enriched_orders(raw.orders, enriched_orders_build(spark, data_dir), raw.customers, raw.products)


def validate_profit_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_orders_build(spark, data_dir)
    mart_rows = _written(profit.profit_aggregations(enriched), scratch_folder(spark, "build"), "profit_mart")
    return quality.validate_profit_mart(enriched, mart_rows)


def validate_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_orders_build(spark, data_dir)
    return quality.validate_sql_reports(
        enriched,
        read_table(spark, data_dir, "order_records"),
        _profit_reports(enriched),
        reports.customer_summary(enriched),
        trends.top_ranked_customers(enriched),
        reports.yearly_date_range(enriched),
        DATE_YEARS,
    )


# --- catalog, scores and affinity ----------------------------------------------------


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw and derived tables under fixed names; report each view's row count through SQL."""
    from orderlens.sources.views import DERIVED_VIEW_NAMES, RAW_VIEW_NAMES, register_raw_views, register_views

    raw = raw_tables(spark, data_dir)
    register_raw_views(spark, data_dir, raw)
    enriched = enrich.enriched_orders(raw.orders, raw.customers, raw.products)
    register_views(
        {
            "enriched_customers": enrich.customer_metrics(raw.orders, raw.customers, JOB_RULES),
            "enriched_products": enrich.product_performance(raw.orders, raw.products, JOB_RULES),
            "enriched_orders": enriched,
            "profit_aggregations": profit.profit_aggregations(enriched),
        }
    )
    query = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in RAW_VIEW_NAMES + DERIVED_VIEW_NAMES
    )
    return spark.sql(query)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return customer_scores.rfm_scores(raw.orders, raw.customers, JOB_RULES)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return affinity.product_affinity(raw.orders, raw.products)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.category_affinity(enriched_lines(spark, data_dir))


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four groups of customers who buy alike."""
    return clusters.customer_behaviour_clusters(raw_tables(spark, data_dir).orders, JOB_RULES.as_of)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer that it hasn't bought yet."""
    raw = raw_tables(spark, data_dir)
    return recommend.product_recommendations(raw.orders, raw.products)


# --- forecasts --------------------------------------------------------------------------

FORECAST_FROM = dt.date(2024, 10, 1)


def repeat_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to order in the quarter from October 2024, by a model that is trained and saved."""
    return forecast.repeat_purchase_forecast(raw_tables(spark, data_dir).orders, FORECAST_FROM, scratch_folder(spark, "purchase-model"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's expected units in the quarter from October 2024."""
    return forecast.product_demand_forecast(raw_tables(spark, data_dir).orders, FORECAST_FROM, scratch_folder(spark, "demand-model"))


# --- file formats -----------------------------------------------------------------------


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.product_pair_affinity(read_table(spark, data_dir, "order_records"))


def file_format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables as workbooks, JSON arrays and CSV files, read them back and compare."""
    from orderlens.plans.round_trip import file_format_round_trip as round_trip
    from orderlens.sources.schemas import CUSTOMER_SHEET_SCHEMA, ORDER_RECORDS_SCHEMA, PRODUCT_CATALOG_SCHEMA

    def as_declared(name, schema):
        df = read_table(spark, data_dir, name)
        return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))

    return round_trip(
        spark,
        as_declared("customer_sheet", CUSTOMER_SHEET_SCHEMA),
        as_declared("product_catalog", PRODUCT_CATALOG_SCHEMA),
        as_declared("order_records", ORDER_RECORDS_SCHEMA),
        scratch_folder(spark, "file-round-trip"),
    )


def workbook_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three inputs as workbooks and report the column types found when loading them."""
    from orderlens.plans.round_trip import workbook_type_inference as infer
    from orderlens.sources.raw import TABLE_FILES

    return infer(spark, {name: read_table(spark, data_dir, name) for name in TABLE_FILES}, scratch_folder(spark, "workbooks"))


# --- incremental and streaming ----------------------------------------------------------

INGEST_FILES_PER_RUN = 10_000


def order_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the landing files in arrival order, a bounded number per run, until none is pending."""
    from orderlens.plans.incremental import OrderIngest

    ingest = OrderIngest(spark, scratch_folder(spark, "order-ingest"))
    ingest.run(read_table(spark, data_dir, "order_records"), INGEST_FILES_PER_RUN)
    return ingest.table()


def stream_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files of a folder and report each customer's last order date."""
    from orderlens.streaming.trends import customer_recency_table, order_stream, run_customer_recency

    state = scratch_folder(spark, "stream-customer-recency")
    run_customer_recency(order_stream(spark, data_dir), state)
    return customer_recency_table(spark, state, JOB_RULES.as_of)


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files of a folder, enrich them and keep monthly trends."""
    from orderlens.streaming.trends import monthly_trends_table, order_stream, run_monthly_trends

    raw = raw_tables(spark, data_dir)
    state = scratch_folder(spark, "stream-monthly-trends")
    run_monthly_trends(order_stream(spark, data_dir), raw.customers, raw.products, state)
    return monthly_trends_table(spark, state)


# --- full rebuild ----------------------------------------------------------------------


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table and report into a new run folder and publish it."""
    from orderlens.plans.refresh import nightly_refresh as rebuild

    return rebuild(spark, data_dir, scratch_folder(spark, "warehouse"), JOB_RULES)
