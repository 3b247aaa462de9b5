"""Nightly full rebuild: every table and report written under a new run folder.

The core tables (typed lines, enriched lines, customer and product metrics,
profit mart) are written first; every report is then computed from the
written core tables, so the joins run once per rebuild rather than once per
report.  Validation suites are written as tables too, with their failing
checks collected in ``validation_failures``.  The run is published by
replacing the ``CURRENT`` pointer file (written to a temporary name and
renamed), so readers switch from the previous complete run to the new
complete run at once.  Rerunning on the same inputs writes the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from orderlens.sources import small_files
from orderlens.sources.raw import RawTables, load_raw_tables, read_table


@dataclass(frozen=True)
class Core:
    raw: RawTables
    raw_orders: DataFrame
    enriched: DataFrame
    customers: DataFrame
    products: DataFrame
    mart: DataFrame


def _profit_reports(c: Core) -> dict[str, DataFrame]:
    return {
        "yearly_profit": profit.yearly_profit(c.enriched),
        "category_profit": profit.category_profit(c.enriched),
        "customer_profit": profit.customer_profit(c.enriched),
        "customer_yearly_profit": profit.customer_yearly_profit(c.enriched),
        "profit_mart_build": c.mart,
    }


def report_builders(rules: Rules, year: int = 2023, years: tuple[int, int] = (2020, 2025)) -> dict[str, Callable[[Core], DataFrame]]:
    """Every report of the rebuild, by table name, as a function of the core tables."""

    def e(f):
        return lambda c: f(c.enriched)

    def m(f):
        return lambda c: f(c.mart)

    def cu(f):
        return lambda c: f(c.customers)

    def pr(f):
        return lambda c: f(c.products)

    builders: dict[str, Callable[[Core], DataFrame]] = {
        "monthly_category_sales": e(profit.monthly_category_sales),
        "customer_spend": e(profit.customer_spend),
        "yearly_profit": e(profit.yearly_profit),
        "category_profit": e(profit.category_profit),
        "customer_profit": e(profit.customer_profit),
        "customer_yearly_profit": e(profit.customer_yearly_profit),
        "customers_in_segment": cu(enrich.customers_in_segment),
        "high_value_customers": cu(enrich.high_value_customers),
        "best_sellers": pr(enrich.best_sellers),
        "segment_distribution": cu(metrics_reports.segment_distribution),
        "activity_distribution": cu(metrics_reports.activity_distribution),
        "segment_activity_matrix": cu(metrics_reports.segment_activity_matrix),
        "segment_summary": cu(metrics_reports.segment_summary),
        "category_product_summary": pr(metrics_reports.category_product_summary),
        "margin_distribution": pr(metrics_reports.margin_distribution),
        "subcategory_profitability": pr(metrics_reports.subcategory_profitability),
        "performance_flag_summary": pr(metrics_reports.performance_flag_summary),
        "top_products_by_sales": pr(metrics_reports.top_products_by_sales),
        "customer_lifetime_value": lambda c: reports.customer_lifetime_value(c.enriched, rules),
        "executive_summary": lambda c: reports.executive_summary(c.enriched, year),
        "table_preview": lambda c: reports.table_preview(c.raw.orders),
        "approx_monthly_active_customers": e(approx.approx_monthly_active_customers),
        "approx_country_reach": e(approx.approx_country_reach),
        "approx_customer_profit_quartiles": e(approx.approx_customer_profit_quartiles),
        "rfm_scores": lambda c: customer_scores.rfm_scores(c.raw.orders, c.raw.customers, rules),
        "product_affinity": lambda c: affinity.product_affinity(c.raw.orders, c.raw.products),
        "category_affinity": e(affinity.category_affinity),
        "customer_behaviour_clusters": lambda c: clusters.customer_behaviour_clusters(c.raw.orders, rules.as_of or dt.date.today()),
        "product_recommendations": lambda c: recommend.product_recommendations(c.raw.orders, c.raw.products),
    }
    for name in (
        "customer_summary", "customer_order_summary", "subcategory_summary", "country_summary",
        "yearly_customer_activity", "customer_loyalty", "category_performance", "subcategory_performance",
        "monthly_trends", "seasonal_performance", "country_performance", "market_penetration",
        "margin_analysis", "cross_sell", "trend_summary", "profitability_counts", "yearly_date_range",
        "order_profit_listing", "top_orders_by_sales", "top_customers", "top_products_by_profit",
        "distinct_order_customers", "distinct_order_products", "top_performers",
    ):
        builders[name] = e(getattr(reports, name))
    for name in (
        "mart_by_year", "mart_by_category", "mart_by_subcategory", "mart_by_customer", "mart_by_customer_year",
        "mart_by_year_category", "mart_by_customer_category", "mart_yearly_summary", "mart_category_comparison",
        "mart_category_year_reach", "mart_subcategory_reach", "top_profit_combinations", "mart_top_customers",
    ):
        builders[name] = m(getattr(mart, name))
    for name in ("yoy_growth", "customer_ranking", "product_moving_average", "top_ranked_customers", "cohort_retention", "customer_concentration"):
        builders[name] = e(getattr(trends, name))
    builders.update(
        {
            "dq_referential_integrity": lambda c: quality.dq_referential_integrity(c.raw.orders, c.raw.customers, "customer_id", "customer").unionByName(
                quality.dq_referential_integrity(c.raw.orders, c.raw.products, "product_id", "product")
            ),
            "dq_key_uniqueness": lambda c: quality.dq_key_uniqueness(c.raw.customers, "customer_sheet", "customer_id")
            .unionByName(quality.dq_key_uniqueness(c.raw.products, "product_catalog", "product_id"))
            .unionByName(quality.dq_key_uniqueness(c.raw.orders, "order_records", "order_id")),
            "dq_metric_bounds": lambda c: quality.dq_metric_bounds(c.customers, c.products),
            "dq_date_validity": lambda c: quality.dq_date_validity(c.enriched, c.raw_orders, years),
            "product_pair_affinity": lambda c: affinity.product_pair_affinity(c.raw_orders),
            "order_lines_clean": lambda c: cleaning.order_lines_clean(c.raw_orders, c.raw.customers, c.raw.products),
            "landing_file_lineage": lambda c: tracing.landing_file_lineage(c.raw.orders, c.raw.customers, c.raw.products, c.enriched),
            "dq_reconcile_mart_groups": lambda c: tracing.dq_reconcile_mart_groups(c.enriched, c.mart),
            "dq_reconcile_report_totals": lambda c: quality.dq_reconcile_report_totals(c.enriched, _profit_reports(c)),
        }
    )
    return builders


def forecast_builders(folder: str, start: dt.date) -> dict[str, Callable[[Core], DataFrame]]:
    """Forecasts for the quarter from ``start``; their models are saved under ``folder``."""
    return {
        "repeat_purchase_forecast": lambda c: forecast.repeat_purchase_forecast(c.raw.orders, start, f"{folder}/repeat_purchase"),
        "product_demand_forecast": lambda c: forecast.product_demand_forecast(c.raw.orders, start, f"{folder}/product_demand"),
    }


def landing_check_builders() -> dict[str, Callable[[Core], DataFrame]]:
    """Extra landing checks written with every rebuild (not part of the report set)."""
    return {
        "dq_late_arrivals": lambda c: quality.dq_late_arrivals(c.raw.orders),
        "dq_sheet_conflicts": lambda c: quality.dq_sheet_conflicts(c.raw.customers, c.raw.products),
    }


def validation_builders(spark: SparkSession, rules: Rules, years: tuple[int, int] = (2020, 2025)) -> dict[str, Callable[[Core], DataFrame]]:
    return {
        "validate_raw_tables": lambda c: quality.validate_raw_tables(
            spark, {"customers": c.raw.customers, "products": c.raw.products, "orders": c.raw.orders}
        ),
        "validate_customer_product_metrics": lambda c: quality.validate_customer_product_metrics(c.customers, c.products, rules),
        "validate_enriched_orders": lambda c: quality.validate_enriched_orders(c.raw.orders, c.enriched, c.raw.customers, c.raw.products),
        "validate_profit_mart": lambda c: quality.validate_profit_mart(c.enriched, c.mart),
        "validate_sql_reports": lambda c: quality.validate_sql_reports(
            c.enriched,
            c.raw_orders,
            _profit_reports(c),
            reports.customer_summary(c.enriched),
            trends.top_ranked_customers(c.enriched),
            reports.yearly_date_range(c.enriched),
            years,
        ),
    }


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


@contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each query when it ends, not some time after its DataFrame is gone."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def current_run(spark: SparkSession, warehouse: str) -> str | None:
    """The published run folder name, if any."""
    return small_files.read_text(spark, f"{warehouse}/CURRENT")


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    rules: Rules,
    run: str | None = None,
    parallel_jobs: int = 8,
    forecast_from: dt.date = dt.date(2024, 10, 1),
) -> DataFrame:
    """Rebuild every table from the landing data; returns (table_name, row_count) per report of the new run.

    Failing validation checks are also written, as ``validation_failures``,
    and so are the typed ``customers`` and ``products`` and the landing checks of
    ``landing_check_builders``; those extra tables are not listed in the result.
    Forecasts are for the quarter from ``forecast_from``.
    """
    with shuffle_files_released(spark):
        return _rebuilt(spark, data_dir, warehouse, rules, run, parallel_jobs, forecast_from)


def _rebuilt(
    spark: SparkSession, data_dir: str, warehouse: str, rules: Rules, run: str | None, parallel_jobs: int, forecast_from: dt.date
) -> DataFrame:
    run = run or f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    out = f"{warehouse.rstrip('/')}/{run}"
    raw = load_raw_tables(spark, data_dir)

    def stored(name: str, df: DataFrame) -> DataFrame:
        _write(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    orders = stored("raw_tables_load", raw.orders)
    customers_raw, products_raw = stored("customers", raw.customers), stored("products", raw.products)
    typed = RawTables(customers=customers_raw, products=products_raw, orders=orders)
    enriched = stored("enriched_orders_build", enrich.enriched_orders(orders, customers_raw, products_raw))
    core = Core(
        raw=typed,
        raw_orders=read_table(spark, data_dir, "order_records"),
        enriched=enriched,
        customers=stored("customer_metrics_build", enrich.customer_metrics(orders, customers_raw, rules)),
        products=stored("product_performance_build", enrich.product_performance(orders, products_raw, rules)),
        mart=stored("profit_mart_build", profit.profit_aggregations(enriched)),
    )
    names = ["raw_tables_load", "enriched_orders_build", "customer_metrics_build", "product_performance_build", "profit_mart_build"]
    builders = report_builders(rules) | forecast_builders(f"{out}/models", forecast_from)
    extras = landing_check_builders()
    # reports are independent jobs over the stored core tables; submit a few at a time
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(lambda item: _write(item[1](core), f"{out}/{item[0]}"), [*builders.items(), *extras.items()]))
    names.extend(builders)
    failures = []
    for name, build in validation_builders(spark, rules).items():
        _write(build(core), f"{out}/{name}")
        names.append(name)
        result = spark.read.parquet(f"{out}/{name}")
        failures.append(result.where(~F.col("passed")).select(F.lit(name).alias("suite"), F.to_json(F.struct(*result.columns)).alias("check")))
    failed = failures[0]
    for f in failures[1:]:
        failed = failed.unionByName(f)
    _write(failed, f"{out}/validation_failures")
    small_files.write_text(spark, f"{warehouse}/CURRENT", run)
    counts = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
