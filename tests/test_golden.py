"""Small hand-checked cases: metric tables, labels at their thresholds, and edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.functions.rules import Rules
from orderlens.operators import enrich, profit, reports

AS_OF = dt.date(2024, 6, 30)
RULES = Rules(as_of=AS_OF)
ORDER_SCHEMA = (
    "order_id bigint, customer_id string, product_id string, order_date date, quantity int, "
    "sales decimal(18,4), profit decimal(18,4), source_file string, received_at timestamp_ntz"
)


def _orders(spark, rows):
    ts = dt.datetime(2024, 7, 1)
    full = [
        (oid, c, p, d, q, Decimal(str(s)) if s is not None else None, Decimal(str(pr)) if pr is not None else None, "f.json", ts)
        for (oid, c, p, d, q, s, pr) in rows
    ]
    return spark.createDataFrame(full, ORDER_SCHEMA)


@pytest.fixture(scope="module")
def small(spark):
    # made-up customers, products and lines for the test, dated relative to AS_OF
    customers = spark.createDataFrame(
        [("7", "Ida Holm", "Norway"), ("8", "Raj Patel", "India"), ("9", "Lea Roy", "France")],
        "customer_id string, customer_name string, country string",
    )
    products = spark.createDataFrame(
        [("L1", "Lamp", "Lighting", "Table Lamps"), ("B2", "Bench", "Garden", "Seating"), ("V3", "Vase", "Decor", "Ceramics")],
        "product_id string, product_name string, category string, sub_category string",
    )

    def d(days):
        return AS_OF - dt.timedelta(days=days)

    orders = _orders(
        spark,
        [
            (1, "7", "L1", d(12), 5, 640, 32),
            (2, "8", "B2", d(70), 2, 260, 91),
            (3, "9", "V3", d(200), 4, 88, 11),
            (4, "7", "V3", d(5), 7, 112, 9),
            (5, "8", "L1", d(33), 1, 160, 8),
        ],
    )
    return orders, customers, products


def test_customer_metrics(small):
    orders, customers, _ = small
    got = {r.customer_id: r for r in enrich.customer_metrics(orders, customers, RULES).collect()}
    assert (got["7"].total_orders, got["7"].total_sales, got["7"].average_order_value, got["7"].total_profit) == (2, 752.0, 376.0, 41.0)
    assert (got["7"].days_since_order, got["7"].customer_segment, got["7"].activity_status) == (5, "Regular", "Active")
    assert (got["8"].days_since_order, got["8"].activity_status) == (33, "At Risk")
    assert (got["9"].days_since_order, got["9"].activity_status) == (200, "Inactive")


def test_product_performance(small):
    orders, _, products = small
    got = {r.product_id: r for r in enrich.product_performance(orders, products, RULES).collect()}
    assert (got["L1"].units_sold, got["L1"].profit_margin, got["L1"].performance_flag, got["L1"].performance_tier) == (6, 5.0, "Low Margin", "Needs Improvement")
    assert (got["B2"].profit_margin, got["B2"].margin_range, got["B2"].performance_flag) == (35.0, "Excellent (25%+)", "Low Stock")
    assert (got["V3"].total_orders, got["V3"].units_sold, got["V3"].total_sales, got["V3"].total_profit) == (2, 11, 200.0, 20.0)


def test_segment_and_status_thresholds(spark):
    customers = spark.createDataFrame(
        [(str(i), f"C{i}", "X") for i in range(1, 6)], "customer_id string, customer_name string, country string"
    )
    rows = [
        (1, "1", "p", AS_OF - dt.timedelta(days=30), 1, 10000, 1),
        (2, "2", "p", AS_OF - dt.timedelta(days=31), 1, 5000, 1),
        (3, "3", "p", AS_OF - dt.timedelta(days=90), 1, 10000.01, 1),
        (4, "4", "p", AS_OF - dt.timedelta(days=91), 1, 5000.01, 1),
        (5, "5", "p", None, 1, None, 1),
    ]
    got = {r.customer_id: r for r in enrich.customer_metrics(_orders(spark, rows), customers, RULES).collect()}
    assert [got[k].customer_segment for k in "12345"] == ["Medium Value", "Regular", "High Value", "Medium Value", "Regular"]
    assert [got[k].activity_status for k in "12345"] == ["Active", "At Risk", "At Risk", "Inactive", "At Risk"]


def test_line_rounding_before_and_after_sum(spark):
    # two lines of 0.005 profit: 0.02 once rounded per line, 0.01 when summed unrounded
    customers = spark.createDataFrame([("1", "A", "X")], "customer_id string, customer_name string, country string")
    products = spark.createDataFrame([("p", "P", "Cat", "Sub")], "product_id string, product_name string, category string, sub_category string")
    orders = _orders(spark, [(1, "1", "p", AS_OF, 1, 10, 0.005), (1, "1", "p", AS_OF, 1, 10, 0.005), (2, "1", "p", AS_OF, 1, 10, -0.125)])
    enriched = enrich.enriched_orders(orders, customers, products)
    assert sorted(float(r.profit) for r in enriched.collect()) == [-0.13, 0.01, 0.01]
    mart_row = profit.profit_aggregations(enriched).collect()[0]
    assert (mart_row.total_profit, mart_row.order_count) == (-0.11, 3)
    assert profit.yearly_profit(enriched).collect()[0].order_count == 2
    assert enrich.customer_metrics(orders, customers, RULES).collect()[0].total_profit == -0.12


def test_orphans_drop_and_duplicate_keys_multiply(spark):
    customers = spark.createDataFrame(
        [("1", "A", "X"), ("1", "A", "Y")], "customer_id string, customer_name string, country string"
    )
    products = spark.createDataFrame([("p", "P", "Cat", "Sub")], "product_id string, product_name string, category string, sub_category string")
    orders = _orders(spark, [(1, "1", "p", AS_OF, 1, 10, 1), (2, "9", "p", AS_OF, 1, 10, 1), (3, None, "p", AS_OF, 1, 10, 1)])
    assert enrich.enriched_orders(orders, customers, products).count() == 2


def test_lifetime_value_single_date_and_cross_sell_single_category(spark):
    customers = spark.createDataFrame([("1", "A", "X")], "customer_id string, customer_name string, country string")
    products = spark.createDataFrame([("p", "P", "Cat", "Sub")], "product_id string, product_name string, category string, sub_category string")
    orders = _orders(spark, [(1, "1", "p", AS_OF, 1, 10, 600), (2, "1", "p", AS_OF, 1, 10, 100)])
    enriched = enrich.enriched_orders(orders, customers, products)
    clv = reports.customer_lifetime_value(enriched, RULES).collect()[0]
    assert (clv.days_active, clv.annualized_profit, clv.total_profit, clv.customer_value_segment) == (0, 700.0, 700.0, "Medium Value")
    cross = reports.cross_sell(enriched).collect()[0]
    assert (cross.categories_purchased, cross.customer_type) == (1, "Single Category (Cross-sell Opportunity)")


def test_missing_required_column_is_named(spark):
    customers = spark.createDataFrame([("1", "A")], "customer_id string, customer_name string")
    products = spark.createDataFrame([("p", "P", "Cat", "Sub")], "product_id string, product_name string, category string, sub_category string")
    orders = _orders(spark, [(1, "1", "p", AS_OF, 1, 10, 1)])
    with pytest.raises(ValueError, match="country"):
        enrich.enriched_orders(orders, customers, products)


def test_standalone_projections(spark):
    orders = _orders(spark, [(1, "1", "p", dt.date(2023, 2, 28), 2, 10, -0.125), (2, "1", "p", None, 0, 0, 312.345)])
    parts = enrich.order_date_parts(orders).select("order_year", "order_month").collect()
    assert [tuple(r) for r in parts] == [(2023, 2), (None, None)]
    assert [str(r.profit) for r in enrich.round_profit(orders).collect()] == ["-0.13", "312.35"]
    totals = spark.createDataFrame([(20.0, 100.0), (1.0, 0.0), (1.0, None)], "total_profit double, total_sales double")
    assert [r.profit_margin for r in enrich.profit_margin(totals).collect()] == [20.0, None, None]


def test_business_rules_and_segment_consistency(spark):
    from orderlens.operators import quality

    orders = _orders(spark, [(1, "1", "p", AS_OF, 0, -5, 1), (2, "1", "p", AS_OF, 3, 0, 1), (3, "1", "p", AS_OF, None, None, 1)])
    got = {r.check_name: r.measured for r in quality.dq_business_rules(orders).collect()}
    assert got == {"negative_sales": 1, "nonpositive_quantity": 1}
    cust = spark.createDataFrame(
        [(10000.01, "High Value"), (10000.0, "High Value"), (1.0, None)], "total_sales double, customer_segment string"
    )
    assert quality.dq_segment_consistency(cust, RULES).collect()[0].measured == 2


def test_table_preview_projection_and_order(spark):
    orders = _orders(spark, [(3, "b", "p", AS_OF, 1, 1, 1), (1, "z", "p", AS_OF, 1, 1, 1), (2, "a", "p", AS_OF, 1, 1, 1)])
    got = reports.table_preview(orders, n=2, columns=["order_id", "customer_id"], order_by=["customer_id"]).collect()
    assert [tuple(r) for r in got] == [(2, "a"), (3, "b")]


def test_executive_summary_empty_year(small):
    orders, customers, products = small
    enriched = enrich.enriched_orders(orders, customers, products)
    rows = {r.metric_category: r for r in reports.executive_summary(enriched, year=1999).collect()}
    assert rows["Total Business Metrics"].total_orders == 5 and rows["Total Business Metrics"].total_sales == 1260.0
    empty = rows["1999 Performance"]
    assert (empty.total_customers, empty.total_products, empty.total_orders, empty.countries_served) == (0, 0, 0, 0)
    assert empty.total_sales is None and empty.total_profit is None and empty.overall_profit_margin is None
