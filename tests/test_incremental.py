"""Incremental ingest, streaming, upserts and mart refresh: results independent of batching and restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.rules import Rules
from orderlens.operators import enrich, profit, reports
from orderlens.sources.raw import load_raw_tables, type_order_lines
from orderlens.streaming import trends as stream_trends

RAW_SCHEMA = (
    "order_id bigint, customer_id string, product_id string, order_date string, quantity int, "
    "price double, profit double, source_file string, received_at timestamp_ntz"
)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _landing(spark):
    # made-up landing files for the test
    rows = []
    for f in range(7):
        received = dt.datetime(2024, 1, 1) + dt.timedelta(hours=f)
        for i in range(3):
            rows.append((f * 10 + i, f"c{i}", f"p{f % 3}", "2023-05-0" + str(1 + i), 1, 10.5 + i, 1.25, f"landing/f{f}.json", received))
    rows.append(rows[0])  # an exact repeat inside the first file
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _split_landing(spark, data_root, folder):
    """Write the sf0.001 order records as three landing files by arrival year."""
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_records.parquet"))
    year = F.year("received_at")
    cuts = [(None, 2022), (2022, 2024), (2024, None)]
    paths = []
    for i, (lo, hi) in enumerate(cuts):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (year >= lo)
        if hi is not None:
            cond = cond & (year < hi)
        tmp = os.path.join(folder, f"part{i}")
        orders.where(cond).coalesce(1).write.parquet(tmp)
        name = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, name), f"order_records_{i}.parquet"))
    return orders, paths


def test_streams_resume_and_match_batch_reports(spark, data_root):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    orders, parts = _split_landing(spark, data_root, work)
    raw = load_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    trends_state, recency_state = os.path.join(work, "trends"), os.path.join(work, "recency")
    for i, (src, name) in enumerate(parts):
        os.link(src, os.path.join(landing, name))
        # a new run per arrival, resuming from the same checkpoint
        stream_trends.run_monthly_trends(
            stream_trends.order_stream(spark, landing, max_files_per_trigger=1), raw.customers, raw.products, trends_state
        )
        stream_trends.run_customer_recency(stream_trends.order_stream(spark, landing), recency_state)
    expected = reports.monthly_trends(enrich.enriched_orders(raw.orders, raw.customers, raw.products))
    assert _rows(stream_trends.monthly_trends_table(spark, trends_state)) == _rows(expected)
    as_of = dt.date(2025, 1, 1)
    expected_recency = enrich.customer_recency(type_order_lines(orders), Rules(as_of=as_of))
    got = stream_trends.customer_recency_table(spark, recency_state, as_of)
    assert _rows(got.select(*expected_recency.columns)) == _rows(expected_recency)


def _lines(spark, rows):
    schema = (
        "order_id bigint, customer_id string, product_id string, order_date date, quantity int, "
        "sales decimal(18,4), profit decimal(18,4), source_file string, received_at timestamp_ntz"
    )
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(o, c, p, dt.date(2023, m, 1), 1, Decimal(s), Decimal(pr), "f", ts) for o, c, p, m, s, pr in rows], schema
    )


def _sheet(spark, rows, kind):
    schema = (
        "customer_id string, customer_name string, country string"
        if kind == "c"
        else "product_id string, product_name string, category string, sub_category string"
    )
    return spark.createDataFrame(rows, schema)


def test_file_round_trip_on_odd_rows(spark, data_root):
    from orderlens.plans import jobs

    result = {r.table_name: r for r in jobs.file_format_round_trip(spark, os.path.join(data_root, "odd")).collect()}
    assert set(result) == {"customer_sheet", "order_records", "product_catalog"}
    assert all(r.passed and r.mismatched_rows == 0 for r in result.values())


def test_fallback_only_when_enabled(spark):
    from orderlens.sources.files import source_with_fallback

    missing = os.path.join(tempfile.mkdtemp(prefix="missing-"), "nothing.csv")
    substitute = spark.createDataFrame([("1", "A", "X")], "customer_id string, customer_name string, country string")
    got = source_with_fallback(lambda: spark.read.csv(missing), substitute, enabled=True)
    assert got.count() == 1
    with pytest.raises(Exception):
        source_with_fallback(lambda: spark.read.csv(missing), substitute, enabled=False)


def test_names_normalise_and_collide(spark):
    from orderlens.sources.schemas import normalise_names, snake_case

    assert [snake_case(n) for n in ("Sub-Category", "Order ID", "Price", " Customer Name ")] == [
        "sub_category", "order_id", "price", "customer_name"
    ]
    with pytest.raises(ValueError, match="both normalise"):
        normalise_names(spark.createDataFrame([(1, 2)], "`Order ID` int, order_id int"))


def test_landing_files_load_into_typed_tables(spark, data_root):
    from orderlens.sources.files import load_landing_files, write_csv, write_json_arrays, write_workbooks
    from orderlens.sources.raw import read_table

    folder = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="landing-")
    write_workbooks(read_table(spark, folder, "customer_sheet"), f"{work}/customers", rows_per_file=100)
    write_csv(read_table(spark, folder, "product_catalog"), f"{work}/products", rows_per_file=10)
    write_json_arrays(read_table(spark, folder, "order_records").withColumnRenamed("price", "Price"), f"{work}/orders", rows_per_file=2000)
    loaded = load_landing_files(spark, f"{work}/customers", f"{work}/products", f"{work}/orders")
    expected = load_raw_tables(spark, folder)
    assert _rows(loaded.customers) == _rows(expected.customers)
    assert _rows(loaded.products) == _rows(expected.products)
    assert _rows(loaded.orders) == _rows(expected.orders)
    substitute = spark.createDataFrame([("x1", "Stand In", "Nowhere")], "customer_id string, customer_name string, country string")
    missing = os.path.join(work, "no-such-folder")
    with_fallback = load_landing_files(
        spark, missing, f"{work}/products", f"{work}/orders", fallbacks={"customer_sheet": substitute}, allow_fallback=True
    )
    assert with_fallback.customers.count() == 1


def test_nightly_rebuild_is_repeatable_and_published(spark, data_root):
    from orderlens.plans.jobs import JOB_RULES
    from orderlens.plans.refresh import current_run, nightly_refresh

    folder = os.path.join(data_root, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    first = nightly_refresh(spark, folder, warehouse, JOB_RULES, run="first")
    assert current_run(spark, warehouse) == "first"
    second = nightly_refresh(spark, folder, warehouse, JOB_RULES, run="second")
    assert current_run(spark, warehouse) == "second"
    assert _rows(first) == _rows(second)
    for table in ("profit_mart_build", "customer_ranking", "validate_profit_mart"):
        a = spark.read.parquet(f"{warehouse}/first/{table}")
        b = spark.read.parquet(f"{warehouse}/second/{table}")
        assert _rows(a) == _rows(b)
