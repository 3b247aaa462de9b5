"""Plan invariants: no Python in report plans, pruned scans, and results independent of partitioning."""

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlens.operators import enrich, profit
from orderlens.plans import jobs
from orderlens.sources.raw import load_raw_tables, parse_iso_date
from orderlens.streaming.trends import order_stream

# Jobs that use Python on purpose (reading and writing files) or run side effects.
PYTHON_OR_SIDE_EFFECTS = {
    "file_format_round_trip",
    "workbook_type_inference",
    "order_ingest_incremental",
    "stream_customer_recency",
    "stream_monthly_trends",
    "nightly_refresh",
    "sql_over_views",
    "raw_tables_load",
}
HELPERS = {"raw_tables", "enriched_lines", "customer_table", "product_table", "mart_table"}


def _report_jobs():
    names = []
    for name in dir(jobs):
        fn = getattr(jobs, name)
        if callable(fn) and not name.startswith("_") and name not in HELPERS and name not in PYTHON_OR_SIDE_EFFECTS:
            if getattr(fn, "__module__", "") == jobs.__name__:
                names.append(name)
    return sorted(names)


@pytest.mark.parametrize("name", _report_jobs())
def test_no_python_in_report_plans(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, f"{name} runs Python: {marker}"


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.yearly_profit(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    orders_scan = [line for line in plan.splitlines() if "order_records.parquet" in line]
    assert orders_scan
    for line in orders_scan:
        assert "ReadSchema" in line and "received_at" not in line and "source_file" not in line and "quantity" not in line
        assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id)]" in line


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_customer_with_very_many_lines_is_split(spark, data_root):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        raw = load_raw_tables(spark, os.path.join(data_root, "sf0.01"))
        lines = raw.orders.repartition(16)
        df = enrich.enriched_orders(lines, raw.customers, raw.products)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_builds_return_what_they_wrote(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert _rows(jobs.profit_mart_build(spark, folder)) == _rows(jobs.mart_table(spark, folder))
    assert _rows(jobs.customer_metrics_build(spark, folder)) == _rows(jobs.customer_table(spark, folder))
    assert all("order_lines" in f for f in jobs.raw_tables_load(spark, folder).inputFiles())


def test_a_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2022-03-14",), ("2022-03-14\n",)], "d string")
    assert [r[0] is None for r in rows.select(parse_iso_date(F.col("d"))).collect()] == [False, True]


def test_streams_read_folders_of_files_and_need_a_match(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for table in ("customer_sheet", "product_catalog", "order_records"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.stream_monthly_trends, jobs.stream_customer_recency):
        found = _rows(job(spark, str(tmp_path)))
        assert found and found == _rows(job(spark, source))
    with pytest.raises(AnalysisException):
        order_stream(spark, f"{tmp_path}/nothing")
