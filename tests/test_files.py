"""Workbooks without a declared schema, sheet order, and small files replaced in one step."""

import pytest
import datetime as dt
import io
import tempfile
import zipfile
from orderlens.sources.files import source_excel, write_workbooks


def test_workbook_types_are_inferred(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    rows = [(1, "01234", 1.5, dt.date(2024, 1, 2), None, "x"), (-2, "99999", 2.0, None, None, "7")]
    table = spark.createDataFrame(rows, "id int, post_code string, amount double, day date, empty string, mixed string")
    assert write_workbooks(table, folder) == 2
    read = source_excel(spark, folder)
    assert dict(read.dtypes) == {
        "id": "bigint", "post_code": "string", "amount": "double", "day": "date", "empty": "string", "mixed": "string"
    }
    assert set(map(tuple, read.select(*table.columns).collect())) == set(rows)


def test_cells_keep_their_kind(spark):
    # values are made up for the test; text that looks like a number or date stays text
    moment = dt.datetime(2024, 2, 29, 23, 59, 59, 123000)
    rows = [(2**60, 5.0, 0.1, moment, "2024-01-01", "", True), (None, -7.0, 1e300, None, "5", None, None), (3, None, -2.5, dt.datetime(1999, 1, 1), "x" * 40_000, "a", False)]
    table = spark.createDataFrame(rows, "whole bigint, round double, part double, at timestamp_ntz, text string, blank string, yes boolean")
    for files in (1, 3):
        folder = tempfile.mkdtemp(prefix="workbooks-")
        write_workbooks(table, folder, files)
        read = source_excel(spark, folder)
        assert dict(read.dtypes) == {
            "whole": "bigint", "round": "bigint", "part": "double", "at": "timestamp_ntz", "text": "string", "blank": "string", "yes": "string",
        }
        assert {(r.at, r.text, r.blank, r.part) for r in read.collect()} == {(r[3], r[4], r[5], r[2]) for r in rows}


def test_column_types_do_not_depend_on_the_files(spark, data_root):
    from orderlens.plans.round_trip import workbook_type_inference
    from orderlens.sources.raw import TABLE_FILES, read_table

    tables = {name: read_table(spark, f"{data_root}/odd", name).limit(3000).cache() for name in TABLE_FILES}
    found = [sorted(map(tuple, workbook_type_inference(spark, tables, tempfile.mkdtemp(prefix="types-"), n).collect())) for n in (100_000, 400)]
    assert found[0] == found[1]
    kinds = {(t, c): (kind, filled, distinct) for t, c, kind, filled, distinct in found[0]}
    for name, table in tables.items():
        for column in table.columns:
            counts = table.selectExpr(f"count({column})", f"count(distinct {column})").first()
            assert kinds[name, column][1:] == tuple(counts), (name, column)
    assert [kinds["order_records", c][0] for c in ("order_id", "order_date", "price", "received_at")] == ["bigint", "string", "double", "timestamp"]


def test_inputs_are_read_with_declared_types(spark, tmp_path):
    from orderlens.sources.raw import read_declared

    sheet = spark.range(3).selectExpr("string(id) `Customer ID`", "'Ann' `Customer Name`", "'Peru' Country", "1 as note")
    sheet.write.parquet(f"{tmp_path}/customer_sheet.parquet")
    assert read_declared(spark, str(tmp_path), "customer_sheet").dtypes == [("Customer ID", "string"), ("Customer Name", "string"), ("Country", "string")]
    sheet.select("note").write.parquet(f"{tmp_path}/product_catalog.parquet")
    with pytest.raises(ValueError, match="product catalog lacks required.*product_id"):
        read_declared(spark, str(tmp_path), "product_catalog")


def test_json_arrays_take_less_room_than_their_text(spark):
    from pyspark.sql import functions as F

    from orderlens.sources.files import source_json, write_json_arrays

    folder = tempfile.mkdtemp(prefix="arrays-") + "/lines"
    lines = spark.range(4000).selectExpr("id as order_id", "concat('customer ', id % 50) as customer_name", "if(id % 3 = 0, null, id / 4) as price")
    write_json_arrays(lines, folder, 1000)
    text = lines.agg(F.sum(F.length(F.to_json(F.struct(*lines.columns))))).first()[0]
    stored = spark.read.format("binaryFile").load(folder).agg(F.sum("length")).first()[0]
    assert stored < text / 3
    assert set(source_json(spark, folder, lines.schema).collect()) == set(lines.collect())


def test_difference_counts_repeats_and_shuffles_rows_once(spark):
    from orderlens.plans.round_trip import multiset_difference

    schema = "name string, amount double"
    source = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, 2.0), (None, None), ("b", float("nan"))], schema)
    read = spark.createDataFrame([("a", 1.0), (None, 2.0), (None, None), ("b", float("nan")), ("", 2.0)], schema)
    found = multiset_difference(source, read, "t")
    assert tuple(found.first()) == ("t", 5, 5, 2, False)
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("hashpartitioning") == 1
