"""File sources and stand-in file writers: CSV, JSON arrays and spreadsheet workbooks.

Readers take a declared schema and never infer types unless asked.  Each file
format is read in parallel across files: CSV and JSON by Spark's readers,
workbooks by ``binaryFile`` plus ``mapInPandas`` (a workbook is one task).

Writers produce several files per table: rows are split round-robin into a
number of files that grows with the row count, so a file holds a bounded
number of rows at any scale, even when many rows are copies of one row.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources import workbook
from orderlens.sources.schemas import normalise_names, snake_case
from orderlens.sources.small_files import qualified

log = logging.getLogger(__name__)

ROWS_PER_FILE = 50_000
MIN_FILES = 4

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# --- readers -----------------------------------------------------------------------


def source_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV files with a header row; quotes are doubled inside quoted fields."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return normalise_names(reader.csv(path))


def source_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Files that each hold one JSON array of objects (one row per element)."""
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return normalise_names(reader.json(path))


def _workbooks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)


def _fits_bigint(text: str) -> bool:
    return text.lstrip("-").isdigit() and -(2**63) <= int(text) < 2**63


def workbook_schema(spark: SparkSession, path: str) -> T.StructType:
    """Columns of all workbooks under ``path`` and the types of their cells, in the order of the header rows.

    All filled cells of a column in all files decide: date cells give date or timestamp,
    whole numbers bigint, other numbers double, and anything else or nothing string.
    Text stays text even where it looks like a number.  Each file adds one row of counts
    per column, so the result does not depend on how rows are dealt over files.
    """
    kinds = ("whole", "number", "date", "timestamp", "other")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = workbook.read_cells(bytes(content)) or [[]]
                found = {i: [snake_case(h[1]), i, *[0] * len(kinds)] for i, h in enumerate(rows[0]) if h and h[1]}
                for row in rows[1:]:
                    for i, cell in enumerate(row):
                        if cell and i in found:
                            kind = "whole" if cell[0] == "number" and _fits_bigint(cell[1]) else cell[0]
                            found[i][2 + (kinds.index(kind) if kind in kinds else len(kinds) - 1)] += 1
                yield pd.DataFrame(list(found.values()), columns=["name", "at", *kinds])

    counts = _workbooks(spark, path).select("content").mapInPandas(count, ", ".join(["name string", "at int", *(f"{k} long" for k in kinds)]))
    columns = counts.groupBy("name").agg(F.min("at").alias("at"), *(F.sum(k).alias(k) for k in kinds)).orderBy("at", "name").collect()

    def cell_type(r) -> T.DataType:
        filled = sum(r[k] for k in kinds)
        narrowest = (
            (r.date, T.DateType()), (r.date + r.timestamp, T.TimestampNTZType()), (r.whole, T.LongType()), (r.whole + r.number, T.DoubleType())
        )
        return next((t for n, t in narrowest if filled and n == filled), T.StringType())

    return T.StructType([T.StructField(r.name, cell_type(r)) for r in columns])


def source_excel(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The first sheet of every workbook under ``path``; the header row names the columns.

    Cells are read as text and cast to the declared types; a header that names
    no declared column is ignored and a missing column reads as NULL.  Without a
    schema, all columns are read with the types of their cells, which reads the files once more.
    """
    schema = workbook_schema(spark, path) if schema is None else schema
    fields = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in fields])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = workbook.read_sheet(bytes(content))
                if not rows:
                    continue
                header = [snake_case(h or "") for h in rows[0]]
                position = {name: header.index(name) for name in fields if name in header}
                out = {
                    name: [r[position[name]] if name in position and position[name] < len(r) else None for r in rows[1:]]
                    for name in fields
                }
                yield pd.DataFrame(out, columns=fields, dtype=object)

    text = _workbooks(spark, path).select("content").mapInPandas(parse, text_schema)
    return text.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def source_with_fallback(load: Callable[[], DataFrame], fallback: DataFrame | None, enabled: bool = False) -> DataFrame:
    """``load()``, or the caller's substitute table when the source cannot be read and fallback is enabled."""
    try:
        df = load()
        df.schema  # resolves the plan, so a missing path fails here
        return df
    except AnalysisException:
        if not enabled or fallback is None:
            raise
        log.warning("source could not be read; using the substitute table")
        return fallback


# --- writers ------------------------------------------------------------------------


def _file_count(df: DataFrame, rows_per_file: int) -> int:
    """Enough files to keep each under ``rows_per_file`` rows, and never fewer than ``MIN_FILES``."""
    return max(MIN_FILES, math.ceil(df.count() / rows_per_file))


def _cell_type(kind: T.DataType) -> T.DataType:
    """The type that a cell of a workbook can hold; it knows no time zones."""
    if isinstance(kind, T.TimestampType):
        return T.TimestampNTZType()
    return kind if isinstance(kind, (T.NumericType, T.BooleanType, T.DateType, T.TimestampNTZType)) else T.StringType()


def write_workbooks(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write ``df`` as several one-sheet workbooks (NULL leaves a cell empty).

    Numbers, dates and timestamps become cells of their kind, all else text.
    Returns the rows written.  Spark has no writer for workbooks, so each task stores
    its own file where Spark would write ``path``; this works for local, HDFS, S3 and
    Google storage.  Round-robin spreads rows evenly even when many of them are copies
    of one row, and Spark makes it repeatable, so a retried task rewrites the same file.
    """
    header = df.columns
    typed = df.select(*(F.col(f.name).cast(_cell_type(f.dataType)).alias(f.name) for f in df.schema.fields))
    folder = qualified(df.sparkSession, path).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            [None if isinstance(v, float) and not math.isfinite(v) else v for v in r]
            for batch in batches
            for r in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        ]
        if rows:
            task = TaskContext.get()
            # Hadoop writes local paths as file:/x, Arrow reads them as file:///x
            system, root = pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
            system.create_dir(root, recursive=True)
            draft = f"{root}/_part-{task.partitionId():05d}-{task.taskAttemptId()}.tmp"
            with system.open_output_stream(draft) as out:
                out.write(workbook.write_sheet(list(header), rows))
            system.move(draft, f"{root}/part-{task.partitionId():05d}.xlsx")
        yield pa.RecordBatch.from_arrays([pa.array([len(rows)])], ["rows"])

    written = typed.repartition(_file_count(df, rows_per_file)).mapInArrow(write_partition, "rows long")
    return int(written.agg(F.sum("rows")).first()[0] or 0)


def write_json_arrays(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write ``df`` as several gzipped files, each one JSON array with one object per line; returns the number of files.

    Rows are dealt over the files before they become text, which repeats every column's name.
    """

    def as_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        objects = [doc for batch in batches for doc in batch["value"]]
        yield pd.DataFrame({"value": ["[\n" + ",\n".join(objects) + "\n]"]})

    files = _file_count(df, rows_per_file)
    docs = df.repartition(files).select(F.to_json(F.struct(*df.columns)).alias("value"))
    docs.mapInPandas(as_array, "value string").write.text(path, compression="gzip")
    return files


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write ``df`` as several CSV files with a header row."""
    files = _file_count(df, rows_per_file)
    df.repartition(files).write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return files


def load_landing_files(
    spark: SparkSession,
    customer_workbooks: str,
    product_csv: str,
    order_json: str,
    fallbacks: dict[str, DataFrame] | None = None,
    allow_fallback: bool = False,
):
    """Typed tables read from the landing formats with declared schemas.

    Customers come from spreadsheet workbooks, products from CSV files and
    order lines from JSON-array files whose sales field is named ``Price``.
    With ``allow_fallback``, a source that cannot be read is replaced by the
    caller's substitute in ``fallbacks`` (keys ``customer_sheet``,
    ``product_catalog``, ``order_records``).
    """
    from orderlens.sources.raw import RawTables, type_customers, type_order_lines, type_products
    from orderlens.sources.schemas import CUSTOMER_SHEET_SCHEMA, ORDER_RECORDS_SCHEMA, PRODUCT_CATALOG_SCHEMA

    order_schema = T.StructType(
        [T.StructField("Price" if f.name == "price" else f.name, f.dataType) for f in ORDER_RECORDS_SCHEMA.fields]
    )
    subs = fallbacks or {}
    customers = source_with_fallback(
        lambda: source_excel(spark, customer_workbooks, CUSTOMER_SHEET_SCHEMA), subs.get("customer_sheet"), allow_fallback
    )
    products = source_with_fallback(
        lambda: source_csv(spark, product_csv, PRODUCT_CATALOG_SCHEMA), subs.get("product_catalog"), allow_fallback
    )
    orders = source_with_fallback(
        lambda: source_json(spark, order_json, order_schema), subs.get("order_records"), allow_fallback
    )
    return RawTables(customers=type_customers(customers), products=type_products(products), orders=type_order_lines(orders))
